"""Numbering rows within groups, cutting at a rank, and the marts' sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.categories import category_number
from shoplytics.session import work_root


def number_within(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str = "rn") -> DataFrame:
    """``row_number`` 1, 2, ... within each group (NULL keys form their own group)."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(window))


def number_large_groups(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str = "rn") -> DataFrame:
    """As :func:`number_within`, for groups too large for one task.

    Rows are sorted over all tasks, by group and order. Each task numbers its own stretch of a
    group, and adds how many rows of the group lie in the stretches before. The sorted rows
    are checkpointed, so all steps see the same stretches.
    """
    stretch = Window.partitionBy("_stretch", *partition_by)
    keys = [F.col(c).asc_nulls_first() for c in partition_by]
    work_root(df.sparkSession)
    placed = df.repartitionByRange(*keys, *order_by).withColumn("_stretch", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(*partition_by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_stretch", *partition_by).agg(F.count("*").alias("_size"))
    starts = sizes.select(F.col("_stretch").alias("_s"), *[F.col(c).alias(f"_{c}") for c in partition_by], F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    same = F.col("_stretch") == F.col("_s")
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    numbered = placed.withColumn("_place", F.row_number().over(stretch.orderBy(*order_by)))
    return numbered.join(starts, same).select(*df.columns, (F.col("_place") + F.col("_start")).cast("int").alias(name))


def top_within(df: DataFrame, partition_by: list[str], order_by: list[Column], n: int, name: str = "rn") -> DataFrame:
    """Rows numbered 1 to ``n`` in each group.

    With a literal ``n`` Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so each task keeps only its local top ``n`` per group.
    """
    return number_within(df, partition_by, order_by, name).where(F.col(name) <= F.lit(n))


def sort_by_category_number(df: DataFrame, category: str = "category", rank: str = "rn") -> DataFrame:
    """Order by the number in the category name, then the name, then the rank; NULLs last."""
    return df.orderBy(
        category_number(category).asc_nulls_last(), F.col(category).asc_nulls_last(), F.col(rank).asc()
    )
