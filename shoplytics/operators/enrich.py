"""Joining fact rows to the product catalogue.

The catalogue is reduced to its distinct non-null ``(productid, categoryid)``
pairs before the join; a duplicated lookup row then adds nothing, and the join
side is as small as it can be. No broadcast is forced: Spark broadcasts it when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
execution re-checks that at run time), and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def catalogue_pairs(catalogue: DataFrame) -> DataFrame:
    """Distinct ``productid, categoryid`` pairs whose product is known."""
    return catalogue.select("productid", "categoryid").where(F.col("productid").isNotNull()).distinct()


def with_category(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each fact row once per category of its exact product id; NULL when none.

    Product ids compare exactly: case and blanks count, and NULL matches nothing.
    """
    return facts.join(catalogue_pairs(catalogue), on="productid", how="left")


def category_list(catalogue: DataFrame) -> Column:
    """Every distinct ``categoryid`` of the catalogue (NULL included) as one array.

    A scalar subquery: computed once and handed to every task. Its size is the
    number of category names, not of products or facts.
    """
    return catalogue.agg(F.collect_set(F.struct("categoryid")).alias("c")).scalar()


def with_every_category(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each fact row with a product paired with every category of the catalogue.

    This is the join whose condition compares the fact's product id with itself:
    a row with a product meets every lookup row; a row without one, or any row
    when the catalogue is empty, gets a NULL category.
    """
    cats = F.when(F.col("productid").isNotNull(), category_list(catalogue))
    return facts.withColumn("_c", F.explode_outer(cats)).withColumn(
        "categoryid", F.col("_c.categoryid")
    ).drop("_c")
