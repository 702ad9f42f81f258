"""Sketch-based estimates for catalogues and audiences too large to count exactly.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): they
stay small for small groups, merge map-side before the shuffle, and at
``lgConfigK = 14`` have a relative standard error near 0.8%. Quantiles use
Spark's ``percentile_approx`` with a rank error of 1/``accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.ranking import sort_by_category_number, top_within
from shoplytics.operators.enrich import with_category
from shoplytics.plans.marts import ENRICHED_VIEW_COLUMNS, enriched_orders, view_counts
from shoplytics.schemas import VIEW_DATA_COLUMNS

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def _distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_viewers_per_product(view_data: DataFrame) -> DataFrame:
    """Estimated distinct users per product."""
    return (
        view_data.where(F.col("productid").isNotNull())
        .groupBy("productid")
        .agg(F.coalesce(_distinct_estimate("userid"), F.lit(0)).cast("bigint").alias("viewers"))
    )


def approx_distinct_buyers_per_category(order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Exact line count and estimated distinct buyers per category."""
    return (
        enriched_orders(order_data, catalogue).where(F.col("productid").isNotNull())
        .groupBy(F.col("categoryid").alias("category"))
        .agg(F.count(F.lit(1)).alias("lines"),
             F.coalesce(_distinct_estimate("userid"), F.lit(0)).cast("bigint").alias("buyers"))
    )


def approx_product_view_quantiles(view_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per category: product count, greatest view count and estimated p50, p90, p99."""
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        view_counts(view_data, catalogue).where(F.col("productid").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("products"), F.max("view_count").alias("max_views"), q.alias("_q"))
        .select("category", "products", "max_views",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


# Sketch precision for counting distinct view rows: relative standard error
# about 0.2%, so an estimate stays within 1% of the exact count.
VIEW_COUNT_LG_K = 18


def approx_most_viewed_products(view_data: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed products per category from estimated counts of distinct view rows.

    The exact mart first removes equal rows, which shuffles every enriched row.
    Here each (product, category) group instead keeps a sketch of its distinct
    rows: sketches merge map-side, so only one small sketch per group and task
    crosses the network. A group's estimate is within about 0.2% of its exact
    count (well inside 1%), so the top ``n`` differs from the exact one only
    between near-ties. The NULL product counts 0, as in the exact mart.
    """
    rows = with_category(view_data.select(*VIEW_DATA_COLUMNS), catalogue)
    row_key = F.to_json(F.struct(*[F.col(c) for c in ENRICHED_VIEW_COLUMNS]), {"ignoreNullFields": "false"})
    counts = (
        rows.groupBy("productid", "categoryid")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(row_key, VIEW_COUNT_LG_K)).alias("_estimate"))
        .select(
            F.when(F.col("productid").isNull(), F.lit(0)).otherwise(F.col("_estimate")).cast("bigint").alias("view_count"),
            "productid",
            F.col("categoryid").alias("category"),
        )
    )
    order = [F.col("view_count").desc(), F.col("productid").asc_nulls_last()]
    top = top_within(counts, ["category"], order, n)
    return sort_by_category_number(top).select("view_count", "productid", "category")
