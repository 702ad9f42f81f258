"""What changed in the marts, for systems that keep copies of them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.plans import loads, marts
from shoplytics.schemas import ORDER_DATA, VIEW_DATA
from shoplytics.session import work_root
from shoplytics.sources.tables import Warehouse

DELIVERED, CHANGES = "delivered_marts", "mart_changes"
KEY = ["mart", "productid", "category"]


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``mart, productid, category, change, old_amount, new_amount`` for rows ``added``, ``removed`` or ``changed``.

    Null products and categories are values of their own. A row whose amount stays is left out.
    """
    sides = before.select(*KEY, "amount", F.lit(True).alias("old")).unionByName(after.select(*KEY, "amount", F.lit(False).alias("old")))
    old, new = F.col("old"), ~F.col("old")
    found = sides.groupBy(*KEY).agg(
        F.bool_or(old).alias("was"), F.bool_or(new).alias("is"),
        F.max(F.when(old, F.col("amount"))).alias("old_amount"), F.max(F.when(new, F.col("amount"))).alias("new_amount"))
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(~F.col("old_amount").eqNullSafe(F.col("new_amount")), "changed")
    return found.select(*KEY, change.alias("change"), "old_amount", "new_amount").where("change is not null")


def publish_changes(warehouse: Warehouse, order_landing: DataFrame, view_landing: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """Refresh both marts and append what changed to the table ``mart_changes``; returns these changes.

    The marts as last delivered are kept. They are compared with the new ones, so changes of a run
    that fails, or of a refresh in between, come with the next one. The first run takes the
    marts over the fact tables before its loads as delivered.
    """
    work_root(warehouse.spark)
    if not warehouse.version(DELIVERED):
        viewed = marts.most_viewed_products(warehouse.read("view_data", VIEW_DATA), catalogue, n)
        bought = marts.most_bought_products(warehouse.read("order_data", ORDER_DATA), catalogue, n)
        warehouse.replace(DELIVERED, loads.both_marts(viewed, bought))
    after = loads.refresh_marts(warehouse, order_landing, view_landing, catalogue, n)
    changes = mart_changes(warehouse.read(DELIVERED, after.schema), after).checkpoint(eager=True)
    if not changes.isEmpty():
        warehouse.append(CHANGES, changes, f"changes-{uuid.uuid4().hex[:12]}")
        warehouse.replace(DELIVERED, after)
    return changes


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
PUBLISH_MART_CHANGES_SQL = f"""
WITH before AS (
  SELECT 'most_viewed' AS mart, view_count AS amount, productid, category FROM ({marts.MOST_VIEWED_PRODUCTS_SQL})
  UNION ALL SELECT 'most_bought', total_bought, productid, category FROM ({marts.MOST_BOUGHT_PRODUCTS_SQL})),
after AS ({loads.REFRESH_MARTS_SQL})
SELECT coalesce(a.mart, b.mart) AS mart, coalesce(a.productid, b.productid) AS productid, coalesce(a.category, b.category) AS category,
       CASE WHEN b.mart IS NULL THEN 'added' WHEN a.mart IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.amount AS old_amount, a.amount AS new_amount
FROM before b FULL JOIN after a ON a.mart = b.mart AND a.productid IS NOT DISTINCT FROM b.productid AND a.category IS NOT DISTINCT FROM b.category
WHERE a.mart IS NULL OR b.mart IS NULL OR a.amount IS DISTINCT FROM b.amount
"""
