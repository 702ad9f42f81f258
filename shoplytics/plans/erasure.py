"""Erasing users from a warehouse, as a privacy request demands."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplytics.plans.loads import FEEDS, Feed, stored_rejects
from shoplytics.session import work_root
from shoplytics.sources.tables import Warehouse


def _erase_rejects(warehouse: Warehouse, feed: Feed, users: Collection[str]) -> None:
    """Remove the rejects that stem from the users' landed envelopes; a reject itself names no user."""
    rejects = stored_rejects(warehouse, feed)
    same = [c for c in rejects.columns if c != "reason"]
    owned = warehouse.read(feed.landing, feed.envelope).where(F.col("userid").isin(*users)).select(same).distinct()

    def without(rows: DataFrame) -> DataFrame:
        return rows.join(owned, reduce(lambda a, b: a & b, (rows[c].eqNullSafe(owned[c]) for c in same)), "left_anti")

    if rejects.exceptAll(without(rejects)).isEmpty():
        return
    warehouse.rewrite(feed.rejects, without)


def erase_users(warehouse: Warehouse, users: Collection[str]) -> DataFrame:
    """Remove the given userids from landing and fact tables: ``table_name, removed, kept``, one row per table.

    Ids compare exactly. A table without rows of the users isn't written again. Since the landing
    tables lose them too, no later load or rebuild from the warehouse brings them back. Rejects go
    first, since only the landing tables tell whose they are; a run that fails can be repeated.
    Rejected broker records in quarantine and older snapshots on disk aren't touched.
    """
    spark = warehouse.spark
    work_root(spark)
    gone = F.coalesce(F.col("userid").isin(*users), F.lit(False))
    report = []
    for feed in FEEDS.values():
        _erase_rejects(warehouse, feed, users)
        for name, schema in ((feed.landing, feed.envelope), (feed.facts, feed.fact_schema)):
            # Only the column of userids is read to count.
            removed, kept = warehouse.read(name, StructType([schema["userid"]])).agg(F.count_if(gone), F.count_if(~gone)).first()
            if removed:
                warehouse.rewrite(name, lambda rows: rows.where(~gone))
            report.append((name, removed, kept))
    return spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
ERASE_CRAWLER_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (userid = '900000001') AS removed, "
    f"count(*) FILTER (userid IS DISTINCT FROM '900000001') AS kept FROM {t}"
    for t in ("order_landing", "order_data", "view_landing", "view_data"))
