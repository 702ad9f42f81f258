"""Running aggregates over landed rows as they stream in.

Aggregation state lives in the checkpoint's state store; no watermark is set,
so no row is ever dropped for being late. Each micro-batch emits only the
groups it changed (update mode) and appends them, tagged with the batch id, to
a result log; the current result is the latest entry of every group. That keeps
each write proportional to the batch, not to the whole result.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shoplytics.functions.epoch import utc_hour_start, within_calendar
from shoplytics.operators.enrich import with_category
from shoplytics.operators.landing import EPOCH
from shoplytics.plans.loads import ORDERS, VIEWS
from shoplytics.schemas import MOST_VIEWED
from shoplytics.sources.tables import Warehouse
from shoplytics.streaming.loads import STREAM_LOAD_ORDERS_SQL, STREAM_LOAD_VIEWS_SQL, landing_stream
from shoplytics.streaming.runner import RunReport, run_available

BATCH_ID = "_batch_id"


def _run_update_log(aggregated: DataFrame, table: str, warehouse: Warehouse, checkpoint: str,
                    timeout: float | None) -> RunReport:
    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.append(table, batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")), f"{table}-{batch_id}")

    writer = (
        aggregated.writeStream.queryName(f"{table}_{int(time.time() * 1000)}")
        .outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    return run_available(writer, timeout)[1]


def _latest_logged(warehouse: Warehouse, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    logged = StructType(list(schema.fields) + [StructField(BATCH_ID, LongType(), True)])
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max(F.struct(BATCH_ID, *values)).alias("_v")
    out = warehouse.read(table, logged).groupBy(*keys).agg(latest)
    return out.select(
        *[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in schema.fieldNames()],
        F.col(f"_v.{BATCH_ID}").alias(BATCH_ID),
    )


def current_result(warehouse: Warehouse, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The latest logged value of every group (NULL keys are groups of their own)."""
    return _latest_logged(warehouse, table, schema, keys).drop(BATCH_ID)


def compact_result(warehouse: Warehouse, table: str, schema: StructType, keys: list[str]) -> int:
    """Fold a result log into one snapshot of the latest entry per group.

    Entries keep their batch id, so batches appended later still win; readers
    then scan one row per group plus the batches since.
    """
    return warehouse.replace(table, _latest_logged(warehouse, table, schema, keys))


VIEW_COUNTS = MOST_VIEWED
HOURLY_CATEGORY_VIEWS = StructType([
    StructField("category", StringType(), True),
    StructField("hour_start", TimestampType(), True),
    StructField("views", LongType(), True),
])
ORDER_UNITS = StructType([
    StructField("productid", StringType(), True),
    StructField("lines", LongType(), True),
    StructField("units", LongType(), True),
])


def stream_view_counts(spark: SparkSession, landing_path: str, catalogue: DataFrame, warehouse: Warehouse,
                       checkpoint: str, timeout: float | None = None) -> DataFrame:
    """Running view count per product and category; every landed row counts."""
    rows = with_category(VIEWS.rows(landing_stream(spark, landing_path, VIEWS)), catalogue)
    counts = rows.groupBy("productid", F.col("categoryid").alias("category")).agg(
        F.count("productid").alias("view_count"))
    _run_update_log(counts, "stream_view_counts", warehouse, checkpoint, timeout)
    return current_result(warehouse, "stream_view_counts", VIEW_COUNTS, ["productid", "category"])


def stream_hourly_category_views(spark: SparkSession, landing_path: str, catalogue: DataFrame,
                                 warehouse: Warehouse, checkpoint: str, timeout: float | None = None) -> DataFrame:
    """Views per category and UTC hour of their stamp, late rows included."""
    rows = VIEWS.rows(landing_stream(spark, landing_path, VIEWS), keep_epoch=True)
    rows = rows.where(F.col("productid").isNotNull() & within_calendar(EPOCH))
    counts = (
        with_category(rows, catalogue)
        .groupBy(F.col("categoryid").alias("category"), utc_hour_start(EPOCH).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    _run_update_log(counts, "stream_hourly_category_views", warehouse, checkpoint, timeout)
    return current_result(warehouse, "stream_hourly_category_views", HOURLY_CATEGORY_VIEWS,
                          ["category", "hour_start"])


def stream_order_units(spark: SparkSession, landing_path: str, warehouse: Warehouse, checkpoint: str,
                       timeout: float | None = None) -> DataFrame:
    """Running order lines and units per product; every landed row counts."""
    rows = ORDERS.rows(landing_stream(spark, landing_path, ORDERS)).where(F.col("productid").isNotNull())
    totals = rows.groupBy("productid").agg(F.count("quantity").alias("lines"), F.sum("quantity").alias("units"))
    _run_update_log(totals, "stream_order_units", warehouse, checkpoint, timeout)
    return current_result(warehouse, "stream_order_units", ORDER_UNITS, ["productid"])


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
_CATALOGUE_SQL = "SELECT DISTINCT productid, categoryid FROM product_category WHERE productid IS NOT NULL"

STREAM_VIEW_COUNTS_SQL = f"""
SELECT count(v.productid) AS view_count, v.productid, c.categoryid AS category
FROM ({STREAM_LOAD_VIEWS_SQL}) v LEFT JOIN ({_CATALOGUE_SQL}) c ON v.productid = c.productid
GROUP BY v.productid, c.categoryid
"""

STREAM_HOURLY_CATEGORY_VIEWS_SQL = f"""
SELECT category, epoch_ms((ep - ((ep % 3600) + 3600) % 3600) * 1000) AS hour_start, count(*) AS views
FROM (SELECT c.categoryid AS category, CAST(v.timestamp AS BIGINT) AS ep
      FROM ({STREAM_LOAD_VIEWS_SQL}) v LEFT JOIN ({_CATALOGUE_SQL}) c ON v.productid = c.productid
      WHERE v.productid IS NOT NULL)
WHERE ep BETWEEN -62135596800 AND 253402300799
GROUP BY 1, 2
"""

STREAM_ORDER_UNITS_SQL = f"""
SELECT productid, count(quantity) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM ({STREAM_LOAD_ORDERS_SQL}) WHERE productid IS NOT NULL GROUP BY productid
"""
