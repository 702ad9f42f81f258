"""Topics to landing tables.

Each micro-batch of a feed's topic is judged once (cached for the two writes):
accepted records are decoded into the six envelope columns and appended to the
landing table with their broker position; rejected records go to the quarantine
table with their reason. The visible landing table keeps one row per message
id: the greatest readable stamp, then the latest broker time, offset and
partition. No watermark is used, so a late message is never dropped.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplytics.functions.epoch import epoch_seconds
from shoplytics.operators.landing import STAMP
from shoplytics.operators.messages import decode, judge, latest_per_message
from shoplytics.plans.messages import TOPICS, decoded_orders_sql, decoded_views_sql
from shoplytics.schemas import MESSAGE, ORDER_ENVELOPE, VIEW_ENVELOPE
from shoplytics.sources.tables import Warehouse
from shoplytics.sources.topics import stream_messages
from shoplytics.streaming.runner import RunReport, run_available

LANDING_TABLES = {"orders": "order_landing", "views": "view_landing"}
QUARANTINE_TABLES = {"orders": "order_quarantine", "views": "view_quarantine"}
_POSITION = ["partition_id", "msg_offset", "broker_ts"]


def landed_schema(feed: str) -> StructType:
    """Envelope columns, the broker position of the record, and the stamp as a number."""
    envelope = ORDER_ENVELOPE if feed == "orders" else VIEW_ENVELOPE
    position = [f for f in MESSAGE.fields if f.name in _POSITION]
    return StructType(
        list(envelope.fields)
        + [StructField(f.name, f.dataType, True) for f in position]
        + [StructField(STAMP, LongType(), True)]
    )


QUARANTINE = StructType(list(MESSAGE.fields) + [StructField("reason", MESSAGE["topic"].dataType, True)])


def by_stamp(decoded: DataFrame) -> DataFrame:
    """Decoded records with their stamp as a number, in its order: few files, each for a stretch of time."""
    return decoded.withColumn(STAMP, epoch_seconds("timestamp")).sort(STAMP)


def ingest_feed(spark: SparkSession, source, feed: str, warehouse: Warehouse, checkpoint: str,
                timeout: float | None = None, max_per_trigger: int | None = None) -> RunReport:
    """Consume the feed's topic from the earliest offset into landing and quarantine.

    Each micro-batch is judged once and kept (memory, spilling to disk) for its
    two writes; ``max_per_trigger`` bounds a batch when a long backlog waits.
    """
    schema = landed_schema(feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = judge(batch, feed).persist()
        accepted = decode(judged, feed, keep=tuple(_POSITION))
        warehouse.append(LANDING_TABLES[feed], by_stamp(accepted), f"{feed}-{batch_id}", columns=schema.fieldNames())
        rejected = judged.where(~F.col("valid"))
        warehouse.append(QUARANTINE_TABLES[feed], rejected, f"{feed}-{batch_id}", columns=QUARANTINE.fieldNames())
        judged.unpersist()

    writer = (
        stream_messages(spark, source, TOPICS[feed], max_per_trigger).writeStream
        .queryName(f"ingest_{feed}_{int(time.time() * 1000)}")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    _, report = run_available(writer, timeout)
    return report


def landed(warehouse: Warehouse, feed: str) -> DataFrame:
    """Every landed row, with its broker position and stamp."""
    return warehouse.read(LANDING_TABLES[feed], landed_schema(feed))


def visible_landing(warehouse: Warehouse, feed: str) -> DataFrame:
    """The landing table as readers see it: one row per message id."""
    return latest_per_message(landed(warehouse, feed), feed)


INGEST_BUDGET_SECONDS = {"orders": 60.0, "views": 30.0}


def scheduled_ingest(spark: SparkSession, source, warehouse: Warehouse, checkpoint_root: str,
                     rounds: int = 1, every_seconds: float = 300.0,
                     budgets: dict[str, float] | None = None) -> DataFrame:
    """Run both ingest streams in bounded rounds, one round every ``every_seconds``.

    In each round both feeds run at once, orders for about 60 s and views for
    about 30 s (``budgets``); a feed stopped by its budget resumes from its
    checkpoint in the next round. Returns one row per feed and round.
    """
    budgets = budgets or INGEST_BUDGET_SECONDS
    feeds = ("orders", "views")
    rows = []
    for round_no in range(1, rounds + 1):
        started = time.time()
        with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
            reports = list(pool.map(
                lambda feed: ingest_feed(spark, source, feed, warehouse, f"{checkpoint_root}/{feed}", budgets[feed]),
                feeds,
            ))
        for feed, report in zip(feeds, reports):
            landed = visible_landing(warehouse, feed).count()
            rows.append((round_no, feed, report.seconds, report.batches, report.input_rows, report.caught_up, landed))
        if round_no < rounds:
            time.sleep(max(0.0, every_seconds - (time.time() - started)))
    return spark.createDataFrame(
        rows,
        "round int, feed string, seconds double, batches int, input_rows long, caught_up boolean, landed_rows long",
    )


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
def _landing_sql(decoded: str, columns: list[str]) -> str:
    stamp = "(CASE WHEN regexp_full_match(timestamp, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(timestamp) AS BIGINT) END)"
    return f"""
SELECT {', '.join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY messageid
                               ORDER BY {stamp} DESC NULLS LAST, broker_ts DESC, msg_offset DESC, partition_id DESC) AS rn
  FROM ({decoded}) WHERE messageid IS NOT NULL)
WHERE rn = 1
"""


INGEST_ORDERS_SQL = _landing_sql(decoded_orders_sql("broker_ts, "), list(ORDER_ENVELOPE.fieldNames()))
INGEST_VIEWS_SQL = _landing_sql(decoded_views_sql("broker_ts, "), list(VIEW_ENVELOPE.fieldNames()))
