"""Landing tables, read as streams of appended rows, into fact tables and marts.

Unlike the cursor-driven batch loads, a stream tracks which files it has read,
so a row that lands late, stamped at or before any cursor, is still loaded,
exactly once. Every landed row counts (no one-row-per-message rule).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from shoplytics.plans import marts
from shoplytics.plans.loads import Feed, order_lines_sql, view_rows_sql
from shoplytics.schemas import ORDER_ENVELOPE, VIEW_DATA, VIEW_ENVELOPE
from shoplytics.sources.tables import Warehouse
from shoplytics.sources.topics import stream_table
from shoplytics.streaming.runner import RunReport, run_available


def landing_stream(spark: SparkSession, landing_path: str, feed: Feed) -> DataFrame:
    schema = ORDER_ENVELOPE if feed.name == "orders" else VIEW_ENVELOPE
    return stream_table(spark, landing_path, schema)


def stream_load(spark: SparkSession, landing_path: str, feed: Feed, warehouse: Warehouse, checkpoint: str,
                timeout: float | None = None) -> RunReport:
    """Flatten every landed row as it arrives and append it to the feed's fact table."""
    rows = feed.rows(landing_stream(spark, landing_path, feed))

    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.append(feed.facts, batch, f"{feed.name}-stream-{batch_id}")

    writer = (
        rows.writeStream.queryName(f"load_{feed.name}_{int(time.time() * 1000)}")
        .foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    return run_available(writer, timeout)[1]


def stream_most_viewed(spark: SparkSession, landing_path: str, feed: Feed, catalogue: DataFrame,
                       warehouse: Warehouse, checkpoint: str, n: int = 10,
                       timeout: float | None = None) -> RunReport:
    """Append streamed view rows to ``view_data`` and replace the mart after each batch."""
    rows = feed.rows(landing_stream(spark, landing_path, feed))

    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.append(feed.facts, batch, f"{feed.name}-stream-{batch_id}")
        view_data = warehouse.read(feed.facts, VIEW_DATA)
        warehouse.replace("most_viewed_products", marts.most_viewed_products(view_data, catalogue, n))

    writer = (
        rows.writeStream.queryName(f"mart_{feed.name}_{int(time.time() * 1000)}")
        .foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    return run_available(writer, timeout)[1]


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
# Over the whole landing table a stream load gives every landed row's
# flattening, repeats included.
STREAM_LOAD_ORDERS_SQL = order_lines_sql(None, "SELECT * FROM order_landing")
STREAM_LOAD_VIEWS_SQL = view_rows_sql(None, "SELECT * FROM view_landing")
STREAM_MOST_VIEWED_PRODUCTS_SQL = marts.most_viewed_products_sql(
    f"(SELECT * FROM view_data UNION ALL {STREAM_LOAD_VIEWS_SQL})"
)
