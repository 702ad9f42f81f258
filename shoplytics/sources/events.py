"""Event files as a shop exports them: one nested order or view per record.

Files are read with their declared schema, never inferred: JSON lines in
production exports, Parquet for archived copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.schemas import ORDER_EVENT, VIEW_EVENT


def _read(spark: SparkSession, path: str, schema, fmt: str | None) -> DataFrame:
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "json")
    return spark.read.schema(schema).format(fmt).load(path)


def read_order_events(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Order events with their declared nested schema."""
    return _read(spark, path, ORDER_EVENT, fmt)


def read_view_events(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Product view events with their declared nested schema."""
    return _read(spark, path, VIEW_EVENT, fmt)
