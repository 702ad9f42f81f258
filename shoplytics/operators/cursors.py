"""Load cursors: the greatest stamp each feed has loaded.

The cursor table is append-only, one row per completed load; a feed's current
cursor is the ``high_water`` of its row with the latest ``written_at``. It is
read as one scalar so the load's stamp filter is a literal the scan can use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.schemas import LOAD_CURSORS


def current_cursors(cursors: DataFrame) -> DataFrame:
    """``feed, cursor`` for every feed in the table."""
    latest = F.max_by("high_water", F.struct("written_at", "high_water"))
    return cursors.groupBy("feed").agg(latest.alias("cursor"))


def read_cursor(cursors: DataFrame, feed: str) -> int | None:
    """The feed's current cursor, or None when it has never loaded."""
    row = current_cursors(cursors.where(F.col("feed") == feed)).first()
    return None if row is None else row["cursor"]


def cursor_rows(spark: SparkSession, feed: str, high_waters: list[int]) -> DataFrame:
    """Rows to append to the cursor table, stamped in the given order."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(feed, int(h), now + dt.timedelta(microseconds=i)) for i, h in enumerate(high_waters)]
    return spark.createDataFrame(rows, LOAD_CURSORS)
