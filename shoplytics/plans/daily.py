"""Daily runs from the broker into a lasting warehouse.

A run lands one UTC day of a feed's records and then loads what became visible above the
cursor that the run before stored. Days that wait are caught up in one pass over their
records: each day's cursor is the greatest stamp loaded until then, so a running maximum over
the days gives every run what it would have found by itself. Stopping after any day and going
on later gives the same rows.

The run table is written last and says which records are done. A retry after a failure
starts from it and replaces what the failed attempt wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StringType, IntegerType, StructField, StructType

from shoplytics.functions.epoch import day_index
from shoplytics.operators.cursors import read_cursor
from shoplytics.operators.landing import EPOCH, STAMP
from shoplytics.operators.messages import decode, judge
from shoplytics.plans import marts
from shoplytics.plans.loads import BROKER_ORDER, Feed, cursor_sql, new_rejects, order_lines_sql, view_rows_sql
from shoplytics.plans.messages import TOPICS
from shoplytics.schemas import LOAD_CURSORS
from shoplytics.session import work_root
from shoplytics.sources.tables import Warehouse
from shoplytics.streaming.ingest import INGEST_ORDERS_SQL, INGEST_VIEWS_SQL, QUARANTINE, QUARANTINE_TABLES, by_stamp, landed_schema

RUNS = "daily_runs"
RUN = StructType([
    StructField("feed", StringType()), StructField("day", DateType()), StructField("accepted", LongType()), StructField("loaded", LongType()),
    StructField("missed", LongType()), StructField("high_water", LongType()), StructField("offsets", MapType(IntegerType(), LongType())),
])
_DAY = "_day"


def _waiting(messages: DataFrame, runs: DataFrame, feed: Feed, until: dt.date | None) -> DataFrame:
    """Records of the feed that no run has taken yet, each with its day: that of the broker, or of the last run if that is later."""
    done = runs.select("day", F.explode("offsets").alias("partition_id", "offset")).groupBy("partition_id").agg(F.max("offset").alias("offset"))
    last = F.lit(runs.agg(F.max("day")).first()[0]).cast("date")
    # One row for each partition of the topic, however many records wait.
    records = messages.where(F.col("topic") == TOPICS[feed.name]).join(F.broadcast(done), "partition_id", "left")
    records = records.where(F.col("offset").isNull() | (F.col("msg_offset") > F.col("offset"))).drop("offset")
    day = F.date_from_unix_date(day_index(F.unix_seconds("broker_ts")).cast("int"))
    if until is not None:
        records = records.where(day <= F.lit(until))
    return records.withColumn(_DAY, F.greatest(day, last))


def _visible_by_day(new: DataFrame, earlier: DataFrame, feed: Feed) -> DataFrame:
    """For each day and message landed on it, the version visible after that day, and whether the message is ``new``.

    ``earlier`` holds the few versions landed by runs before that can still be visible. Versions of
    one day are reduced to the latest before the window, so a message that is sent over and over stays small.
    """
    fields = [f for f in feed.envelope.fieldNames() if f != "messageid"]
    version = F.struct(F.col(STAMP).alias(EPOCH), *BROKER_ORDER, *fields)
    landed = new.unionByName(earlier.withColumn(_DAY, F.lit(None).cast("date"))).groupBy("messageid", _DAY).agg(F.max(version).alias("version"))
    so_far = Window.partitionBy("messageid").orderBy(F.col(_DAY).asc_nulls_first())
    seen = landed.select("messageid", _DAY, F.max("version").over(so_far).alias("version"), (F.row_number().over(so_far) == 1).alias("new"))
    return seen.where(F.col(_DAY).isNotNull()).select("messageid", _DAY, "new", "version.*").drop(*BROKER_ORDER)


def _with_history(few: DataFrame, history: DataFrame) -> DataFrame:
    """A ``few`` rows with ``stamped``: whether the ``history`` has a valid stamp for their message, null if it lacks the message.

    The history is searched once, for their ids only.
    """
    known = history.select("messageid", F.col(STAMP).isNotNull().alias("stamped")).join(few.select("messageid"), "messageid", "left_semi")
    return few.join(known.groupBy("messageid").agg(F.max("stamped").alias("stamped")), "messageid", "left")


def _above(cursor: str) -> Column:
    return F.col(cursor).isNull() | (F.col(EPOCH) > F.col(cursor))


def run_daily(warehouse: Warehouse, messages: DataFrame, feed: Feed, until: dt.date | None = None) -> DataFrame:
    """One run for each UTC day with records that wait, up to the day ``until``; returns all runs so far.

    ``messages`` are broker records of any topic. Each run lands its records, appends the fact
    rows stamped above the stored cursor, and stores the new cursor. A record that arrives for
    a day whose run is over goes with the next run. See :func:`daily_runs` for the result.
    """
    spark = warehouse.spark
    work_root(spark)
    runs = warehouse.read(RUNS, RUN).where(F.col("feed") == feed.name)
    key = f"{feed.name}-daily-{runs.count()}"
    judged = judge(_waiting(messages, runs, feed, until), feed.name).drop("_obj").persist()
    # Offsets and accepted records: one row per day and partition.
    arrived = judged.groupBy(_DAY, "partition_id").agg(F.count_if("valid").alias("accepted"), F.max("msg_offset").alias("offset"))
    arrived = arrived.groupBy(_DAY).agg(F.sum("accepted").alias("accepted"), F.map_from_entries(F.collect_list(F.struct("partition_id", "offset"))).alias("offsets"))
    arrived = arrived.checkpoint(eager=True)
    if arrived.isEmpty():
        judged.unpersist()
        return daily_runs(warehouse, feed)

    schema = landed_schema(feed.name)
    cursor = read_cursor(warehouse.read("load_cursors", LOAD_CURSORS, exclude=f"{key}-cursor"), feed.name)
    history = warehouse.read(feed.landing, schema, exclude=key)
    if history.isEmpty():
        history = history.limit(0)  # so it drops out of the plans below, with what is joined to it
    decoded = by_stamp(decode(judged, feed.name, keep=(_DAY, *BROKER_ORDER)))
    warehouse.append(feed.landing, decoded, key, columns=[*schema.fieldNames(), _DAY])
    warehouse.append(QUARANTINE_TABLES[feed.name], judged.where(~F.col("valid")), key, columns=QUARANTINE.fieldNames())
    judged.unpersist()

    landed = warehouse.read_batches(feed.landing, StructType([*schema.fields, StructField(_DAY, DateType())]), key)
    # An older version above the cursor gave no row, or it would have moved the cursor. Only such can still be visible.
    waiting = history if cursor is None else history.where(F.col(STAMP) > cursor)
    visible = _visible_by_day(landed, waiting, feed).withColumn("n_rows", F.when(F.col(EPOCH).isNotNull(), feed.row_count()).otherwise(0).cast("long"))
    visible = visible.checkpoint(eager=True)

    loadable = visible.where("n_rows > 0").groupBy(_DAY).agg(F.max(EPOCH).alias("high"))
    days = Window.orderBy(_DAY)
    start = F.lit(cursor).cast("bigint")
    cursors = arrived.join(loadable, _DAY, "left").select(
        _DAY, "accepted", "offsets", F.row_number().over(days).alias("run"), F.greatest(start, F.max("high").over(days)).alias("high_water"),
        F.greatest(start, F.max("high").over(days.rowsBetween(Window.unboundedPreceding, -1))).alias("cursor")).checkpoint(eager=True)

    due = visible.join(F.broadcast(cursors.select(_DAY, "cursor")), _DAY)
    gives_rows = F.col("n_rows") > 0
    facts = due.where(gives_rows & _above("cursor"))
    warehouse.append(feed.facts, feed.rows(facts), key)
    # Few messages give no row, or are new and came too late.
    left_out = due.where(F.when(gives_rows, F.col("new") & ~_above("cursor")).otherwise(F.col(EPOCH).isNull() | _above("cursor"))).checkpoint(eager=True)
    left_out = _with_history(left_out, history).checkpoint(eager=True)
    rejects = feed.reject_rows(left_out.where(~gives_rows & (F.col(EPOCH).isNotNull() | ~F.coalesce("stamped", F.lit(False))))).distinct()
    warehouse.append(feed.rejects, new_rejects(warehouse, feed, rejects, key), key)

    missed = left_out.where(gives_rows & F.col("stamped").isNull()).groupBy(_DAY).agg(F.count("*").alias("missed"))
    loaded = facts.groupBy(_DAY).agg(F.sum("n_rows").alias("loaded"))
    done = cursors.join(loaded, _DAY, "left").join(missed, _DAY, "left").select(
        F.lit(feed.name).alias("feed"), F.col(_DAY).alias("day"), "accepted", F.coalesce("loaded", F.lit(0)).alias("loaded"),
        F.coalesce("missed", F.lit(0)).alias("missed"), "high_water", "offsets").checkpoint(eager=True)
    # One cursor row per run, stamped in run order (a microsecond apart).
    marks = cursors.where("high_water is not null").select(
        F.lit(feed.name).alias("feed"), "high_water", F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.col("run")).alias("written_at"))
    warehouse.append("load_cursors", marks, f"{key}-cursor")
    warehouse.append(RUNS, done, key)
    return daily_runs(warehouse, feed)


def daily_runs(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """``feed, day, accepted, loaded, missed, high_water`` for each day that was run.

    ``accepted`` records were landed, and ``loaded`` fact rows appended. ``missed`` messages
    came too late: they are new and would give fact rows, but are stamped at or below the
    cursor. ``high_water`` is the cursor after the run, null until something was loaded.
    """
    runs = warehouse.read(RUNS, RUN).where(F.col("feed") == feed.name)
    return runs.groupBy("feed", "day").agg(*(F.sum(c).alias(c) for c in ("accepted", "loaded", "missed")), F.max("high_water").alias("high_water"))


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
MESSAGES_TO_MARTS_SQL = f"""
SELECT 'most_viewed' AS mart, view_count AS amount, productid, category
FROM ({marts.most_viewed_products_sql(f"(SELECT * FROM view_data UNION ALL {view_rows_sql(cursor_sql('views'), INGEST_VIEWS_SQL)})")})
UNION ALL
SELECT 'most_bought', total_bought, productid, category
FROM ({marts.most_bought_products_sql(f"(SELECT * FROM order_data UNION ALL {order_lines_sql(cursor_sql('orders'), INGEST_ORDERS_SQL)})")})
"""
