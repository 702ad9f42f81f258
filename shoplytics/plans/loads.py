"""Landing tables to fact tables: full rebuilds and repeatable incremental loads.

A load reads the feed's cursor ``lo`` (no cursor: no bound), takes the visible
landing rows stamped above it, flattens them and appends the rows as batch
``<feed>-from-<lo>`` of the fact table, and the envelopes that give no row as
the same batch of the rejects table. Only then does it append the new cursor:
the greatest stamp among the appended rows, compared as numbers. A retry after a
failure starts from the same ``lo`` and replaces its own batch, so it adds no
duplicates; an empty load leaves the cursor alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplytics.functions.epoch import day_index, epoch_seconds
from shoplytics.operators import flatten
from shoplytics.operators.cursors import cursor_rows, read_cursor
from shoplytics.operators.landing import (
    EPOCH,
    ORDER_VERSION_ORDER,
    VIEW_VERSION_ORDER,
    latest_versions,
    never_stamped,
    versions_after,
)
from shoplytics.operators.ranking import number_within
from shoplytics.plans import marts
from shoplytics.schemas import LOAD_CURSORS, MOST_BOUGHT, MOST_VIEWED, ORDER_DATA, ORDER_ENVELOPE, VIEW_DATA, VIEW_ENVELOPE
from shoplytics.session import work_root
from shoplytics.sources.tables import Warehouse


@dataclass(frozen=True)
class Feed:
    """What differs between the order feed and the view feed."""

    name: str
    landing: str
    facts: str
    rejects: str
    version_order: list
    envelope: StructType
    fact_schema: StructType
    rows: Callable[..., DataFrame]
    reject_rows: Callable[[DataFrame], DataFrame]
    row_count: Callable[[], Column]


ORDERS = Feed("orders", "order_landing", "order_data", "order_load_rejects", ORDER_VERSION_ORDER,
              ORDER_ENVELOPE, ORDER_DATA, flatten.order_lines, flatten.order_rejects, flatten.order_row_count)
VIEWS = Feed("views", "view_landing", "view_data", "view_load_rejects", VIEW_VERSION_ORDER,
             VIEW_ENVELOPE, VIEW_DATA, flatten.view_rows, flatten.view_rejects, flatten.view_row_count)
FEEDS = {f.name: f for f in (ORDERS, VIEWS)}


# Where a record lay in its topic, kept by landing tables that ingest writes.
BROKER_ORDER = ["broker_ts", "msg_offset", "partition_id"]


def version_order(landing: DataFrame, feed: Feed) -> list[str]:
    """What decides between versions of a message with one stamp: the place in the topic, where it is known."""
    return [c for c in BROKER_ORDER if c in landing.columns] + feed.version_order


# -- read-only views of landing ---------------------------------------------
def latest_landing(landing: DataFrame, feed: Feed) -> DataFrame:
    """The landing table as an upserting store shows it: one row per message id."""
    return latest_versions(landing, version_order(landing, feed))


def flatten_all(landing: DataFrame, feed: Feed, keep_epoch: bool = False) -> DataFrame:
    """Every visible landing row flattened, no cursor: the full rebuild of the facts.

    Versions that differ only in how their stamp is written give the same rows, so that text isn't compared.
    """
    order = [c for c in version_order(landing, feed) if c != "timestamp"]
    return feed.rows(versions_after(landing, order, None), keep_epoch=keep_epoch)


def load_rejects(landing: DataFrame, feed: Feed) -> DataFrame:
    """Visible landing rows that give no fact row, with the reason."""
    return feed.reject_rows(latest_versions(landing, version_order(landing, feed), keep_epoch=True))


def pending_rows(landing: DataFrame, feed: Feed, cursor: int | None) -> DataFrame:
    """The fact rows a load from ``cursor`` would append, with ``_epoch``."""
    return feed.rows(versions_after(landing, version_order(landing, feed), cursor), keep_epoch=True)


def next_cursor(spark: SparkSession, landing: DataFrame, cursors: DataFrame, feed: Feed) -> DataFrame:
    """``feed, cursor, high_water, new_rows`` for the next load of ``feed``."""
    lo = read_cursor(cursors, feed.name)
    pending = pending_rows(landing, feed, lo)
    return pending.agg(F.count(F.lit(1)).alias("new_rows"), F.max(EPOCH).alias("_hi")).select(
        F.lit(feed.name).alias("feed"),
        F.lit(lo).cast("bigint").alias("cursor"),
        F.coalesce(F.col("_hi"), F.lit(lo).cast("bigint")).alias("high_water"),
        "new_rows",
    )


# -- incremental loads -----------------------------------------------------
@dataclass
class LoadResult:
    feed: str
    cursor: int | None
    high_water: int | None
    batch: str


def _batch_key(feed: Feed, lo: int | None) -> str:
    return f"{feed.name}-from-{'none' if lo is None else lo}"


def new_rejects(warehouse: Warehouse, feed: Feed, rejects: DataFrame, key: str) -> DataFrame:
    """Rejects not recorded by an earlier batch.

    An envelope that yields no row never moves the cursor, so later loads meet
    it again; it is recorded once. The batch being written is left out of the
    comparison, so a retry rewrites it unchanged.
    """
    seen = warehouse.read_batches(feed.rejects, rejects.schema, exclude=key)
    if seen is None:
        return rejects
    same = [rejects[c].eqNullSafe(seen[c]) for c in rejects.columns]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    return rejects.join(seen, condition, "left_anti")


def _batch_rejects(warehouse: Warehouse, landing: DataFrame, feed: Feed, batch: DataFrame, key: str) -> DataFrame:
    """What a load of ``batch`` leaves out: its rows without a fact, and messages that never had a valid stamp."""
    unstamped = never_stamped(landing, version_order(landing, feed))
    return new_rejects(warehouse, feed, feed.reject_rows(batch.unionByName(unstamped)), key)


def stored_rejects(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Every reject that loads have recorded."""
    schema = load_rejects(warehouse.spark.createDataFrame([], feed.envelope), feed).schema
    return warehouse.read(feed.rejects, schema)


def open_rejects(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Stored rejects of messages that have no fact row yet: a corrected message is no longer listed."""
    loaded = warehouse.read(feed.facts, feed.fact_schema).select("messageid")
    return stored_rejects(warehouse, feed).join(loaded, "messageid", "left_anti")


def incremental_load(warehouse: Warehouse, landing: DataFrame, feed: Feed) -> LoadResult:
    """Append the rows stamped above the feed's cursor, then advance the cursor."""
    spark = warehouse.spark
    work_root(spark)
    lo = read_cursor(warehouse.read("load_cursors", LOAD_CURSORS), feed.name)
    key = _batch_key(feed, lo)
    # One reliable checkpoint of the visible batch feeds both writes without
    # rescanning and re-shuffling the landing table.
    batch = versions_after(landing, version_order(landing, feed), lo).checkpoint(eager=True)
    warehouse.append(feed.facts, feed.rows(batch), key)
    warehouse.append(feed.rejects, _batch_rejects(warehouse, landing, feed, batch, key), key)
    written = warehouse.read_batches(feed.facts, feed.fact_schema, key)
    hi = None
    if written is not None:
        hi = written.agg(F.max(epoch_seconds("timestamp"))).first()[0]
    if hi is not None:
        warehouse.append("load_cursors", cursor_rows(spark, feed.name, [hi]), f"{key}-cursor")
    return LoadResult(feed.name, lo, hi if hi is not None else lo, key)


def _runs_from(visible: DataFrame, feed: Feed, cursor: int | None) -> tuple[DataFrame, DataFrame]:
    """Fact rows with their UTC day, and one row per run (UTC day) in order."""
    rows = feed.rows(visible, keep_epoch=True).withColumn("_day", day_index(EPOCH))
    envelopes = visible.groupBy(day_index(EPOCH).alias("_day")).agg(F.count(F.lit(1)).alias("envelopes"))
    loaded = rows.groupBy("_day").agg(F.count(F.lit(1)).alias("rows"), F.max(EPOCH).alias("_hi"))
    days = Window.orderBy("_day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.lit(cursor).cast("bigint")
    runs = (
        envelopes.join(loaded, "_day", "left")
        .select(
            "_day",
            F.row_number().over(days).alias("run"),
            F.coalesce(F.max("_hi").over(so_far), start).alias("high_water"),
            "envelopes",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )
    return rows, runs


def replay_runs(landing: DataFrame, feed: Feed, cursor: int | None) -> DataFrame:
    """The day-by-day catch-up from ``cursor`` as one plan, one row per run.

    Runs are the UTC days holding visible rows above the cursor, in order. A run
    takes that day's rows; its cursor afterwards is the greatest stamp loaded so
    far (unchanged by a day whose rows all fail). Per-day totals are computed in
    one distributed pass; only the per-day rows meet in the final running max.
    """
    return _runs_from(versions_after(landing, version_order(landing, feed), cursor), feed, cursor)[1]


def replay_load(warehouse: Warehouse, landing: DataFrame, feed: Feed) -> DataFrame:
    """Catch up ``feed`` one UTC day at a time; returns ``run, high_water, envelopes, rows``.

    The visible rows above the cursor are shuffled once and checkpointed; the
    run table (one row per day) and the fact rows both come from that batch.
    All runs are one batch, keyed like a load from the same cursor: after a failure
    before the cursors are stored, the next load or replay replaces it. A cursor row
    is stored for every run, in run order.
    """
    work_root(warehouse.spark)
    lo = read_cursor(warehouse.read("load_cursors", LOAD_CURSORS), feed.name)
    visible = versions_after(landing, version_order(landing, feed), lo).checkpoint(eager=True)
    rows, runs = _runs_from(visible, feed, lo)
    runs = runs.checkpoint(eager=True)
    key = _batch_key(feed, lo)
    warehouse.append(feed.facts, rows, key, columns=feed.fact_schema.fieldNames())
    warehouse.append(feed.rejects, _batch_rejects(warehouse, landing, feed, visible, key), key)
    # One cursor row per run, stamped in run order (a microsecond apart).
    marks = runs.where(F.col("high_water").isNotNull()).select(
        F.lit(feed.name).alias("feed"),
        "high_water",
        F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.col("run")).alias("written_at"),
    )
    warehouse.append("load_cursors", marks, f"{feed.name}-replay-from-{lo}")
    return runs.orderBy("run").drop("_day")


# -- marts over the warehouse ------------------------------------------------
MART_NAMES = {"most_viewed": "most_viewed_products", "most_bought": "most_bought_products"}


def _publish_if_changed(warehouse: Warehouse, name: str, mart: DataFrame, schema: StructType) -> None:
    """Replace a mart table, unless it holds the same rows already."""
    done = mart.checkpoint(eager=True)
    if warehouse.version(name):
        new, old = done.select(*schema.fieldNames()), warehouse.read(name, schema)
        if new.exceptAll(old).isEmpty() and old.exceptAll(new).isEmpty():
            return
    warehouse.replace(name, done)


def refresh_marts(warehouse: Warehouse, order_landing: DataFrame, view_landing: DataFrame,
                  catalogue: DataFrame, n: int = 10) -> DataFrame:
    """Load both feeds, then rebuild both marts and publish their ranked views.

    The two feeds load concurrently (their jobs share the cluster), and both
    loads finish before either mart is built; the two marts are then built
    concurrently. A mart table is replaced when its rows differ from the new ones,
    whatever changed them: these loads, an earlier run that failed after its loads, a
    replay, or the catalogue.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda args: incremental_load(warehouse, *args), [(order_landing, ORDERS), (view_landing, VIEWS)]))
    view_data = warehouse.read("view_data", VIEW_DATA)
    order_data = warehouse.read("order_data", ORDER_DATA)
    # These two are computed when they are read, so their rows are numbered category by category.
    marts.ranked_views(view_data, catalogue, number=number_within).createOrReplaceTempView("ranked_views")
    marts.ranked_purchases(order_data, catalogue, number=number_within).createOrReplaceTempView("ranked_purchases")
    built = [
        (MART_NAMES["most_viewed"], marts.most_viewed_products(view_data, catalogue, n), MOST_VIEWED),
        (MART_NAMES["most_bought"], marts.most_bought_products(order_data, catalogue, n), MOST_BOUGHT),
    ]
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda item: _publish_if_changed(warehouse, *item), built))
    viewed = warehouse.read(MART_NAMES["most_viewed"], MOST_VIEWED)
    bought = warehouse.read(MART_NAMES["most_bought"], MOST_BOUGHT)
    return both_marts(viewed, bought)


def both_marts(viewed: DataFrame, bought: DataFrame) -> DataFrame:
    """Both marts in one table: ``mart, amount, productid, category``."""
    return viewed.select(F.lit("most_viewed").alias("mart"), F.col("view_count").alias("amount"),
                         "productid", "category").unionByName(
        bought.select(F.lit("most_bought").alias("mart"), F.col("total_bought").alias("amount"),
                      "productid", "category"))


# -- rewrites ---------------------------------------------------------------
def dedupe_facts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Replace the fact table by its distinct rows; readers switch to it at commit.

    A batch that starts at the current cursor belongs to a load that failed before it
    stored its cursor. It is left out, since the next load writes it again.
    """
    schema = feed.fact_schema
    with warehouse.lock(feed.facts):
        unfinished = _batch_key(feed, read_cursor(warehouse.read("load_cursors", LOAD_CURSORS), feed.name))
        parts = [warehouse.read_base(feed.facts, schema), warehouse.read_batches(feed.facts, schema, exclude=unfinished)]
        current = reduce(DataFrame.unionByName, [p for p in parts if p is not None], warehouse.spark.createDataFrame([], schema))
        warehouse.replace(feed.facts, current.distinct())
    return warehouse.read(feed.facts, schema)


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
def _latest_sql(table: str, order: list[str], columns: list[str]) -> str:
    epoch = "(CASE WHEN regexp_full_match(timestamp, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(timestamp) AS BIGINT) END)"
    keys = ", ".join([f"{epoch} DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in order])
    return f"""
SELECT {', '.join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY messageid ORDER BY {keys}) AS rn FROM {table} WHERE messageid IS NOT NULL)
WHERE rn = 1
"""


LATEST_ORDER_LANDING_SQL = _latest_sql(
    "order_landing", ORDER_VERSION_ORDER, ["event", "messageid", "userid", "lineitems", "orderid", "timestamp"])
LATEST_VIEW_LANDING_SQL = _latest_sql(
    "view_landing", VIEW_VERSION_ORDER, ["event", "messageid", "userid", "properties", "context", "timestamp"])


def epoch_sql(c: str) -> str:
    """SQL of a stamp's epoch second, NULL unless it is a valid integer text."""
    return f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


def _items_sql(c: str) -> str:
    """Payload text as a list of JSON items: quotes ' read as ", only arrays of objects or one object."""
    j = f"(CASE WHEN json_valid(replace({c}, '''', '\"')) THEN replace({c}, '''', '\"')::JSON END)"
    listed = f"(CASE WHEN json_type({j}) = 'OBJECT' THEN [{j}] WHEN json_type({j}) = 'ARRAY' THEN from_json({j}, '[\"JSON\"]') END)"
    return (f"(CASE WHEN len(list_filter({listed}, lambda x: x IS NOT NULL AND json_type(x) <> 'OBJECT')) = 0 "
            f"THEN {listed} END)")


_INT32_SQL = ("(CASE WHEN json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT') AND "
              "TRY_CAST(json_extract(item, '$.quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
              "THEN CAST(json_extract(item, '$.quantity') AS INTEGER) END)")


def cursor_sql(feed: str) -> str:
    """SQL of a feed's current cursor."""
    return f"(SELECT arg_max(high_water, written_at) FROM load_cursors WHERE feed = '{feed}')"


def order_lines_sql(above: str | None, envelopes: str = LATEST_ORDER_LANDING_SQL) -> str:
    """SQL flattening order ``envelopes`` into order lines stamped above ``above`` (no bound when None)."""
    bound = "" if above is None else f" AND ep > {above}"
    return f"""
SELECT event, messageid, userid, orderid, json_extract_string(item, '$.productid') AS productid,
       {_INT32_SQL} AS quantity, CAST(ep AS VARCHAR) AS timestamp
FROM (SELECT *, {epoch_sql('timestamp')} AS ep, {_items_sql('lineitems')} AS items FROM ({envelopes}))
     , unnest(items) AS u(item)
WHERE ep IS NOT NULL AND items IS NOT NULL{bound}
"""


def view_rows_sql(above: str | None, envelopes: str = LATEST_VIEW_LANDING_SQL) -> str:
    """SQL flattening view ``envelopes`` into view rows stamped above ``above`` (no bound when None)."""
    bound = "" if above is None else f" AND ep > {above}"
    return f"""
SELECT CAST(ep AS VARCHAR) AS timestamp, event, messageid, userid,
       json_extract_string(p, '$.productid') AS productid, json_extract_string(s, '$.source') AS source
FROM (SELECT *, {epoch_sql('timestamp')} AS ep, {_items_sql('properties')} AS ps, {_items_sql('context')} AS cs
      FROM ({envelopes})), unnest(ps) AS a(p), unnest(cs) AS b(s)
WHERE ep IS NOT NULL AND ps IS NOT NULL AND cs IS NOT NULL{bound}
"""


FLATTEN_ORDERS_SQL = order_lines_sql(None)
FLATTEN_VIEWS_SQL = view_rows_sql(None)
LOAD_ORDERS_SQL = order_lines_sql(cursor_sql("orders"))
LOAD_VIEWS_SQL = view_rows_sql(cursor_sql("views"))

ORDER_LOAD_REJECTS_SQL = f"""
SELECT messageid, CASE WHEN ep IS NULL THEN 'timestamp' ELSE 'payload' END AS reason, lineitems, timestamp
FROM (SELECT *, {epoch_sql('timestamp')} AS ep, {_items_sql('lineitems')} AS items FROM ({LATEST_ORDER_LANDING_SQL}))
WHERE ep IS NULL OR items IS NULL OR len(items) = 0
"""

VIEW_LOAD_REJECTS_SQL = f"""
SELECT messageid,
       CASE WHEN ep IS NULL THEN 'timestamp' WHEN ps IS NULL OR len(ps) = 0 THEN 'properties' ELSE 'context' END AS reason,
       properties, context, timestamp
FROM (SELECT *, {epoch_sql('timestamp')} AS ep, {_items_sql('properties')} AS ps, {_items_sql('context')} AS cs
      FROM ({LATEST_VIEW_LANDING_SQL}))
WHERE ep IS NULL OR ps IS NULL OR len(ps) = 0 OR cs IS NULL OR len(cs) = 0
"""

NEXT_CURSORS_SQL = f"""
SELECT 'orders' AS feed, {cursor_sql('orders')} AS cursor,
       coalesce(max(CAST(timestamp AS BIGINT)), {cursor_sql('orders')}) AS high_water, count(*) AS new_rows
FROM ({LOAD_ORDERS_SQL})
UNION ALL
SELECT 'views', {cursor_sql('views')}, coalesce(max(CAST(timestamp AS BIGINT)), {cursor_sql('views')}), count(*)
FROM ({LOAD_VIEWS_SQL})
"""

DEDUPE_ORDER_DATA_SQL = "SELECT DISTINCT * FROM order_data"
DEDUPE_VIEW_DATA_SQL = "SELECT DISTINCT * FROM view_data"

REFRESH_MARTS_SQL = f"""
SELECT 'most_viewed' AS mart, view_count AS amount, productid, category
FROM ({marts.most_viewed_products_sql(f"(SELECT * FROM view_data UNION ALL {LOAD_VIEWS_SQL})")})
UNION ALL
SELECT 'most_bought', total_bought, productid, category
FROM ({marts.most_bought_products_sql(f"(SELECT * FROM order_data UNION ALL {LOAD_ORDERS_SQL})")})
"""


def visible_above_sql(feed: str) -> str:
    """SQL of the visible landing envelopes stamped above the feed's cursor, with ``ep``."""
    latest = LATEST_ORDER_LANDING_SQL if feed == "orders" else LATEST_VIEW_LANDING_SQL
    cursor = cursor_sql(feed)
    return f"""
SELECT * FROM (SELECT *, {epoch_sql('timestamp')} AS ep FROM ({latest}))
WHERE ep IS NOT NULL AND ({cursor} IS NULL OR ep > {cursor})
"""


def _replay_sql(feed: str, rows_name: str) -> str:
    visible = visible_above_sql(feed)
    rows = (order_lines_sql if feed == "orders" else view_rows_sql)(None, f"SELECT * EXCLUDE (ep) FROM ({visible})")
    return f"""
WITH env AS (SELECT floor(ep / 86400) AS d, count(*) AS envelopes FROM ({visible}) GROUP BY 1),
     got AS (SELECT floor(CAST(timestamp AS BIGINT) / 86400) AS d, count(*) AS n, max(CAST(timestamp AS BIGINT)) AS hi
             FROM ({rows}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY env.d) AS INTEGER) AS run,
       coalesce(max(hi) OVER (ORDER BY env.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {cursor_sql(feed)})
         AS high_water,
       envelopes, coalesce(n, 0) AS {rows_name}
FROM env LEFT JOIN got ON env.d = got.d
"""


REPLAY_LOADS_ORDERS_SQL = _replay_sql("orders", "lines")
REPLAY_LOADS_VIEWS_SQL = _replay_sql("views", "rows")
