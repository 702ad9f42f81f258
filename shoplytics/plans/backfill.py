"""Loads beside the daily ones: from one store into another, of rows that a cursor passed over, and of payloads no load can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.epoch import epoch_seconds
from shoplytics.functions.payloads import python_words_as_json
from shoplytics.operators.cursors import cursor_rows, read_cursor
from shoplytics.operators.landing import EPOCH, versions_after
from shoplytics.plans.loads import (
    FLATTEN_ORDERS_SQL,
    FLATTEN_VIEWS_SQL,
    LATEST_ORDER_LANDING_SQL,
    LATEST_VIEW_LANDING_SQL,
    LOAD_ORDERS_SQL,
    LOAD_VIEWS_SQL,
    ORDERS,
    VIEWS,
    Feed,
    cursor_sql,
    epoch_sql,
    flatten_all,
    order_lines_sql,
    pending_rows,
    stored_rejects,
    version_order,
    view_rows_sql,
)
from shoplytics.schemas import LOAD_CURSORS
from shoplytics.session import work_root
from shoplytics.sources.stores import Store
from shoplytics.sources.tables import Warehouse


def load_from_store(source: Store, target: Store, feed: Feed) -> int | None:
    """Append what ``source`` landed above the target's cursor to its fact table; returns the new cursor.

    A store can't replace what a failed load left there. Rows above the cursor that are in the
    target already come from such a load, so only those beyond them are appended.
    """
    lo = read_cursor(target.read("load_cursors", LOAD_CURSORS), feed.name)
    work_root(source.spark)
    rows = pending_rows(source.read(feed.landing, feed.envelope), feed, lo).checkpoint(eager=True)
    there = target.read(feed.facts, feed.fact_schema)
    if lo is not None:
        there = there.where(epoch_seconds("timestamp") > lo)
    target.append(feed.facts, rows.select(*feed.fact_schema.fieldNames()).exceptAll(there))
    high = rows.agg(F.max(EPOCH)).first()[0]
    if high is None:
        return lo
    target.append("load_cursors", cursor_rows(source.spark, feed.name, [high]))
    return high


def stored_facts(store: Store) -> DataFrame:
    """All fact rows of both feeds in a store, in one table; columns that a feed lacks are null."""
    return both_feeds(*(store.read(feed.facts, feed.fact_schema) for feed in (ORDERS, VIEWS)))


def both_feeds(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Order lines and view rows in one table, with their ``feed``; columns that a feed lacks are null."""
    orders, views = orders.withColumn("feed", F.lit(ORDERS.name)), views.withColumn("feed", F.lit(VIEWS.name))
    return orders.unionByName(views, allowMissingColumns=True).select(
        "feed", "event", "messageid", "userid", "orderid", "productid", "quantity", "source", "timestamp")


def missed_facts(landing: DataFrame, facts: DataFrame, feed: Feed, cursor: int | None) -> DataFrame:
    """Distinct fact rows, with ``_epoch``, that ``landing`` gives at or below the cursor and ``facts`` lacks.

    Rows compare on all columns, nulls equal; valid stamps of ``facts`` compare as numbers.
    Without a cursor nothing is missed, since the next load takes everything.

    Both sides meet in one shuffle by message and stamp. It leaves the missed rows of a message together.
    """
    landed = flatten_all(landing, feed, keep_epoch=True)
    if cursor is None:
        return landed.limit(0)
    columns = [EPOCH if c == "timestamp" else c for c in feed.fact_schema.fieldNames()]
    known = facts.where(F.col("messageid").isNotNull()).withColumn(EPOCH, epoch_seconds("timestamp"))
    rows = landed.select(*columns, F.lit(False).alias("_known")).unionByName(known.select(*columns, F.lit(True).alias("_known")))
    together = rows.where(F.col(EPOCH) <= cursor).repartition("messageid", EPOCH)
    equal_rows = Window.partitionBy("messageid", EPOCH, *(c for c in columns if c not in ("messageid", EPOCH))).orderBy(F.desc("_known"))
    first = together.withColumn("_nth", F.row_number().over(equal_rows)).where("_nth = 1")
    return first.where(~F.col("_known")).withColumn("timestamp", F.col(EPOCH).cast("string")).select(*feed.fact_schema.fieldNames(), EPOCH)


def backfill_missed(warehouse: Warehouse, landing: DataFrame, feed: Feed) -> DataFrame:
    """Append the missed rows of a feed to its fact table: ``feed, messageid, stamp, appended``, one row per message.

    Cursors stay. Whatever a failed attempt has appended is found there by the next one, so
    repeating it adds nothing twice.
    """
    work_root(warehouse.spark)
    cursor = read_cursor(warehouse.read("load_cursors", LOAD_CURSORS), feed.name)
    missed = missed_facts(landing, warehouse.read(feed.facts, feed.fact_schema), feed, cursor)
    # Counted while the rows of a message are together; its first row then stands for it.
    message = Window.partitionBy("messageid", EPOCH)
    missed = missed.withColumns({"_nth": F.row_number().over(message.orderBy("event")), "appended": F.count("*").over(message)}).checkpoint(eager=True)
    if not missed.isEmpty():
        warehouse.append(feed.facts, missed, f"{feed.name}-missed-{uuid.uuid4().hex[:12]}", columns=feed.fact_schema.fieldNames())
    return missed.where("_nth = 1").select(F.lit(feed.name).alias("feed"), "messageid", F.col(EPOCH).alias("stamp"), "appended")


def recover_unreadable(warehouse: Warehouse, landing: DataFrame, feed: Feed) -> DataFrame:
    """Append the rows of envelopes that loads reject only for Python's None, True or False; returns these rows.

    Stamps above and below the cursor count alike, and the cursor stays. Envelopes whose message
    has a fact row with the same stamp are left out, so repeating this adds nothing. Recovered
    envelopes leave the stored rejects.
    """
    work_root(warehouse.spark)
    visible = versions_after(landing, version_order(landing, feed), None)
    payloads = [c for c in feed.envelope.fieldNames() if c in ("lineitems", "properties", "context")]
    unreadable = visible.where(feed.row_count() == 0)
    readable = unreadable.withColumns({c: python_words_as_json(c) for c in payloads} | {f"_{c}": F.col(c) for c in payloads}).where(feed.row_count() > 0)
    stamp = epoch_seconds("timestamp")
    # Few envelopes are found, so the facts are searched for their messages only.
    found = readable.checkpoint(eager=True)
    facts = warehouse.read(feed.facts, feed.fact_schema).select("messageid", stamp.alias(EPOCH))
    known = facts.join(found.select("messageid", EPOCH), ["messageid", EPOCH], "left_semi").distinct()
    new = found.join(known, ["messageid", EPOCH], "left_anti").checkpoint(eager=True)
    if not new.isEmpty():
        warehouse.append(feed.facts, feed.rows(new), f"{feed.name}-recovered-{uuid.uuid4().hex[:12]}")
    # Also those that an earlier attempt appended before it failed.
    done = found.select("messageid", "timestamp", *(F.col(f"_{c}").alias(c) for c in payloads))

    def without(rows: DataFrame) -> DataFrame:
        return rows.join(done, done.columns, "left_anti").select(rows.columns)

    rejects = stored_rejects(warehouse, feed)
    if not rejects.join(done, done.columns, "left_semi").isEmpty():
        warehouse.rewrite(feed.rejects, without)
    return feed.rows(new)


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
def _missed_sql(feed: str, flattened: str, facts: str) -> str:
    return f"""
SELECT '{feed}' AS feed, messageid, CAST(timestamp AS BIGINT) AS stamp, count(*) AS appended FROM (
  SELECT * FROM ({flattened}) WHERE CAST(timestamp AS BIGINT) <= {cursor_sql(feed)}
  EXCEPT SELECT * REPLACE (coalesce(CAST({epoch_sql('timestamp')} AS VARCHAR), timestamp) AS timestamp) FROM {facts})
GROUP BY messageid, timestamp
"""


BACKFILL_MISSED_FACTS_SQL = f"{_missed_sql('orders', FLATTEN_ORDERS_SQL, 'order_data')} UNION ALL {_missed_sql('views', FLATTEN_VIEWS_SQL, 'view_data')}"

LOADED_FACTS_SQL = f"""
SELECT 'orders' AS feed, event, messageid, userid, orderid, productid, quantity, NULL AS source, timestamp FROM ({LOAD_ORDERS_SQL})
UNION ALL
SELECT 'views', event, messageid, userid, NULL, productid, NULL, source, timestamp FROM ({LOAD_VIEWS_SQL})
"""


def _python_words_sql(c: str) -> str:
    """SQL of payload text whose values None, True and False are null; enough where quotes hold no such value."""
    return f"regexp_replace({c}, '([:\\[,]\\s*)(None|True|False)\\b', '\\1null', 'g')"


def _recovered_sql(rows_sql, latest: str, payloads: list[str], facts: str) -> str:
    read = rows_sql(None, latest)
    again = rows_sql(None, f"SELECT * REPLACE ({', '.join(f'{_python_words_sql(c)} AS {c}' for c in payloads)}) FROM ({latest})")
    return f"""SELECT * FROM ({again}) WHERE messageid NOT IN (SELECT messageid FROM ({read}))
AND (messageid, timestamp) NOT IN (SELECT (messageid, CAST({epoch_sql('timestamp')} AS VARCHAR)) FROM {facts}
                                   WHERE messageid IS NOT NULL AND {epoch_sql('timestamp')} IS NOT NULL)"""


RECOVER_UNREADABLE_EVENTS_SQL = f"""
SELECT 'orders' AS feed, event, messageid, userid, orderid, productid, quantity, NULL AS source, timestamp
FROM ({_recovered_sql(order_lines_sql, LATEST_ORDER_LANDING_SQL, ['lineitems'], 'order_data')})
UNION ALL
SELECT 'views', event, messageid, userid, NULL, productid, NULL, source, timestamp
FROM ({_recovered_sql(view_rows_sql, LATEST_VIEW_LANDING_SQL, ['properties', 'context'], 'view_data')})
"""
