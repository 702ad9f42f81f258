"""Audits: unknown products, repeated landings, fact-versus-landing reconciliation, feed lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.epoch import epoch_seconds, utc_day, within_calendar
from shoplytics.functions.messages import field_text
from shoplytics.operators.landing import EPOCH, duplicate_messages, versions_after
from shoplytics.operators.messages import judge_by_topic
from shoplytics.plans.messages import judged_messages_sql, text_field_sql
from shoplytics.plans.loads import (
    FLATTEN_ORDERS_SQL,
    FLATTEN_VIEWS_SQL,
    Feed,
    cursor_sql,
    epoch_sql,
    flatten_all,
    order_lines_sql,
    version_order,
    view_rows_sql,
    visible_above_sql,
)
from shoplytics.schemas import ORDER_DATA_COLUMNS, VIEW_DATA_COLUMNS

LATE_AFTER_SECONDS = 3600


def unknown_products(view_data: DataFrame, order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Product ids in views or orders that the catalogue does not hold, with their use."""
    views = view_data.where(F.col("productid").isNotNull()).groupBy("productid").agg(
        F.count(F.lit(1)).alias("views"))
    orders = order_data.where(F.col("productid").isNotNull()).groupBy("productid").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").alias("units"))
    known = catalogue.select("productid").where(F.col("productid").isNotNull()).distinct()
    zero = F.lit(0).cast("bigint")
    return (
        views.join(orders, "productid", "full")
        .join(known, "productid", "left_anti")
        .select("productid", F.coalesce("views", zero).alias("views"),
                F.coalesce("order_lines", zero).alias("order_lines"), "units")
    )


def _fact_checks(facts: DataFrame, name: str, known: DataFrame) -> DataFrame:
    """Nulls, unknown products and invalid stamps of a fact table, counted per product first: one scan, small shuffle."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in facts.columns]
    invalid = F.count_if(F.col("timestamp").isNotNull() & epoch_seconds("timestamp").isNull()).alias("invalid")
    per_product = facts.groupBy("productid").agg(*nulls, invalid, F.count(F.lit(1)).alias("n")).join(known, "productid", "left")
    unknown = F.when(F.col("productid").isNotNull() & F.col("known").isNull(), F.col("n"))
    totals = per_product.agg(*[F.sum(f"null_{c}").alias(f"null_{c}") for c in facts.columns], F.sum("invalid").alias("invalid"), F.sum(unknown).alias("unknown"))
    checks = [(c, "not_null", f"null_{c}") for c in facts.columns] + [("productid", "relationship", "unknown"), ("timestamp", "timestamp", "invalid")]
    return _check_rows(totals, name, checks)


def _check_rows(totals: DataFrame, table: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    """One row per check from a row of totals; an empty table fails nothing."""
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                     F.coalesce(total, F.lit(0)).cast("bigint").alias("failures")) for column, check, total in checks]
    return totals.select(F.inline(F.array(*rows)))


def check_sources(view_data: DataFrame, order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Failures of each test on the marts' source tables: nulls, repeated keys, unknown products, invalid stamps."""
    products = catalogue.groupBy("productid").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("categoryid").isNull()).alias("null_category"))
    totals = products.agg(F.sum(F.when(F.col("productid").isNull(), F.col("n"))).alias("null_product"), F.sum("null_category").alias("null_category"),
                          F.count_if(F.col("productid").isNotNull() & (F.col("n") > 1)).alias("repeated"))
    known = products.select("productid", F.lit(True).alias("known"))
    return _fact_checks(order_data.select(*ORDER_DATA_COLUMNS), "order_data", known).unionByName(
        _fact_checks(view_data.select(*VIEW_DATA_COLUMNS), "view_data", known)).unionByName(
        _check_rows(totals, "product_category", [("productid", "not_null", "null_product"), ("categoryid", "not_null", "null_category"),
                                                 ("productid", "unique", "repeated")]))


def duplicate_landing_messages(order_landing: DataFrame, view_landing: DataFrame) -> DataFrame:
    """Message ids landed more than once, per feed: exact replays versus re-sends."""
    return duplicate_messages(order_landing, "orders").unionByName(duplicate_messages(view_landing, "views"))


def reconcile_facts(landing: DataFrame, facts: DataFrame, feed: Feed, cursor: int | None) -> DataFrame:
    """Per UTC day up to the cursor: rows landed, loaded, missing from facts, extra in facts.

    Both sides are reduced to distinct rows (NULLs equal) and grouped together
    on every column in one shuffle; each group then knows which side holds it.
    """
    columns = feed.fact_schema.fieldNames()

    def bounded(df: DataFrame) -> DataFrame:
        e = epoch_seconds("timestamp")
        kept = df.withColumn("_epoch", e).where(F.col("_epoch").isNotNull() & within_calendar("_epoch"))
        if cursor is not None:
            kept = kept.where(F.col("_epoch") <= F.lit(cursor))
        return kept.withColumn("timestamp", F.col("_epoch").cast("string"))

    landed = bounded(flatten_all(landing, feed)).select(*columns, "_epoch", F.lit(1).alias("_l"), F.lit(0).alias("_f"))
    loaded = bounded(facts.select(*columns)).select(*columns, "_epoch", F.lit(0).alias("_l"), F.lit(1).alias("_f"))
    rows = landed.unionByName(loaded).groupBy(*columns, "_epoch").agg(
        F.max("_l").alias("_in_l"), F.max("_f").alias("_in_f"))
    return (
        rows.groupBy(utc_day("_epoch").alias("day"))
        .agg(
            F.sum("_in_l").cast("bigint").alias("landed"),
            F.sum("_in_f").cast("bigint").alias("loaded"),
            F.count(F.when((F.col("_in_l") == 1) & (F.col("_in_f") == 0), 1)).alias("missing"),
            F.count(F.when((F.col("_in_f") == 1) & (F.col("_in_l") == 0), 1)).alias("extra"),
        )
    )


def feed_lag_by_partition(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, accepted, late records and the greatest lag.

    Records are judged by the rules of their own topic; records of any other
    topic are never accepted. Lag is broker second (rounded down) minus the
    envelope stamp; a difference beyond 64 bits counts as none.
    """
    judged = judge_by_topic(messages)
    stamp = epoch_seconds(field_text(F.col("_obj"), "timestamp"))
    lag = F.when(F.col("valid") & stamp.isNotNull(), F.try_subtract(F.unix_seconds("broker_ts"), stamp))
    return (
        judged.withColumn("_lag", lag)
        .groupBy("topic", "partition_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("valid"), 1)).alias("accepted"),
            F.count(F.when(F.col("_lag") > LATE_AFTER_SECONDS, 1)).alias("late"),
            F.max("_lag").alias("max_lag_seconds"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
    )


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Rejected broker records per topic, partition, UTC day of arrival and reason.

    Shows which producers started sending malformed messages, and since when.
    """
    judged = judge_by_topic(messages).where(~F.col("valid"))
    return judged.groupBy(
        "topic", "partition_id", utc_day(F.unix_seconds("broker_ts")).alias("day"), "reason"
    ).agg(F.count(F.lit(1)).alias("records"))


def load_backlog_by_day(landing: DataFrame, feed: Feed, cursor: int | None) -> DataFrame:
    """What the next load of ``feed`` would take, per UTC day of the stamp.

    One row per day holding visible landing rows above the cursor: the
    envelopes, the fact rows they give and the envelopes that give none. Sizes a
    catch-up before it runs; stamps outside years 1 to 9999 share a NULL day.
    """
    visible = versions_after(landing, version_order(landing, feed), cursor)
    per_envelope = visible.select(EPOCH, feed.row_count().alias("_rows"))
    day = F.when(within_calendar(EPOCH), utc_day(EPOCH))
    return (
        per_envelope.groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("envelopes"),
            F.sum("_rows").cast("bigint").alias("rows"),
            F.count(F.when(F.col("_rows") == 0, 1)).alias("rejects"),
        )
        .select(F.lit(feed.name).alias("feed"), "day", "envelopes", "rows", "rejects")
    )


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
UNKNOWN_PRODUCTS_SQL = """
WITH v AS (SELECT productid, count(*) AS views FROM view_data WHERE productid IS NOT NULL GROUP BY productid),
     o AS (SELECT productid, count(*) AS order_lines, CAST(sum(quantity) AS BIGINT) AS units
           FROM order_data WHERE productid IS NOT NULL GROUP BY productid),
     u AS (SELECT coalesce(v.productid, o.productid) AS productid, coalesce(views, 0) AS views,
                  coalesce(order_lines, 0) AS order_lines, units
           FROM v FULL OUTER JOIN o ON v.productid = o.productid)
SELECT * FROM u WHERE productid NOT IN (SELECT productid FROM product_category WHERE productid IS NOT NULL)
"""

DUPLICATE_LANDING_MESSAGES_SQL = """
SELECT 'orders' AS feed, messageid, count(*) AS copies,
       count(DISTINCT (event, messageid, userid, lineitems, orderid, timestamp)) AS versions,
       count(DISTINCT timestamp) AS stamps
FROM order_landing WHERE messageid IS NOT NULL GROUP BY messageid HAVING count(*) > 1
UNION ALL
SELECT 'views', messageid, count(*), count(DISTINCT (event, messageid, userid, properties, context, timestamp)),
       count(DISTINCT timestamp)
FROM view_landing WHERE messageid IS NOT NULL GROUP BY messageid HAVING count(*) > 1
"""


def _backlog_sql(feed: str) -> str:
    visible = visible_above_sql(feed)
    rows = (order_lines_sql if feed == "orders" else view_rows_sql)(None, f"SELECT * EXCLUDE (ep) FROM ({visible})")
    return f"""
SELECT '{feed}' AS feed,
       CASE WHEN ep BETWEEN -62135596800 AND 253402300799
            THEN DATE '1970-01-01' + CAST(floor(ep / 86400) AS INTEGER) END AS day,
       count(*) AS envelopes, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) FILTER (WHERE n IS NULL) AS rejects
FROM ({visible}) v LEFT JOIN (SELECT messageid, count(*) AS n FROM ({rows}) GROUP BY messageid) r USING (messageid)
GROUP BY 1, 2
"""


LOAD_BACKLOG_BY_DAY_SQL = _backlog_sql("orders") + " UNION ALL " + _backlog_sql("views")


def _reconcile_sql(feed: str) -> str:
    if feed == "orders":
        flat, facts = FLATTEN_ORDERS_SQL, "order_data"
        cols = ["event", "messageid", "userid", "orderid", "productid", "quantity"]
    else:
        flat, facts = FLATTEN_VIEWS_SQL, "view_data"
        cols = ["event", "messageid", "userid", "productid", "source"]
    cursor = cursor_sql(feed)
    keep = f"ep IS NOT NULL AND ep BETWEEN -62135596800 AND 253402300799 AND ({cursor} IS NULL OR ep <= {cursor})"
    c = ", ".join(cols)
    return f"""
WITH l AS (SELECT DISTINCT {c}, ep FROM (SELECT *, CAST(timestamp AS BIGINT) AS ep FROM ({flat})) WHERE {keep}),
     f AS (SELECT DISTINCT {c}, ep FROM (SELECT *, {epoch_sql('timestamp')} AS ep FROM {facts}) WHERE {keep}),
     g AS (SELECT {c}, ep, max(il) AS il, max(fl) AS fl FROM (
             SELECT *, 1 AS il, 0 AS fl FROM l UNION ALL SELECT *, 0, 1 FROM f) GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(floor(ep / 86400) AS INTEGER) AS day, CAST(sum(il) AS BIGINT) AS landed,
       CAST(sum(fl) AS BIGINT) AS loaded, count(*) FILTER (WHERE il = 1 AND fl = 0) AS missing,
       count(*) FILTER (WHERE fl = 1 AND il = 0) AS extra
FROM g GROUP BY 1
"""


RECONCILE_ORDER_FACTS_SQL = _reconcile_sql("orders")
RECONCILE_VIEW_FACTS_SQL = _reconcile_sql("views")


def _feed_lag_sql() -> str:
    stamp = epoch_sql(f"({text_field_sql('timestamp')})")
    return f"""
SELECT topic, partition_id, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE lag > {LATE_AFTER_SECONDS}) AS late, max(lag) AS max_lag_seconds,
       CAST(min(broker_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_broker_ts,
       CAST(max(broker_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_broker_ts
FROM (SELECT *, CASE WHEN reason IS NULL THEN (epoch_ms(broker_ts) // 1000) - {stamp} END AS lag
      FROM ({judged_messages_sql()}))
GROUP BY topic, partition_id
"""


FEED_LAG_BY_PARTITION_SQL = _feed_lag_sql()

QUARANTINE_SUMMARY_SQL = f"""
SELECT topic, partition_id, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS records
FROM ({judged_messages_sql()}) WHERE reason IS NOT NULL
GROUP BY ALL
"""

CHECK_SOURCES_SQL = "\nUNION ALL ".join(
    [f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, count(*) AS failures FROM {table} WHERE {column} IS NULL"
     for table, columns in (("order_data", ORDER_DATA_COLUMNS), ("view_data", VIEW_DATA_COLUMNS), ("product_category", ["productid", "categoryid"]))
     for column in columns]
    + ["SELECT 'product_category', 'productid', 'unique', count(*) FROM "
       "(SELECT productid FROM product_category WHERE productid IS NOT NULL GROUP BY productid HAVING count(*) > 1)"]
    + [f"SELECT '{table}', 'productid', 'relationship', count(*) FROM {table} f WHERE productid IS NOT NULL "
       "AND NOT EXISTS (SELECT 1 FROM product_category c WHERE c.productid = f.productid)" for table in ("order_data", "view_data")]
    + [f"SELECT '{table}', 'timestamp', 'timestamp', count(*) FROM {table} WHERE timestamp IS NOT NULL AND {epoch_sql('timestamp')} IS NULL"
       for table in ("order_data", "view_data")])
