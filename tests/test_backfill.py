"""Stores of other formats, rows that the cursor passed over, misrouted messages, and ranking in many tasks."""

import collections

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.operators.cursors import read_cursor
from shoplytics.operators.messages import judge
from shoplytics.operators.ranking import number_large_groups, number_within
from shoplytics.plans import backfill, loads
from shoplytics.plans import messages as message_plans
from shoplytics.schemas import LOAD_CURSORS, ORDER_ENVELOPE
from shoplytics.sources.stores import Store
from shoplytics.sources.tables import TableFolder, Warehouse


def _rows(df):
    return collections.Counter(map(tuple, df.collect()))


def _sql(folder, query):
    con = duckdb.connect()
    for name in ("messages", "order_landing", "view_landing", "order_data", "view_data", "load_cursors"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return collections.Counter(con.sql(query).fetchall())


# Made up for the test: texts that text formats tend to change.
TEXTS = [None, "", " ", " a ", '"', '""', "'", ",", "\\", '\\"', "a\nb", "a\r\nb", "\r", "\n", "null", "NULL", "#x", "é日\t", 'x"y,z\\n', " ", "{}"]


@pytest.mark.parametrize("kind", ["csv", "json", "orc"])
def test_stores_change_no_value(spark, tmp_path, kind):
    store = Store(spark, kind, {"path": f"{tmp_path}/{{table}}"})
    rows = spark.createDataFrame([(a, f"m{i}", b, a, i, b) for i, a in enumerate(TEXTS) for b in TEXTS] + [(None,) * 6], ORDER_ENVELOPE)
    store.append("t", rows)
    store.append("t", rows.limit(3))
    assert _rows(store.read("t", ORDER_ENVELOPE)) == _rows(rows.union(rows.limit(3)))
    cursors = spark.sql("SELECT 'orders' AS feed, 5L AS high_water, timestamp'2026-01-01 01:02:03.456789' AS written_at")
    store.append("c", cursors)
    assert _rows(store.read("c", LOAD_CURSORS)) == _rows(cursors)


@pytest.mark.parametrize("source_kind, target_kind", [("csv", "json"), ("orc", "csv")])
def test_loads_between_stores(spark, odd, tmp_path, source_kind, target_kind):
    source, target = (Store(spark, kind, {"path": f"{tmp_path}/{side}/{{table}}"}) for side, kind in (("source", source_kind), ("target", target_kind)))
    tables = TableFolder(spark, odd)
    target.append("load_cursors", tables.read("load_cursors", LOAD_CURSORS))
    for feed in loads.FEEDS.values():
        source.append(feed.landing, tables.read(feed.landing, feed.envelope))
        # A failed attempt left some rows above the cursor.
        target.append(feed.facts, loads.pending_rows(tables.read(feed.landing, feed.envelope), feed, read_cursor(target.read("load_cursors", LOAD_CURSORS), feed.name)).select(*feed.fact_schema.fieldNames()).limit(50))
        high = backfill.load_from_store(source, target, feed)
        assert high == read_cursor(target.read("load_cursors", LOAD_CURSORS), feed.name) == backfill.load_from_store(source, target, feed)
    assert _rows(backfill.stored_facts(target)) == _sql(odd, backfill.LOADED_FACTS_SQL)


def test_missed_rows_are_appended_once(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    assert _rows(jobs.backfill_missed_facts(spark, odd, root)) == _sql(odd, backfill.BACKFILL_MISSED_FACTS_SQL)
    assert jobs.backfill_missed_facts(spark, odd, root).count() == 0
    from shoplytics.plans.audits import reconcile_facts
    tables = TableFolder(spark, odd)
    wh = Warehouse(spark, root, seed=tables)
    for feed in loads.FEEDS.values():
        cursor = read_cursor(wh.read("load_cursors", LOAD_CURSORS), feed.name)
        audit = reconcile_facts(tables.read(feed.landing, feed.envelope), wh.read(feed.facts, feed.fact_schema), feed, cursor)
        assert audit.agg(F.sum("missing"), F.sum("landed")).first()[0] == 0


def test_nothing_is_missed_without_a_cursor(spark, tmp_path):
    landing = spark.createDataFrame([("order", "o1", "u", "[{}]", 1, "5")], ORDER_ENVELOPE)
    assert backfill.backfill_missed(Warehouse(spark, str(tmp_path)), landing, loads.ORDERS).count() == 0


def test_missed_rows_compare_on_all_columns(spark, tmp_path):
    # Made up for the test: repeated items and copies, nulls, a stamp in another form, a newer version above the cursor.
    item, none = "{'productid': 'p', 'quantity': 1}", "{'productid': null}"
    landing = spark.createDataFrame([
        ("order", "a", None, f"[{item}, {item}, {none}]", None, " +07"), ("order", "a", None, f"[{item}, {item}, {none}]", None, "7"),
        ("order", "b", "u", f"[{item}, {none}]", 1, "8"), ("order", "c", "u", f"[{item}]", 1, "8"), ("order", "c", "u", f"[{item}]", 1, "11"),
        ("order", "d", "u", f"[{item}]", 1, "x"), ("order", None, "u", f"[{item}]", 1, "8"), ("order", "B", "u", f"[{item}]", 1, "10")], ORDER_ENVELOPE)
    facts = spark.createDataFrame([
        ("order", "a", None, None, None, None, "007"), ("order", "b", "u", 1, "p", 1, "8"), ("order", "b", "u", 1, "p", 1, "8"),
        ("order", "b", "u", 1, None, None, "x"), ("order", None, "u", 1, "p", 1, "8")], loads.ORDERS.fact_schema)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append("order_data", facts, "earlier")
    wh.append("load_cursors", spark.sql("SELECT 'orders' AS feed, 10L AS high_water, timestamp'2026-01-01' AS written_at"), "earlier")
    assert _rows(backfill.backfill_missed(wh, landing, loads.ORDERS)) == {("orders", "a", 7, 1): 1, ("orders", "b", 8, 1): 1, ("orders", "B", 10, 1): 1}
    added = _rows(wh.read("order_data", loads.ORDERS.fact_schema)) - _rows(facts)
    assert added == {("order", "a", None, None, "p", 1, "7"): 1, ("order", "b", "u", 1, None, None, "8"): 1, ("order", "B", "u", 1, "p", 1, "10"): 1}
    assert backfill.backfill_missed(wh, landing, loads.ORDERS).count() == 0


@pytest.mark.parametrize("feed", loads.FEEDS.values(), ids=lambda f: f.name)
def test_landed_and_loaded_rows_meet_in_one_shuffle(spark, odd, feed):
    tables = TableFolder(spark, odd)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the tables are too small to be shuffled otherwise
    try:
        missed = backfill.missed_facts(tables.read(feed.landing, feed.envelope), tables.read(feed.facts, feed.fact_schema), feed, 2_000_000_000)
        plan = missed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # the other one finds the latest version of each message


def test_misrouted_messages_are_sent_once(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    sent = jobs.resend_misrouted_messages(spark, odd, root)
    found = sent.select("from_topic", "partition_id", "msg_offset", "topic", F.hex("value"))
    assert _rows(found) == _sql(odd, f"SELECT from_topic, partition_id, msg_offset, topic, hex(value) FROM ({message_plans.RESEND_MISROUTED_MESSAGES_SQL})") != {}
    for feed, topic in message_plans.TOPICS.items():
        assert judge(sent.where(F.col("topic") == topic), feed).where("not valid").count() == 0
    assert spark.read.parquet(f"{root}/topic").count() == sent.count()
    assert jobs.resend_misrouted_messages(spark, odd, root).count() == 0
    assert spark.read.parquet(f"{root}/topic").count() == sent.count()


def test_a_dominant_category_is_numbered_in_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, null, if(id % 10 = 1, 'b', 'a')) as category", "id % 7 as n", "cast(id as string) as productid")
    order = [F.desc("n"), F.asc("productid")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows are too few to be spread otherwise
    try:
        numbered = number_large_groups(rows, ["category"], order).checkpoint()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _rows(numbered) == _rows(number_within(rows, ["category"], order))
    assert numbered.where("category = 'a'").groupBy(F.spark_partition_id()).count().count() > 1
    assert number_large_groups(rows.limit(0), ["category"], order).count() == 0
