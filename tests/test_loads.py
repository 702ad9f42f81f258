"""Incremental loads: first run, empty run, retry after a failure, late rows, replay, refresh, dedupe.

Landing rows here are made up for the test.
"""

import collections
import os

import pytest
from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.functions.epoch import epoch_seconds
from shoplytics.operators.cursors import read_cursor
from shoplytics.plans import loads, marts
from shoplytics.schemas import LOAD_CURSORS, ORDER_DATA, ORDER_ENVELOPE, PRODUCT_CATEGORY, VIEW_DATA, VIEW_ENVELOPE
from shoplytics.sources.tables import TableFolder, Warehouse

LANDING = [
    ("order", "o1", "u1", "[{'productid': 'p1', 'quantity': 1}, {'productid': 'p2', 'quantity': 9}]", 1, "100"),
    ("order", "o2", "u1", "[{'productid': 'p1', 'quantity': 2}]", 2, "999"),
    ("order", "o3", "u1", "[{'productid': 'p3', 'quantity': 4}]", 3, "1000"),
    ("order", "o4", "u1", "[]", 4, "1100"),
    ("order", "o5", "u1", "[{'productid': 'p3', 'quantity': 4}]", 5, "abc"),
    ("order", "o6", "u1", "[{'productid': 'p4', 'quantity': 4}]", 6, "2147483648"),
]


def _cursor(wh, feed="orders"):
    return read_cursor(wh.read("load_cursors", LOAD_CURSORS), feed)


def _facts(wh):
    return sorted(tuple(r) for r in wh.read("order_data", ORDER_DATA).collect())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_first_empty_and_numeric_cursor(spark, warehouse):
    landing = spark.createDataFrame(LANDING[:4], ORDER_ENVELOPE)
    first = loads.incremental_load(warehouse, landing, loads.ORDERS)
    assert first.cursor is None and first.high_water == 1000 and _cursor(warehouse) == 1000
    assert len(_facts(warehouse)) == 4
    again = loads.incremental_load(warehouse, landing, loads.ORDERS)
    assert again.high_water == 1000 and len(_facts(warehouse)) == 4
    assert warehouse.read("load_cursors", LOAD_CURSORS).count() == 1
    rejects = warehouse.read("order_load_rejects", loads.ORDERS.reject_rows(landing).schema)
    assert [r.messageid for r in rejects.collect()] == ["o4"]


def test_invalid_and_wide_stamps(spark, warehouse):
    landing = spark.createDataFrame(LANDING, ORDER_ENVELOPE)
    loads.incremental_load(warehouse, landing, loads.ORDERS)
    stamps = {r.timestamp for r in warehouse.read("order_data", ORDER_DATA).collect()}
    assert "2147483648" in stamps and "abc" not in stamps
    assert _cursor(warehouse) == 2147483648


def test_retry_after_failure_adds_no_duplicates(spark, warehouse, monkeypatch):
    landing = spark.createDataFrame(LANDING[:3], ORDER_ENVELOPE)

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before the cursor update")

    monkeypatch.setattr(loads, "cursor_rows", crash)
    with pytest.raises(RuntimeError):
        loads.incremental_load(warehouse, landing, loads.ORDERS)
    assert _cursor(warehouse) is None
    monkeypatch.undo()
    loads.incremental_load(warehouse, landing, loads.ORDERS)
    assert len(_facts(warehouse)) == 4 and _cursor(warehouse) == 1000


def test_late_row_skipped_by_cursor(spark, warehouse):
    loads.incremental_load(warehouse, spark.createDataFrame(LANDING[:3], ORDER_ENVELOPE), loads.ORDERS)
    late = LANDING[:3] + [("order", "o9", "u2", "[{'productid': 'p9', 'quantity': 1}]", 9, "500")]
    result = loads.incremental_load(warehouse, spark.createDataFrame(late, ORDER_ENVELOPE), loads.ORDERS)
    assert result.high_water == 1000
    assert "o9" not in {r.messageid for r in warehouse.read("order_data", ORDER_DATA).collect()}


def test_resend_loads_latest_version(spark, warehouse):
    rows = LANDING[:2] + [("order", "o1", "u1", "[{'productid': 'p7', 'quantity': 7}]", 1, "2000")]
    loads.incremental_load(warehouse, spark.createDataFrame(rows, ORDER_ENVELOPE), loads.ORDERS)
    got = [(r.messageid, r.productid) for r in warehouse.read("order_data", ORDER_DATA).collect()]
    assert sorted(got) == [("o1", "p7"), ("o2", "p1")]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return TableFolder(spark, sf001)


@pytest.mark.parametrize("feed", [loads.ORDERS, loads.VIEWS])
def test_replay_equals_one_load(spark, tables, tmp_path, feed):
    schema = ORDER_ENVELOPE if feed is loads.ORDERS else VIEW_ENVELOPE
    landing = tables.read(feed.landing, schema)
    once = Warehouse(spark, str(tmp_path / "once"), seed=tables)
    result = loads.incremental_load(once, landing, feed)
    replayed = Warehouse(spark, str(tmp_path / "replay"), seed=tables)
    runs = loads.replay_load(replayed, landing, feed).collect()
    assert [r.run for r in runs] == list(range(1, len(runs) + 1))
    assert runs[-1].high_water == result.high_water == read_cursor(replayed.read("load_cursors", LOAD_CURSORS), feed.name)
    assert sum(r.rows for r in runs) == once.read_batches(feed.facts, feed.fact_schema).count()
    a = collections.Counter(map(tuple, once.read(feed.facts, feed.fact_schema).collect()))
    b = collections.Counter(map(tuple, replayed.read(feed.facts, feed.fact_schema).collect()))
    assert a == b
    highs = [r.high_water for r in runs]
    assert highs == sorted(highs)


def test_full_flatten_equals_loads_over_cursors(spark, tables, tmp_path):
    cut = 1775000000
    # A message re-sent across the split loads once per version; leave those out.
    e = epoch_seconds("timestamp")
    straddling = (
        tables.read("order_landing", ORDER_ENVELOPE).groupBy("messageid")
        .agg(F.min(e).alias("lo"), F.max(e).alias("hi"))
        .where((F.col("lo") <= cut) & (F.col("hi") > cut)).select("messageid")
    )
    landing = tables.read("order_landing", ORDER_ENVELOPE).join(straddling, "messageid", "left_anti")
    wh = Warehouse(spark, str(tmp_path / "steps"))
    loads.incremental_load(wh, landing.where(epoch_seconds("timestamp") <= cut), loads.ORDERS)
    loads.incremental_load(wh, landing, loads.ORDERS)
    stepwise = collections.Counter(map(tuple, wh.read("order_data", ORDER_DATA).collect()))
    full = collections.Counter(map(tuple, loads.flatten_all(landing, loads.ORDERS).collect()))
    assert stepwise == full


def test_next_cursors_match_load(spark, sf001):
    nxt = {r.feed: r for r in jobs.next_cursors(spark, sf001).collect()}
    loaded = jobs.load_orders(spark, sf001)
    assert loaded.count() == nxt["orders"].new_rows
    assert loaded.agg(F.max(F.col("timestamp").cast("bigint"))).first()[0] == nxt["orders"].high_water


def test_refresh_twice_changes_nothing(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "refresh"), seed=tables)
    args = (tables.read("order_landing", ORDER_ENVELOPE), tables.read("view_landing", VIEW_ENVELOPE),
            tables.read("product_category", PRODUCT_CATEGORY))
    first = sorted(map(tuple, loads.refresh_marts(wh, *args).collect()), key=repr)
    versions = {t: wh.version(t) for t in loads.MART_NAMES.values()}
    cursors = wh.read("load_cursors", LOAD_CURSORS).count()
    second = sorted(map(tuple, loads.refresh_marts(wh, *args).collect()), key=repr)
    assert first == second
    assert versions == {t: wh.version(t) for t in loads.MART_NAMES.values()}
    assert wh.read("load_cursors", LOAD_CURSORS).count() == cursors
    assert spark.table("ranked_views").count() > 0 and spark.table("ranked_purchases").count() > 0
    expected = marts.most_viewed_products(wh.read("view_data", VIEW_DATA), args[2]).count()
    assert sum(1 for r in first if r[0] == "most_viewed") == expected


def test_dedupe_keeps_marts(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "dedupe"), seed=tables)
    cat = tables.read("product_category", PRODUCT_CATEGORY)
    before = sorted(map(tuple, marts.most_bought_products(wh.read("order_data", ORDER_DATA), cat).collect()), key=repr)
    deduped = loads.dedupe_facts(wh, loads.ORDERS)
    assert deduped.count() == tables.read("order_data", ORDER_DATA).distinct().count()
    after = sorted(map(tuple, marts.most_bought_products(wh.read("order_data", ORDER_DATA), cat).collect()), key=repr)
    assert before == after
    loads.incremental_load(wh, tables.read("order_landing", ORDER_ENVELOPE), loads.ORDERS)
    assert wh.read("order_data", ORDER_DATA).count() > deduped.count()


def test_partial_snapshot_is_invisible(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "partial"))
    wh.replace("t", spark.createDataFrame([(1,)], "x int"))
    v = wh.version("t")
    # A snapshot folder without its commit marker, as a failed write leaves it.
    os.makedirs(os.path.join(str(tmp_path / "partial"), "t", f"v={v + 1}", "data"))
    assert wh.version("t") == v


def test_backlog_matches_runs_and_next_cursor(spark, sf001):
    backlog = {(r.feed, r.day): r for r in jobs.load_backlog_by_day(spark, sf001).collect()}
    nxt = {r.feed: r for r in jobs.next_cursors(spark, sf001).collect()}
    for feed in ("orders", "views"):
        mine = [r for (f, _), r in backlog.items() if f == feed]
        assert sum(r.rows for r in mine) == nxt[feed].new_rows
    replay = jobs.replay_loads_views(spark, sf001).collect()
    views = [r for (f, _), r in backlog.items() if f == "views"]
    assert sum(r.envelopes for r in views) == sum(r.envelopes for r in replay)
    assert sorted(r.rows for r in views) == sorted(r.rows for r in replay)
    rejected = jobs.view_load_rejects(spark, sf001).where(
        epoch_seconds("timestamp") > nxt["views"].cursor).count()
    assert sum(r.rejects for r in views) == rejected


def test_compact_folds_batches(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "compact"))
    wh.append("t", spark.createDataFrame([(1,), (2,)], "x int"), "a")
    wh.append("t", spark.createDataFrame([(3,)], "x int"), "b")
    schema = spark.createDataFrame([(1,)], "x int").schema
    wh.compact("t", schema)
    assert wh.read_batches("t", schema) is None
    wh.append("t", spark.createDataFrame([(4,)], "x int"), "c")
    assert sorted(r.x for r in wh.read("t", schema).collect()) == [1, 2, 3, 4]


def test_mart_jobs_replace_tables_and_publish_views(spark, sf001):
    mart = jobs.most_viewed_products(spark, sf001)
    assert mart.count() == 90
    published = jobs.ranked_purchases(spark, sf001).count()
    assert spark.table("ranked_purchases").count() == published
    jobs.ranked_views(spark, sf001)
    assert spark.table("ranked_views").columns == ["view_count", "productid", "category", "rn"]
