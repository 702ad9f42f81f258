"""Streams: exactly-once restarts, late rows, and equality with the batch computation."""

import collections

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.epoch import epoch_seconds, utc_hour_start, within_calendar
from shoplytics.operators.enrich import with_category
from shoplytics.operators.flatten import order_lines, view_rows
from shoplytics.plans import loads, marts
from shoplytics.schemas import MESSAGE, MOST_VIEWED, ORDER_DATA, ORDER_ENVELOPE, PRODUCT_CATEGORY, VIEW_DATA, VIEW_ENVELOPE
from shoplytics.sources.tables import TableFolder, Warehouse
from shoplytics.streaming import aggregates, ingest
from shoplytics.streaming import loads as stream_loads


def _multiset(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return TableFolder(spark, sf001)


def test_stream_load_restart_and_late_rows(spark, tables, tmp_path):
    landing = tables.read("order_landing", ORDER_ENVELOPE)
    first, rest = landing.where(epoch_seconds("timestamp") > 1775000000), landing.where(
        ~(epoch_seconds("timestamp") > 1775000000) | epoch_seconds("timestamp").isNull())
    folder = str(tmp_path / "landing")
    first.write.parquet(folder + "/part=1")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    check = str(tmp_path / "checkpoint")
    stream_loads.stream_load(spark, folder, loads.ORDERS, wh, check)
    once = _multiset(wh.read("order_data", ORDER_DATA))
    stream_loads.stream_load(spark, folder, loads.ORDERS, wh, check)
    assert _multiset(wh.read("order_data", ORDER_DATA)) == once
    # Older stamps land afterwards: a cursor would skip them, the stream does not.
    rest.write.parquet(folder + "/part=2")
    stream_loads.stream_load(spark, folder, loads.ORDERS, wh, check)
    assert _multiset(wh.read("order_data", ORDER_DATA)) == _multiset(order_lines(landing))


def test_running_view_counts_equal_batch(spark, tables, tmp_path):
    cat = tables.read("product_category", PRODUCT_CATEGORY)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = aggregates.stream_view_counts(spark, tables.path("view_landing"), cat, wh, str(tmp_path / "c"))
    rows = with_category(view_rows(tables.read("view_landing", VIEW_ENVELOPE)), cat)
    expected = rows.groupBy("productid", "categoryid").agg(F.count("productid").alias("view_count")).select(
        "view_count", "productid", F.col("categoryid").alias("category"))
    assert _multiset(got) == _multiset(expected)


def test_hourly_views_equal_batch(spark, tables, tmp_path):
    cat = tables.read("product_category", PRODUCT_CATEGORY)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = aggregates.stream_hourly_category_views(spark, tables.path("view_landing"), cat, wh, str(tmp_path / "c"))
    rows = view_rows(tables.read("view_landing", VIEW_ENVELOPE), keep_epoch=True)
    rows = with_category(rows.where(F.col("productid").isNotNull() & within_calendar("_epoch")), cat)
    expected = rows.groupBy(F.col("categoryid").alias("category"), utc_hour_start("_epoch").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("views"))
    assert _multiset(got) == _multiset(expected)


def test_order_units_equal_batch_and_restart(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    check = str(tmp_path / "c")
    got = aggregates.stream_order_units(spark, tables.path("order_landing"), wh, check)
    rows = order_lines(tables.read("order_landing", ORDER_ENVELOPE)).where(F.col("productid").isNotNull())
    expected = rows.groupBy("productid").agg(F.count("quantity").alias("lines"), F.sum("quantity").alias("units"))
    assert _multiset(got) == _multiset(expected)
    again = aggregates.stream_order_units(spark, tables.path("order_landing"), wh, check)
    assert _multiset(again) == _multiset(expected)


def test_streamed_mart_equals_batch_mart(spark, tables, tmp_path):
    cat = tables.read("product_category", PRODUCT_CATEGORY)
    wh = Warehouse(spark, str(tmp_path / "wh"), seed=tables)
    stream_loads.stream_most_viewed(spark, tables.path("view_landing"), loads.VIEWS, cat, wh, str(tmp_path / "c"))
    got = [tuple(r) for r in wh.read("most_viewed_products", MOST_VIEWED).collect()]
    all_views = tables.read("view_data", VIEW_DATA).unionByName(view_rows(tables.read("view_landing", VIEW_ENVELOPE)))
    expected = [tuple(r) for r in marts.most_viewed_products(all_views, cat).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_ingest_restart_and_quarantine(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    check = str(tmp_path / "c")
    ingest.ingest_feed(spark, tables.path("messages"), "views", wh, check)
    visible = _multiset(ingest.visible_landing(wh, "views"))
    landed = wh.read("view_landing", ingest.landed_schema("views")).count()
    ingest.ingest_feed(spark, tables.path("messages"), "views", wh, check)
    assert _multiset(ingest.visible_landing(wh, "views")) == visible
    assert wh.read("view_landing", ingest.landed_schema("views")).count() == landed
    quarantined = wh.read("view_quarantine", ingest.QUARANTINE)
    reasons = {r.reason for r in quarantined.collect()}
    assert reasons <= {"null_value", "not_json", "missing_key", "bad_messageid"} and reasons
    total = tables.read("messages", MESSAGE).where(F.col("topic") == "view_product_topic").count()
    assert landed + quarantined.count() == total


def test_loads_skip_ingested_files_by_stamp(spark, tables, tmp_path):
    ingested = Warehouse(spark, str(tmp_path / "ingested"))
    ingest.ingest_feed(spark, tables.path("messages"), "orders", ingested, str(tmp_path / "c"))
    landed = ingest.landed(ingested, "orders")
    pruned = Warehouse(spark, str(tmp_path / "pruned"), seed=tables)
    plain = Warehouse(spark, str(tmp_path / "plain"), seed=tables)
    a = loads.incremental_load(pruned, landed, loads.ORDERS)
    b = loads.incremental_load(plain, landed.drop("stamp"), loads.ORDERS)
    assert a.cursor == b.cursor and a.cursor is not None and a.high_water == b.high_water
    assert _multiset(pruned.read("order_data", ORDER_DATA)) == _multiset(plain.read("order_data", ORDER_DATA))
    plan = loads.versions_after(landed, loads.ORDERS.version_order, a.cursor)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThan(stamp,{a.cursor})" in plan


def test_scheduled_rounds_resume_from_checkpoint(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    report = ingest.scheduled_ingest(spark, tables.path("messages"), wh, str(tmp_path / "c"), rounds=2,
                                     every_seconds=0)
    rows = {(r["round"], r.feed): r for r in report.collect()}
    assert set(rows) == {(1, "orders"), (1, "views"), (2, "orders"), (2, "views")}
    for feed in ("orders", "views"):
        assert rows[(1, feed)].caught_up and rows[(2, feed)].caught_up
        assert rows[(2, feed)].input_rows == 0
        assert rows[(1, feed)].landed_rows == rows[(2, feed)].landed_rows > 0


def test_bounded_micro_batches(spark, tables, tmp_path):
    folder = str(tmp_path / "topic")
    tables.read("messages", MESSAGE).repartition(4).write.parquet(folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    report = ingest.ingest_feed(spark, folder, "orders", wh, str(tmp_path / "c"), max_per_trigger=1)
    assert report.batches >= 2
    expected = ingest.ingest_feed(spark, tables.path("messages"), "orders", Warehouse(spark, str(tmp_path / "w2")),
                                  str(tmp_path / "c2"))
    assert expected.input_rows == report.input_rows


def test_compacted_result_log_reads_the_same(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    folder = str(tmp_path / "landing")
    landing = tables.read("order_landing", ORDER_ENVELOPE)
    landing.where(epoch_seconds("timestamp") > 1775000000).write.parquet(folder + "/part=1")
    check = str(tmp_path / "c")
    aggregates.stream_order_units(spark, folder, wh, check)
    aggregates.compact_result(wh, "stream_order_units", aggregates.ORDER_UNITS, ["productid"])
    landing.where(~(epoch_seconds("timestamp") > 1775000000) | epoch_seconds("timestamp").isNull()).write.parquet(
        folder + "/part=2")
    got = aggregates.stream_order_units(spark, folder, wh, check)
    rows = order_lines(landing).where(F.col("productid").isNotNull())
    expected = rows.groupBy("productid").agg(F.count("quantity").alias("lines"), F.sum("quantity").alias("units"))
    assert _multiset(got) == _multiset(expected)
