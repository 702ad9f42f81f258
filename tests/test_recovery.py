"""Tables as folders of part files, bounded runs, and jobs that go on after another one failed."""

import os

import pytest
from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.functions import payload_items
from shoplytics.functions.epoch import day_index, utc_day
from shoplytics.plans import loads
from shoplytics.schemas import ORDER_DATA, ORDER_ENVELOPE, PRODUCT_CATEGORY, VIEW_ENVELOPE
from shoplytics.sources.tables import Warehouse
from shoplytics.streaming import ingest

STREAMS = [
    "ingest_orders", "ingest_views", "scheduled_ingest_runs", "stream_load_orders", "stream_load_views", "stream_most_viewed_products",
    "stream_view_counts", "stream_hourly_category_views", "stream_order_units",
]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each once as one file and once as a folder of three."""
    source, target = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("folders"))
    for name in ("messages", "order_landing", "view_landing", "view_data", "order_data", "product_category", "load_cursors"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return source, target


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_like_files(spark, folders, name):
    def rows(folder):
        found = getattr(jobs, name)(spark, folder)
        if name == "scheduled_ingest_runs":
            found = found.select("feed", "input_rows", "landed_rows")
        return sorted(map(repr, found.collect()))

    one, many = map(rows, folders)
    assert one and one == many


def test_every_run_makes_progress_within_any_budget(spark, folders, tmp_path):
    wh, source = Warehouse(spark, str(tmp_path / "wh")), f"{folders[1]}/messages.parquet"
    total = spark.read.parquet(source).where("topic = 'order_topic'").count()
    landed, reports = [], []
    while not reports or not reports[-1].caught_up:
        reports.append(ingest.ingest_feed(spark, source, "orders", wh, str(tmp_path / "c"), timeout=0.01, max_per_trigger=1))
        landed.append(ingest.landed(wh, "orders").count())
        assert len(reports) < 6
    assert landed == sorted(landed) and landed[0] > 0
    assert sum(r.input_rows for r in reports) <= spark.read.parquet(source).count() and landed[-1] <= total


# Made up for the test: two days of orders.
LANDING = [("order", f"o{i}", "u1", "[{'productid': 'p1', 'quantity': 1}]", i, str(i * 86400)) for i in (1, 2)]


def _fact_count(wh):
    return wh.read("order_data", ORDER_DATA).count()


def _crash(*args, **kwargs):
    raise RuntimeError("stopped")


def test_load_after_a_failed_replay_repeats_nothing(spark, tmp_path, monkeypatch):
    wh, landing = Warehouse(spark, str(tmp_path / "wh")), spark.createDataFrame(LANDING, ORDER_ENVELOPE)
    append = wh.append
    monkeypatch.setattr(wh, "append", lambda name, *a, **k: _crash() if name == "load_cursors" else append(name, *a, **k))
    with pytest.raises(RuntimeError):
        loads.replay_load(wh, landing, loads.ORDERS)
    monkeypatch.undo()
    loads.incremental_load(wh, landing, loads.ORDERS)
    assert _fact_count(wh) == 2


def test_retry_after_a_failed_load_and_a_dedupe_repeats_nothing(spark, tmp_path, monkeypatch):
    wh, landing = Warehouse(spark, str(tmp_path / "wh")), spark.createDataFrame(LANDING, ORDER_ENVELOPE)
    monkeypatch.setattr(loads, "cursor_rows", _crash)
    with pytest.raises(RuntimeError):
        loads.incremental_load(wh, landing, loads.ORDERS)
    monkeypatch.undo()
    loads.dedupe_facts(wh, loads.ORDERS)
    loads.incremental_load(wh, landing, loads.ORDERS)
    assert _fact_count(wh) == 2


def test_replay_records_rejects(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.replay_load(wh, spark.createDataFrame([*LANDING, ("order", "bad", "u", "nan", 1, "5")], ORDER_ENVELOPE), loads.ORDERS)
    schema = loads.load_rejects(spark.createDataFrame([], ORDER_ENVELOPE), loads.ORDERS).schema
    assert [r.messageid for r in wh.read_batches("order_load_rejects", schema).collect()] == ["bad"]


def test_refresh_publishes_what_an_earlier_run_left_and_a_changed_catalogue(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    orders, views = spark.createDataFrame(LANDING, ORDER_ENVELOPE), spark.createDataFrame([], VIEW_ENVELOPE)
    catalogue = spark.createDataFrame([("p1", "cat-1")], PRODUCT_CATEGORY)
    loads.refresh_marts(wh, orders.limit(0), views, catalogue)
    loads.incremental_load(wh, orders, loads.ORDERS)  # a refresh that failed after its loads leaves this
    assert [tuple(r) for r in loads.refresh_marts(wh, orders, views, catalogue).collect()] == [("most_bought", 2, "p1", "cat-1")]
    changed = spark.createDataFrame([("p1", "cat-2")], PRODUCT_CATEGORY)
    assert [r.category for r in loads.refresh_marts(wh, orders, views, changed).collect()] == ["cat-2"]


def test_unusual_payloads_and_stamps(spark):
    texts = spark.createDataFrame([("[{'productid': NaN}]",), ("[{'productid': 'a'}]",)], "t string")
    schema = VIEW_ENVELOPE.__class__().add("productid", "string")
    assert [r[0] for r in texts.select(F.size(payload_items("t", schema))).collect()][1] == 1
    assert texts.select(payload_items("t", schema).alias("i")).first().i in (None, [(None,)])
    stamps = spark.createDataFrame([(-1,), (0,), (-86400,), (9223372036854775807,), (-9223372036854775808,)], "e long")
    assert [r[0] for r in stamps.select(day_index("e")).collect()] == [e // 86400 for e in (-1, 0, -86400, 2**63 - 1, -2**63)]
    assert str(stamps.limit(1).select(utc_day("e")).first()[0]) == "1969-12-31"
