"""Daily runs from the broker, against a plain reading of each day, with stops and failures in between."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.__main__ import main
from shoplytics.functions.epoch import epoch_seconds
from shoplytics.operators.cursors import read_cursor
from shoplytics.plans import daily, loads
from shoplytics.plans.messages import TOPICS, decode_messages
from shoplytics.schemas import LOAD_CURSORS, MESSAGE, MOST_VIEWED
from shoplytics.sources.tables import TableFolder, Warehouse
from shoplytics.streaming.ingest import landed_schema

FEEDS = [loads.ORDERS, loads.VIEWS]


def runs_by_hand(messages, feed):
    """Each day in turn: land its records, then load every visible row above the cursor of the day before."""
    stamps = {(r.partition_id, r.msg_offset): r.broker_ts for r in messages.where(F.col("topic") == TOPICS[feed.name]).collect()}
    decoded = decode_messages(messages, feed.name).withColumn("e", epoch_seconds("timestamp")).withColumn("n", feed.row_count()).collect()
    visible, cursor, out = {}, None, []
    for day in sorted({t.date() for t in stamps.values()}):
        records = [r for r in decoded if stamps[r.partition_id, r.msg_offset].date() == day]
        new = {r.messageid for r in records} - visible.keys()
        for r in records:
            rank = (r.e is not None, r.e, stamps[r.partition_id, r.msg_offset], r.msg_offset, r.partition_id)
            if r.messageid not in visible or rank > visible[r.messageid][0]:
                visible[r.messageid] = rank, r
        rows = {m: r for m, (_, r) in visible.items() if r.e is not None and r.n > 0}
        due = [r for r in rows.values() if cursor is None or r.e > cursor]
        missed = sum(m in new and cursor is not None and r.e <= cursor for m, r in rows.items())
        cursor = max([r.e for r in due] + [c for c in [cursor] if c is not None], default=None)
        out.append((feed.name, day, len(records), sum(r.n for r in due), missed, cursor))
    return out


def _runs(df):
    return sorted(map(tuple, df.collect()), key=lambda r: [(v is not None, v) for v in r])


def _facts(wh, feed):
    return collections.Counter(map(tuple, wh.read(feed.facts, feed.fact_schema).collect()))


@pytest.fixture(scope="module")
def messages(spark, odd):
    return TableFolder(spark, odd).read("messages", MESSAGE)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda f: f.name)
def test_runs_in_one_go_and_with_stops(spark, messages, feed, tmp_path):
    expected = runs_by_hand(messages, feed)
    once, stopped = (Warehouse(spark, str(tmp_path / name)) for name in ("once", "stopped"))
    assert _runs(daily.run_daily(once, messages, feed)) == expected
    assert _runs(daily.run_daily(once, messages, feed)) == expected  # nothing waits any more
    for until in (expected[0][1], dt.date(2026, 4, 1), None):
        # Every stop is found again by a warehouse opened anew.
        got = _runs(daily.run_daily(Warehouse(spark, stopped.root), messages, feed, until))
        assert got == [r for r in expected if until is None or r[1] <= until]
    assert _facts(once, feed) == _facts(stopped, feed) and sum(_facts(once, feed).values()) == sum(r[3] for r in expected)
    assert read_cursor(stopped.read("load_cursors", LOAD_CURSORS), feed.name) == expected[-1][5]
    rejects = [collections.Counter(map(tuple, loads.stored_rejects(wh, feed).collect())) for wh in (once, stopped)]
    assert rejects[0] == rejects[1] and rejects[0]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("feed", FEEDS, ids=lambda f: f.name)
def test_a_run_reads_and_moves_its_records_once(spark, messages, feed, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    waiting = daily._waiting(messages, wh.read(daily.RUNS, daily.RUN), feed, None)
    assert "FileScan" in _plan(waiting) and "hashpartitioning(partition_id" not in _plan(waiting).split("BroadcastExchange")[0]
    wh.append(feed.landing, spark.createDataFrame([], landed_schema(feed.name)), "one")
    landed = wh.read(feed.landing, landed_schema(feed.name))
    visible = daily._visible_by_day(landed.withColumn("_day", F.current_date()), landed, feed)
    assert _plan(visible).count("FileScan") == 2  # what has just landed, and what landed before


def test_a_failed_run_is_repeated_without_duplicates(spark, messages, tmp_path, monkeypatch):
    feed, wh = loads.ORDERS, Warehouse(spark, str(tmp_path / "wh"))
    expected = runs_by_hand(messages, feed)
    daily.run_daily(wh, messages, feed, dt.date(2026, 2, 1))
    append = wh.append

    def crash(name, *args, **kwargs):
        if name == daily.RUNS:
            raise RuntimeError("stopped before the run was noted")
        append(name, *args, **kwargs)

    monkeypatch.setattr(wh, "append", crash)
    with pytest.raises(RuntimeError):
        daily.run_daily(wh, messages, feed)
    monkeypatch.undo()
    assert _runs(daily.run_daily(wh, messages, feed)) == expected
    assert sum(_facts(wh, feed).values()) == sum(r[3] for r in expected)


def test_records_that_arrive_after_their_day_was_run(spark, messages, tmp_path):
    feed, wh = loads.ORDERS, Warehouse(spark, str(tmp_path / "wh"))
    some = messages.where("partition_id > 0 or msg_offset < 20")
    daily.run_daily(wh, some, feed)
    runs = daily.run_daily(wh, messages, feed)
    assert runs.agg(F.sum("accepted")).first()[0] == decode_messages(messages, "orders").count()
    assert wh.read("order_landing", MESSAGE).count() == decode_messages(messages, "orders").count()


def test_command_line_goes_on_from_its_warehouse(spark, data_root, tmp_path):
    folder, root, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "wh"), tmp_path / "out"
    expected = _runs(jobs.run_daily_loads(spark, folder))
    for number, until in enumerate(("2026-03-01", "2026-07-01")):
        main(["run_daily_loads", folder, "--warehouse", root, "--until", until, "--output", f"{out}-{number}"])
    assert _runs(spark.read.parquet(f"{out}-1")) == expected
    assert 0 < spark.read.parquet(f"{out}-0").count() < len(expected)
    for number in range(2):
        main(["load_orders", folder, "--warehouse", str(tmp_path / "loads"), "--output", f"{out}-load-{number}"])
    assert spark.read.parquet(f"{out}-load-0").count() == jobs.load_orders(spark, folder).count() > 0
    assert spark.read.parquet(f"{out}-load-1").count() == 0
    with pytest.raises(SystemExit):
        main(["category_numbers", folder, "--warehouse", root])


def test_from_messages_to_marts_twice(spark, data_root, tmp_path):
    folder, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "wh")
    first = _runs(jobs.messages_to_marts(spark, folder, root))
    wh = Warehouse(spark, root)
    stored = {"order_data": loads.ORDERS.fact_schema, "view_data": loads.VIEWS.fact_schema, "load_cursors": LOAD_CURSORS, "most_viewed_products": MOST_VIEWED}
    state = lambda: {t: (wh.version(t), wh.read(t, schema).count()) for t, schema in stored.items()}
    before = state()
    assert first and _runs(jobs.messages_to_marts(spark, folder, root)) == first
    assert state() == before
