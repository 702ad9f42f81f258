"""Erased users, recovered payloads, changes of the marts, event files and forecasts."""

import collections

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.functions.payloads import python_words_as_json
from shoplytics.plans import backfill, changes, erasure, forecast, loads
from shoplytics.schemas import ORDER_DATA, ORDER_ENVELOPE, ORDER_EVENT, VIEW_ENVELOPE, VIEW_EVENT
from shoplytics.sources.tables import TableFolder, Warehouse

CRAWLER = "900000001"


def _rows(df):
    return collections.Counter(map(tuple, df.collect()))


def _sql(folder, query):
    con = duckdb.connect()
    for name in ("order_events", "view_events", "order_landing", "view_landing", "order_data", "view_data", "load_cursors", "product_category"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return collections.Counter(con.sql(query).fetchall())


def test_erased_users_stay_away(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    jobs.load_views(spark, odd, root)  # leaves a batch and rejects
    wh = Warehouse(spark, root, seed=TableFolder(spark, odd))
    before = {t: _rows(wh.read(t, s)) for f in loads.FEEDS.values() for t, s in ((f.landing, f.envelope), (f.facts, f.fact_schema))}
    report = {r.table_name: (r.removed, r.kept) for r in jobs.erase_users(spark, odd, root).collect()}
    assert sum(removed for removed, _ in report.values()) > 0
    for feed in loads.FEEDS.values():
        for name, schema in ((feed.landing, feed.envelope), (feed.facts, feed.fact_schema)):
            at = schema.fieldNames().index("userid")
            left = collections.Counter({r: n for r, n in before[name].items() if r[at] != CRAWLER})
            assert _rows(wh.read(name, schema)) == left
            assert report[name] == (before[name].total() - left.total(), left.total())
    owned = {r.messageid for r in TableFolder(spark, odd).read("view_landing", VIEW_ENVELOPE).where(F.col("userid") == CRAWLER).collect()}
    others = {r.messageid for r in wh.read("view_landing", VIEW_ENVELOPE).collect()}
    assert not {r.messageid for r in loads.stored_rejects(wh, loads.VIEWS).collect()} & (owned - others)
    jobs.refresh_marts(spark, odd, root)
    assert all(r.removed == 0 for r in jobs.erase_users(spark, odd, root).collect())


def test_erased_counts_match_sql(spark, odd):
    assert _rows(jobs.erase_users(spark, odd)) == _sql(odd, erasure.ERASE_CRAWLER_SQL)


def test_rewritten_batches_can_still_be_replaced(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.append("t", spark.range(4), "a")
    wh.append("t", spark.range(10, 12), "b")
    wh.rewrite("t", lambda rows: rows.where("id <> 2"))
    wh.append("t", spark.range(1), "a")
    assert _rows(wh.read("t", spark.range(1).schema)) == {(0,): 1, (10,): 1, (11,): 1}
    wh.rewrite("t", lambda rows: rows.where("false"))
    wh.rewrite("t", lambda rows: rows)
    assert wh.read("t", spark.range(1).schema).count() == 0


# Made up for the test: payloads as a Python program would print them.
@pytest.mark.parametrize("text, expected", [
    ("[{'productid': None, 'quantity': 1}]", "[{'productid': null, 'quantity': 1}]"),
    ("{'productid': 'None: True'}", "{'productid': 'None: True'}"),
    ("{'a': \"it's None\", 'b' : False}", "{'a': \"it's None\", 'b' :null}"),
    ("{'a': 'x\\'None', 'b': None}", "{'a': 'x\\'None', 'b': null}"),
    ("[True, None, Nonesuch]", "[true, null, Nonesuch]"),
    ("None", "null"), ("", ""), (None, None), ("{'a': 'None", "{'a': 'null"),
])
def test_python_words(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(python_words_as_json("t")).first()[0] == expected


def test_long_payloads_are_read(spark):
    text = "[" + ", ".join(["{'productid': 'p\\\\n', 'quantity': None}"] * 20_000) + "]"
    got = spark.createDataFrame([(text, "'" + "\\n" * 100_000 + "'")], "t string, q string").select(python_words_as_json("t"), python_words_as_json("q")).first()
    assert got[0] == text.replace("None", "null") and len(got[1]) == 200_002


def test_unreadable_events_are_recovered_once(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    jobs.load_orders(spark, odd, root)
    jobs.load_views(spark, odd, root)
    wh = Warehouse(spark, root, seed=TableFolder(spark, odd))
    rejected = loads.stored_rejects(wh, loads.VIEWS).count()
    assert _rows(jobs.recover_unreadable_events(spark, odd, root)) == _sql(odd, backfill.RECOVER_UNREADABLE_EVENTS_SQL) != {}
    assert loads.stored_rejects(wh, loads.VIEWS).count() < rejected
    assert jobs.recover_unreadable_events(spark, odd, root).count() == 0


def test_truth_values_and_lists_in_recovered_payloads(spark, tmp_path):
    payloads = ["[{'productid': True, 'quantity': 2}, None]", "[True]", "None", "[]", "[{'productid': None}", "{'productid': 'a'}"]
    landing = spark.createDataFrame([("order", f"m{i}", "u", p, i, "5") for i, p in enumerate(payloads)], ORDER_ENVELOPE)
    got = backfill.recover_unreadable(Warehouse(spark, str(tmp_path)), landing, loads.ORDERS)
    assert _rows(got.select("messageid", "productid", "quantity")) == {("m0", None, 2): 1, ("m0", None, None): 1}


def test_changes_lead_from_the_old_marts_to_the_new(spark, odd, tmp_path):
    root = str(tmp_path / "wh")
    found = jobs.publish_mart_changes(spark, odd, root)
    assert _rows(found) == _sql(odd, changes.PUBLISH_MART_CHANGES_SQL) != {}
    assert _rows(Warehouse(spark, root).read("mart_changes", found.schema)) == _rows(found)
    assert jobs.publish_mart_changes(spark, odd, root).count() == 0


def test_event_files_reach_the_facts(spark, odd, tmp_path):
    tables = TableFolder(spark, odd)
    for parts in (1, 5):
        for name, schema in (("order_events", ORDER_EVENT), ("view_events", VIEW_EVENT)):
            tables.read(name, schema).repartition(parts).write.json(f"{tmp_path}/files{parts}/{name}")
    got = _rows(jobs.event_files_to_facts(spark, f"{tmp_path}/files1", str(tmp_path / "a"), clock=1_800_000_000))
    assert got == _rows(jobs.event_files_to_facts(spark, f"{tmp_path}/files5", str(tmp_path / "b"), clock=1_800_000_000))
    assert got == _rows(jobs.event_files_to_facts(spark, f"{tmp_path}/files5", str(tmp_path / "a"), clock=1_800_000_000))
    alone = """messageid IN (SELECT messageid FROM (SELECT DISTINCT * FROM {0}) GROUP BY 1 HAVING count(*) = 1)"""
    expected = _sql(odd, f"""
        SELECT 'orders', event, messageid, userid, orderid, item.productid, item.quantity, NULL, '1800000000'
        FROM (SELECT DISTINCT * FROM order_events), unnest(lineitems) AS u(item) WHERE {alone.format('order_events')}
        UNION ALL SELECT 'views', event, messageid, userid, NULL, properties.productid, NULL, context.source, '1800000000'
        FROM (SELECT DISTINCT * FROM view_events) WHERE properties IS NOT NULL AND context IS NOT NULL AND {alone.format('view_events')}""")
    ids = {r[2] for r in expected}
    assert collections.Counter({r: n for r, n in got.items() if r[2] in ids}) == expected != {}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_the_last_week(spark, data_root, folder):
    rows = jobs.forecast_demand(spark, f"{data_root}/{folder}").collect()
    past = [r for r in rows if r.units is not None]
    assert len({r.week_start for r in rows}) == 5 and all(r.forecast is not None for r in rows)
    assert sum((r.forecast - r.units) ** 2 for r in past) <= 0.8 * sum((r.last_units - r.units) ** 2 for r in past)


def test_forecasts_by_hand(spark):
    week, c = forecast.WEEK, 100 * forecast.WEEK
    lines = [("p", 3, c), ("p", 3, c), ("p", 5, c - week), ("p", 7, c - week - 1), ("p", 100, c + 1), ("q", None, c - 2 * week), (None, 1, c), ("old", 9, -2**63), ("p", 1, "x")]
    rows = [("order", f"m{t}", "u", 1, p, n, str(t)) for p, n, t in lines]
    got = {(r.productid, (c - r.week_start) // week): r for r in forecast.forecast_demand(spark.createDataFrame(rows, ORDER_DATA), c).collect()}
    assert {k for p, k in got if p == "p"} == {0, 1} and {k for p, k in got if p == "q"} == {0, 1, 2} and {k for p, k in got if p == "old"} == {0, 1, 2, 3, 4}
    assert (got["p", 0].last_units, got["p", 0].units) == (3, None) and (got["p", 1].last_units, got["p", 1].units) == (12, 3)
    assert got["q", 1].forecast == 0 and got["old", 1].last_units == 0
    # A later row changes no earlier forecast.
    more = spark.createDataFrame(rows + [("order", "n", "u", 1, "p", 50, str(c - 1))], ORDER_DATA)
    assert {r.forecast for r in forecast.forecast_demand(more, c).collect() if r.productid == "p" and r.week_start == c - week} == {got["p", 1].forecast}
    assert forecast.forecast_demand(more, None).count() == 0
