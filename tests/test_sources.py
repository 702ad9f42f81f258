"""Sources and sinks: event files, topic tables, warehouse batches."""

import json
import os

from shoplytics.plans.messages import order_messages, view_messages
from shoplytics.schemas import ORDER_EVENT, VIEW_EVENT
from shoplytics.sources import read_order_events, read_view_events, read_messages, write_messages
from shoplytics.sources.tables import TableFolder
from shoplytics.operators.messages import decode, judge


def test_json_lines_events_read_with_declared_schema(spark, sf001, tmp_path):
    events = TableFolder(spark, sf001).read("order_events", ORDER_EVENT)
    path = str(tmp_path / "orders.jsonl")
    with open(path, "w") as out:
        for row in events.collect():
            out.write(json.dumps(row.asDict(recursive=True)) + "\n")
    back = read_order_events(spark, path)
    assert back.schema == ORDER_EVENT
    assert sorted(map(repr, back.collect())) == sorted(map(repr, events.collect()))


def test_view_events_parquet(spark, sf001):
    events = read_view_events(spark, os.path.join(sf001, "view_events.parquet"))
    assert events.schema == VIEW_EVENT and events.count() > 0


def test_topic_round_trip(spark, sf001, tmp_path):
    t = TableFolder(spark, sf001)
    for feed, events, build in (("orders", t.read("order_events", ORDER_EVENT), order_messages),
                                ("views", t.read("view_events", VIEW_EVENT), view_messages)):
        topic = str(tmp_path / feed)
        write_messages(build(events, clock=1767225600), topic)
        stored = spark.read.parquet(topic)
        records = stored.selectExpr("topic", "0 as partition_id", "monotonically_increasing_id() as msg_offset",
                                    "value", "current_timestamp() as broker_ts")
        judged = judge(records, feed)
        assert judged.where("not valid").count() == events.where("messageid is null").count()
        decoded = decode(judged, feed)
        assert decoded.where("timestamp <> '1767225600'").count() == 0
        assert decoded.count() == events.where("messageid is not null").count()
    assert read_messages(spark, os.path.join(sf001, "messages.parquet"), "order_topic").where(
        "topic <> 'order_topic'").count() == 0


def test_command_line_writes_a_job_result(spark, sf001, tmp_path):
    from shoplytics.__main__ import job_names, main

    assert "most_viewed_products" in job_names() and "refresh_marts" in job_names()
    out = str(tmp_path / "numbers")
    main(["category_numbers", sf001, "--output", out])
    assert spark.read.parquet(out).count() == TableFolder(spark, sf001).read("product_category").where(
        "categoryid is not null").select("categoryid").distinct().count()
