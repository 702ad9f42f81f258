"""Queries without reference SQL, checked row by row against plain-Python readings."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from shoplytics import jobs
from tests import reference_reader as rr

ORDER_KEYS = ["event", "messageid", "userid", "lineitems", "orderid", "timestamp"]
VIEW_KEYS = ["event", "messageid", "userid", "properties", "context", "timestamp"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _no_constants(name):
    raise ValueError(name)


def _judge(value, keys):
    if value is None:
        return "null_value", None
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=_no_constants)
    except (ValueError, UnicodeDecodeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if any(k not in obj for k in keys):
        return "missing_key", None
    if not isinstance(obj["messageid"], str):
        return "bad_messageid", None
    return None, obj


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _latest(rows, order):
    best = {}
    for r in rows:
        if r["messageid"] is None:
            continue
        key = (rr.epoch(r["timestamp"]),) + tuple(r[c] for c in order)
        rank = tuple((0,) if k is None else (1, k) for k in key)
        if r["messageid"] not in best or rank > best[r["messageid"]][0]:
            best[r["messageid"]] = (rank, r)
    return [r for _, r in best.values()]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("feed", ["orders", "views"])
def test_validate_and_decode(spark, folder, feed):
    topic, keys = ("order_topic", ORDER_KEYS) if feed == "orders" else ("view_product_topic", VIEW_KEYS)
    records = [r for r in _table(folder, "messages") if r["topic"] == topic]
    judged = {(r["partition_id"], r["msg_offset"]): _judge(r["value"], keys) for r in records}
    validate = jobs.validate_order_messages if feed == "orders" else jobs.validate_view_messages
    got = {(r.partition_id, r.msg_offset): (r.valid, r.reason) for r in validate(spark, folder).collect()}
    assert got == {k: (reason is None, reason) for k, (reason, _) in judged.items()}
    decode = jobs.decode_order_messages if feed == "orders" else jobs.decode_view_messages
    decoded = {(r.partition_id, r.msg_offset): r for r in decode(spark, folder).collect()}
    assert set(decoded) == {k for k, (reason, _) in judged.items() if reason is None}
    for k, row in decoded.items():
        obj = judged[k][1]
        for c in keys:
            if c == "orderid":
                v = obj[c]
                want = v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
            else:
                want = _as_text(obj[c])
            if isinstance(obj[c], (dict, list, float)) and c != "orderid":
                assert json.loads(row[c]) == obj[c]
            else:
                assert row[c] == want, (k, c)


def test_latest_landing_rule_and_flatten(spark, folder):
    landing = _table(folder, "order_landing")
    visible = _latest(landing, ["lineitems", "userid", "event", "orderid", "timestamp"])
    expected = collections.Counter(line for env in visible for line in rr.order_lines(env))
    got = collections.Counter(tuple(r) for r in jobs.flatten_orders(spark, folder).collect())
    assert got == expected
    rejected = {r.messageid: r.reason for r in jobs.order_load_rejects(spark, folder).collect()}
    for env in visible:
        yields = bool(rr.order_lines(env))
        assert yields != (env["messageid"] in rejected)
        if not yields:
            assert rejected[env["messageid"]] == ("timestamp" if rr.epoch(env["timestamp"]) is None else "payload")


def test_view_flatten_and_rejects(spark, folder):
    landing = _table(folder, "view_landing")
    visible = _latest(landing, ["properties", "context", "userid", "event", "timestamp"])
    expected = collections.Counter(row for env in visible for row in rr.view_rows(env))
    got = collections.Counter(tuple(r) for r in jobs.flatten_views(spark, folder).collect())
    assert got == expected
    rejected = {r.messageid: r.reason for r in jobs.view_load_rejects(spark, folder).collect()}
    for env in visible:
        if rr.view_rows(env):
            assert env["messageid"] not in rejected
        elif rr.epoch(env["timestamp"]) is None:
            assert rejected[env["messageid"]] == "timestamp"
        elif not rr.items(env["properties"]):
            assert rejected[env["messageid"]] == "properties"
        else:
            assert rejected[env["messageid"]] == "context"


def test_ingest_keeps_latest_accepted_record(spark, folder):
    records = [r for r in _table(folder, "messages") if r["topic"] == "order_topic"]
    best = {}
    for r in records:
        reason, obj = _judge(r["value"], ORDER_KEYS)
        if reason:
            continue
        stamp = rr.epoch(_as_text(obj["timestamp"]))
        rank = ((0,) if stamp is None else (1, stamp), r["broker_ts"], r["msg_offset"], r["partition_id"])
        if obj["messageid"] not in best or rank > best[obj["messageid"]][0]:
            best[obj["messageid"]] = (rank, obj)
    got = {r.messageid: r for r in jobs.ingest_orders(spark, folder).collect()}
    assert set(got) == set(best)
    for mid, (_, obj) in best.items():
        assert got[mid].timestamp == _as_text(obj["timestamp"])
        assert got[mid].userid == _as_text(obj["userid"])


def test_publish_round_trip(spark, folder):
    events = {}
    for r in _table(folder, "order_events"):
        events.setdefault(r["messageid"], []).append(r)
    published = jobs.publish_orders(spark, folder).collect()
    assert len(published) == sum(len(v) for v in events.values())
    for m in published:
        assert m.topic == "order_topic"
        obj = json.loads(bytes(m.value).decode("utf-8"))
        assert list(obj) == ORDER_KEYS
        items = None if obj["lineitems"] is None else json.loads(obj["lineitems"])
        candidates = events[obj["messageid"]]
        restored = [None if i is None else {"productid": i.get("productid"), "quantity": i.get("quantity")}
                    for i in items] if items is not None else None
        assert any(
            (c["event"], c["userid"], c["orderid"], c["lineitems"]) == (obj["event"], obj["userid"], obj["orderid"], restored)
            for c in candidates
        )
        assert obj["timestamp"].isdigit()


def test_feed_lag(spark, folder):
    keys = {"order_topic": ORDER_KEYS, "view_product_topic": VIEW_KEYS}
    expected = {}
    for r in _table(folder, "messages"):
        k = (r["topic"], r["partition_id"])
        e = expected.setdefault(k, {"records": 0, "accepted": 0, "late": 0, "lag": None, "first": None, "last": None})
        e["records"] += 1
        ts = r["broker_ts"]
        e["first"] = ts if e["first"] is None else min(e["first"], ts)
        e["last"] = ts if e["last"] is None else max(e["last"], ts)
        if r["topic"] not in keys:
            continue
        reason, obj = _judge(r["value"], keys[r["topic"]])
        if reason:
            continue
        e["accepted"] += 1
        stamp = rr.epoch(_as_text(obj["timestamp"]))
        if stamp is None:
            continue
        lag = int(ts.timestamp() // 1) - stamp
        e["late"] += lag > 3600
        e["lag"] = lag if e["lag"] is None else max(e["lag"], lag)
    got = {(r.topic, r.partition_id): r for r in jobs.feed_lag_by_partition(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert (g.records, g.accepted, g.late, g.max_lag_seconds) == (e["records"], e["accepted"], e["late"], e["lag"])
        assert g.first_broker_ts.replace(tzinfo=None) == e["first"].replace(tzinfo=None)


def test_quarantine_summary(spark, folder):
    keys = {"order_topic": ORDER_KEYS, "view_product_topic": VIEW_KEYS}
    expected = collections.Counter()
    for r in _table(folder, "messages"):
        if r["topic"] in keys:
            reason, _ = _judge(r["value"], keys[r["topic"]])
        else:
            reason, _ = _judge(r["value"], [])
            reason = reason or "unknown_topic"
        if reason:
            expected[(r["topic"], r["partition_id"], r["broker_ts"].date(), reason)] += 1
    got = {(r.topic, r.partition_id, r.day, r.reason): r.records for r in jobs.quarantine_summary(spark, folder).collect()}
    assert got == dict(expected)
