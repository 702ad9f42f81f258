"""Laws the operators keep, over generated inputs (all generated for the test)."""

import collections
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplytics.functions.epoch import epoch_seconds
from shoplytics.operators.landing import latest_order_envelopes, latest_view_envelopes
from shoplytics.operators.messages import decode, judge
from shoplytics.plans.messages import order_messages
from shoplytics.schemas import ORDER_ENVELOPE, ORDER_EVENT, VIEW_ENVELOPE
from shoplytics.sources.tables import TableFolder
from tests import reference_reader as rr

blanks = st.sampled_from(["", " ", "  ", "\t"])
signs = st.sampled_from(["", "+", "-"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(blanks, signs, st.integers(min_value=0, max_value=2**70), blanks), min_size=50, max_size=50))
def test_stamp_is_its_integer_within_64_bits(spark, parts):
    texts = [f"{a}{s}{n}{b}" for a, s, n, b in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(epoch_seconds("t").alias("e")).collect()]
    for (a, s, n, b), value in zip(parts, got):
        expected = -n if s == "-" else n
        assert value == (expected if -(2**63) <= expected < 2**63 else None)


def test_latest_version_is_idempotent(spark, sf001, odd):
    for folder in (sf001, odd):
        t = TableFolder(spark, folder)
        for read, schema, name in ((latest_order_envelopes, ORDER_ENVELOPE, "order_landing"),
                                   (latest_view_envelopes, VIEW_ENVELOPE, "view_landing")):
            landing = t.read(name, schema)
            once = read(landing)
            twice = read(once)
            assert collections.Counter(map(tuple, once.collect())) == collections.Counter(map(tuple, twice.collect()))
            doubled = read(landing.unionByName(landing))
            assert once.count() == doubled.count() == landing.where("messageid is not null").select("messageid").distinct().count()


item = st.one_of(st.none(), st.fixed_dictionaries({
    "productid": st.one_of(st.none(), st.text(max_size=8)),
    "quantity": st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
}))
event = st.tuples(
    st.one_of(st.none(), st.text(max_size=6)), st.text(min_size=1, max_size=10), st.one_of(st.none(), st.text(max_size=6)),
    st.one_of(st.none(), st.lists(item, max_size=4)), st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(event, min_size=20, max_size=20, unique_by=lambda e: e[1]))
def test_decode_undoes_publish(spark, events):
    rows = [(e, m, u, None if li is None else [None if i is None else (i["productid"], i["quantity"]) for i in li],
             o, None, None, None) for e, m, u, li, o in events]
    df = spark.createDataFrame(rows, ORDER_EVENT)
    messages = order_messages(df, clock=1767225600).selectExpr(
        "topic", "0 as partition_id", "monotonically_increasing_id() as msg_offset", "value",
        "current_timestamp() as broker_ts")
    decoded = {r.messageid: r for r in decode(judge(messages, "orders"), "orders").collect()}
    assert len(decoded) == len(rows)
    for e, m, u, li, o, *_ in rows:
        d = decoded[m]
        assert (d.event, d.userid, d.orderid, d.timestamp) == (e, u, o, "1767225600")
        back = None if d.lineitems is None else json.loads(d.lineitems)
        want = None if li is None else [None if i is None else {"productid": i[0], "quantity": i[1]} for i in li]
        if back is not None:
            back = [None if i is None else {"productid": i.get("productid"), "quantity": i.get("quantity")} for i in back]
        assert back == want


def _brute_latest(rows, order):
    best = {}
    for r in rows:
        if r[1] is None:
            continue
        key = (rr.epoch(r[5]),) + tuple(r[i] for i in order)
        rank = tuple((0,) if k is None else (1, k) for k in key)
        if r[1] not in best or rank > best[r[1]][0]:
            best[r[1]] = (rank, r)
    return collections.Counter(r for _, r in best.values())


def maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(
    maybe(["order", "Order"]), maybe(["m1", "m2", "m3"]), maybe(["u1", "u2"]),
    maybe(["[{'productid': 'p1'}]", "[]", "nan", "[{'productid': 'p2'}]"]), maybe([1, 2]),
    maybe(["100", " 100", "+100", "99", "abc", "", "1000000000"]),
), min_size=30, max_size=30))
def test_latest_order_version_matches_brute_force(spark, rows):
    # Landing rows generated for the test, dense with ties on the stamp.
    got = collections.Counter(map(tuple, latest_order_envelopes(spark.createDataFrame(rows, ORDER_ENVELOPE)).collect()))
    assert got == _brute_latest(rows, [3, 2, 0, 4, 5])
