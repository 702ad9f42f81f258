"""Flattening generated envelopes agrees with the plain-Python reading.

Every envelope here is generated for the test: JSON and Python-literal payloads,
lone objects, empty and truncated text, mistyped fields and odd stamps.
"""

import collections
import json
import random

from shoplytics.operators.flatten import order_lines, order_rejects, view_rows
from shoplytics.schemas import ORDER_ENVELOPE, VIEW_ENVELOPE
from tests import reference_reader as rr

STAMPS = ["1771234567", " 1771234567", "1771234567 ", "+17", "-5", "007", "12.7", "abc", "", None,
          "9223372036854775807", "9223372036854775808", "1771234567000", "0"]


def _value(rng):
    return rng.choice([f"prd-{rng.randint(0, 9)}", rng.randint(-3, 99), 7.5, None, True, {"a": 1}, [1, 2],
                       "O'Brien", 'say "hi"', "", "ünï"])


def _quantity(rng):
    return rng.choice([1, 2, -1, 0, 3000000000, "2", 2.0, None, False])


def _python_text(obj):
    return repr(obj)


def _payload(rng, make_item):
    kind = rng.random()
    if kind < 0.05:
        return rng.choice(["nan", "None", "null", "[]", "{}", "", "[null]", "[{'productid': 'p1'"])
    items = [make_item(rng) for _ in range(rng.randint(1, 4))]
    if rng.random() < 0.1:
        items.append(None)
    body = items[0] if len(items) == 1 and rng.random() < 0.5 else items
    if rng.random() < 0.5:
        return json.dumps(body)
    return _python_text(body)


def _order_item(rng):
    item = {}
    if rng.random() < 0.9:
        item[rng.choice(["productid", "productid", "productId"])] = _value(rng)
    if rng.random() < 0.9:
        item["quantity"] = _quantity(rng)
    if rng.random() < 0.1:
        item["name"] = "x" * rng.randint(1, 50)
    return item


def test_generated_orders(spark):
    rng = random.Random(11)
    envs = [("order", f"m{i}", f"u{i % 7}", _payload(rng, _order_item), i, rng.choice(STAMPS)) for i in range(600)]
    df = spark.createDataFrame(envs, ORDER_ENVELOPE)
    got = collections.Counter(map(tuple, order_lines(df).collect()))
    keys = ORDER_ENVELOPE.fieldNames()
    expected = collections.Counter(line for e in envs for line in rr.order_lines(dict(zip(keys, e))))
    assert got == expected
    rejected = {r.messageid for r in order_rejects(df).collect()}
    assert rejected == {e[1] for e in envs if not rr.order_lines(dict(zip(keys, e)))}


def test_generated_views(spark):
    rng = random.Random(5)

    def product(r):
        return {"productid": _value(r)} if r.random() < 0.9 else {"name": "n"}

    def source(r):
        return {"source": r.choice(["web", "Web", " app", None, 3])} if r.random() < 0.9 else {}

    envs = [("view", f"m{i}", f"u{i % 5}", _payload(rng, product), _payload(rng, source), rng.choice(STAMPS))
            for i in range(600)]
    df = spark.createDataFrame(envs, VIEW_ENVELOPE)
    got = collections.Counter(map(tuple, view_rows(df).collect()))
    keys = VIEW_ENVELOPE.fieldNames()
    expected = collections.Counter(row for e in envs for row in rr.view_rows(dict(zip(keys, e))))
    assert got == expected
