"""Column functions: stamps, payload reading, category numbers, strict message JSON."""

import pytest
from pyspark.sql import functions as F

from shoplytics.functions import category_digits, category_number, epoch_seconds, epoch_text, payload_items
from shoplytics.functions.messages import field_int32, field_text, has_key, message_text, strict_json_object
from shoplytics.schemas import ORDER_ITEM


def test_epoch_rules(spark):
    # Stamps made up for the test.
    cases = [("123", 123), (" 123", 123), ("123 ", 123), ("+5", 5), ("-5", -5), ("007", 7),
             ("12.7", None), ("abc", None), ("", None), (None, None), ("1e3", None),
             ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
             ("2147483648", 2147483648), ("1771234567000", 1771234567000)]
    df = spark.createDataFrame(cases, "t string, expected long")
    got = df.select(epoch_seconds("t").alias("e"), "expected", epoch_text("t").alias("txt")).collect()
    for r in got:
        assert r.e == r.expected
        assert r.txt == (None if r.expected is None else str(r.expected))


# Payload texts made up for the test, including deliberately broken ones.
PAYLOADS = [
    ("[{'productid': 'p1', 'quantity': 2}]", [("p1", 2)]),
    ("{'productid': 'p1'}", [("p1", None)]),
    ("{}", [(None, None)]),
    ("[]", []),
    ("[null]", [None]),
    ('[{"productid":null,"quantity":1}]', [(None, 1)]),
    ("[{'productId': 'p1', 'quantity': 1}]", [(None, 1)]),
    ("[{'productid': 7, 'quantity': 1}]", [("7", 1)]),
    ("[{'productid': 'p1', 'quantity': 2.0}]", [("p1", None)]),
    ("[{'productid': 'p1', 'quantity': '2'}]", [("p1", None)]),
    ("[{'productid': 'p1', 'quantity': 3000000000}]", [("p1", None)]),
    ("[{'productid': 'p1', 'quantity': -1}]", [("p1", -1)]),
    ("[{'productid': 'p1', 'quantity': 2, 'gift': True}]", None),
    ("nan", None),
    ("None", None),
    ("[{'productid': 'p1'", None),
    ("null", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", PAYLOADS)
def test_payload_items(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(payload_items("t", ORDER_ITEM).alias("a")).first().a
    if expected is None:
        assert got is None
    else:
        assert [None if i is None else (i.productid, i.quantity) for i in got] == expected


def test_category_numbers(spark):
    # Category names made up for the test; the last one uses Arabic-Indic digits.
    cases = [("category-10", "10", 10), ("a12b3", "12", 12), ("cat-007", "007", 7), ("misc", None, None),
             (None, None, None), ("c99999999999999999999", "99999999999999999999", None), ("cat-١٢", None, None)]
    df = spark.createDataFrame(cases, "c string, d string, n long")
    for r in df.select(category_digits("c").alias("gd"), category_number("c").alias("gn"), "d", "n").collect():
        assert (r.gd, r.gn) == (r.d, r.n)


# Message values made up for the test, including deliberately corrupted bytes.
MESSAGES = [
    (b'{"a": 1, "messageid": "m", "orderid": 12}', True),
    (b"{'a': 1}", False),
    (b'{"a": 1} xyz', False),
    (b'{"a": 1}  ', True),
    (b' {"a": 1}', True),
    (b'{"a": 1}{"b": 2}', False),
    (b'{"a": 1}], [{"b": 2}', False),
    (b'{"a": 1}, 0]', False),
    (b"[1, 2]", False),
    (b'"text"', False),
    (b'{"a": NaN}', False),
    ('{"a": 1}'.encode("utf-16"), False),
    (b"\xff\xfe{", False),
]


@pytest.mark.parametrize("value,is_object", MESSAGES)
def test_strict_json_object(spark, value, is_object):
    df = spark.createDataFrame([(value,)], "value binary")
    got = df.select(strict_json_object(message_text("value")).alias("o")).first().o
    assert (got is not None) == is_object


def test_message_fields(spark):
    # A message made up for the test.
    df = spark.createDataFrame(
        [(b'{"s": "x", "n": 12, "big": 3000000000, "f": 12.5, "t": "12", "z": null, "o": {"k": [1]}}',)], "value binary")
    o = strict_json_object(message_text("value"))
    r = df.select(
        field_text(o, "s").alias("s"), field_text(o, "n").alias("n"), field_text(o, "z").alias("z"),
        field_text(o, "o").alias("o"), field_int32(o, "n").alias("n32"), field_int32(o, "big").alias("big32"),
        field_int32(o, "f").alias("f32"), field_int32(o, "t").alias("t32"),
        has_key(o, "z").alias("has_z"), has_key(o, "missing").alias("has_missing"),
    ).first()
    assert (r.s, r.n, r.z, r.o) == ("x", "12", None, '{"k":[1]}')
    assert (r.n32, r.big32, r.f32, r.t32) == (12, None, None, None)
    assert r.has_z and not r.has_missing


def test_no_python_evaluation(spark):
    df = spark.createDataFrame([("[{'productid': 'p1', 'quantity': 2}]", "5")], "t string, s string")
    plan = df.select(payload_items("t", ORDER_ITEM), epoch_seconds("s"), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
