"""Marts over small hand-built tables: ties, repeats, NULLs, unknown products, odd categories.

All rows here are made up for the test.
"""

import pytest

from shoplytics.operators.enrich import with_every_category
from shoplytics.operators.flatten import order_lines, view_rows
from shoplytics.plans import marts
from shoplytics.schemas import ORDER_DATA_COLUMNS, ORDER_ENVELOPE, PRODUCT_CATEGORY, VIEW_ENVELOPE

CATALOGUE = [("p1", "category-2"), ("p2", "category-2"), ("p3", "category-10"), ("p4", "misc")]

ORDER_ENVELOPES = [
    ("order", "o1", "u1", "[{'productid': 'p1', 'quantity': 1}, {'productid': 'p2', 'quantity': 9}]", 1, "100"),
    ("order", "o2", "u1", "[{'productid': 'p1', 'quantity': 2}, {'productid': 'p1', 'quantity': 2}]", 2, "100"),
    ("order", "o3", "u1", "[{'productid': 'p3', 'quantity': 4}, {'productid': 'p9', 'quantity': 5}]", 3, "200"),
    ("order", "o4", "u1", "[{'productid': 'p4', 'quantity': '2'}]", 4, "999"),
    ("order", "o5", "u1", "[{'quantity': 3}]", 5, "1000"),
    ("order", "o6", "u1", "[]", 6, "1100"),
    ("order", "o7", "u1", "[{'productid': 'p1', 'quantity': 1}, {'productid': None, 'quantity': 1}]", 7, "1200"),
]

VIEW_ENVELOPES = [
    ("view", "v1", "u1", "{'productid': 'p1'}", "{'source': 'web'}", "100"),
    ("view", "v1", "u1", "{'productid': 'p1'}", "{'source': 'web'}", "100"),
    ("view", "v1", "u1", "{'productid': 'p1'}", "{'source': 'web'}", "150"),
    ("view", "v2", "u1", "[{'productid': 'p2'}, {'productid': 'p3'}]", "[{'source': 'web'}, {'source': 'app'}]", "200"),
    ("view", "v3", "u1", "{}", "{'source': 'web'}", "300"),
    ("view", "v4", "u1", "{'productid': 'p9'}", "{}", "400"),
    ("view", "v5", "u1", "{'productid': 'p1'}", "nan", "500"),
]


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame(CATALOGUE, PRODUCT_CATEGORY)


@pytest.fixture(scope="module")
def lines(spark):
    return order_lines(spark.createDataFrame(ORDER_ENVELOPES, ORDER_ENVELOPE))


@pytest.fixture(scope="module")
def views(spark):
    return view_rows(spark.createDataFrame(VIEW_ENVELOPES, VIEW_ENVELOPE))


def test_flatten_counts(lines, views):
    assert lines.count() == 8
    assert lines.distinct().count() == 7
    assert views.count() == 9
    assert views.distinct().count() == 8


def test_most_bought_in_order(lines, catalogue):
    got = [tuple(r) for r in marts.most_bought_products(lines, catalogue).collect()]
    assert got == [(3, "p1", "category-2"), (9, "p2", "category-2"), (4, "p3", "category-10"),
                   (None, "p4", "misc"), (5, "p9", None), (3, None, None)]


def test_most_bought_by_units(lines, catalogue):
    got = [tuple(r) for r in marts.most_bought_products(lines, catalogue, by="units").collect()]
    assert got[:2] == [(9, "p2", "category-2"), (3, "p1", "category-2")]


def test_most_viewed_in_order(views, catalogue):
    got = [tuple(r) for r in marts.most_viewed_products(views, catalogue).collect()]
    assert got == [(2, "p1", "category-2"), (2, "p2", "category-2"), (2, "p3", "category-10"),
                   (1, "p9", None), (0, None, None)]


def test_as_written_join(spark, lines, catalogue):
    enriched = marts.enriched_orders_as_written(lines, catalogue)
    assert enriched.count() == 19
    # The literal self-comparing join, for comparison.
    literal = (
        lines.alias("o").join(catalogue.alias("c"), lines["productid"] == lines["productid"], "left")
        .select(*[f"o.{c}" for c in ORDER_DATA_COLUMNS if c != "timestamp"], "c.categoryid", "o.timestamp")
        .distinct()
    )
    assert sorted(map(tuple, enriched.collect()), key=repr) == sorted(map(tuple, literal.collect()), key=repr)
    mart = marts.most_bought_products_as_written(lines, catalogue)
    assert mart.count() == 16
    ranked = marts.ranked_purchases_as_written(lines, catalogue)
    cut = ranked.where("rn <= 10").select("total_bought", "productid", "category")
    assert sorted(map(tuple, mart.collect()), key=repr) == sorted(map(tuple, cut.collect()), key=repr)


def test_as_written_every_category_equal(lines, catalogue):
    mart = marts.most_bought_products_as_written(lines, catalogue).where("category is not null").collect()
    by_category = {}
    for r in mart:
        by_category.setdefault(r.category, set()).add((r.total_bought, r.productid))
    assert len(set(map(frozenset, by_category.values()))) == 1


def test_as_written_empty_catalogue(spark, lines):
    empty = spark.createDataFrame([], PRODUCT_CATEGORY)
    got = marts.most_bought_products_as_written(lines, empty).collect()
    assert {r.category for r in got} == {None}
    assert with_every_category(lines, empty).where("categoryid is not null").count() == 0


def test_null_category_in_catalogue(spark, lines):
    cat = spark.createDataFrame(CATALOGUE + [("p5", None), ("p1", "category-2")], PRODUCT_CATEGORY)
    got = marts.ranked_purchases_as_written(lines, cat).where("category is null").collect()
    # With a NULL category in the lookup, the NULL category holds every product plus the NULL product.
    assert {r.productid for r in got} == {"p1", "p2", "p3", "p4", "p9", None}


def test_ranked_views_uncut(views, catalogue):
    got = marts.ranked_views(views, catalogue).collect()
    assert {(r.productid, r.category, r.rn) for r in got} >= {("p1", "category-2", 1), ("p2", "category-2", 2)}
    assert marts.ranked_views(views, catalogue).schema.simpleString() == (
        "struct<view_count:bigint,productid:string,category:string,rn:int>")


def test_category_numbers_and_multi(spark):
    # Lookup rows made up for the test, with repeats and NULLs.
    cat = spark.createDataFrame([("a", "cat-7"), ("a", "cat-007"), ("a", "cat-7"), ("b", "x"), ("b", None),
                                 (None, "c12b5")], PRODUCT_CATEGORY)
    nums = {tuple(r) for r in marts.category_numbers(cat).collect()}
    assert nums == {("cat-7", "7", 7), ("cat-007", "007", 7), ("x", None, None), ("c12b5", "12", 12)}
    multi = [tuple(r) for r in marts.multi_category_products(cat).collect()]
    assert multi == [("a", 2, ["cat-007", "cat-7"])]
