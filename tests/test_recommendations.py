"""Recommendations for buyers scored in one place and for those scored over all tasks."""

from shoplytics.plans.customers import recommend_products
from tests.conftest import rows

SCHEMA = "event string, messageid string, userid string, orderid int, productid string, quantity int, timestamp string"


def _orders(spark, baskets):
    lines = [("order", f"m{i}", user, i, product, 1, "1770000000") for i, (user, products) in enumerate(baskets) for product in products]
    return spark.createDataFrame(lines, SCHEMA)


def test_large_and_small_baskets_are_scored_alike(spark):
    # Made up: three products in three orders, two of them in a fourth, and buyers of one, two and no such products.
    orders = _orders(spark, [("u1", "abc"), ("u1", "abc"), ("u2", "abc"), ("u3", "ab"), ("u4", "a"), ("u5", "cx"), ("u6", "x"), (None, "a")])
    expected = [("u3", "c", 6, 1), ("u4", "b", 4, 1), ("u4", "c", 3, 2), ("u5", "a", 3, 1), ("u5", "b", 3, 2)]
    for largest in (0, 1, 4096):
        assert rows(recommend_products(orders, largest=largest)) == expected
    assert rows(recommend_products(orders, n=1)) == [r for r in expected if r[3] == 1]
    assert rows(recommend_products(orders.where("false"))) == []


def test_partners_of_each_buyer_are_summed_before_they_are_shuffled(spark):
    """Buyers times partners are far more rows than the answer has."""
    orders = _orders(spark, [("u1", "abc"), ("u1", "abc"), ("u2", "abc"), ("u4", "a")])
    plan = recommend_products(orders)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan
