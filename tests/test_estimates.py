"""Sketch estimates stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from shoplytics import jobs
from shoplytics.plans import marts
from shoplytics.schemas import ORDER_DATA, PRODUCT_CATEGORY, VIEW_DATA
from shoplytics.sources.tables import TableFolder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_distinct_viewers(spark, folder):
    views = TableFolder(spark, folder).read("view_data", VIEW_DATA)
    exact = {r.productid: r.n for r in views.where("productid is not null").groupBy("productid")
             .agg(F.count_distinct("userid").alias("n")).collect()}
    got = {r.productid: r.viewers for r in jobs.approx_distinct_viewers_per_product(spark, folder).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= round(0.05 * n)


def test_distinct_buyers(spark, folder):
    t = TableFolder(spark, folder)
    enriched = marts.enriched_orders(t.read("order_data", ORDER_DATA), t.read("product_category", PRODUCT_CATEGORY))
    exact = {r.category: (r.lines, r.n) for r in enriched.where("productid is not null").groupBy(
        F.col("categoryid").alias("category")).agg(F.count(F.lit(1)).alias("lines"),
                                                  F.count_distinct("userid").alias("n")).collect()}
    got = {r.category: (r.lines, r.buyers) for r in jobs.approx_distinct_buyers_per_category(spark, folder).collect()}
    assert set(got) == set(exact)
    for c, (lines, n) in exact.items():
        assert got[c][0] == lines
        assert abs(got[c][1] - n) <= max(1, round(0.05 * n))


def test_view_quantiles(spark, folder):
    t = TableFolder(spark, folder)
    counts = marts.view_counts(t.read("view_data", VIEW_DATA), t.read("product_category", PRODUCT_CATEGORY))
    per_category = {}
    for r in counts.where("productid is not null").collect():
        per_category.setdefault(r.category, []).append(r.view_count)
    for r in jobs.approx_product_view_quantiles(spark, folder).collect():
        values = sorted(per_category[r.category])
        n = len(values)
        assert (r.products, r.max_views) == (n, values[-1])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = 0.01 * n + 1
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= slack for p in positions)


def test_approx_top_within_bounds(spark, folder):
    exact = {(r.productid, r.category): r.view_count for r in jobs.ranked_views(spark, folder).collect()}
    tenth = {}
    for r in jobs.ranked_views(spark, folder).where("rn <= 10").collect():
        tenth[r.category] = min(tenth.get(r.category, r.view_count), r.view_count)
    got = jobs.approx_most_viewed_products(spark, folder).collect()
    for r in got:
        true = exact[(r.productid, r.category)]
        assert abs(r.view_count - true) <= 0.01 * true
        assert true >= 0.98 * tenth[r.category]
