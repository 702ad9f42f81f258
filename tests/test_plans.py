"""Plan shape: the physical plans Spark picks for the marts and loads."""

import re

import pytest

from shoplytics import jobs
from shoplytics.plans import marts, reports
from shoplytics.schemas import ORDER_DATA, PRODUCT_CATEGORY, VIEW_DATA
from shoplytics.sources.tables import TableFolder


def _lazy(spark, folder, name):
    """The lazy plan of a query (jobs that write return their written result instead)."""
    t = TableFolder(spark, folder)
    views, orders, cat = t.read("view_data", VIEW_DATA), t.read("order_data", ORDER_DATA), t.read(
        "product_category", PRODUCT_CATEGORY)
    plans = {
        "most_viewed_products": lambda: marts.most_viewed_products(views, cat),
        "most_bought_products": lambda: marts.most_bought_products(orders, cat),
        "most_bought_products_as_written": lambda: marts.most_bought_products_as_written(orders, cat),
        "ranked_views": lambda: marts.ranked_views(views, cat),
        "ranked_purchases": lambda: marts.ranked_purchases(orders, cat),
        "daily_most_viewed_products": lambda: reports.daily_most_viewed_products(views, cat),
    }
    return plans[name]() if name in plans else getattr(jobs, name)(spark, folder)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


MARTS = ["most_viewed_products", "most_bought_products", "most_bought_products_by_units",
         "most_bought_products_as_written", "daily_most_viewed_products", "most_viewed_products_by_source"]


@pytest.mark.parametrize("name", MARTS)
def test_marts_cut_with_a_group_limit(spark, sf001, name):
    plan = _optimized(_lazy(spark, sf001, name))
    assert "WindowGroupLimit" in plan


READ_ONLY = MARTS + ["ranked_views", "ranked_purchases", "ranked_purchases_as_written", "enriched_views",
                     "enriched_orders", "enriched_orders_as_written", "view_to_purchase_conversion",
                     "category_views_daily", "category_sales_daily", "user_activity", "order_summaries",
                     "category_summary", "category_ranking", "top_viewers", "source_mix_by_category",
                     "bought_together_pairs", "view_to_order_attribution", "unknown_products",
                     "duplicate_landing_messages", "reconcile_order_facts", "feed_lag_by_partition",
                     "validate_order_messages", "decode_view_messages", "latest_order_landing",
                     "approx_distinct_viewers_per_product", "approx_product_view_quantiles", "next_cursors"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_rows_nor_pair_loops(spark, sf001, name):
    plan = _plan(_lazy(spark, sf001, name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(_lazy(spark, sf001, "most_viewed_products"))
    assert "ReadSchema: struct<productid:string,categoryid:string>" in plan
    plan = _plan(jobs.order_summaries(spark, sf001))
    assert "PushedFilters: [IsNotNull(orderid)]" in plan


def test_cursor_filter_runs_before_the_shuffle(spark, sf001):
    plan = _optimized(jobs.next_cursors(spark, sf001))
    aggregate_at = plan.index("Aggregate [messageid")
    assert plan.find("> 1780228810", aggregate_at) > aggregate_at


LARGE_TABLES = ("order_data", "view_data", "order_landing", "view_landing", "messages")


@pytest.mark.parametrize("name", READ_ONLY + ["load_backlog_by_day", "quarantine_summary", "reconcile_view_facts"])
def test_large_tables_are_scanned_once(spark, sf001, name):
    df = _lazy(spark, sf001, name)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    scans = re.findall(r"InMemoryFileIndex\(\d+ paths\)\[file:[^\]]*/([a-z_]+)\.parquet", plan)
    for table in LARGE_TABLES:
        assert scans.count(table) <= 1, (table, scans.count(table))


def test_catalogue_broadcast_only_under_the_size_threshold(spark, sf001):
    small = _lazy(spark, sf001, "most_viewed_products")
    small_rows = [tuple(r) for r in small.collect()]
    assert "BroadcastHashJoin" in _plan(small)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        large = _lazy(spark, sf001, "most_viewed_products")
        large_rows = [tuple(r) for r in large.collect()]
        plan = _plan(large)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert large_rows == small_rows
