"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import collections
import os

import duckdb
import pytest

from shoplytics import jobs
from shoplytics.plans import audits, customers, loads, marts, reports
from shoplytics.plans import messages as message_plans
from shoplytics.streaming import aggregates as stream_aggregates
from shoplytics.streaming import ingest as stream_ingest
from shoplytics.streaming import loads as stream_loads

TABLES = ["order_events", "view_events", "messages", "order_landing", "view_landing", "order_data", "view_data",
          "product_category", "load_cursors"]

CASES = {
    "most_viewed_products": marts.MOST_VIEWED_PRODUCTS_SQL,
    "most_viewed_products_by_source": marts.MOST_VIEWED_PRODUCTS_BY_SOURCE_SQL,
    "ranked_views": marts.RANKED_VIEWS_SQL,
    "enriched_views": marts.ENRICHED_VIEWS_SQL,
    "most_bought_products": marts.MOST_BOUGHT_PRODUCTS_SQL,
    "most_bought_products_by_units": marts.MOST_BOUGHT_PRODUCTS_BY_UNITS_SQL,
    "most_bought_products_as_written": marts.MOST_BOUGHT_PRODUCTS_AS_WRITTEN_SQL,
    "ranked_purchases": marts.RANKED_PURCHASES_SQL,
    "ranked_purchases_as_written": marts.RANKED_PURCHASES_AS_WRITTEN_SQL,
    "enriched_orders": marts.ENRICHED_ORDERS_SQL,
    "enriched_orders_as_written": marts.ENRICHED_ORDERS_AS_WRITTEN_SQL,
    "category_numbers": marts.CATEGORY_NUMBERS_SQL,
    "multi_category_products": marts.MULTI_CATEGORY_PRODUCTS_SQL,
    "view_to_purchase_conversion": reports.VIEW_TO_PURCHASE_CONVERSION_SQL,
    "category_views_daily": reports.CATEGORY_VIEWS_DAILY_SQL,
    "category_sales_daily": reports.CATEGORY_SALES_DAILY_SQL,
    "user_activity": reports.USER_ACTIVITY_SQL,
    "order_summaries": reports.ORDER_SUMMARIES_SQL,
    "category_summary": reports.CATEGORY_SUMMARY_SQL,
    "category_ranking": reports.CATEGORY_RANKING_SQL,
    "daily_most_viewed_products": reports.DAILY_MOST_VIEWED_PRODUCTS_SQL,
    "top_viewers": reports.TOP_VIEWERS_SQL,
    "source_mix_by_category": reports.SOURCE_MIX_BY_CATEGORY_SQL,
    "bought_together_pairs": reports.BOUGHT_TOGETHER_PAIRS_SQL,
    "view_to_order_attribution": reports.VIEW_TO_ORDER_ATTRIBUTION_SQL,
    "user_sessions": customers.USER_SESSIONS_SQL,
    "user_retention": customers.USER_RETENTION_SQL,
    "recommend_products": customers.RECOMMEND_PRODUCTS_SQL,
    "check_sources": audits.CHECK_SOURCES_SQL,
    "unknown_products": audits.UNKNOWN_PRODUCTS_SQL,
    "duplicate_landing_messages": audits.DUPLICATE_LANDING_MESSAGES_SQL,
    "latest_order_landing": loads.LATEST_ORDER_LANDING_SQL,
    "latest_view_landing": loads.LATEST_VIEW_LANDING_SQL,
    "flatten_orders": loads.FLATTEN_ORDERS_SQL,
    "flatten_views": loads.FLATTEN_VIEWS_SQL,
    "load_orders": loads.LOAD_ORDERS_SQL,
    "load_views": loads.LOAD_VIEWS_SQL,
    "order_load_rejects": loads.ORDER_LOAD_REJECTS_SQL,
    "view_load_rejects": loads.VIEW_LOAD_REJECTS_SQL,
    "next_cursors": loads.NEXT_CURSORS_SQL,
    "stream_load_orders": stream_loads.STREAM_LOAD_ORDERS_SQL,
    "stream_load_views": stream_loads.STREAM_LOAD_VIEWS_SQL,
    "stream_most_viewed_products": stream_loads.STREAM_MOST_VIEWED_PRODUCTS_SQL,
    "stream_view_counts": stream_aggregates.STREAM_VIEW_COUNTS_SQL,
    "stream_hourly_category_views": stream_aggregates.STREAM_HOURLY_CATEGORY_VIEWS_SQL,
    "stream_order_units": stream_aggregates.STREAM_ORDER_UNITS_SQL,
    "dedupe_order_data": loads.DEDUPE_ORDER_DATA_SQL,
    "dedupe_view_data": loads.DEDUPE_VIEW_DATA_SQL,
    "refresh_marts": loads.REFRESH_MARTS_SQL,
    "replay_loads_orders": loads.REPLAY_LOADS_ORDERS_SQL,
    "replay_loads_views": loads.REPLAY_LOADS_VIEWS_SQL,
    "load_backlog_by_day": audits.LOAD_BACKLOG_BY_DAY_SQL,
    "reconcile_order_facts": audits.RECONCILE_ORDER_FACTS_SQL,
    "reconcile_view_facts": audits.RECONCILE_VIEW_FACTS_SQL,
    "validate_order_messages": message_plans.VALIDATE_ORDER_MESSAGES_SQL,
    "validate_view_messages": message_plans.VALIDATE_VIEW_MESSAGES_SQL,
    "decode_order_messages": message_plans.DECODE_ORDER_MESSAGES_SQL,
    "decode_view_messages": message_plans.DECODE_VIEW_MESSAGES_SQL,
    "ingest_orders": stream_ingest.INGEST_ORDERS_SQL,
    "ingest_views": stream_ingest.INGEST_VIEWS_SQL,
    "feed_lag_by_partition": audits.FEED_LAG_BY_PARTITION_SQL,
    "quarantine_summary": audits.QUARANTINE_SUMMARY_SQL,
}
ORDERED = {"most_viewed_products", "most_bought_products", "most_bought_products_by_units",
           "most_bought_products_as_written", "replay_loads_orders", "replay_loads_views"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


_connections = {}


def _duck(folder):
    if folder not in _connections:
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
        _connections[folder] = con
    return _connections[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, tables).collect()]
    expected = [tuple(_norm(x) for x in r) for r in _duck(tables).sql(CASES[name]).fetchall()]
    assert collections.Counter(got) == collections.Counter(expected)
    if name in ORDERED:
        assert got == expected
