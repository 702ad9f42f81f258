"""Every query as a job over a folder of named Parquet tables.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds the input
tables as ``<name>.parquet``. Read-only queries return their lazy result. Jobs
that write (loads, marts, rewrites, streams) write into a fresh run folder under
the shared folder named by ``spark.checkpoint.dir``, seeded with the input
folder's tables without copying them, and return what they wrote, read back.
With ``warehouse``, a folder on shared storage, they write there instead, and later
runs go on from its tables and cursors.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators.cursors import read_cursor
from shoplytics.plans import audits, backfill, changes, customers, daily, erasure, estimates, forecast, loads, marts, reports
from shoplytics.plans import messages as message_plans
from shoplytics.schemas import (
    LOAD_CURSORS,
    MESSAGE,
    MOST_VIEWED,
    ORDER_EVENT,
    ORDER_DATA,
    ORDER_ENVELOPE,
    PRODUCT_CATEGORY,
    VIEW_DATA,
    VIEW_ENVELOPE,
    VIEW_EVENT,
)
from shoplytics.session import new_run_dir
from shoplytics.sources.events import read_order_events, read_view_events
from shoplytics.sources.tables import TableFolder, Warehouse
from shoplytics.sources.topics import write_messages
from shoplytics.streaming import aggregates as stream_aggregates
from shoplytics.streaming import ingest as stream_ingest
from shoplytics.streaming import loads as stream_loads


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def _views_and_catalogue(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return t.read("view_data", VIEW_DATA), t.read("product_category", PRODUCT_CATEGORY)


def _orders_and_catalogue(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return t.read("order_data", ORDER_DATA), t.read("product_category", PRODUCT_CATEGORY)


# -- marts and their source relations ---------------------------------------
def _publish_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Replace the mart table in full; return the mart, in its order.

    The sorted mart is checkpointed once; the table is written from that
    checkpoint and the same checkpoint is returned, so nothing is computed twice.
    """
    wh = Warehouse(spark, f"{new_run_dir(spark, name)}/warehouse")
    done = mart.checkpoint(eager=True)
    wh.replace(name, done)
    return done


def _publish_view(spark: SparkSession, name: str, view: DataFrame) -> DataFrame:
    """Publish ``view`` under ``name``, replacing the previous one."""
    view.createOrReplaceTempView(name)
    return spark.table(name)


def most_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most viewed products per category; replaces the mart table and returns it in order."""
    return _publish_mart(spark, "most_viewed_products", marts.most_viewed_products(*_views_and_catalogue(spark, tables_dir)))


def most_viewed_products_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most viewed products per category within each traffic source."""
    return marts.most_viewed_products_by_source(*_views_and_catalogue(spark, tables_dir))


def ranked_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's view count and rank in each category, published as the ``ranked_views`` view."""
    return _publish_view(spark, "ranked_views", marts.ranked_views(*_views_and_catalogue(spark, tables_dir)))


def enriched_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct view rows with their categories, the source of the view marts."""
    return marts.enriched_views(*_views_and_catalogue(spark, tables_dir))


def most_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most bought products per category, ranked by order lines; replaces the mart table."""
    return _publish_mart(spark, "most_bought_products", marts.most_bought_products(*_orders_and_catalogue(spark, tables_dir)))


def most_bought_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most bought products per category, ranked by units."""
    return marts.most_bought_products(*_orders_and_catalogue(spark, tables_dir), by="units")


def most_bought_products_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bought mart when every order line meets every category; replaces the mart table."""
    mart = marts.most_bought_products_as_written(*_orders_and_catalogue(spark, tables_dir))
    return _publish_mart(spark, "most_bought_products", mart)


def ranked_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's units and rank by lines in each category, published as ``ranked_purchases``."""
    return _publish_view(spark, "ranked_purchases", marts.ranked_purchases(*_orders_and_catalogue(spark, tables_dir)))


def ranked_purchases_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked purchases when every order line meets every category, uncut."""
    return marts.ranked_purchases_as_written(*_orders_and_catalogue(spark, tables_dir))


def enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines with their categories, the source of the purchase marts."""
    return marts.enriched_orders(*_orders_and_catalogue(spark, tables_dir))


def enriched_orders_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines, each line with a product paired with every category."""
    return marts.enriched_orders_as_written(*_orders_and_catalogue(spark, tables_dir))


def category_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category name with the number inside it, used to sort the marts."""
    return marts.category_numbers(_tables(spark, tables_dir).read("product_category", PRODUCT_CATEGORY))


def multi_category_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the catalogue places in two or more categories."""
    return marts.multi_category_products(_tables(spark, tables_dir).read("product_category", PRODUCT_CATEGORY))


# -- landing and loads -------------------------------------------------------
def _warehouse(spark: SparkSession, tables_dir: str, job: str, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or new_run_dir(spark, job), seed=_tables(spark, tables_dir))


def _landing(spark, tables_dir, feed: loads.Feed) -> DataFrame:
    schema = ORDER_ENVELOPE if feed is loads.ORDERS else VIEW_ENVELOPE
    return _tables(spark, tables_dir).read(feed.landing, schema)


def _landed(wh: Warehouse, feed: loads.Feed) -> DataFrame:
    """The landing table that a job with a lasting warehouse loads from: without the users erased there."""
    return wh.read(feed.landing, feed.envelope)


def latest_order_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order landing table as an upserting store shows it: one row per message id."""
    return loads.latest_landing(_landing(spark, tables_dir, loads.ORDERS), loads.ORDERS)


def latest_view_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view landing table as an upserting store shows it: one row per message id."""
    return loads.latest_landing(_landing(spark, tables_dir, loads.VIEWS), loads.VIEWS)


def _rebuild(spark, tables_dir, feed: loads.Feed, job: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, job)
    wh.replace(feed.facts, loads.flatten_all(_landing(spark, tables_dir, feed), feed))
    return wh.read(feed.facts, feed.fact_schema)


def flatten_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild of the order fact table from every visible landed order."""
    return _rebuild(spark, tables_dir, loads.ORDERS, "flatten_orders")


def flatten_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild of the view fact table from every visible landed view."""
    return _rebuild(spark, tables_dir, loads.VIEWS, "flatten_views")


def _rejects(spark, tables_dir, feed: loads.Feed, job: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, job)
    rejects = loads.load_rejects(_landing(spark, tables_dir, feed), feed)
    wh.replace(feed.rejects, rejects)
    return spark.read.schema(rejects.schema).parquet(wh.snapshot_path(feed.rejects))


def order_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed orders that give no order line, with the reason; written as a rejects table."""
    return _rejects(spark, tables_dir, loads.ORDERS, "order_load_rejects")


def view_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed views that give no view row, with the reason; written as a rejects table."""
    return _rejects(spark, tables_dir, loads.VIEWS, "view_load_rejects")


def next_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the stored cursor and what the next incremental load would append and store."""
    cursors = _tables(spark, tables_dir).read("load_cursors", LOAD_CURSORS)
    per_feed = [loads.next_cursor(spark, _landing(spark, tables_dir, f), cursors, f) for f in (loads.ORDERS, loads.VIEWS)]
    return per_feed[0].unionByName(per_feed[1])


def _load(spark, tables_dir, feed: loads.Feed, job: str, root: str | None) -> DataFrame:
    wh = _warehouse(spark, tables_dir, job, root)
    result = loads.incremental_load(wh, _landed(wh, feed), feed)
    appended = wh.read_batches(feed.facts, feed.fact_schema, result.batch)
    return appended if appended is not None else spark.createDataFrame([], feed.fact_schema)


def load_orders(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Incremental order load: appends lines above the cursor, advances it, returns the appended lines."""
    return _load(spark, tables_dir, loads.ORDERS, "load_orders", warehouse)


def load_views(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Incremental view load: appends rows above the cursor, advances it, returns the appended rows."""
    return _load(spark, tables_dir, loads.VIEWS, "load_views", warehouse)


def replay_loads_orders(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Catch-up of the order feed one UTC day at a time; one row per run."""
    wh = _warehouse(spark, tables_dir, "replay_loads_orders", warehouse)
    runs = loads.replay_load(wh, _landed(wh, loads.ORDERS), loads.ORDERS)
    return runs.withColumnRenamed("rows", "lines")


def replay_loads_views(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Catch-up of the view feed one UTC day at a time; one row per run."""
    wh = _warehouse(spark, tables_dir, "replay_loads_views", warehouse)
    return loads.replay_load(wh, _landed(wh, loads.VIEWS), loads.VIEWS)


def refresh_marts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily refresh: load both feeds, then rebuild both marts and publish their ranked views."""
    wh = _warehouse(spark, tables_dir, "refresh_marts", warehouse)
    t = _tables(spark, tables_dir)
    return loads.refresh_marts(
        wh, _landed(wh, loads.ORDERS), _landed(wh, loads.VIEWS),
        t.read("product_category", PRODUCT_CATEGORY),
    )


def run_daily_loads(spark: SparkSession, tables_dir: str, warehouse: str | None = None, until: str | None = None) -> DataFrame:
    """Daily runs of both feeds from the broker's records, up to the day ``until`` (``2026-01-31``); one row per run.

    The warehouse starts empty. With ``warehouse`` the next call goes on after the last day that was run.
    """
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "run_daily_loads"))
    last = dt.date.fromisoformat(until) if until else None
    orders, views = (daily.run_daily(wh, _messages(spark, tables_dir), feed, last) for feed in (loads.ORDERS, loads.VIEWS))
    return orders.unionByName(views)


def messages_to_marts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The whole run from broker to marts: land both topics, load what was landed above the cursors, rebuild both marts.

    Landing tables start empty; fact tables and cursors go on from the input folder's.
    """
    root = warehouse or new_run_dir(spark, "messages_to_marts")
    wh = Warehouse(spark, root, seed=TableFolder(spark, tables_dir, ("order_data", "view_data", "load_cursors")))
    for feed in ("orders", "views"):
        stream_ingest.ingest_feed(spark, _tables(spark, tables_dir).path("messages"), feed, wh, f"{root}/checkpoints/{feed}")
    return loads.refresh_marts(wh, *(stream_ingest.landed(wh, feed) for feed in ("orders", "views")), _tables(spark, tables_dir).read("product_category", PRODUCT_CATEGORY))


def backfill_missed_facts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the rows of both feeds that arrived too late for the cursor; one row per message that gained some."""
    wh = _warehouse(spark, tables_dir, "backfill_missed_facts", warehouse)
    orders, views = (backfill.backfill_missed(wh, _landed(wh, feed), feed) for feed in (loads.ORDERS, loads.VIEWS))
    return orders.unionByName(views)


def recover_unreadable_events(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the rows of orders and views that loads reject only for None, True or False in their payload; returns them."""
    wh = _warehouse(spark, tables_dir, "recover_unreadable_events", warehouse)
    return backfill.both_feeds(*(backfill.recover_unreadable(wh, _landed(wh, feed), feed) for feed in (loads.ORDERS, loads.VIEWS)))


def publish_mart_changes(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh both marts and publish only the products added, removed or with a new amount."""
    wh = _warehouse(spark, tables_dir, "publish_mart_changes", warehouse)
    catalogue = _tables(spark, tables_dir).read("product_category", PRODUCT_CATEGORY)
    return changes.publish_changes(wh, _landed(wh, loads.ORDERS), _landed(wh, loads.VIEWS), catalogue)


def erase_users(spark: SparkSession, tables_dir: str, warehouse: str | None = None, users: tuple[str, ...] = ("900000001",)) -> DataFrame:
    """Erase users, by default the crawler account, from landing and fact tables; rows removed and kept per table."""
    return erasure.erase_users(_warehouse(spark, tables_dir, "erase_users", warehouse), users)


def event_files_to_facts(spark: SparkSession, events_dir: str, warehouse: str | None = None, clock: int | None = None) -> DataFrame:
    """Send the JSON lines in ``order_events`` and ``view_events`` as messages, land these and load them; returns all facts.

    Every message is stamped with ``clock`` (epoch seconds, by default now). A later call with
    the same warehouse and clock adds nothing. Of different events with one message id, one counts.
    """
    root = warehouse or new_run_dir(spark, "event_files_to_facts")
    wh, clock = Warehouse(spark, root), int(time.time()) if clock is None else clock
    write_messages(message_plans.order_messages(read_order_events(spark, f"{events_dir}/order_events"), clock), f"{root}/topic")
    write_messages(message_plans.view_messages(read_view_events(spark, f"{events_dir}/view_events"), clock), f"{root}/topic")
    for feed in loads.FEEDS.values():
        stream_ingest.ingest_feed(spark, f"{root}/topic", feed.name, wh, f"{root}/checkpoints/{feed.name}")
        loads.incremental_load(wh, stream_ingest.landed(wh, feed.name), feed)
    return backfill.both_feeds(*(wh.read(feed.facts, feed.fact_schema) for feed in (loads.ORDERS, loads.VIEWS)))


def dedupe_order_data(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the order fact table by its distinct rows."""
    return loads.dedupe_facts(_warehouse(spark, tables_dir, "dedupe_order_data", warehouse), loads.ORDERS)


def dedupe_view_data(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the view fact table by its distinct rows."""
    return loads.dedupe_facts(_warehouse(spark, tables_dir, "dedupe_view_data", warehouse), loads.VIEWS)


# -- reports ---------------------------------------------------------------
def _facts(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return t.read("view_data", VIEW_DATA), t.read("order_data", ORDER_DATA), t.read("product_category", PRODUCT_CATEGORY)


def view_to_purchase_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: distinct views, order lines, units and lines per view."""
    views, orders, _ = _facts(spark, tables_dir)
    return reports.view_to_purchase_conversion(views, orders)


def category_views_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, viewers and viewed products per category and UTC day."""
    return reports.category_views_daily(*_views_and_catalogue(spark, tables_dir))


def category_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines, units and buyers per category and UTC day."""
    return reports.category_sales_daily(*_orders_and_catalogue(spark, tables_dir))


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected units of each product in the coming week, and in four past weeks beside what was ordered."""
    t = _tables(spark, tables_dir)
    return forecast.forecast_demand(t.read("order_data", ORDER_DATA), read_cursor(t.read("load_cursors", LOAD_CURSORS), "orders"))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: views, viewed products, orders, lines, units, first and last activity."""
    views, orders, _ = _facts(spark, tables_dir)
    return reports.user_activity(views, orders)


def order_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: message ids, distinct lines, products, units and first stamp."""
    return reports.order_summaries(_tables(spark, tables_dir).read("order_data", ORDER_DATA))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: viewed and bought products, views, order lines and units."""
    return reports.category_summary(*_facts(spark, tables_dir))


def category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by views and by units."""
    return reports.category_ranking(*_facts(spark, tables_dir))


def daily_most_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most viewed products per category and UTC day."""
    return reports.daily_most_viewed_products(*_views_and_catalogue(spark, tables_dir))


def top_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty users with the most distinct views and their share of all views."""
    return reports.top_viewers(_tables(spark, tables_dir).read("view_data", VIEW_DATA))


def source_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each traffic source's share of the views of each category."""
    return reports.source_mix_by_category(*_views_and_catalogue(spark, tables_dir))


def bought_together_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs held together by at least three orders."""
    return reports.bought_together_pairs(_tables(spark, tables_dir).read("order_data", ORDER_DATA))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, parted by 30 minutes without a view, and the orders they led to."""
    views, orders, _ = _facts(spark, tables_dir)
    return customers.user_sessions(views, orders)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in a month, how many are active in each later one."""
    views, orders, _ = _facts(spark, tables_dir)
    return customers.user_retention(views, orders)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each buyer that others combine with what the buyer has."""
    return customers.recommend_products(_tables(spark, tables_dir).read("order_data", ORDER_DATA))


def view_to_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the share of views followed within seven days by an order of the same product."""
    views, orders, _ = _facts(spark, tables_dir)
    return reports.view_to_order_attribution(views, orders)


# -- audits ----------------------------------------------------------------
def check_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, repeated keys, unknown products and invalid stamps in the marts' source tables."""
    return audits.check_sources(*_facts(spark, tables_dir))


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids in views or orders that the catalogue does not know, with their use."""
    return audits.unknown_products(*_facts(spark, tables_dir))


def duplicate_landing_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids landed more than once, per feed: exact replays versus re-sends."""
    return audits.duplicate_landing_messages(
        _landing(spark, tables_dir, loads.ORDERS), _landing(spark, tables_dir, loads.VIEWS))


def _reconcile(spark, tables_dir, feed: loads.Feed) -> DataFrame:
    t = _tables(spark, tables_dir)
    cursor = read_cursor(t.read("load_cursors", LOAD_CURSORS), feed.name)
    return audits.reconcile_facts(_landing(spark, tables_dir, feed), t.read(feed.facts, feed.fact_schema), feed, cursor)


def reconcile_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day up to the cursor: order lines landed, loaded, missing and extra."""
    return _reconcile(spark, tables_dir, loads.ORDERS)


def reconcile_view_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day up to the cursor: view rows landed, loaded, missing and extra."""
    return _reconcile(spark, tables_dir, loads.VIEWS)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected broker records per topic, partition, UTC day and reason."""
    return audits.quarantine_summary(_tables(spark, tables_dir).read("messages", MESSAGE))


def load_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next load of each feed would take, per UTC day of the stamp."""
    t = _tables(spark, tables_dir)
    cursors = t.read("load_cursors", LOAD_CURSORS)
    per_feed = [
        audits.load_backlog_by_day(_landing(spark, tables_dir, f), f, read_cursor(cursors, f.name))
        for f in (loads.ORDERS, loads.VIEWS)
    ]
    return per_feed[0].unionByName(per_feed[1])


def feed_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, accepted and late records, and the greatest lag."""
    return audits.feed_lag_by_partition(_tables(spark, tables_dir).read("messages", MESSAGE))


# -- estimates -------------------------------------------------------------
def approx_most_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most viewed products per category from sketch-estimated counts."""
    return estimates.approx_most_viewed_products(*_views_and_catalogue(spark, tables_dir))


def approx_distinct_viewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per product."""
    return estimates.approx_distinct_viewers_per_product(_tables(spark, tables_dir).read("view_data", VIEW_DATA))


def approx_distinct_buyers_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lines and estimated distinct buyers per category."""
    return estimates.approx_distinct_buyers_per_category(*_orders_and_catalogue(spark, tables_dir))


def approx_product_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: product count, greatest view count and estimated p50, p90, p99."""
    return estimates.approx_product_view_quantiles(*_views_and_catalogue(spark, tables_dir))


# -- messages --------------------------------------------------------------
def _messages(spark, tables_dir) -> DataFrame:
    return _tables(spark, tables_dir).read("messages", MESSAGE)


def validate_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order topic record judged: accepted, or the first reason it is rejected."""
    return message_plans.validate_messages(_messages(spark, tables_dir), "orders")


def validate_view_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view topic record judged: accepted, or the first reason it is rejected."""
    return message_plans.validate_messages(_messages(spark, tables_dir), "views")


def decode_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted order topic records as six envelope columns."""
    return message_plans.decode_messages(_messages(spark, tables_dir), "orders")


def decode_view_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted view topic records as six envelope columns."""
    return message_plans.decode_messages(_messages(spark, tables_dir), "views")


def _publish(spark, tables_dir, job, events: DataFrame, build) -> DataFrame:
    topic_dir = f"{new_run_dir(spark, job)}/topic"
    write_messages(build(events), topic_dir)
    return spark.read.parquet(topic_dir).select("topic", "value")


def publish_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the order event file to a topic folder, stamped with the current clock."""
    events = _tables(spark, tables_dir).read("order_events", ORDER_EVENT)
    return _publish(spark, tables_dir, "publish_orders", events, message_plans.order_messages)


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the view event file to a topic folder, stamped with the current clock."""
    events = _tables(spark, tables_dir).read("view_events", VIEW_EVENT)
    return _publish(spark, tables_dir, "publish_views", events, message_plans.view_messages)


def resend_misrouted_messages(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Send messages found on the wrong topic to the right one, each once; returns those sent now."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "resend_misrouted_messages"))
    return message_plans.resend_misrouted(wh, _messages(spark, tables_dir), f"{wh.root}/topic")


# -- streams ---------------------------------------------------------------
def _ingest(spark, tables_dir, feed: str) -> DataFrame:
    run = new_run_dir(spark, f"ingest_{feed}")
    wh = Warehouse(spark, f"{run}/warehouse")
    stream_ingest.ingest_feed(spark, _tables(spark, tables_dir).path("messages"), feed, wh, f"{run}/checkpoint")
    return stream_ingest.visible_landing(wh, feed)


def ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order topic into the landing table and quarantine; returns the visible landing."""
    return _ingest(spark, tables_dir, "orders")


def ingest_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the view topic into the landing table and quarantine; returns the visible landing."""
    return _ingest(spark, tables_dir, "views")


def scheduled_ingest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of the five-minute schedule: orders for up to 60 s, views for up to 30 s."""
    run = new_run_dir(spark, "scheduled_ingest_runs")
    wh = Warehouse(spark, f"{run}/warehouse")
    return stream_ingest.scheduled_ingest(spark, _tables(spark, tables_dir).path("messages"), wh, f"{run}/checkpoints")


def _stream_load(spark, tables_dir, feed: loads.Feed) -> DataFrame:
    run = new_run_dir(spark, f"stream_load_{feed.name}")
    wh = Warehouse(spark, f"{run}/warehouse", seed=_tables(spark, tables_dir))
    stream_loads.stream_load(spark, _tables(spark, tables_dir).path(feed.landing), feed, wh, f"{run}/checkpoint")
    streamed = wh.read_batches(feed.facts, feed.fact_schema)
    return streamed if streamed is not None else spark.createDataFrame([], feed.fact_schema)


def stream_load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed order row into order lines exactly once; returns the streamed lines."""
    return _stream_load(spark, tables_dir, loads.ORDERS)


def stream_load_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed view row into view rows exactly once; returns the streamed rows."""
    return _stream_load(spark, tables_dir, loads.VIEWS)


def stream_most_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed views into the fact table and keep the most viewed mart current."""
    run = new_run_dir(spark, "stream_most_viewed_products")
    t = _tables(spark, tables_dir)
    wh = Warehouse(spark, f"{run}/warehouse", seed=t)
    stream_loads.stream_most_viewed(spark, t.path("view_landing"), loads.VIEWS,
                                    t.read("product_category", PRODUCT_CATEGORY), wh, f"{run}/checkpoint")
    return wh.read("most_viewed_products", MOST_VIEWED)


def _stream_aggregate(spark, tables_dir, job, run_aggregate, with_catalogue: bool, landing: str) -> DataFrame:
    run = new_run_dir(spark, job)
    t = _tables(spark, tables_dir)
    wh = Warehouse(spark, f"{run}/warehouse")
    args = [spark, t.path(landing)]
    if with_catalogue:
        args.append(t.read("product_category", PRODUCT_CATEGORY))
    return run_aggregate(*args, wh, f"{run}/checkpoint")


def stream_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running view counts per product and category over the landing stream."""
    return _stream_aggregate(spark, tables_dir, "stream_view_counts", stream_aggregates.stream_view_counts,
                             True, "view_landing")


def stream_hourly_category_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running views per category and UTC hour of the stamp, late rows included."""
    return _stream_aggregate(spark, tables_dir, "stream_hourly_category_views",
                             stream_aggregates.stream_hourly_category_views, True, "view_landing")


def stream_order_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running order lines and units per product over the landing stream."""
    return _stream_aggregate(spark, tables_dir, "stream_order_units", stream_aggregates.stream_order_units,
                             False, "order_landing")
