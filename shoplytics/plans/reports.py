"""Reports over the fact tables: products, categories, users, orders and sources.

"Distinct rows" means rows equal in every column, NULLs equal: retried loads
leave exact copies in the fact tables and no report may count them twice.
Product and user ids compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.epoch import epoch_seconds, utc_day, within_calendar
from shoplytics.operators.ranking import number_within, top_within
from shoplytics.plans.marts import enriched_orders, enriched_views
from shoplytics.session import work_root
from shoplytics.schemas import ORDER_DATA_COLUMNS, VIEW_DATA_COLUMNS

ATTRIBUTION_WINDOW_SECONDS = 7 * 24 * 3600


def _distinct_views(view_data: DataFrame) -> DataFrame:
    return view_data.select(*VIEW_DATA_COLUMNS).distinct()


def _distinct_lines(order_data: DataFrame) -> DataFrame:
    return order_data.select(*ORDER_DATA_COLUMNS).distinct()


def _dated(df: DataFrame) -> DataFrame:
    """Rows with a valid stamp that has a calendar day, with ``_epoch`` and ``day``."""
    e = epoch_seconds("timestamp")
    return df.withColumn("_epoch", e).where(within_calendar("_epoch")).withColumn("day", utc_day("_epoch"))


def view_to_purchase_conversion(view_data: DataFrame, order_data: DataFrame) -> DataFrame:
    """Per product: distinct views, distinct order lines with a quantity, units, lines per view."""
    views = (
        _distinct_views(view_data).where(F.col("productid").isNotNull())
        .groupBy("productid").agg(F.count(F.lit(1)).alias("views"))
    )
    orders = (
        _distinct_lines(order_data).where(F.col("productid").isNotNull())
        .groupBy("productid").agg(F.count("quantity").alias("order_lines"), F.sum("quantity").alias("units"))
    )
    both = views.join(orders, "productid", "full")
    v = F.coalesce("views", F.lit(0))
    lines = F.coalesce("order_lines", F.lit(0))
    return both.select(
        "productid", v.alias("views"), lines.alias("order_lines"), "units",
        F.when(v > 0, lines.cast("double") / v).alias("lines_per_view"),
    )


def category_views_daily(view_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Views, distinct viewers and distinct products per category and UTC day."""
    rows = _dated(enriched_views(view_data, catalogue).where(F.col("productid").isNotNull()))
    return rows.groupBy(F.col("categoryid").alias("category"), "day").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("userid").alias("viewers"),
        F.count_distinct("productid").alias("products"),
    )


def category_sales_daily(order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Orders, lines, units and buyers per category and UTC day."""
    rows = _dated(enriched_orders(order_data, catalogue))
    return rows.groupBy(F.col("categoryid").alias("category"), "day").agg(
        F.count_distinct("orderid").alias("orders"),
        F.count("quantity").alias("lines"),
        F.sum("quantity").alias("units"),
        F.count_distinct("userid").alias("buyers"),
    )


def user_activity(view_data: DataFrame, order_data: DataFrame) -> DataFrame:
    """Per user: views, viewed products, orders, lines, units, first and last activity."""
    views = (
        _distinct_views(view_data).where(F.col("userid").isNotNull())
        .withColumn("_epoch", epoch_seconds("timestamp"))
        .groupBy("userid").agg(
            F.count(F.lit(1)).alias("views"), F.count_distinct("productid").alias("viewed_products"),
            F.min("_epoch").alias("_vfirst"), F.max("_epoch").alias("_vlast"),
        )
    )
    orders = (
        _distinct_lines(order_data).where(F.col("userid").isNotNull())
        .withColumn("_epoch", epoch_seconds("timestamp"))
        .groupBy("userid").agg(
            F.count_distinct("orderid").alias("orders"), F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"), F.min("_epoch").alias("_ofirst"), F.max("_epoch").alias("_olast"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return views.join(orders, "userid", "full").select(
        "userid",
        F.coalesce("views", zero).alias("views"),
        F.coalesce("viewed_products", zero).alias("viewed_products"),
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("lines", zero).alias("lines"),
        "units",
        F.least("_vfirst", "_ofirst").alias("first_seen"),
        F.greatest("_vlast", "_olast").alias("last_seen"),
    )


def order_summaries(order_data: DataFrame) -> DataFrame:
    """One row per order: message ids, distinct lines, products, units, first stamp."""
    return (
        _distinct_lines(order_data).where(F.col("orderid").isNotNull())
        .withColumn("_epoch", epoch_seconds("timestamp"))
        .groupBy("orderid").agg(
            F.count_distinct("messageid").alias("messageids"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("productid").alias("products"),
            F.sum("quantity").alias("units"),
            F.min("_epoch").alias("first_ts"),
        )
    )


def category_summary(view_data: DataFrame, order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per category: viewed and bought products, views, order lines and units."""
    views = (
        enriched_views(view_data, catalogue).where(F.col("productid").isNotNull())
        .groupBy(F.col("categoryid").alias("category"))
        .agg(F.count_distinct("productid").alias("viewed_products"), F.count(F.lit(1)).alias("views"))
    )
    orders = (
        enriched_orders(order_data, catalogue).where(F.col("productid").isNotNull())
        .groupBy(F.col("categoryid").alias("_category"))
        .agg(F.count_distinct("productid").alias("bought_products"), F.count("quantity").alias("lines"),
             F.sum("quantity").alias("units"))
    )
    zero = F.lit(0).cast("bigint")
    joined = views.join(orders, views["category"].eqNullSafe(orders["_category"]), "full")
    return joined.select(
        F.when(F.col("views").isNotNull(), F.col("category")).otherwise(F.col("_category")).alias("category"),
        F.coalesce("viewed_products", zero).alias("viewed_products"),
        F.coalesce("views", zero).alias("views"),
        F.coalesce("bought_products", zero).alias("bought_products"),
        F.coalesce("lines", zero).alias("lines"),
        "units",
    )


def category_ranking(view_data: DataFrame, order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Categories numbered by views and by units; the window holds one row per category."""
    summary = category_summary(view_data, order_data, catalogue).select("category", "views", "units")
    by_views = Window.orderBy(F.col("views").desc(), F.col("category").asc_nulls_last())
    by_units = Window.orderBy(F.col("units").desc_nulls_last(), F.col("category").asc_nulls_last())
    return summary.select(
        "category", "views", "units",
        F.row_number().over(by_views).alias("view_rank"),
        F.row_number().over(by_units).alias("unit_rank"),
    )


def daily_most_viewed_products(view_data: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed products of each category for each UTC day."""
    counts = (
        _dated(enriched_views(view_data, catalogue))
        .groupBy("day", "productid", "categoryid")
        .agg(F.count("productid").alias("view_count"))
        .withColumnRenamed("categoryid", "category")
    )
    order = [F.col("view_count").desc(), F.col("productid").asc_nulls_last()]
    top = top_within(counts, ["day", "category"], order, n, name="rank")
    return top.select("day", "view_count", "productid", "category", "rank")


def top_viewers(view_data: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most distinct views and their share of all of them.

    Per-user counts (NULL user included) are checkpointed once: the total is a
    scalar subquery over them and the top is a bounded sort (each task keeps
    its best ``n``), so the views are read once and no row meets a join.
    """
    work_root(view_data.sparkSession)
    per_user = (
        _distinct_views(view_data).groupBy("userid").agg(F.count(F.lit(1)).alias("views")).checkpoint(eager=True)
    )
    total = per_user.agg(F.sum("views")).scalar()
    best = per_user.where(F.col("userid").isNotNull()).orderBy(F.col("views").desc(), F.col("userid").asc()).limit(n)
    ranked = number_within(best, [], [F.col("views").desc(), F.col("userid").asc()], name="rank")
    return ranked.select("userid", "views", (F.col("views") / total).cast("double").alias("share"), "rank")


def source_mix_by_category(view_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each source's share of the views of each category."""
    counts = (
        enriched_views(view_data, catalogue).where(F.col("productid").isNotNull())
        .groupBy(F.col("categoryid").alias("category"), "source")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    per_category = Window.partitionBy("category")
    return counts.select(
        "category", "source", "views", (F.col("views") / F.sum("views").over(per_category)).alias("share")
    )


PAIR_CHUNK = 256


def bought_together_pairs(order_data: DataFrame, min_orders: int = 3, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Product pairs held together by at least ``min_orders`` orders.

    Only products held by ``min_orders`` orders can belong to such a pair, so
    baskets are first pruned to those (a semi join against per-product
    support). Each order's remaining products are then cut into hash chunks of
    about ``chunk`` products, and pairs are built per (order, chunk pair): a
    basket of any size is spread over many tasks of bounded work, while an
    ordinary basket stays one chunk. Pair counts pre-aggregate before their
    shuffle. The order-product pairs and their chunk assignment are each
    checkpointed once, so the fact table is scanned once.
    """
    work_root(order_data.sparkSession)
    # The order-product pairs are read by several branches below; a reliable
    # checkpoint scans the fact table once instead of once per branch.
    baskets = (
        order_data.where(F.col("orderid").isNotNull() & F.col("productid").isNotNull())
        .select("orderid", "productid").distinct()
        .checkpoint(eager=True)
    )
    frequent = baskets.groupBy("productid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    kept = baskets.join(frequent.select("productid"), "productid", "left_semi")
    sizes = kept.groupBy("orderid").agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_chunks"))
    placed = kept.join(sizes.where(F.col("_chunks") >= 1), "orderid").withColumn(
        "_chunk", F.pmod(F.xxhash64("productid"), F.col("_chunks")).cast("int")).checkpoint(eager=True)
    others = F.sequence(F.lit(0), F.col("_chunks") - 1)
    a = placed.select("orderid", F.col("productid").alias("product_a"), F.col("_chunk").alias("_ca"),
                      F.explode(others).alias("_cb"))
    b = placed.select("orderid", F.col("productid").alias("product_b"), F.col("_chunk").alias("_cb"),
                      F.explode(others).alias("_ca"))
    pairs = a.join(b, ["orderid", "_ca", "_cb"]).where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def view_to_order_attribution(view_data: DataFrame, order_data: DataFrame,
                              window_seconds: int = ATTRIBUTION_WINDOW_SECONDS) -> DataFrame:
    """Per source: views followed within the window by an order line of the same user and product.

    Stamps are cut into buckets as wide as the window. An order at ``t`` with
    ``v <= t <= v + window`` lies either in the view's bucket at or after ``v``,
    or in the next bucket at or before ``v + window``. So orders are reduced to
    one row per user, product and bucket (latest stamp in the bucket, earliest
    stamp in the next one), and every view joins exactly one such row: no view
    is paired with many orders, and a hot user or product on the view side is
    split by adaptive skew-join handling.
    """
    w = F.lit(window_seconds)
    views = (
        _distinct_views(view_data)
        .withColumn("_t", epoch_seconds("timestamp"))
        .where(F.col("userid").isNotNull() & F.col("productid").isNotNull() & F.col("_t").isNotNull())
        .groupBy("userid", "productid", "source", "_t").agg(F.count(F.lit(1)).alias("_views"))
        .withColumn("_bucket", F.floor(F.col("_t") / w))
    )
    stamps = (
        order_data.where(F.col("quantity").isNotNull())
        .withColumn("_t", epoch_seconds("timestamp"))
        .where(F.col("userid").isNotNull() & F.col("productid").isNotNull() & F.col("_t").isNotNull())
        .groupBy("userid", "productid", F.floor(F.col("_t") / w).alias("_bucket"))
        .agg(F.max("_t").alias("_last"), F.min("_t").alias("_first"))
    )
    none = F.lit(None).cast("bigint")
    # Each bucket row speaks for itself (its latest stamp) and for the bucket
    # before it (its earliest stamp), in one pass over the orders.
    both = F.explode(F.array(
        F.struct(F.col("_bucket").alias("b"), F.col("_last").alias("last"), none.alias("next_first")),
        F.struct((F.col("_bucket") - 1).alias("b"), none.alias("last"), F.col("_first").alias("next_first")),
    ))
    reach = (
        stamps.select("userid", "productid", both.alias("_r"))
        .groupBy("userid", "productid", F.col("_r.b").alias("_bucket"))
        .agg(F.max("_r.last").alias("_last"), F.min("_r.next_first").alias("_next_first"))
    )
    marked = views.join(reach, ["userid", "productid", "_bucket"], "left")
    converted = (F.col("_last") >= F.col("_t")) | (F.col("_next_first") <= F.col("_t") + w)
    return (
        marked.groupBy("source")
        .agg(F.sum("_views").alias("views"),
             F.sum(F.when(converted, F.col("_views")).otherwise(F.lit(0))).alias("converted"))
        .select("source", F.col("views").cast("bigint").alias("views"),
                F.col("converted").cast("bigint").alias("converted"),
                (F.col("converted") / F.col("views")).alias("rate"))
    )


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
def _epoch_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


def _day_sql(e: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({e} / 86400) AS INTEGER))"


_IN_CALENDAR = "BETWEEN -62135596800 AND 253402300799"
_CATALOGUE = "SELECT DISTINCT productid, categoryid FROM product_category WHERE productid IS NOT NULL"
_ENRICHED_VIEWS = f"""SELECT DISTINCT v.event, v.messageid, v.userid, v.productid, v.source, c.categoryid, v.timestamp
  FROM view_data v LEFT JOIN ({_CATALOGUE}) c ON v.productid = c.productid"""
_ENRICHED_ORDERS = f"""SELECT DISTINCT o.event, o.messageid, o.userid, o.orderid, o.productid, o.quantity, c.categoryid,
  o.timestamp FROM order_data o LEFT JOIN ({_CATALOGUE}) c ON o.productid = c.productid"""

VIEW_TO_PURCHASE_CONVERSION_SQL = """
WITH v AS (SELECT productid, count(*) AS views FROM (SELECT DISTINCT * FROM view_data)
           WHERE productid IS NOT NULL GROUP BY productid),
     o AS (SELECT productid, count(quantity) AS order_lines, CAST(sum(quantity) AS BIGINT) AS units
           FROM (SELECT DISTINCT * FROM order_data) WHERE productid IS NOT NULL GROUP BY productid)
SELECT coalesce(v.productid, o.productid) AS productid, coalesce(views, 0) AS views,
       coalesce(order_lines, 0) AS order_lines, units,
       CASE WHEN coalesce(views, 0) > 0 THEN coalesce(order_lines, 0) / views END AS lines_per_view
FROM v FULL OUTER JOIN o ON v.productid = o.productid
"""

CATEGORY_VIEWS_DAILY_SQL = f"""
SELECT categoryid AS category, {_day_sql('e')} AS day, count(*) AS views, count(DISTINCT userid) AS viewers,
       count(DISTINCT productid) AS products
FROM (SELECT *, {_epoch_sql('timestamp')} AS e FROM ({_ENRICHED_VIEWS}))
WHERE productid IS NOT NULL AND e {_IN_CALENDAR}
GROUP BY 1, 2
"""

CATEGORY_SALES_DAILY_SQL = f"""
SELECT categoryid AS category, {_day_sql('e')} AS day, count(DISTINCT orderid) AS orders, count(quantity) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT userid) AS buyers
FROM (SELECT *, {_epoch_sql('timestamp')} AS e FROM ({_ENRICHED_ORDERS}))
WHERE e {_IN_CALENDAR}
GROUP BY 1, 2
"""

USER_ACTIVITY_SQL = f"""
WITH v AS (SELECT userid, count(*) AS views, count(DISTINCT productid) AS viewed_products,
                  min({_epoch_sql('timestamp')}) AS f, max({_epoch_sql('timestamp')}) AS l
           FROM (SELECT DISTINCT * FROM view_data) WHERE userid IS NOT NULL GROUP BY userid),
     o AS (SELECT userid, count(DISTINCT orderid) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
                  min({_epoch_sql('timestamp')}) AS f, max({_epoch_sql('timestamp')}) AS l
           FROM (SELECT DISTINCT * FROM order_data) WHERE userid IS NOT NULL GROUP BY userid)
SELECT coalesce(v.userid, o.userid) AS userid, coalesce(views, 0) AS views, coalesce(viewed_products, 0) AS viewed_products,
       coalesce(orders, 0) AS orders, coalesce(lines, 0) AS lines, units,
       CASE WHEN v.f IS NULL THEN o.f WHEN o.f IS NULL THEN v.f ELSE least(v.f, o.f) END AS first_seen,
       CASE WHEN v.l IS NULL THEN o.l WHEN o.l IS NULL THEN v.l ELSE greatest(v.l, o.l) END AS last_seen
FROM v FULL OUTER JOIN o ON v.userid = o.userid
"""

ORDER_SUMMARIES_SQL = f"""
SELECT orderid, count(DISTINCT messageid) AS messageids, count(*) AS lines, count(DISTINCT productid) AS products,
       CAST(sum(quantity) AS BIGINT) AS units, min({_epoch_sql('timestamp')}) AS first_ts
FROM (SELECT DISTINCT * FROM order_data) WHERE orderid IS NOT NULL GROUP BY orderid
"""

CATEGORY_SUMMARY_SQL = f"""
WITH v AS (SELECT categoryid AS category, count(DISTINCT productid) AS viewed_products, count(*) AS views
           FROM ({_ENRICHED_VIEWS}) WHERE productid IS NOT NULL GROUP BY categoryid),
     o AS (SELECT categoryid AS category, count(DISTINCT productid) AS bought_products, count(quantity) AS lines,
                  CAST(sum(quantity) AS BIGINT) AS units
           FROM ({_ENRICHED_ORDERS}) WHERE productid IS NOT NULL GROUP BY categoryid)
SELECT CASE WHEN v.views IS NOT NULL THEN v.category ELSE o.category END AS category,
       coalesce(viewed_products, 0) AS viewed_products, coalesce(views, 0) AS views,
       coalesce(bought_products, 0) AS bought_products, coalesce(lines, 0) AS lines, units
FROM v FULL OUTER JOIN o ON v.category IS NOT DISTINCT FROM o.category
"""

CATEGORY_RANKING_SQL = f"""
SELECT category, views, units,
       CAST(row_number() OVER (ORDER BY views DESC, category ASC NULLS LAST) AS INTEGER) AS view_rank,
       CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS unit_rank
FROM ({CATEGORY_SUMMARY_SQL})
"""

DAILY_MOST_VIEWED_PRODUCTS_SQL = f"""
SELECT day, view_count, productid, category, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, category ORDER BY view_count DESC, productid ASC NULLS LAST)
                 AS INTEGER) AS rank
  FROM (SELECT {_day_sql('e')} AS day, count(productid) AS view_count, productid, categoryid AS category
        FROM (SELECT *, {_epoch_sql('timestamp')} AS e FROM ({_ENRICHED_VIEWS}))
        WHERE e {_IN_CALENDAR} GROUP BY 1, productid, categoryid))
WHERE rank <= 10
"""

TOP_VIEWERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM view_data),
     u AS (SELECT userid, count(*) AS views FROM d WHERE userid IS NOT NULL GROUP BY userid)
SELECT userid, views, views / (SELECT count(*) FROM d) AS share, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY views DESC, userid ASC) AS INTEGER) AS rank FROM u)
WHERE rank <= 20
"""

SOURCE_MIX_BY_CATEGORY_SQL = f"""
SELECT category, source, views, views / sum(views) OVER (PARTITION BY category) AS share
FROM (SELECT categoryid AS category, source, count(*) AS views FROM ({_ENRICHED_VIEWS})
      WHERE productid IS NOT NULL GROUP BY categoryid, source)
"""

BOUGHT_TOGETHER_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT orderid, productid FROM order_data WHERE orderid IS NOT NULL AND productid IS NOT NULL)
SELECT a.productid AS product_a, c.productid AS product_b, count(*) AS orders
FROM b a JOIN b c ON a.orderid = c.orderid AND a.productid < c.productid
GROUP BY 1, 2 HAVING count(*) >= 3
"""

VIEW_TO_ORDER_ATTRIBUTION_SQL = f"""
WITH v AS (SELECT *, {_epoch_sql('timestamp')} AS t FROM (SELECT DISTINCT * FROM view_data)),
     o AS (SELECT DISTINCT userid, productid, {_epoch_sql('timestamp')} AS t FROM order_data WHERE quantity IS NOT NULL),
     m AS (SELECT v.source, EXISTS (SELECT 1 FROM o WHERE o.userid = v.userid AND o.productid = v.productid
                                     AND o.t BETWEEN v.t AND v.t + 604800) AS converted
           FROM v WHERE v.userid IS NOT NULL AND v.productid IS NOT NULL AND v.t IS NOT NULL)
SELECT source, count(*) AS views, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS rate
FROM m GROUP BY source
"""
