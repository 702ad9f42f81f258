"""Reports on what single users do over time: visits, return visits and what to offer them next.

User, product and order ids compare exactly as stored; rows without a user, or with an
invalid stamp where time matters, don't count. Repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.epoch import day_index, epoch_seconds, utc_day, within_calendar
from shoplytics.operators.ranking import number_large_groups, top_within
from shoplytics.plans.reports import _IN_CALENDAR, _day_sql, _epoch_sql, bought_together_pairs
from shoplytics.schemas import VIEW_DATA_COLUMNS
from shoplytics.session import work_root

SESSION_GAP_SECONDS = 1800
_LAST_STAMP = 2 ** 63 - 1
LARGEST_BASKET = 1 << 12  # products of one buyer that are scored in one place
BLOCK = 1 << 14  # products of all buyers in a block
_BEST = pa.schema([("userid", pa.string()), ("product", pa.int32()), ("score", pa.int64()), ("rank", pa.int32())])


def user_retention(view_data: DataFrame, order_data: DataFrame) -> DataFrame:
    """Per month of first activity, how many of its users are active in that and each later month."""
    stamps = view_data.select("userid", "timestamp").unionByName(order_data.select("userid", "timestamp"))
    active = (
        stamps.withColumn("_t", epoch_seconds("timestamp"))
        .where(F.col("userid").isNotNull() & within_calendar("_t"))
        .select("userid", F.trunc(utc_day("_t"), "month").alias("month")).distinct()
    )
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("userid")))
    counts = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "month", size.alias("cohort_users"), "active_users")


def _apart(later: Column, earlier: Column, gap: int) -> Column:
    """Whether two stamps lie more than ``gap`` seconds apart, however large they are."""
    return F.coalesce(F.try_subtract(later, earlier) > gap, F.lit(True))


def user_sessions(view_data: DataFrame, order_data: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's visits: views with no more than ``gap`` seconds between them, and the orders they led to.

    An order belongs to a visit from its first view until ``gap`` seconds after its last.
    Views are put in order per user and day, then the days of a user are linked, so a
    crawler's history is spread over many tasks. Orders meet only the visits of their day.
    """
    work_root(view_data.sparkSession)
    in_day = Window.partitionBy("userid", "_day").orderBy("_t")
    before = F.lag("_t").over(in_day)
    views = (
        view_data.select(*VIEW_DATA_COLUMNS).distinct()
        .withColumn("_t", epoch_seconds("timestamp"))
        .where(F.col("userid").isNotNull() & F.col("_t").isNotNull())
        .select("userid", "productid", "_t", day_index("_t").alias("_day"))
        .withColumn("_begins", F.when(before.isNotNull() & _apart(F.col("_t"), before, gap), F.col("_t")))
        .withColumn("_start", F.max("_begins").over(in_day))
        .checkpoint(eager=True)
    )
    by_day = Window.partitionBy("userid").orderBy("_day")
    days = views.groupBy("userid", "_day").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_begins").alias("_latest"))
    last_before = F.lag("_last").over(by_day)
    days = days.withColumn("_opens", F.when(last_before.isNull() | _apart(F.col("_first"), last_before, gap), F.col("_first")))
    # The visit that a day begins with: a new one, or the latest of the days before.
    open_visit = F.coalesce("_opens", F.max(F.coalesce("_latest", "_opens")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    sessions = (
        views.join(days.select("userid", "_day", open_visit.alias("_open")), ["userid", "_day"])
        .groupBy("userid", F.coalesce("_start", "_open").alias("session_start"))
        .agg(F.max("_t").alias("session_end"), F.count(F.lit(1)).alias("views"), F.count_distinct("productid").alias("products"))
        .checkpoint(eager=True)
    )
    until = F.coalesce(F.try_add("session_end", F.lit(gap)), F.lit(_LAST_STAMP))
    spans = sessions.select("userid", "session_start", until.alias("_until")).withColumn(
        "_day", F.explode(F.sequence(day_index("session_start"), day_index("_until"))))
    orders = (
        order_data.withColumn("_t", epoch_seconds("timestamp"))
        .where(F.col("userid").isNotNull() & F.col("orderid").isNotNull() & F.col("_t").isNotNull())
        .select("userid", "orderid", "_t", day_index("_t").alias("_day")).distinct()
    )
    led_to = (
        orders.join(spans, ["userid", "_day"]).where(F.col("_t").between(F.col("session_start"), F.col("_until")))
        .groupBy("userid", "session_start").agg(F.count_distinct("orderid").alias("orders"))
    )
    return sessions.join(led_to, ["userid", "session_start"], "left").select(
        "userid", "session_start", "session_end", "views", "products", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"))


def _best_partners(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each user of a block, the ``n`` products that go best with the user's own, summed over all of these."""
    def best(baskets: pa.Table, lists: pa.Table) -> pa.Table:
        found = {"userid": [], "product": [], "score": [], "rank": []}
        of = {product: i for i, product in enumerate(lists["product"].to_pylist())}
        partners = lists["partners"].combine_chunks()
        ends = partners.offsets.to_numpy()
        codes, orders = (x.to_numpy() for x in partners.values.flatten())
        names, places = np.unique(codes, return_inverse=True)
        known = {}  # Many users have the same few products.
        for user, basket in zip(baskets["userid"].to_pylist(), baskets["basket"].to_pylist()):
            key = tuple(basket)
            if key not in known:
                parts = [slice(ends[of[p]], ends[of[p] + 1]) for p in basket]
                score = np.bincount(np.concatenate([places[s] for s in parts]), np.concatenate([orders[s] for s in parts]), len(names))
                score[np.searchsorted(names, basket)[np.isin(basket, names)]] = 0
                least = np.partition(score, -n)[-n] if len(score) > n else 0
                at = np.flatnonzero(score >= max(least, 1))
                at = at[np.argsort(-score[at], kind="stable")][:n]
                known[key] = names[at].tolist(), score[at].astype(np.int64).tolist()
            products, scores = known[key]
            found["userid"] += [user] * len(products)
            found["product"] += products
            found["score"] += scores
            found["rank"] += range(1, len(products) + 1)
        return pa.table(found, _BEST)

    return best


def recommend_products(order_data: DataFrame, n: int = 10, largest: int = LARGEST_BASKET) -> DataFrame:
    """For each buyer the ``n`` products not yet bought that most orders combine with the buyer's products.

    Buyers are dealt into blocks, and each block gets the partners of its products. So the
    scores of a buyer are summed in one place, and only the best leave it. Buyers of more than
    ``largest`` products are few; their scores are summed over all tasks.
    """
    pairs = bought_together_pairs(order_data).checkpoint(eager=True)
    # Numbers in the order of the product ids take their place until the end.
    ids = number_large_groups(pairs.select(F.explode(F.array("product_a", "product_b")).alias("productid")).distinct(), [], [F.col("productid").asc()], "product").checkpoint(eager=True)
    a, b = (ids.select(F.col("productid").alias(f"product_{side}"), F.col("product").alias(side)) for side in "ab")
    numbered = pairs.join(a, "product_a").join(b, "product_b")
    partners = numbered.select(F.col("a").alias("product"), F.col("b").alias("partner"), "orders").unionByName(
        numbered.select(F.col("b").alias("product"), F.col("a").alias("partner"), "orders")).checkpoint(eager=True)
    owned = order_data.where(F.col("userid").isNotNull()).join(ids, "productid").select("userid", "product").distinct()
    owned = owned.withColumn("_n", F.count("*").over(Window.partitionBy("userid"))).checkpoint(eager=True)

    baskets = owned.where(F.col("_n") <= largest)
    blocks = baskets.count() // BLOCK + 1
    baskets = baskets.groupBy("userid").agg(F.array_sort(F.collect_list("product")).alias("basket")).withColumn(
        "block", F.pmod(F.xxhash64("basket"), F.lit(blocks))).repartition(blocks, "block")  # Scores take long, however few bytes a block has.
    lists = partners.groupBy("product").agg(F.collect_list(F.struct("partner", "orders")).alias("partners"))
    needed = baskets.select("block", F.explode("basket").alias("product")).distinct().join(lists, "product").select(F.col("block").alias("for_block"), "product", "partners")
    best = baskets.groupBy("block").cogroup(needed.groupBy("for_block")).applyInArrow(_best_partners(n), "userid string, product int, score long, rank int")

    many = owned.where(F.col("_n") > largest).select("userid", "product")
    scores = (
        many.join(partners, "product")
        .groupBy("userid", F.col("partner").alias("product")).agg(F.sum("orders").alias("score"))
        .join(many, ["userid", "product"], "left_anti")
    )
    of_many = top_within(scores, ["userid"], [F.col("score").desc(), F.col("product").asc()], n, name="rank")
    return best.unionByName(of_many).join(ids, "product").select("userid", "productid", "score", "rank")


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
USER_RETENTION_SQL = f"""
WITH stamps AS (SELECT userid, {_epoch_sql('timestamp')} AS e FROM view_data
                UNION ALL SELECT userid, {_epoch_sql('timestamp')} FROM order_data),
active AS (SELECT DISTINCT userid, CAST(date_trunc('month', {_day_sql('e')}) AS DATE) AS month
           FROM stamps WHERE userid IS NOT NULL AND e {_IN_CALENDAR}),
firsts AS (SELECT userid, min(month) AS cohort FROM active GROUP BY userid),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM firsts GROUP BY cohort)
SELECT cohort, month, cohort_users, count(*) AS active_users
FROM active JOIN firsts USING (userid) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_users
"""

USER_SESSIONS_SQL = f"""
WITH views AS (SELECT userid, productid, CAST({_epoch_sql('timestamp')} AS HUGEINT) AS t
               FROM (SELECT DISTINCT timestamp, event, messageid, userid, productid, source FROM view_data) WHERE userid IS NOT NULL),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY userid ORDER BY t) <= {SESSION_GAP_SECONDS} THEN 0 ELSE 1 END AS begins
           FROM views WHERE t IS NOT NULL),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY userid ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
sessions AS (SELECT userid, min(t) AS s, max(t) AS e, count(*) AS views, count(DISTINCT productid) AS products
             FROM numbered GROUP BY userid, visit)
SELECT userid, CAST(s AS BIGINT) AS session_start, CAST(e AS BIGINT) AS session_end, views, products,
       count(DISTINCT CASE WHEN o BETWEEN s AND e + {SESSION_GAP_SECONDS} THEN orderid END) AS orders
FROM sessions LEFT JOIN (SELECT userid, orderid, {_epoch_sql('timestamp')} AS o FROM order_data) USING (userid)
GROUP BY userid, s, e, views, products
"""
RECOMMEND_PRODUCTS_SQL = """
WITH items AS (SELECT DISTINCT orderid, productid FROM order_data WHERE orderid IS NOT NULL AND productid IS NOT NULL),
pairs AS (SELECT a.productid AS has, b.productid AS productid, count(*) AS orders
          FROM items a JOIN items b ON a.orderid = b.orderid AND a.productid <> b.productid GROUP BY ALL HAVING count(*) >= 3),
owned AS (SELECT DISTINCT userid, productid FROM order_data WHERE userid IS NOT NULL AND productid IS NOT NULL),
scores AS (SELECT o.userid, p.productid, CAST(sum(p.orders) AS BIGINT) AS score FROM owned o JOIN pairs p ON o.productid = p.has GROUP BY ALL)
SELECT userid, productid, score, CAST(row_number() OVER (PARTITION BY userid ORDER BY score DESC, productid) AS INTEGER) AS rank
FROM scores ANTI JOIN owned USING (userid, productid) QUALIFY rank <= 10
"""
