"""View-to-order attribution against a brute-force pairing, around bucket edges.

Rows are random and made up for the test.
"""

import collections
import random

from shoplytics.plans.reports import view_to_order_attribution
from shoplytics.schemas import ORDER_DATA, VIEW_DATA

W = 604800


def _brute(views, orders):
    distinct = set(views)
    per = collections.defaultdict(lambda: [0, 0])
    for ts, _e, _m, user, product, source in distinct:
        if user is None or product is None or ts is None:
            continue
        v = int(ts)
        hit = any(o[2] == user and o[4] == product and o[5] is not None and v <= int(o[6]) <= v + W for o in orders)
        per[source][0] += 1
        per[source][1] += hit
    return {s: (n, c) for s, (n, c) in per.items()}


def test_matches_brute_force(spark):
    rng = random.Random(7)
    base = 20 * W
    stamps = [base + d for d in (-W - 1, -1, 0, 1, W - 1, W, W + 1, 2 * W, 2 * W + 1, 3 * W - 5)]
    views, orders = [], []
    for i in range(300):
        views.append((str(rng.choice(stamps)), "view", f"m{i % 50}", rng.choice(["u1", "u2", None]),
                      rng.choice(["p1", "p2", None]), rng.choice(["web", "app", None])))
    for i in range(60):
        orders.append(("order", f"o{i}", rng.choice(["u1", "u2"]), i, rng.choice(["p1", "p2"]),
                       rng.choice([1, None]), str(rng.choice(stamps) + rng.choice([0, 1, -1]))))
    got = {r.source: (r.views, r.converted) for r in view_to_order_attribution(
        spark.createDataFrame(views, VIEW_DATA), spark.createDataFrame(orders, ORDER_DATA)).collect()}
    assert got == _brute(views, orders)


def test_pairs_chunked_equal_unchunked(spark):
    # Baskets made up for the test: one large order among small ones.
    from shoplytics.plans.reports import bought_together_pairs

    rng = random.Random(3)
    rows = []
    for order in range(40):
        size = 60 if order < 4 else rng.randint(1, 6)
        for p in rng.sample(range(80), size):
            rows.append(("order", f"m{order}", "u", order, f"p{p:02d}", 1, "1"))
    df = spark.createDataFrame(rows, ORDER_DATA)
    small_chunks = {tuple(r) for r in bought_together_pairs(df, chunk=7).collect()}
    one_chunk = {tuple(r) for r in bought_together_pairs(df, chunk=10**6).collect()}
    baskets = collections.defaultdict(set)
    for r in rows:
        baskets[r[3]].add(r[4])
    count = collections.Counter((a, b) for items in baskets.values() for a in items for b in items if a < b)
    expected = {(a, b, n) for (a, b), n in count.items() if n >= 3}
    assert small_chunks == one_chunk == expected
