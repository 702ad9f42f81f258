"""Landing tables read as an upserting store shows them.

Landing is append-only: replays and re-sends add rows. The visible table keeps
one row per message id, its latest version: the greatest valid stamp (invalid or
NULL lowest), then the greatest payload and other texts, NULL lowest, compared
by code points. ``max`` over a struct gives exactly that order, and being a
combinable aggregate it pre-aggregates map-side, so a hot message id collapses
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.epoch import epoch_seconds

# Tie-break order after the stamp, per feed.
ORDER_VERSION_ORDER = ["lineitems", "userid", "event", "orderid", "timestamp"]
VIEW_VERSION_ORDER = ["properties", "context", "userid", "event", "timestamp"]

EPOCH = "_epoch"

# Landing tables written by ingest carry the stamp as a number (NULL for an invalid one), and
# their files are in its order, so Parquet's statistics tell which ones a load can skip.
STAMP = "stamp"


def latest_versions(landing: DataFrame, version_order: list[str], key: str = "messageid",
                    stamp: str = "timestamp", keep_epoch: bool = False) -> DataFrame:
    """One row per non-null ``key``: its latest version, columns in landing order.

    Columns outside ``key`` and ``version_order`` (broker positions, say) are dropped.
    """
    columns = [c for c in landing.columns if c == key or c in version_order]
    best = F.max(F.struct(epoch_seconds(stamp).alias(EPOCH), *[F.col(c) for c in version_order]))
    picked = landing.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_v"))
    out = [F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns]
    if keep_epoch:
        out.append(F.col(f"_v.{EPOCH}").alias(EPOCH))
    return picked.select(*out)


def latest_order_envelopes(landing: DataFrame, keep_epoch: bool = False) -> DataFrame:
    return latest_versions(landing, ORDER_VERSION_ORDER, keep_epoch=keep_epoch)


def latest_view_envelopes(landing: DataFrame, keep_epoch: bool = False) -> DataFrame:
    return latest_versions(landing, VIEW_VERSION_ORDER, keep_epoch=keep_epoch)


def versions_after(landing: DataFrame, version_order: list[str], cursor: int | None) -> DataFrame:
    """Visible rows stamped above ``cursor`` (all valid rows when it is None).

    The stamp filter runs before the shuffle: a message id's latest version lies
    above the cursor exactly when one of its rows does, and then every row that
    could win is above it too, so filtering first changes no result.
    """
    stamp = _stamp(landing)
    rows = landing.where(stamp.isNotNull() if cursor is None else stamp > F.lit(cursor))
    return latest_versions(rows, version_order, keep_epoch=True)


def _stamp(landing: DataFrame) -> Column:
    return F.col(STAMP) if STAMP in landing.columns else epoch_seconds("timestamp")


def never_stamped(landing: DataFrame, version_order: list[str], key: str = "messageid") -> DataFrame:
    """Visible rows without a valid stamp: no row of their message id has one.

    These are few, so the landing table is searched for their ids only.
    """
    stamp = _stamp(landing)
    found = latest_versions(landing.where(stamp.isNull()), version_order, keep_epoch=True)
    stamped = landing.where(stamp.isNotNull()).select(key).join(found.select(key), key, "left_semi")
    return found.join(stamped.distinct(), key, "left_anti")


def duplicate_messages(landing: DataFrame, feed: str, key: str = "messageid") -> DataFrame:
    """Message ids stored in more than one row: copies, distinct versions, stamps.

    Three nested groupings, each smaller than the last: identical rows (NULLs
    equal) first, then versions per stamp, then per message id. Every step is a
    plain count or sum that pre-aggregates map-side; the first shuffles on whole
    rows, so a hot message id is spread until it has been reduced.
    """
    rows = landing.where(F.col(key).isNotNull()).groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_stamp = rows.groupBy(key, "timestamp").agg(
        F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_versions"))
    return (
        per_stamp.groupBy(key)
        .agg(
            F.sum("_copies").cast("bigint").alias("copies"),
            F.sum("_versions").cast("bigint").alias("versions"),
            F.count("timestamp").alias("stamps"),
        )
        .where(F.col("copies") > 1)
        .select(F.lit(feed).alias("feed"), key, "copies", "versions", "stamps")
    )
