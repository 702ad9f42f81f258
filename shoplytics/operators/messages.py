"""Judging and decoding broker records of one feed.

A record is accepted when its value is UTF-8 text of exactly one standard JSON
object holding the feed's six keys, with ``messageid`` a JSON string. Otherwise
the first reason that applies is given: ``null_value``, ``not_json``,
``missing_key`` or ``bad_messageid``. Decoding keeps a JSON string as is, JSON
null as NULL and any other value as its JSON text; ``orderid`` is an integer only
when the JSON value is an integer within 32 bits. Everything is per-record and
runs inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shoplytics.functions.epoch import epoch_seconds
from shoplytics.functions.messages import field_type, has_key, let, message_text, strict_json_object
from shoplytics.schemas import ORDER_ENVELOPE_COLUMNS, ORDER_TOPIC, VIEW_ENVELOPE_COLUMNS, VIEW_TOPIC

FEED_KEYS = {
    "orders": ORDER_ENVELOPE_COLUMNS,
    "views": VIEW_ENVELOPE_COLUMNS,
}
INTEGER_KEYS = {"orderid"}


def _all_keys(o: Column, keys: list[str]) -> Column:
    present = F.lit(True)
    for k in keys:
        present = present & has_key(o, k)
    return present


def _judge(records: DataFrame, keys_present, known_topic: Column | None = None) -> DataFrame:
    def first_reason(o: Column) -> Column:
        checks = F.when(F.col("value").isNull(), "null_value").when(o.isNull(), "not_json")
        if known_topic is not None:
            checks = checks.when(~known_topic, "unknown_topic")
        return (
            checks
            .when(~keys_present(o), "missing_key")
            .when(field_type(o, "messageid") != "STRING", "bad_messageid")
        )

    with_text = records.withColumn("_text", message_text("value"))
    with_obj = with_text.withColumn("_obj", strict_json_object(F.col("_text")))
    reason = let(F.col("_obj"), first_reason)
    return with_obj.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def judge(records: DataFrame, feed: str) -> DataFrame:
    """Records with ``_text``, ``_obj`` (the parsed object), ``reason`` and ``valid`` added."""
    return _judge(records, lambda o: _all_keys(o, FEED_KEYS[feed]))


def judge_by_topic(records: DataFrame) -> DataFrame:
    """As :func:`judge`, each record by the keys of its own topic.

    Records of any other topic never pass; their reason is ``unknown_topic``
    unless the value is already null or not JSON.
    """
    def keys_present(o: Column) -> Column:
        return (
            F.when(F.col("topic") == ORDER_TOPIC, _all_keys(o, FEED_KEYS["orders"]))
            .otherwise(_all_keys(o, FEED_KEYS["views"]))
        )

    return _judge(records, keys_present, F.col("topic").isin(ORDER_TOPIC, VIEW_TOPIC))


def misrouted(records: DataFrame) -> DataFrame:
    """Records that the feed of their topic rejects and the other feed accepts.

    ``from_topic, partition_id, msg_offset, topic, value``: where each was found, and the topic
    it belongs to. Each value is parsed once and judged by both feeds' rules. Records of any
    further topic are left out.
    """
    def fits(o: Column, feed: str) -> Column:
        return F.coalesce(o.isNotNull() & _all_keys(o, FEED_KEYS[feed]) & (field_type(o, "messageid") == "STRING"), F.lit(False))

    def other_topic(o: Column) -> Column:
        orders, views = fits(o, "orders"), fits(o, "views")
        return (
            F.when((F.col("topic") == ORDER_TOPIC) & ~orders & views, VIEW_TOPIC)
            .when((F.col("topic") == VIEW_TOPIC) & ~views & orders, ORDER_TOPIC)
        )

    found = records.withColumn("_to", let(strict_json_object(message_text("value")), other_topic)).where(F.col("_to").isNotNull())
    return found.select(F.col("topic").alias("from_topic"), "partition_id", "msg_offset", F.col("_to").alias("topic"), "value")


def judged_records(records: DataFrame, feed: str) -> DataFrame:
    """``partition_id, msg_offset, valid, reason`` for every record."""
    return judge(records, feed).select("partition_id", "msg_offset", "valid", "reason")


def envelope_schema(feed: str) -> StructType:
    """How decoding reads an accepted object: text fields, and ``orderid`` as a 32-bit integer."""
    return StructType([
        StructField(k, IntegerType() if k in INTEGER_KEYS else StringType(), True) for k in FEED_KEYS[feed]
    ])


def decode(judged: DataFrame, feed: str, keep: tuple[str, ...] = ("partition_id", "msg_offset")) -> DataFrame:
    """Accepted records as the feed's six envelope columns, after ``keep``.

    The text is already known to be one strict JSON object, so one streaming
    JSON read gives every field: a string as is, JSON null as NULL, any other
    value as its JSON text, and ``orderid`` only when it is an integer token
    within 32 bits (text, fractions and overflow read as NULL).
    """
    fields = F.from_json(F.col("_text"), envelope_schema(feed)).alias("_f")
    parsed = judged.where(F.col("valid")).select(*keep, fields)
    return parsed.select(*keep, *[F.col(f"_f.{k}").alias(k) for k in FEED_KEYS[feed]])


def latest_per_message(decoded: DataFrame, feed: str) -> DataFrame:
    """The landing table an upserting store shows: one row per message id.

    The winner has the greatest readable stamp (unreadable lowest), then the
    greatest ``broker_ts``, ``msg_offset``, ``partition_id``.
    """
    keys = FEED_KEYS[feed]
    best = F.max(F.struct(
        epoch_seconds("timestamp").alias("_epoch"), "broker_ts", "msg_offset", "partition_id",
        *[F.col(k) for k in keys if k != "messageid"],
    ))
    picked = decoded.where(F.col("messageid").isNotNull()).groupBy("messageid").agg(best.alias("_v"))
    return picked.select(*[F.col("messageid") if k == "messageid" else F.col(f"_v.{k}").alias(k) for k in keys])
