"""Broker messages: publishing event files, judging and decoding records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoplytics.functions.messages import encode_json
from shoplytics.operators.messages import decode, judge, judged_records, misrouted
from shoplytics.schemas import MESSAGE, ORDER_TOPIC, VIEW_TOPIC
from shoplytics.session import work_root
from shoplytics.sources.tables import Warehouse
from shoplytics.sources.topics import write_messages

TOPICS = {"orders": ORDER_TOPIC, "views": VIEW_TOPIC}


def _clock_text(clock) -> Column:
    """Whole epoch seconds as text: from an int, a timestamp Column, or now when None."""
    if clock is None:
        return F.unix_timestamp(F.current_timestamp()).cast("string")
    if isinstance(clock, Column):
        return F.unix_timestamp(clock).cast("string")
    return F.lit(int(clock)).cast("string")


def order_messages(order_events: DataFrame, clock=None) -> DataFrame:
    """One JSON message per order event, stamped with ``clock``.

    ``clock`` is whole epoch seconds, a timestamp Column, or None for now.

    ``lineitems`` travels as a JSON string holding the array's JSON text; NULLs
    are JSON null. Fields the feed does not carry are dropped.
    """
    envelope = order_events.select(
        "event", "messageid", "userid",
        F.to_json("lineitems").alias("lineitems"),
        "orderid",
        _clock_text(clock).alias("timestamp"),
    )
    return envelope.select(
        F.lit(ORDER_TOPIC).alias("topic"),
        encode_json("event", "messageid", "userid", "lineitems", "orderid", "timestamp").alias("value"),
    )


def view_messages(view_events: DataFrame, clock=None) -> DataFrame:
    """One JSON message per view event; ``properties`` and ``context`` as JSON text."""
    envelope = view_events.select(
        "event", "messageid", "userid",
        F.to_json("properties").alias("properties"),
        F.to_json("context").alias("context"),
        _clock_text(clock).alias("timestamp"),
    )
    return envelope.select(
        F.lit(VIEW_TOPIC).alias("topic"),
        encode_json("event", "messageid", "userid", "properties", "context", "timestamp").alias("value"),
    )


def validate_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Every record of the feed's topic: ``partition_id, msg_offset, valid, reason``."""
    return judged_records(messages.where(F.col("topic") == TOPICS[feed]), feed)


def decode_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Accepted records of the feed's topic as ``partition_id, msg_offset`` and six envelope fields."""
    return decode(judge(messages.where(F.col("topic") == TOPICS[feed]), feed), feed)


RESENT = "resent_messages"


def resend_misrouted(warehouse: Warehouse, messages: DataFrame, target) -> DataFrame:
    """Send messages of the wrong topic to the right one, unchanged; returns those sent now.

    The warehouse keeps the place where each was found, so a later run doesn't send it again.
    A run that fails between sending and noting it sends its messages twice, as brokers may
    do; landing shows one row per message id all the same. See
    :func:`shoplytics.operators.messages.misrouted` for the columns.
    """
    work_root(warehouse.spark)
    place = StructType([StructField("from_topic", MESSAGE["topic"].dataType), MESSAGE["partition_id"], MESSAGE["msg_offset"]])
    sent = warehouse.read(RESENT, place)
    found = misrouted(messages).join(sent, place.fieldNames(), "left_anti").checkpoint(eager=True)
    if not found.isEmpty():
        write_messages(found.select("topic", "value"), target)
        warehouse.append(RESENT, found, f"resent-{uuid.uuid4().hex[:12]}", columns=place.fieldNames())
    return found


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
_ORDER_KEYS = ["event", "messageid", "userid", "lineitems", "orderid", "timestamp"]
_VIEW_KEYS = ["event", "messageid", "userid", "properties", "context", "timestamp"]


def _present_sql(keys: list[str]) -> str:
    return "(" + " AND ".join(f"json_exists(t, '$.{k}')" for k in keys) + ")"


def judged_messages_sql(topic: str | None = None) -> str:
    """SQL judging broker records (of one topic, or all of them by their own topic's keys)."""
    keys = (
        _present_sql(_ORDER_KEYS) if topic == ORDER_TOPIC else _present_sql(_VIEW_KEYS) if topic == VIEW_TOPIC
        else f"CASE WHEN topic = '{ORDER_TOPIC}' THEN {_present_sql(_ORDER_KEYS)} ELSE {_present_sql(_VIEW_KEYS)} END"
    )
    known = "" if topic else f"WHEN topic NOT IN ('{ORDER_TOPIC}', '{VIEW_TOPIC}') THEN 'unknown_topic'"
    where = f"WHERE topic = '{topic}'" if topic else ""
    return f"""
SELECT *, CASE WHEN value IS NULL THEN 'null_value'
               WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'not_json'
               {known}
               WHEN NOT ({keys}) THEN 'missing_key'
               WHEN json_type(t, '$.messageid') IS DISTINCT FROM 'VARCHAR' THEN 'bad_messageid'
          END AS reason
FROM (SELECT *, TRY(decode(value)) AS t FROM messages {where})
"""




def text_field_sql(key: str) -> str:
    """SQL of a JSON field as text: a string as is, null as NULL, anything else as its JSON text."""
    return (f"CASE WHEN json_type(t, '$.{key}') = 'VARCHAR' THEN json_extract_string(t, '$.{key}') "
            f"WHEN json_type(t, '$.{key}') = 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.{key}') AS VARCHAR) END")


VALIDATE_ORDER_MESSAGES_SQL = (
    f"SELECT partition_id, msg_offset, reason IS NULL AS valid, reason FROM ({judged_messages_sql(ORDER_TOPIC)})"
)
VALIDATE_VIEW_MESSAGES_SQL = (
    f"SELECT partition_id, msg_offset, reason IS NULL AS valid, reason FROM ({judged_messages_sql(VIEW_TOPIC)})"
)
def decoded_orders_sql(extra: str = "") -> str:
    return f"""
SELECT partition_id, msg_offset, {extra}{text_field_sql('event')} AS event, {text_field_sql('messageid')} AS messageid,
       {text_field_sql('userid')} AS userid, {text_field_sql('lineitems')} AS lineitems,
       CASE WHEN json_type(t, '$.orderid') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract(t, '$.orderid') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract(t, '$.orderid') AS INTEGER) END AS orderid,
       {text_field_sql('timestamp')} AS timestamp
FROM ({judged_messages_sql(ORDER_TOPIC)}) WHERE reason IS NULL
"""


def decoded_views_sql(extra: str = "") -> str:
    return f"""
SELECT partition_id, msg_offset, {extra}{text_field_sql('event')} AS event, {text_field_sql('messageid')} AS messageid,
       {text_field_sql('userid')} AS userid, {text_field_sql('properties')} AS properties, {text_field_sql('context')} AS context,
       {text_field_sql('timestamp')} AS timestamp
FROM ({judged_messages_sql(VIEW_TOPIC)}) WHERE reason IS NULL
"""


DECODE_ORDER_MESSAGES_SQL = decoded_orders_sql()
DECODE_VIEW_MESSAGES_SQL = decoded_views_sql()


def _misrouted_sql(topic: str, other: str) -> str:
    """SQL of a topic's rejected records that the other topic's rules accept."""
    there = judged_messages_sql(other).replace(f"WHERE topic = '{other}'", f"WHERE topic = '{topic}'")
    return f"""
SELECT own.topic AS from_topic, partition_id, msg_offset, '{other}' AS topic, own.value
FROM ({judged_messages_sql(topic)}) own JOIN ({there}) there USING (partition_id, msg_offset)
WHERE own.reason IS NOT NULL AND there.reason IS NULL
"""


RESEND_MISROUTED_MESSAGES_SQL = f"{_misrouted_sql(ORDER_TOPIC, VIEW_TOPIC)} UNION ALL {_misrouted_sql(VIEW_TOPIC, ORDER_TOPIC)}"
