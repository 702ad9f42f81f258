"""Declared schemas of every relation the pipeline reads or writes.

All fields are nullable: events, messages and landed rows may miss any value.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L = StringType(), IntegerType(), LongType()

# Items inside the nested payloads.
ORDER_ITEM = _struct(("productid", S), ("quantity", I))
PRODUCT_ITEM = _struct(("productid", S))
SOURCE_ITEM = _struct(("source", S))

# Event files as a shop exports them; extra fields are dropped on publish.
ORDER_EVENT = _struct(
    ("event", S), ("messageid", S), ("userid", S), ("lineitems", ArrayType(ORDER_ITEM)),
    ("orderid", I), ("channel", S), ("coupon", S), ("note", S),
)
VIEW_EVENT = _struct(
    ("event", S), ("messageid", S), ("userid", S), ("properties", PRODUCT_ITEM),
    ("context", SOURCE_ITEM), ("sessionid", S), ("user_agent", S),
)

# Broker records, named as the message tables store them.
MESSAGE = _struct(
    ("topic", S), ("partition_id", I), ("msg_offset", L), ("value", BinaryType()),
    ("broker_ts", TimestampType()),
)

# Envelopes: the flat six-field message, payloads kept as text.
ORDER_ENVELOPE = _struct(
    ("event", S), ("messageid", S), ("userid", S), ("lineitems", S), ("orderid", I), ("timestamp", S),
)
VIEW_ENVELOPE = _struct(
    ("event", S), ("messageid", S), ("userid", S), ("properties", S), ("context", S), ("timestamp", S),
)

# Fact tables.
ORDER_DATA = _struct(
    ("event", S), ("messageid", S), ("userid", S), ("orderid", I), ("productid", S),
    ("quantity", I), ("timestamp", S),
)
VIEW_DATA = _struct(
    ("timestamp", S), ("event", S), ("messageid", S), ("userid", S), ("productid", S), ("source", S),
)

# Published marts.
MOST_VIEWED = _struct(("view_count", L), ("productid", S), ("category", S))
MOST_BOUGHT = _struct(("total_bought", L), ("productid", S), ("category", S))

PRODUCT_CATEGORY = _struct(("productid", S), ("categoryid", S))
LOAD_CURSORS = _struct(("feed", S), ("high_water", L), ("written_at", TimestampType()))

ORDER_ENVELOPE_COLUMNS = ORDER_ENVELOPE.fieldNames()
VIEW_ENVELOPE_COLUMNS = VIEW_ENVELOPE.fieldNames()
ORDER_DATA_COLUMNS = ORDER_DATA.fieldNames()
VIEW_DATA_COLUMNS = VIEW_DATA.fieldNames()

# Topic names of the two feeds.
ORDER_TOPIC = "order_topic"
VIEW_TOPIC = "view_product_topic"
