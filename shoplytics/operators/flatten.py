"""Flattening envelopes into fact rows, and naming the envelopes that yield none.

An order gives one line per readable ``lineitems`` item; a view gives one row
per pair of a ``properties`` item and a ``context`` item (m products and n
sources give m x n rows). The envelope's stamp must be valid; it is written as
plain decimal text. Everything is generator + projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.epoch import epoch_seconds
from shoplytics.functions.payloads import payload_items
from shoplytics.operators.landing import EPOCH
from shoplytics.schemas import ORDER_DATA_COLUMNS, ORDER_ITEM, PRODUCT_ITEM, SOURCE_ITEM, VIEW_DATA_COLUMNS


def _with_epoch(envelopes: DataFrame) -> DataFrame:
    if EPOCH in envelopes.columns:
        return envelopes
    return envelopes.withColumn(EPOCH, epoch_seconds("timestamp"))


def order_lines(envelopes: DataFrame, keep_epoch: bool = False) -> DataFrame:
    """Order envelopes to ``order_data`` rows."""
    env = _with_epoch(envelopes).where(F.col(EPOCH).isNotNull())
    items = env.select(
        "event", "messageid", "userid", "orderid", EPOCH,
        F.explode(payload_items("lineitems", ORDER_ITEM)).alias("_item"),
    )
    out = items.select(
        "event", "messageid", "userid", "orderid",
        F.col("_item.productid").alias("productid"),
        F.col("_item.quantity").alias("quantity"),
        F.col(EPOCH).cast("string").alias("timestamp"),
        EPOCH,
    )
    return out if keep_epoch else out.select(*ORDER_DATA_COLUMNS)


def view_rows(envelopes: DataFrame, keep_epoch: bool = False) -> DataFrame:
    """View envelopes to ``view_data`` rows."""
    env = _with_epoch(envelopes).where(F.col(EPOCH).isNotNull())
    products = env.select(
        "event", "messageid", "userid", EPOCH,
        payload_items("context", SOURCE_ITEM).alias("_sources"),
        F.explode(payload_items("properties", PRODUCT_ITEM)).alias("_product"),
    )
    pairs = products.select("*", F.explode("_sources").alias("_source"))
    out = pairs.select(
        F.col(EPOCH).cast("string").alias("timestamp"),
        "event", "messageid", "userid",
        F.col("_product.productid").alias("productid"),
        F.col("_source.source").alias("source"),
        EPOCH,
    )
    return out if keep_epoch else out.select(*VIEW_DATA_COLUMNS)


def _empty_or_unreadable(items):
    return items.isNull() | (F.size(items) == 0)


def order_rejects(envelopes: DataFrame) -> DataFrame:
    """Order envelopes that give no line, with reason ``timestamp`` or ``payload``."""
    env = _with_epoch(envelopes)
    reason = (
        F.when(F.col(EPOCH).isNull(), "timestamp")
        .when(_empty_or_unreadable(payload_items("lineitems", ORDER_ITEM)), "payload")
    )
    return (
        env.select("messageid", reason.alias("reason"), "lineitems", "timestamp")
        .where(F.col("reason").isNotNull())
    )


def view_rejects(envelopes: DataFrame) -> DataFrame:
    """View envelopes that give no row: ``timestamp``, ``properties`` or ``context``."""
    env = _with_epoch(envelopes)
    reason = (
        F.when(F.col(EPOCH).isNull(), "timestamp")
        .when(_empty_or_unreadable(payload_items("properties", PRODUCT_ITEM)), "properties")
        .when(_empty_or_unreadable(payload_items("context", SOURCE_ITEM)), "context")
    )
    return (
        env.select("messageid", reason.alias("reason"), "properties", "context", "timestamp")
        .where(F.col("reason").isNotNull())
    )


def order_row_count() -> Column:
    """How many lines an order envelope with a valid stamp gives (0 when its payload gives none)."""
    return F.coalesce(F.size(payload_items("lineitems", ORDER_ITEM)), F.lit(0))


def view_row_count() -> Column:
    """How many rows a view envelope with a valid stamp gives: products times sources."""
    products = F.coalesce(F.size(payload_items("properties", PRODUCT_ITEM)), F.lit(0))
    sources = F.coalesce(F.size(payload_items("context", SOURCE_ITEM)), F.lit(0))
    return products * sources
