"""Forecasts of weekly demand from the order lines of past weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.epoch import epoch_seconds

WEEK = 7 * 86400
# Weeks of history that a forecast uses, and how much each counts beside the one after it.
HISTORY, DECAY = 12, 0.9
PAST_WEEKS = 4


def forecast_demand(orders: DataFrame, cursor: int | None) -> DataFrame:
    """Expected units of each product in the week after ``cursor``, and in the four weeks before it.

    ``week_start, productid, last_units, units, forecast``: ``last_units`` are those of the week
    that ends at ``week_start``, ``units`` those of the week itself, null for the coming one. The
    forecast is a mean of the weeks before ``week_start``, recent ones counting more. A week
    without orders counts as none sold, and weeks before the first order in all data don't count. A
    product is listed from its first order line on. Without a cursor nothing is known, so there are no rows.
    """
    if cursor is None:
        return orders.sparkSession.createDataFrame([], "week_start bigint, productid string, last_units bigint, units bigint, forecast double")
    oldest = HISTORY + PAST_WEEKS
    # Number of a line's week, backwards from the cursor; older lines only show that the product exists.
    age = F.call_function("div", F.lit(cursor) - F.greatest(F.col("_stamp"), F.lit(cursor - oldest * WEEK)), F.lit(WEEK))
    lines = orders.where(F.col("productid").isNotNull()).distinct().withColumn("_stamp", epoch_seconds("timestamp"))
    weekly = lines.where(F.col("_stamp") <= cursor).groupBy("productid", age.cast("int").alias("age")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("sold"))

    # Each week of sales counts for itself and for the forecasts of the weeks after it.
    starts = F.explode(F.sequence(F.lit(0), F.least(F.col("age") + 1, F.lit(PAST_WEEKS)))).alias("start")
    before = F.col("age") - F.col("start")
    used = weekly.select("productid", "age", "sold", starts)
    first = F.lit(orders.select(epoch_seconds("timestamp").alias("_stamp")).where(F.col("_stamp") <= cursor).agg(F.max(age)).first()[0])
    sums = used.groupBy("productid", "start").agg(
        F.coalesce(F.sum(F.when(before == 0, F.col("sold"))), F.lit(0)).alias("last_units"),
        F.when(F.col("start") > 0, F.coalesce(F.sum(F.when(before == -1, F.col("sold"))), F.lit(0))).alias("units"),
        F.coalesce(F.sum(F.when(before.between(0, HISTORY - 1), F.col("sold") * F.pow(F.lit(DECAY), before))), F.lit(0.0)).alias("weighted"),
        F.max(before).alias("known"))
    # The weights of all weeks with data, at most HISTORY, sum to a geometric series.
    weeks = F.least(first - F.col("start") + 1, F.lit(HISTORY))
    weights = (1 - F.pow(F.lit(DECAY), weeks)) / (1 - DECAY)
    return sums.where("known >= 0").select(
        (F.lit(cursor) - F.col("start") * F.lit(WEEK)).cast("bigint").alias("week_start"), "productid", "last_units", "units",
        (F.col("weighted") / weights).alias("forecast"))
