"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplytics.session import new_run_dir


def keeper(spark: SparkSession, job: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a table once and returns it as read back.

    It cuts long plans and is read again, not computed again, when an executor is lost.
    Tables lie in a fresh folder under ``spark.checkpoint.dir``, to be cleared once the
    results of the job are no longer read.
    """
    folder = new_run_dir(spark, job)

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    return keep
