"""Message topics: a Kafka topic on a cluster, or a table of broker records.

Broker records carry ``topic, partition_id, msg_offset, value, broker_ts``, the
Kafka source's ``topic, partition, offset, value, timestamp`` under stable names.
A source is either a dict of Kafka options (it must name
``kafka.bootstrap.servers``) or the path of a Parquet table of such records.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.schemas import MESSAGE
from shoplytics.sources.tables import Files

MESSAGE_COLUMNS = MESSAGE.fieldNames()
# Bounds of one micro-batch, so that a long history arrives in many batches.
MAX_FILES, MAX_OFFSETS = 64, 5_000_000
DELIVERY = {"kafka.acks": "all", "kafka.retries": "1"}


def _is_kafka(source) -> bool:
    return isinstance(source, dict) and "kafka.bootstrap.servers" in source


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        "value",
        F.col("timestamp").alias("broker_ts"),
    )


def read_messages(spark: SparkSession, source, topic: str | None = None) -> DataFrame:
    """All records of ``source`` (one topic when given), as a batch."""
    if _is_kafka(source):
        reader = spark.read.format("kafka").options(**source)
        df = _from_kafka(reader.option("subscribe", topic).option("startingOffsets", "earliest").load())
    else:
        df = spark.read.schema(MESSAGE).parquet(source)
    return df if topic is None else df.where(F.col("topic") == topic)


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of appended files.

    A folder of part files is watched as it is. A table stored as one file is watched
    through its parent folder with a file-name filter, since a file stream needs a
    directory. ``max_files_per_trigger``
    bounds each micro-batch, so a long backlog is consumed in several batches.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES))
    if Files(spark).is_file(path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_messages(spark: SparkSession, source, topic: str, max_per_trigger: int | None = None) -> DataFrame:
    """Records of one topic as a stream, from the earliest offset.

    ``max_per_trigger`` bounds each micro-batch: offsets for Kafka, files for a
    table of broker records.
    """
    if _is_kafka(source):
        reader = (
            spark.readStream.format("kafka").options(**source)
            .option("subscribe", topic).option("startingOffsets", "earliest")
        )
        return _from_kafka(reader.option("maxOffsetsPerTrigger", str(max_per_trigger or MAX_OFFSETS)).load())
    return stream_table(spark, source, MESSAGE, max_per_trigger).where(F.col("topic") == topic)


def write_messages(messages: DataFrame, target) -> None:
    """Send ``topic, value`` rows: to Kafka, or appended to a Parquet table of records.

    Kafka confirms each message on all replicas and is asked once more after a failure,
    unless ``target`` sets ``kafka.acks`` or ``kafka.retries`` itself.
    """
    if _is_kafka(target):
        messages.select("topic", "value").write.format("kafka").options(**DELIVERY | target).save()
    else:
        messages.write.mode("append").parquet(target)
