"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``; that setting is read from the session, never
invented here, so on a cluster everything lands on shared storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (partition coalescing toward ~256 MB and skew-join splitting at run time) and
# a RocksDB state store, which keeps streaming aggregation state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A JSON object that repeats a key is standard JSON; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shoplytics", master: str | None = None, conf: dict | None = None,
                  total_cores: int | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries take precedence.

    With ``total_cores``, shuffles start at four partitions per core and adaptive
    execution merges the small ones, so the same code fits a laptop and a
    thousand-executor cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = {"spark.sql.shuffle.partitions": str(4 * total_cores)} if total_cores else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when none is set.

    Also registers it for ``DataFrame.checkpoint`` when the context has none yet.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/shoplytics/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
