"""Tables on plain Parquet.

:class:`TableFolder` reads the named tables of one folder (``<root>/<name>.parquet``).

:class:`Warehouse` is where jobs write. Each table is a sequence of committed
snapshots, each followed by appended batches:

``<root>/<name>/v=<version>/data``
    a full snapshot, written by :meth:`Warehouse.replace`; it counts once Spark's
    job commit has written its ``_SUCCESS`` marker, so readers never see a
    partial snapshot;
``<root>/<name>/v=<version>/batches/batch=<key>``
    rows appended on top of that snapshot by :meth:`Warehouse.append`. Writing
    the same key again replaces that batch only, also by no rows at all, which
    makes a retried load repeatable.

Version 0 is the seed: a read-only table of a :class:`TableFolder` (existing
history) that is never copied.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH_COLUMN = "batch"


class Files:
    """Metadata calls on the cluster file system, made from the driver."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def is_file(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]


class TableFolder:
    """Read-only named Parquet tables in one folder; only those in ``names`` when given."""

    def __init__(self, spark: SparkSession, root: str, names: tuple[str, ...] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = names
        self._files = Files(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        return (self.names is None or name in self.names) and self._files.exists(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))


class Warehouse:
    """Writable Parquet tables with appended batches and committed snapshots."""

    def __init__(self, spark: SparkSession, root: str, seed: TableFolder | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self._files = Files(spark)
        self._locks: dict[str, threading.RLock] = {}
        self._guard = threading.Lock()

    def lock(self, name: str) -> threading.RLock:
        """One writer at a time per table, for jobs started from several threads.

        Hold it around a read and the rewrite that depends on it, so that no append falls between.
        """
        with self._guard:
            return self._locks.setdefault(name, threading.RLock())

    # -- layout -----------------------------------------------------------
    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version(self, name: str) -> int:
        """The latest committed snapshot of ``name``; 0 means the seed."""
        committed = [0]
        for child in self._files.children(self._table(name)):
            if child.startswith("v=") and child[2:].isdigit():
                v = int(child[2:])
                if v and self._files.exists(f"{self._table(name)}/{child}/data/_SUCCESS"):
                    committed.append(v)
        return max(committed)

    def snapshot_path(self, name: str) -> str | None:
        """Folder of the current committed snapshot, None while the seed is current."""
        v = self.version(name)
        return f"{self._table(name)}/v={v}/data" if v else None

    def _batches_dir(self, name: str, version: int) -> str:
        return f"{self._table(name)}/v={version}/batches"

    # -- reads ------------------------------------------------------------
    def read_base(self, name: str, schema: StructType) -> DataFrame | None:
        """The current snapshot, or the seed table; None when there is neither."""
        path = self.snapshot_path(name)
        if path:
            return self.spark.read.schema(schema).parquet(path)
        if self.seed is not None and self.seed.has(name):
            return self.seed.read(name, schema)
        return None

    def read_batches(self, name: str, schema: StructType, batch: str | None = None,
                     exclude: str | None = None) -> DataFrame | None:
        """Rows appended since the current base; one batch when ``batch`` is given.

        ``exclude`` leaves out one batch (pruned by its folder, never read).
        """
        folder = self._batches_dir(name, self.version(name))
        path = folder if batch is None else f"{folder}/{BATCH_COLUMN}={batch}"
        if not self._files.exists(path):
            return None
        keyed = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, StringType(), True)])
        df = self.spark.read.schema(keyed).option("basePath", folder).parquet(path)
        if exclude is not None and batch is None:
            df = df.where(F.col(BATCH_COLUMN) != F.lit(str(exclude)))
        return df.select(*schema.fieldNames())

    def read(self, name: str, schema: StructType, exclude: str | None = None) -> DataFrame:
        """The current table: its base (snapshot or seed) and every batch appended since, but ``exclude``."""
        parts = [p for p in (self.read_base(name, schema), self.read_batches(name, schema, exclude=exclude)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writes -----------------------------------------------------------
    def append(self, name: str, df: DataFrame, batch: str, columns: list[str] | None = None) -> None:
        """Append ``df`` as batch ``batch``; writing the same batch again replaces it.

        ``columns`` limits what is stored.
        """
        out = df if columns is None else df.select(*columns)
        with self.lock(name):
            folder = self._batches_dir(name, self.version(name))
            out.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch}")

    def compact(self, name: str, schema: StructType) -> int:
        """Fold the base and every appended batch into one new snapshot (fewer, larger files)."""
        with self.lock(name):
            return self.replace(name, self.read(name, schema))

    def replace(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as a new snapshot; it becomes visible only once fully committed."""
        with self.lock(name):
            version = max(self.version(name) + 1, int(time.time() * 1000))
            df.write.mode("errorifexists").parquet(f"{self._table(name)}/v={version}/data")
        return version

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace a table by what ``change`` keeps of its rows, with every column that is stored.

        Appended batches stay batches under their names, so a load that is tried again still
        replaces its own. ``change`` gets the base and the batches separately. Older snapshots stay
        on disk until whoever runs the storage removes them.
        """
        with self.lock(name):
            old, stored = self.version(name), None
            new = max(old + 1, int(time.time() * 1000))
            folder = self._batches_dir(name, old)
            if any(child.startswith(f"{BATCH_COLUMN}=") for child in self._files.children(folder)):
                stored = self.spark.read.option("mergeSchema", "true").parquet(folder)
                change(stored).write.partitionBy(BATCH_COLUMN).parquet(self._batches_dir(name, new))
            path = self.snapshot_path(name)
            if path is None and self.seed is not None and self.seed.has(name):
                path = self.seed.path(name)
            if path is not None:
                base = change(self.spark.read.parquet(path))
            elif stored is not None:
                base = stored.drop(BATCH_COLUMN).limit(0)
            else:
                return
            # The new version counts from here on, with its batches.
            base.write.mode("errorifexists").parquet(f"{self._table(name)}/v={new}/data")
