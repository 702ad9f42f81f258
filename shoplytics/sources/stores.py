"""Tables in any store that Spark reaches by a format and options.

A :class:`Store` is a data source format with options, in which ``{table}`` stands for the
table's name: a path for files, ``dbtable`` for JDBC, ``table`` for a key-value store. Text
formats get the settings under which no value changes: null and empty text differ, and
blanks, quotes, backslashes and line breaks stay.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplytics.sources.tables import Files

# Stands for null where a format has none; an empty text would read as null otherwise. No text consists of it alone,
# since Unicode gives this character no meaning.
_NULL = "\uE000"
_MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
EXACT_OPTIONS = {
    "csv": {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
            "nullValue": _NULL, **_MICROSECONDS},
    "json": _MICROSECONDS,
}


@dataclass(frozen=True)
class Store:
    """Named tables behind one ``format`` and its ``options``."""

    spark: SparkSession
    format: str
    options: dict[str, str] = field(default_factory=dict)

    def _options(self, table: str) -> dict[str, str]:
        return EXACT_OPTIONS.get(self.format, {}) | {k: v.format(table=table) for k, v in self.options.items()}

    def read(self, table: str, schema: StructType) -> DataFrame:
        """A table's rows; none where its path doesn't exist yet. Other stores must have the table."""
        options = self._options(table)
        if "path" in options and not Files(self.spark).exists(options["path"]):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.format).options(**options)
        # Stores with a schema of their own take none from the reader.
        return (reader.schema(schema) if "path" in options else reader).load().select(*schema.fieldNames())

    def append(self, table: str, rows: DataFrame) -> None:
        """Add ``rows`` to a table."""
        rows.write.format(self.format).options(**self._options(table)).mode("append").save()
