"""Retail event analytics on Spark.

Orders and product views arrive as nested event files or broker messages. This
package validates and decodes them, lands them as envelopes, flattens the
payloads into order-line and view fact tables with repeatable incremental loads,
and publishes the most viewed and most bought products of every category, plus
reports, audits, streaming counterparts and sketch-based estimates.

Every job is a DataFrame plan: column logic lives in :mod:`shoplytics.functions`,
relational building blocks in :mod:`shoplytics.operators`, whole queries in
:mod:`shoplytics.plans` and :mod:`shoplytics.streaming`, and table I/O in
:mod:`shoplytics.sources`. :mod:`shoplytics.jobs` runs each query over a folder
of named Parquet tables.
"""

__version__ = "0.1.0"
