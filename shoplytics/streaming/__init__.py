"""Structured Streaming jobs: ingest from topics, stream loads and running aggregates.

Every stream writes through ``foreachBatch`` into :class:`~shoplytics.sources.tables.Warehouse`
batches keyed by the micro-batch id. A micro-batch replayed after a restart
rewrites its own batch instead of adding one, so sinks are exactly-once; the
checkpoint keeps source offsets and aggregation state.
"""
