"""Sources and sinks: named Parquet tables, a writable warehouse, event files and topics."""

from shoplytics.sources.tables import TableFolder, Warehouse
from shoplytics.sources.events import read_order_events, read_view_events
from shoplytics.sources.topics import read_messages, stream_messages, stream_table, write_messages

__all__ = [
    "TableFolder",
    "Warehouse",
    "read_messages",
    "read_order_events",
    "read_view_events",
    "stream_messages",
    "stream_table",
    "write_messages",
]
