"""Readers and writers for the audit's tables."""

from wardlight.sources.readers import (
    load_lookup,
    read_extract,
    read_table,
)
from wardlight.sources.sinks import snapshot_table, table_path, write_report

__all__ = [
    "load_lookup",
    "read_extract",
    "read_table",
    "snapshot_table",
    "table_path",
    "write_report",
]
