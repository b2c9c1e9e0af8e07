"""Scans, sinks and the raw area."""

from orderlens.sources.loading import csv_roundtrip, load_raw, read_csv, write_csv
from orderlens.sources.tables import (
    fresh_dir,
    list_tables,
    materialize_table,
    materialize_view,
    read_table,
    replace_partitions,
    scan_source,
    table_path,
    work_dir,
)

__all__ = [
    "csv_roundtrip",
    "fresh_dir",
    "list_tables",
    "load_raw",
    "materialize_table",
    "materialize_view",
    "read_csv",
    "read_table",
    "replace_partitions",
    "scan_source",
    "table_path",
    "work_dir",
    "write_csv",
]
