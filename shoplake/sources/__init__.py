"""Readers for the raw exports and writers for clean tables and reports."""

from shoplake.sources.raw import RAW_TABLES, as_text, read_raw_csv, read_raw_table, table_path
from shoplake.sources.sinks import append_csv, read_csv, write_csv

__all__ = [
    "RAW_TABLES",
    "append_csv",
    "as_text",
    "read_csv",
    "read_raw_csv",
    "read_raw_table",
    "table_path",
    "write_csv",
]
