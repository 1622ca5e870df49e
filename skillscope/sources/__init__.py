"""Readers and writers for the tables the library works on."""

from skillscope.sources.tables import (
    read_postings,
    read_postings_json,
    read_table,
    table_path,
)

__all__ = ["read_postings", "read_postings_json", "read_table", "table_path"]
