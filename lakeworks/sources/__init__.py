"""Scans, file ingestion and external sinks."""

from lakeworks.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
