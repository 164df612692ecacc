"""Readers and writers: table folders, CSV feeds, JDBC and the Parquet layers."""

from wayfare.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
