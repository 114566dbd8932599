"""Readers for the defect warehouse: Parquet tables and a JDBC warehouse."""

from defectscope.sources.tables import SchemaMismatchError, read_star, read_table, table_path

__all__ = ["SchemaMismatchError", "read_star", "read_table", "table_path"]
