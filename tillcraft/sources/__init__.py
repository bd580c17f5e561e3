"""Readers and writers for the retail tables."""

from tillcraft.sources.tables import (
    MissingTablesError, find_tables, has_table, read_table, read_tables, table_path)
from tillcraft.sources.csv import ingest_csv, read_csv_table, write_csv_table

__all__ = ["MissingTablesError", "find_tables", "has_table", "read_table", "read_tables", "table_path",
           "ingest_csv", "read_csv_table", "write_csv_table"]
