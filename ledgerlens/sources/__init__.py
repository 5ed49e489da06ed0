"""Table scans and sinks, and the CSV export parser."""

from ledgerlens.sources.tables import read_table, table_path, write_table

__all__ = ["read_table", "table_path", "write_table"]
