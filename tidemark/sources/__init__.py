"""Table schemas and readers."""

from tidemark.sources.tables import SCHEMAS, STORE_COLUMNS, check_schema, read_table, table_path

__all__ = ["SCHEMAS", "STORE_COLUMNS", "check_schema", "read_table", "table_path"]
