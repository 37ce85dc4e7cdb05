"""Loading and exporting the raw tables."""

from kestrel.sources.tables import RETAIL_TABLES, SCHOOL_TABLES, load_table, load_tables

__all__ = ["RETAIL_TABLES", "SCHOOL_TABLES", "load_table", "load_tables"]
