"""Typed readers and writers for the raw extracts and the derived tables."""

from vigil.sources.tables import (
    SOURCE_SCHEMAS,
    REQUIRED_COLUMNS,
    Sources,
    load_csv,
    read_query,
    read_source,
    read_table,
)

__all__ = [
    "SOURCE_SCHEMAS",
    "REQUIRED_COLUMNS",
    "Sources",
    "load_csv",
    "read_query",
    "read_source",
    "read_table",
]
