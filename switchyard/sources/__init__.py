"""Readers for the call feeds and lookups, and writers for tables and CSV."""

from switchyard.sources.feeds import (
    FEED_COLUMNS,
    FEEDS,
    MANAGER_COLUMNS,
    ORG_CHART_COLUMNS,
    CallSources,
    SchemaError,
    read_csv_sources,
    read_sources,
    select_by_name,
)
from switchyard.sources.sinks import write_csv, write_table

__all__ = [
    "FEEDS",
    "FEED_COLUMNS",
    "MANAGER_COLUMNS",
    "ORG_CHART_COLUMNS",
    "CallSources",
    "SchemaError",
    "read_csv_sources",
    "read_sources",
    "select_by_name",
    "write_csv",
    "write_table",
]
