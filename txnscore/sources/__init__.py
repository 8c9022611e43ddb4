"""Readers for the raw tables and writers for results."""

from txnscore.sources.tables import (
    SCHEMAS, read_table, table_path,
)
from txnscore.sources.sinks import write_csv, write_json, write_table
