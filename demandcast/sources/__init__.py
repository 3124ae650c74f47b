"""Readers and writers of the sales history and its context tables."""

from demandcast.sources.tables import SCHEMAS, read_table, write_table
from demandcast.sources.feed import current_records

__all__ = ["SCHEMAS", "current_records", "read_table", "write_table"]
