"""Readers for the raw and clean layers."""

from lakestrata.sources.tables import read_table
from lakestrata.sources.files import read_jsonl, read_partitioned

__all__ = ["read_table", "read_jsonl", "read_partitioned"]
