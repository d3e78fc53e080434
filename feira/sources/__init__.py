"""Readers and writers: raw extracts, CSV ingestion and report sinks."""

from feira.sources.raw import RawTables, read_raw, read_raw_csv, read_raw_tables

__all__ = ["RawTables", "read_raw", "read_raw_csv", "read_raw_tables"]
