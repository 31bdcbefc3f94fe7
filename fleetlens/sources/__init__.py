"""Readers with declared schemas for the telemetry tables, and the sinks the jobs write to."""

from fleetlens.sources.tables import SCHEMA_DDL, read_table, schema_of, stream_table

__all__ = ["SCHEMA_DDL", "read_table", "schema_of", "stream_table"]
