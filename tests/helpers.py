"""Builders of small hand-made tables with the declared telemetry schemas."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql.types import StructType

from fleetlens.sources.tables import SCHEMA_DDL


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make(spark, table: str, rows: list[dict]):
    schema = StructType.fromDDL(SCHEMA_DDL[table])
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)
