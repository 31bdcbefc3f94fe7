"""Storage job: rewrite a directory of telemetry tables into the day-partitioned layout."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetlens.sources.layout import TIME_COLUMNS, write_by_day
from fleetlens.sources.tables import TELEMETRY_TABLES, read_table


def partition_tables_by_day(spark: SparkSession, base_dir: str, out_dir: str, writers_per_day: int = 8) -> None:
    """Write every telemetry table of ``base_dir`` under ``out_dir``: tables with a time column by UTC day,
    clustered by server and time; the others as they are. Jobs read either layout."""
    for name in TELEMETRY_TABLES:
        table = read_table(spark, base_dir, name)
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        if name in TIME_COLUMNS:
            write_by_day(table, path, TIME_COLUMNS[name], writers_per_day)
        else:
            table.write.mode("errorifexists").parquet(path)
