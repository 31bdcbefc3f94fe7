"""Small helpers for adding columns and staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from fleetlens.session import run_dir


def with_fields(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with further columns; a name that ``df`` already has is an error."""
    if clash := set(types) & set(df.columns):
        raise ValueError(f"the input already has columns {sorted(clash)}")
    return StructType([*df.schema.fields, *[StructField(k, _parse_datatype_string(t)) for k, t in types.items()]])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has that column already."""
    while name in df.columns:
        name += "_"
    return name


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither recompute it nor depend on
    the executors that made it."""
    spark = df.sparkSession
    path = f"{run_dir(spark, label)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
