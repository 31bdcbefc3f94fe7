"""Size trends: the latest report dates per server, the largest databases and tables on the latest date
with their size on each report date, the full table inventory, and a straight-line growth forecast.

The report dates are a handful of rows per server. The sizes on all of them are one partial aggregate per object, which
keeps each date's last sample, and ranking happens only over the objects of one server. Where the history is stored by
day, the dates are found from narrow columns, and sizes are read from the days of the report only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp, size_label, ts_lit
from fleetlens.sources.layout import DAY, only_days

# Databases left out of the size trend: system databases and the administration database.
EXCLUDED_DATABASES: tuple[str, ...] = ("master", "DBADB", "model", "msdb", "tempdb", "ReportServerTempDB")

TABLE_KEY = ("database_name", "schema_name", "table_name")


def _until(sizes: DataFrame, as_of) -> DataFrame:
    return sizes if as_of is None else sizes.where(F.col("captured_at") <= ts_lit(as_of))


def database_totals(sizes: DataFrame) -> DataFrame:
    return sizes.where(F.col("schema_name").isNull() & F.col("table_name").isNull())


def report_dates(sizes: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """Per server, the ``n`` latest distinct UTC dates with a database-total sample; slot 1 is the latest."""
    totals = database_totals(_until(sizes, as_of))
    days = totals.select("server", (F.col(DAY) if DAY in sizes.columns else F.to_date("captured_at")).alias("report_date"))
    days = days.distinct()
    slot = F.row_number().over(Window.partitionBy("server").orderBy(F.desc("report_date")))
    return days.withColumn("slot", slot).where(F.col("slot") <= n).select(
        "server", F.col("slot").cast("int").alias("slot"), "report_date"
    )


def daily_sizes(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Each object's size per UTC date: that of the day's latest sample.

    Sizes are carried as integer hundredths, so the aggregate keeps fixed-width buffers and runs as a partial hash
    aggregate.
    """
    hundredths = (F.col("size_mb") * 100).cast("long")
    out = rows.groupBy("server", *key, F.to_date("captured_at").alias("report_date")).agg(
        F.max_by(hundredths, "captured_at").alias("_h"))
    size = (F.col("_h").cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    return out.select("server", *key, "report_date", size.alias("size_mb"))


def _excluded(db: str, names) -> F.Column:
    return F.lower(F.col(db)).isin([x.lower() for x in names])


def _trend(rows: DataFrame, dates: DataFrame, key: tuple[str, ...], n: int, k: int | None) -> DataFrame:
    """The objects with a sample on their server's latest date, ranked by size there, with their size on each date."""
    dated = only_days(rows, dates, "report_date").withColumn("report_date", F.to_date("captured_at")).join(
        dates, ["server", "report_date"])
    dated = dated.withColumn("_h", (F.col("size_mb") * 100).cast("long"))  # fixed width, for a hash aggregate
    last = [F.expr(f"max_by(_h, captured_at) FILTER (WHERE slot = {i})").alias(f"_h{i}") for i in range(1, n + 1)]
    newest = F.expr("max_by(row_count, captured_at) FILTER (WHERE slot = 1)").alias("row_count")
    objects = dated.groupBy("server", *key).agg(*last, newest, F.count_if(F.col("slot") == 1).alias("_n")).where("_n > 0")
    order = [F.desc_nulls_last("_h1")] + [F.asc(c) for c in key]
    ranked = objects.withColumn("rank", F.row_number().over(Window.partitionBy("server").orderBy(*order)))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    hundredths = F.get(F.array(*[f"_h{i}" for i in range(1, n + 1)]), F.col("slot") - 1)
    size = (hundredths.cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    return ranked.join(dates, "server").select(
        "server", F.col("rank").cast("int").alias("rank"), *key, "row_count", "slot", "report_date", size.alias("size_mb"),
    ).withColumn("size_label", size_label("size_mb"))


def database_size_trend(sizes: DataFrame, as_of=None, n: int = 5, k: int = 10,
                        exclude=EXCLUDED_DATABASES) -> DataFrame:
    """Per server, the ``k`` largest databases on the latest report date, with size and label per report date."""
    s = _until(sizes, as_of)
    totals = database_totals(s).where(~_excluded("database_name", exclude))
    return _trend(totals, report_dates(s, None, n), ("database_name",), n, k).drop("row_count")


def table_size_trend(sizes: DataFrame, as_of=None, n: int = 5, k: int | None = 10,
                     exclude=EXCLUDED_DATABASES) -> DataFrame:
    """Per server, the ``k`` largest tables on the latest report date (all of them when ``k`` is None),
    with size and label per report date.
    """
    s = _until(sizes, as_of)
    tables = s.where(F.col("table_name").isNotNull() & ~_excluded("database_name", exclude))
    return _trend(tables, report_dates(s, None, n), TABLE_KEY, n, k).drop("row_count")


def table_size_inventory(sizes: DataFrame, as_of=None, n: int = 5) -> DataFrame:
    """Every table present on the latest report date, with its latest row count and size per report date."""
    s = _until(sizes, as_of)
    return _trend(s.where(F.col("table_name").isNotNull()), report_dates(s, None, n), TABLE_KEY, n, None)


def growth_forecast(sizes: DataFrame, as_of, horizon_days: int = 30, min_dates: int = 3) -> DataFrame:
    """Per database, an ordinary least-squares line through its daily sizes (days since 1970-01-01) and the
    size it forecasts ``horizon_days`` after the date of ``as_of``. Databases with under ``min_dates`` dates
    are left out.
    """
    s = database_totals(_until(sizes, as_of)).where(F.col("size_mb").isNotNull())
    daily = daily_sizes(s, ("database_name",)).select(
        "server", "database_name",
        F.datediff("report_date", F.lit("1970-01-01").cast("date")).cast("double").alias("t"),
        F.col("size_mb").cast("double").alias("y"),
    )
    stats = daily.groupBy("server", "database_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("t").alias("mt"),
        F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cov"),
        F.var_pop("t").alias("var"),
    ).where(F.col("samples") >= min_dates)
    target = as_timestamp(as_of).date().toordinal() - 719163 + horizon_days
    b = F.col("cov") / F.col("var")
    a = F.col("my") - b * F.col("mt")
    return stats.select(
        "server",
        "database_name",
        F.col("samples").cast("long").alias("samples"),
        b.alias("growth_mb_per_day"),
        (a + b * F.lit(float(target))).alias("forecast_mb"),
    )
