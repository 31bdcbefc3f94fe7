"""Size trend jobs: report dates, database and table trends, the table inventory and growth forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import size_trends as T
from fleetlens.plans import DEFAULT_AS_OF
from fleetlens.sources.tables import read_table


def size_report_dates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Per server, the latest five dates with database sizes: the columns of the size trend."""
    return T.report_dates(read_table(spark, base_dir, "size_history", until=as_of), as_of, n)


def database_size_trend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, n: int = 5, k: int = 10) -> DataFrame:
    """Per server, the ten largest databases on the latest report date with size and label on each report date."""
    return T.database_size_trend(read_table(spark, base_dir, "size_history", until=as_of), as_of, n, k)


def table_size_trend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, n: int = 5, k: int = 10) -> DataFrame:
    """Per server, the ten largest tables on the latest report date with size and label on each report date."""
    return T.table_size_trend(read_table(spark, base_dir, "size_history", until=as_of), as_of, n, k)


def table_size_inventory(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Every table on the latest report date with its latest row count and size on each report date."""
    return T.table_size_inventory(read_table(spark, base_dir, "size_history", until=as_of), as_of, n)


def database_growth_forecast(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    """Per database, a least-squares line through its daily sizes: daily growth and the size forecast 30 days
    ahead."""
    return T.growth_forecast(read_table(spark, base_dir, "size_history", until=as_of), as_of, horizon_days)


_DATES = """
h AS (SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS d FROM size_history
      WHERE captured_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'),
dates AS (
    SELECT server, CAST(row_number() OVER (PARTITION BY server ORDER BY d DESC) AS INTEGER) AS slot, d AS report_date
    FROM (SELECT DISTINCT server, d FROM h WHERE schema_name IS NULL AND table_name IS NULL)
    QUALIFY slot <= 5
)"""

# The latest five dates with database-total samples.
SIZE_REPORT_DATES_SQL = "WITH" + _DATES + "\nSELECT * FROM dates"

_LABEL = """CASE WHEN size_mb IS NULL THEN '—'
        WHEN size_mb >= 1024 THEN CAST(CAST(CAST((CAST(size_mb * 100 AS HUGEINT) * 2 + 1024) // 2048 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS VARCHAR) || ' GB'
        ELSE CAST(CAST(size_mb AS DECIMAL(18,2)) AS VARCHAR) || ' MB' END AS size_label"""

# Top ten databases on the latest date, with a left join per report date.
DATABASE_SIZE_TREND_SQL = "WITH" + _DATES + """,
daily AS (
    SELECT server, database_name, d, arg_max_null(size_mb, captured_at) AS size_mb
    FROM h WHERE schema_name IS NULL AND table_name IS NULL
      AND lower(database_name) NOT IN ('master', 'dbadb', 'model', 'msdb', 'tempdb', 'reportservertempdb')
    GROUP BY ALL
), top AS (
    SELECT daily.server, daily.database_name,
        CAST(row_number() OVER (PARTITION BY daily.server ORDER BY size_mb DESC NULLS LAST, daily.database_name) AS INTEGER) AS rank
    FROM daily JOIN dates ON dates.server = daily.server AND dates.slot = 1 AND dates.report_date = daily.d
    QUALIFY rank <= 10
), slots AS (
    SELECT top.server, rank, top.database_name, slot, report_date, daily.size_mb
    FROM top JOIN dates ON dates.server = top.server
    LEFT JOIN daily ON daily.server = top.server AND daily.database_name = top.database_name AND daily.d = dates.report_date
)
SELECT *, """ + _LABEL + " FROM slots"


def _table_trend_sql(k_filter: str, exclusion: str, with_rows: bool) -> str:
    return "WITH" + _DATES + """,
daily AS (
    SELECT server, database_name, schema_name, table_name, d,
        arg_max_null(size_mb, captured_at) AS size_mb, arg_max_null(row_count, captured_at) AS row_count
    FROM h WHERE table_name IS NOT NULL """ + exclusion + """
    GROUP BY ALL
), top AS (
    SELECT daily.server, database_name, schema_name, table_name, row_count,
        CAST(row_number() OVER (PARTITION BY daily.server
            ORDER BY size_mb DESC NULLS LAST, database_name, schema_name, table_name) AS INTEGER) AS rank
    FROM daily JOIN dates ON dates.server = daily.server AND dates.slot = 1 AND dates.report_date = daily.d
    """ + k_filter + """
), slots AS (
    SELECT top.server, rank, top.database_name, top.schema_name, top.table_name, top.row_count, slot, report_date, daily.size_mb
    FROM top JOIN dates ON dates.server = top.server
    LEFT JOIN daily ON daily.server = top.server AND daily.database_name = top.database_name
        AND daily.schema_name = top.schema_name AND daily.table_name = top.table_name AND daily.d = dates.report_date
)
SELECT server, rank, database_name, schema_name, table_name, """ + ("row_count, " if with_rows else "") + \
        "slot, report_date, size_mb, " + _LABEL + " FROM slots"


# Top ten tables of user databases on the latest date, per report date.
TABLE_SIZE_TREND_SQL = _table_trend_sql(
    "QUALIFY rank <= 10",
    "AND lower(database_name) NOT IN ('master', 'dbadb', 'model', 'msdb', 'tempdb', 'reportservertempdb')",
    False,
)

# Every table on the latest date with its latest row count, per report date.
TABLE_SIZE_INVENTORY_SQL = _table_trend_sql("", "", True)

# Least-squares line through each database's daily sizes, in closed form.
DATABASE_GROWTH_FORECAST_SQL = """
WITH daily AS (
    SELECT server, database_name, CAST(timezone('UTC', captured_at) AS DATE) AS d, arg_max_null(size_mb, captured_at) AS y
    FROM size_history
    WHERE schema_name IS NULL AND table_name IS NULL AND size_mb IS NOT NULL
      AND captured_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
    GROUP BY ALL
), pts AS (
    SELECT server, database_name, CAST(date_diff('day', DATE '1970-01-01', d) AS DOUBLE) AS t, CAST(y AS DOUBLE) AS y FROM daily
), fit AS (
    SELECT server, database_name, count(*) AS samples, regr_slope(y, t) AS b, regr_intercept(y, t) AS a
    FROM pts GROUP BY ALL HAVING count(*) >= 3
)
SELECT server, database_name, CAST(samples AS BIGINT) AS samples, b AS growth_mb_per_day,
    a + b * CAST(date_diff('day', DATE '1970-01-01', DATE '2026-12-31') + 30 AS DOUBLE) AS forecast_mb
FROM fit
"""
