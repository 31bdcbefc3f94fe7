"""Capacity jobs: disk space alert, file usage, reclaimable space and volume usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import capacity as C
from fleetlens.plans import DEFAULT_AS_OF
from fleetlens.sources.tables import read_table


def disk_space_alert(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, free_below: float = 10) -> DataFrame:
    """Volumes holding database files with under ``free_below`` percent free, in each server's latest capture."""
    files = C.latest_capture(read_table(spark, base_dir, "db_files", until=as_of), as_of)
    return C.low_space_volumes(C.volume_space(files), free_below)


def database_file_usage(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Size, free space, percent full, volume space, growth setting and maximum size of every tempdb and online
    user database file."""
    return C.file_usage(C.latest_capture(read_table(spark, base_dir, "db_files", until=as_of), as_of))


def reclaimable_space(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, free_pct: int = 20,
                      step_mb: int = 10) -> DataFrame:
    """What a shrink in 10 MB steps could reclaim from each file while leaving 20% headroom over used space."""
    files = C.latest_capture(read_table(spark, base_dir, "db_files", until=as_of), as_of)
    return C.reclaimable_space(files, free_pct=free_pct, step_mb=step_mb)


def volume_usage(spark: SparkSession, base_dir: str, full_above: float = 90) -> DataFrame:
    """Disk collector lines parsed into whole-GB capacity, used and free space and percent full, flagging
    volumes over 90%."""
    lines = read_table(spark, base_dir, "log_lines").where(F.col("source") == "volumes").dropDuplicates(["entry_id"])
    return C.volume_usage(lines, full_above)


_LATEST_FILES = """
latest AS (
    SELECT f.* FROM db_files f
    JOIN (SELECT server, max(captured_at) AS m FROM db_files
          WHERE captured_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00' GROUP BY server) l
      ON l.server = f.server AND l.m = f.captured_at
)"""

# Half-away-from-zero rounding of a non-negative integer ratio to hundredths, in exact integer arithmetic.
def _hundredths(num: str, den: str, decimal_type: str) -> str:
    return (f"CAST(CAST((CAST({num} AS HUGEINT) * 200 + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 "
            f"AS {decimal_type})")


# Low-space volumes of each server's latest capture.
DISK_SPACE_ALERT_SQL = "WITH" + _LATEST_FILES + """, vol AS (
    SELECT server, captured_at, upper(mount_point) AS mount_point,
        max(volume_total_bytes) AS t, min(volume_available_bytes) AS a
    FROM latest WHERE volume_available_bytes IS NOT NULL
    GROUP BY ALL
), sized AS (
    SELECT server, captured_at, mount_point,
        """ + _hundredths("t", "1073741824", "DECIMAL(18,2)") + """ AS total_gb,
        """ + _hundredths("a", "1073741824", "DECIMAL(18,2)") + """ AS free_gb,
        """ + _hundredths("a * 100", "t", "DECIMAL(5,2)") + """ AS free_pct
    FROM vol WHERE t > 0
)
SELECT server, captured_at, mount_point, total_gb, CAST(total_gb - free_gb AS DECIMAL(18,2)) AS used_gb, free_gb, free_pct
FROM sized WHERE free_pct < 10
"""

# File usage of tempdb and online user databases in each server's latest capture.
DATABASE_FILE_USAGE_SQL = "WITH" + _LATEST_FILES + """, f AS (
    SELECT *,
        CASE WHEN size_pages > 0 THEN """ + _hundredths("used_pages * 100", "size_pages", "DECIMAL(5,2)") + """ END AS used_pct
    FROM latest
    WHERE database_id = 2 OR (database_id > 4 AND database_state = 'ONLINE')
)
SELECT server, database_name, file_id, logical_name,
    CASE type WHEN 0 THEN 'DATA' WHEN 1 THEN 'LOG' END AS kind,
    mount_point,
    """ + _hundredths("size_pages", "131072", "DECIMAL(18,2)") + """ AS size_gb,
    """ + _hundredths("size_pages - used_pages", "131072", "DECIMAL(18,2)") + """ AS free_gb,
    used_pct,
    used_pct > 80 AS over_80,
    """ + _hundredths("volume_total_bytes", "1073741824", "DECIMAL(18,2)") + """ AS volume_total_gb,
    """ + _hundredths("volume_available_bytes", "1073741824", "DECIMAL(18,2)") + """ AS volume_free_gb,
    CASE WHEN growth > 0 THEN 'ON' WHEN growth IS NOT NULL THEN 'OFF' END AS autogrow,
    CASE WHEN is_percent_growth THEN CAST(growth AS VARCHAR) || '%'
         ELSE CAST((CAST(growth AS BIGINT) * 8) // 1024 AS VARCHAR) || ' MB' END AS growth_text,
    CASE WHEN max_pages = -1 THEN 'UNLIMITED'
         ELSE CAST(""" + _hundredths("max_pages", "131072", "DECIMAL(18,2)") + """ AS VARCHAR) || ' GB' END AS max_size
FROM f
"""

# Stepwise shrink sizing of every file with known used space.
RECLAIMABLE_SPACE_SQL = "WITH" + _LATEST_FILES + """, m AS (
    SELECT server, database_name, file_id, size_pages // 128 AS size_mb, used_pages // 128 AS used_mb
    FROM latest WHERE used_pages IS NOT NULL
), t AS (
    SELECT *, used_mb + (used_mb * 20 + 99) // 100 AS target_mb FROM m
), e AS (
    SELECT *, greatest(size_mb - target_mb, 0) AS excess_mb FROM t
)
SELECT server, database_name, file_id, size_mb, used_mb, target_mb, excess_mb,
    (excess_mb + 9) // 10 AS shrink_steps, ((excess_mb + 9) // 10) * 10 AS reclaimable_mb
FROM e
"""

# Volume lines parsed with regular expressions and decimal arithmetic.
VOLUME_USAGE_SQL = r"""
WITH l AS (
    SELECT DISTINCT entry_id, server, logged_at, text FROM log_lines WHERE source = 'volumes'
), p AS (
    SELECT entry_id, server, logged_at,
        trim(regexp_extract(text, '^([A-Za-z]:[^|]*)\|([^%]*)%([^*]*)\*', 1)) AS name,
        TRY_CAST(trim(regexp_extract(text, '^([A-Za-z]:[^|]*)\|([^%]*)%([^*]*)\*', 2)) AS DECIMAL(28,8)) AS cap,
        TRY_CAST(trim(regexp_extract(text, '^([A-Za-z]:[^|]*)\|([^%]*)%([^*]*)\*', 3)) AS DECIMAL(28,8)) AS free
    FROM l WHERE regexp_matches(text, '^([A-Za-z]:[^|]*)\|([^%]*)%([^*]*)\*')
), r AS (
    SELECT *, CAST(round(cap / 1024) AS BIGINT) AS total_gb, CAST(round(free / 1024) AS BIGINT) AS free_gb,
        CAST(round(cap) AS BIGINT) AS rc, CAST(round(free) AS BIGINT) AS rf
    FROM p WHERE cap IS NOT NULL AND free IS NOT NULL
), u AS (
    SELECT *, CASE WHEN rc > 0 THEN ((CAST(rc - rf AS HUGEINT) * 200 + rc) // (2 * rc)) END AS used_pct FROM r
)
SELECT entry_id, server, logged_at, name, total_gb, total_gb - free_gb AS used_gb, free_gb,
    CAST(used_pct AS BIGINT) AS used_pct, used_pct > 90 AS full
FROM u
"""
