"""Replication jobs: replica, log shipping and mirroring health, and what protects each user database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import replication as R
from fleetlens.plans import DEFAULT_AS_OF, backups
from fleetlens.plans.backups import BACKUP_FRESHNESS_SQL
from fleetlens.sources.tables import read_table


def _export(spark: SparkSession, base_dir: str, table: str, export: str) -> DataFrame:
    return read_table(spark, base_dir, table).where(F.col("export") == export)


def replica_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health, queues and lag of every secondary database replica, in every capture."""
    return R.replica_status(*[_export(spark, base_dir, "availability_groups", e)
                              for e in ("group", "replica", "database", "state")])


def log_shipping_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the restores of every log-shipped database happen, lag or are healthy."""
    return R.log_shipping_health(*[_export(spark, base_dir, "log_shipping", e) for e in ("primary", "secondary", "monitor")],
                                 _export(spark, base_dir, "databases", "catalog"))


def mirroring_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role, state, partner and safety level of every mirrored database."""
    return R.mirroring_status(*[_export(spark, base_dir, "databases", e) for e in ("mirroring", "catalog")])


def database_protection(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which user databases have fresh backups, a healthy replica, log shipping or a mirror, and which nothing."""
    return R.database_protection(
        backups.backup_freshness(spark, base_dir, as_of), replica_status(spark, base_dir),
        log_shipping_health(spark, base_dir), mirroring_status(spark, base_dir), as_of)


# States of secondary replicas joined with the catalog exports of the same server.
REPLICA_STATUS_SQL = """
SELECT DISTINCT s.server, s.captured_at, g.group_name, d.database_name, g.primary_replica AS primary_server,
    r.replica_server AS secondary_server, r.availability_mode, r.failover_mode, s.synchronization_state,
    s.synchronization_health, s.suspend_reason, s.log_send_queue_kb, s.log_send_rate, s.redo_queue_kb, s.redo_rate,
    s.secondary_lag_s
FROM availability_groups s
JOIN availability_groups g ON g.export = 'group' AND g.server = s.server AND g.group_id = s.group_id AND g.captured_at = s.captured_at
JOIN availability_groups r ON r.export = 'replica' AND r.server = s.server AND r.group_id = s.group_id AND r.replica_id = s.replica_id
JOIN availability_groups d ON d.export = 'database' AND d.server = s.server AND d.group_id = s.group_id
    AND d.group_database_id = s.group_database_id
WHERE s.export = 'state' AND NOT s.is_primary
"""

# Primary databases that still exist, with the progress of their secondaries.
LOG_SHIPPING_HEALTH_SQL = """
SELECT DISTINCT p.server AS primary_server, p.primary_database, p.backup_directory, p.backup_share, p.last_backup_file,
    p.last_backup_at, p.backup_compression, m.server AS secondary_server, m.secondary_database, m.last_copied_file,
    m.last_copied_at, m.last_restored_file, m.last_restored_at, m.last_restored_latency,
    CASE WHEN m.last_restored_at IS NULL THEN 'Restore Not Happening'
         WHEN m.last_restored_latency > 60 THEN 'Restore Lagging (>60 mins)' ELSE 'Healthy' END AS health_status
FROM log_shipping p
JOIN log_shipping m ON m.export = 'monitor' AND m.primary_server = p.server AND m.secondary_database = p.primary_database
JOIN log_shipping s ON s.export = 'secondary' AND s.server = m.server AND s.secondary_id = m.secondary_id
    AND s.secondary_database = m.secondary_database
WHERE p.export = 'primary' AND EXISTS (
    SELECT 1 FROM databases d WHERE d.export = 'catalog' AND d.server = p.server AND d.database_name = p.primary_database)
"""

# Mirrored databases with their catalog names.
MIRRORING_STATUS_SQL = """
SELECT DISTINCT m.server, c.database_name, m.role, m.state, m.partner_name, m.partner_instance, m.safety_level
FROM databases m JOIN databases c ON c.export = 'catalog' AND c.server = m.server AND c.database_id = m.database_id
WHERE m.export = 'mirroring' AND m.mirroring_id IS NOT NULL
"""

# Every kind of protection counted by a subquery of its own.
DATABASE_PROTECTION_SQL = (
    "WITH f AS (" + BACKUP_FRESHNESS_SQL + "), rs AS (" + REPLICA_STATUS_SQL + "), sh AS (" + LOG_SHIPPING_HEALTH_SQL
    + "), mi AS (" + MIRRORING_STATUS_SQL + """), newest AS (
    SELECT * FROM rs WHERE captured_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND synchronization_health = 'HEALTHY'
      AND captured_at = (SELECT max(x.captured_at) FROM rs x
                         WHERE x.server = rs.server AND x.captured_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00')
), partner AS (
    SELECT server, database_name, primary_server AS p FROM newest
    UNION SELECT server, database_name, secondary_server FROM newest
), c AS (
    SELECT f.server, f.database_name, NOT (full_stale OR diff_stale OR log_stale) AS backup_ok,
        (SELECT count(*) FROM partner n WHERE n.server = f.server AND n.database_name = f.database_name
                                          AND n.p <> f.server) AS healthy_replicas,
        (SELECT count(*) FROM sh WHERE health_status = 'Healthy'
            AND ((sh.primary_server = f.server AND sh.primary_database = f.database_name)
              OR (sh.secondary_server = f.server AND sh.secondary_database = f.database_name))) AS healthy_shipping,
        EXISTS (SELECT 1 FROM mi WHERE mi.server = f.server AND mi.database_name = f.database_name
                                   AND mi.state = 'SYNCHRONIZED') AS mirrored
    FROM f
)
SELECT *, NOT backup_ok AND NOT mirrored AND healthy_replicas = 0 AND healthy_shipping = 0 AS exposed FROM c
"""
)
