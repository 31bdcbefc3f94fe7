"""Replication: secondary replica health of availability groups, log shipping restore health, database
mirroring state, and what protects each database. The inputs are exports of the replication catalogs as each
server reports them; rows that arrive twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts_lit

RESTORE_NOT_HAPPENING = "Restore Not Happening"
RESTORE_LAGGING = "Restore Lagging (>60 mins)"
HEALTHY = "Healthy"


def replica_status(groups: DataFrame, replicas: DataFrame, databases: DataFrame, states: DataFrame) -> DataFrame:
    """Per capture and secondary database replica: group, database, primary and secondary server, modes,
    synchronization state and health, suspend reason, send and redo queues and rates, and lag.

    States of a replica or database that the catalog exports don't list are left out.
    """
    at = ["server", "group_id", "captured_at"]
    groups = groups.select(*at, "group_name", F.col("primary_replica").alias("primary_server")).dropDuplicates(at)
    replicas = replicas.select(
        "server", "group_id", "replica_id", F.col("replica_server").alias("secondary_server"), "availability_mode",
        "failover_mode").dropDuplicates(["server", "group_id", "replica_id"])
    databases = databases.select("server", "group_id", "group_database_id", "database_name").dropDuplicates(
        ["server", "group_id", "group_database_id"])
    secondary = states.where(~F.col("is_primary")).dropDuplicates([*at, "replica_id", "group_database_id"]).select(
        *at, "replica_id", "group_database_id", "synchronization_state", "synchronization_health", "suspend_reason",
        "log_send_queue_kb", "log_send_rate", "redo_queue_kb", "redo_rate", "secondary_lag_s")
    joined = (
        secondary.join(groups, at)
        .join(replicas, ["server", "group_id", "replica_id"])
        .join(databases, ["server", "group_id", "group_database_id"])
    )
    return joined.select(
        "server", "captured_at", "group_name", "database_name", "primary_server", "secondary_server",
        "availability_mode", "failover_mode", "synchronization_state", "synchronization_health", "suspend_reason",
        "log_send_queue_kb", "log_send_rate", "redo_queue_kb", "redo_rate", "secondary_lag_s")


def log_shipping_health(primaries: DataFrame, secondaries: DataFrame, monitor: DataFrame, catalog: DataFrame,
                        lag_minutes: int = 60) -> DataFrame:
    """Per secondary of a log-shipped database that its primary server still has: restore not happening (no
    restore yet), lagging (latency over ``lag_minutes``) or healthy."""
    primary = primaries.select(
        F.col("server").alias("primary_server"), "primary_database", "backup_directory", "backup_share",
        "last_backup_file", "last_backup_at", "backup_compression").dropDuplicates(["primary_server", "primary_database"])
    existing = catalog.select(F.col("server").alias("primary_server"), F.col("database_name").alias("primary_database"))
    copy = ["server", "secondary_id", "secondary_database"]
    progress = monitor.select(
        *copy, "primary_server", "last_copied_file", "last_copied_at", "last_restored_file", "last_restored_at",
        "last_restored_latency").dropDuplicates([*copy, "primary_server"])
    progress = progress.join(secondaries.select(*copy), copy, "left_semi").withColumn(
        "primary_database", F.col("secondary_database"))
    health = (
        F.when(F.col("last_restored_at").isNull(), F.lit(RESTORE_NOT_HAPPENING))
        .when(F.col("last_restored_latency") > lag_minutes, F.lit(RESTORE_LAGGING))
        .otherwise(F.lit(HEALTHY))
    )
    database = ["primary_server", "primary_database"]
    return primary.join(existing, database, "left_semi").join(progress, database).select(
        *database, "backup_directory", "backup_share", "last_backup_file", "last_backup_at", "backup_compression",
        F.col("server").alias("secondary_server"), "secondary_database", "last_copied_file", "last_copied_at",
        "last_restored_file", "last_restored_at", "last_restored_latency", health.alias("health_status"))


def mirroring_status(mirroring: DataFrame, catalog: DataFrame) -> DataFrame:
    """Role, state, partner and safety level of every mirrored database of the catalog."""
    key = ["server", "database_id"]
    mirrored = mirroring.where(F.col("mirroring_id").isNotNull()).dropDuplicates(key).select(
        *key, "role", "state", "partner_name", "partner_instance", "safety_level")
    names = catalog.select(*key, "database_name").dropDuplicates(key)
    return mirrored.join(names, key).select(
        "server", "database_name", "role", "state", "partner_name", "partner_instance", "safety_level")


def database_protection(freshness: DataFrame, replicas: DataFrame, shipping: DataFrame, mirrors: DataFrame,
                        as_of) -> DataFrame:
    """For each row of ``freshness`` whether its backups are fresh, how many other servers hold a healthy
    replica (in the server's latest capture up to ``as_of``), how many healthy log shipping links it has,
    whether a synchronized mirror exists, and whether it has none of these."""
    key = ["server", "database_name"]
    seen = replicas.where(F.col("captured_at") <= ts_lit(as_of))
    latest = seen.groupBy("server").agg(F.max("captured_at").alias("captured_at"))
    partners = seen.join(latest, ["server", "captured_at"], "left_semi").where(
        F.col("synchronization_health") == "HEALTHY").select(
        *key, F.explode(F.array("primary_server", "secondary_server")).alias("partner"))
    partners = partners.where(F.col("partner") != F.col("server")).groupBy(*key).agg(
        F.count_distinct("partner").alias("healthy_replicas"))
    ends = F.array_distinct(F.array(*[
        F.struct(F.col(f"{end}_server").alias("server"), F.col(f"{end}_database").alias("database_name"))
        for end in ("primary", "secondary")]))
    links = shipping.where(F.col("health_status") == HEALTHY).select(F.inline(ends)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("healthy_shipping"))
    synchronized = mirrors.where(F.col("state") == "SYNCHRONIZED").select(*key, F.lit(True).alias("mirrored")).distinct()
    joined = freshness.join(partners, key, "left").join(links, key, "left").join(synchronized, key, "left").select(
        *key,
        (~(F.col("full_stale") | F.col("diff_stale") | F.col("log_stale"))).alias("backup_ok"),
        F.coalesce("healthy_replicas", F.lit(0)).alias("healthy_replicas"),
        F.coalesce("healthy_shipping", F.lit(0)).alias("healthy_shipping"),
        F.coalesce("mirrored", F.lit(False)).alias("mirrored"))
    protected = F.col("backup_ok") | F.col("mirrored") | (F.col("healthy_replicas") + F.col("healthy_shipping") > 0)
    return joined.withColumn("exposed", ~protected)
