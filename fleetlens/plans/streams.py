"""Streaming jobs run over a table directory to completion, each in a new folder under the shared
checkpoint folder; the result is what the job's sink holds once the stream has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import run_dir
from fleetlens.sources.tables import read_table
from fleetlens.streaming import jobs as S


def stream_wait_collection(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Kept interval waits of arriving captures, corrected when late captures arrive; the wait history after
    the stream ends."""
    return S.stream_wait_collection(spark, base_dir, run_dir(spark, "stream-wait-collection"), files_per_trigger)


def stream_wait_profile(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly wait profiles and overall grades, appended once per closed hour; the sink after the stream ends."""
    return S.stream_wait_profile(spark, base_dir, run_dir(spark, "stream-wait-profile"), files_per_trigger)


def stream_counter_samples(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Page life expectancy samples of arriving counter rows, each capture once; the day-partitioned sink after
    the stream ends."""
    return S.stream_counter_samples(spark, base_dir, run_dir(spark, "stream-counter-samples"), files_per_trigger)


def stream_metric_summary(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """CPU and page-life summaries over trailing 24-hour windows sliding hourly; the windows after the stream
    ends."""
    return S.stream_metric_summary(spark, base_dir, run_dir(spark, "stream-metric-summary"), files_per_trigger)


def stream_alerts(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Low-space and failed-probe alerts of arriving rows; the alert sink after the stream ends."""
    return S.stream_alerts(spark, base_dir, run_dir(spark, "stream-alerts"), files_per_trigger)


def stream_log_digests(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly error log, OS event and job step digests of closed hours; the digests after the stream ends."""
    return S.stream_log_digests(spark, base_dir, run_dir(spark, "stream-log-digests"),
                                read_table(spark, base_dir, "servers"), read_table(spark, base_dir, "agent_jobs"),
                                files_per_trigger)
