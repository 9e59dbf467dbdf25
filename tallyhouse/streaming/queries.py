"""Streaming queries, each run to completion over one table of a data folder.

The data folder is never modified: checkpoints and results are written to new paths in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.data_folder import table_path, create_working_copy
from tallyhouse.sources.workspace import scratch_path
from tallyhouse.streaming import daily, feeds, personnel
from tallyhouse.streaming.runner import Inbox


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payloads incrementally and return the rows appended to the daily table."""
    daily_path = create_working_copy(spark, data_dir, "daily_stats")
    rejected_path = scratch_path(spark, "rejected")
    return feeds.ingest(
        spark,
        _create_stream_source(spark, data_dir, "feed_payloads"),
        daily_path,
        rejected_path,
    )


def stream_feed_distinct_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distinct responses, deduplicating retries and repeated fetches."""
    return feeds.distinct_bodies(
        spark,
        _create_stream_source(spark, data_dir, "feed_payloads"),
        scratch_path(spark, "bodies"),
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch volume and failure rate per region over a 24-hour sliding window."""
    stream_source = _create_stream_source(spark, data_dir, "feed_payloads")
    sources_path = table_path(data_dir, "feed_sources")
    return feeds.fetch_health(
        spark, stream_source, sources_path, scratch_path(spark, "fetch_health")
    )


def stream_personnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich, recode and validate personnel rows as they arrive."""
    stream_source = _create_stream_source(spark, data_dir, "hr_source")
    advisor_path = table_path(data_dir, "advisor_source")
    return personnel.stage_rows(
        spark, stream_source, advisor_path, scratch_path(spark, "checked_rows")
    )


def stream_personnel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming personnel rows and return each person's latest values."""
    return personnel.upsert_people(
        spark,
        _create_stream_source(spark, data_dir, "hr_source"),
        scratch_path(spark, "people"),
    )


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per region, with revisions replacing earlier figures."""
    stream_source = _create_stream_source(spark, data_dir, "daily_stats")
    sources_path = table_path(data_dir, "feed_sources")
    reports_path = scratch_path(spark, "reports")
    totals_path = scratch_path(spark, "region_totals")
    return daily.region_totals(
        spark, stream_source, sources_path, reports_path, totals_path
    )


def stream_source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for sources that stopped reporting."""
    periods_path = scratch_path(spark, "active_periods")
    alerts_path = scratch_path(spark, "silences")
    return daily.source_silences(
        spark,
        _create_stream_source(spark, data_dir, "daily_stats"),
        periods_path,
        alerts_path,
    )


def _create_stream_source(spark: SparkSession, data_dir: str, name: str) -> Inbox:
    return Inbox(table_path(data_dir, name), scratch_path(spark, "checkpoint"))
