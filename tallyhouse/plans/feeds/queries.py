"""Feed jobs and reports that run against a single data folder.

The data folder is never modified: jobs write to new tables in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.feeds import diagnostics, load, monitoring, polling
from tallyhouse.sources.data_folder import read_table, table_path, create_working_copy
from tallyhouse.sources.workspace import scratch_path


def feed_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all records of each valid payload and return the daily table."""
    daily_path = create_working_copy(spark, data_dir, "daily_stats")
    rejected_path = scratch_path(spark, "rejected")
    return load.load_feed(spark, _payload_path(data_dir), daily_path, rejected_path)


def feed_load_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first record of each payload, if valid, and return the daily table."""
    daily_path = create_working_copy(spark, data_dir, "daily_stats")
    rejected_path = scratch_path(spark, "rejected")
    return load.load_feed(
        spark, _payload_path(data_dir), daily_path, rejected_path, first_only=True
    )


def feed_load_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the reports not already in the daily table."""
    daily_path = create_working_copy(spark, data_dir, "daily_stats")
    rejected_path = scratch_path(spark, "rejected")
    return load.load_new_reports(
        spark, _payload_path(data_dir), daily_path, rejected_path
    )


def feed_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine each record and return the outcomes."""
    daily_path = scratch_path(spark, "daily_stats")
    quarantine_path = scratch_path(spark, "quarantine")
    return load.load_with_quarantine(
        spark, _payload_path(data_dir), daily_path, quarantine_path
    )


def feed_merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per source and date across the daily table and the payloads."""
    daily_path = create_working_copy(spark, data_dir, "daily_stats")
    latest_path = scratch_path(spark, "latest_figures")
    return load.merge_latest(
        spark,
        _payload_path(data_dir),
        daily_path,
        latest_path,
        scratch_path(spark, "rejected"),
    )


def feed_http_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send a GET request to each source URL and return the status and raw body, or the error."""
    sources = read_table(spark, data_dir, "feed_sources")
    return sources.select("source_id", "url").join(
        polling.poll(sources).drop("fetched_at"), "source_id"
    )


def feed_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw responses to a landing folder partitioned by fetch date and read them back."""
    landing_path = scratch_path(spark, "landing")
    polling.write_landing(read_table(spark, data_dir, "feed_payloads"), landing_path)
    return polling.read_landing(spark, landing_path).drop("raw_body", "error")


def feed_payload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's validation result and the number of rows each loader would append."""
    return diagnostics.validate_payloads(
        load.read_payloads(spark, _payload_path(data_dir))
    )


def feed_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that are missing or fail type conversion, for the source's owner to fix."""
    return diagnostics.field_violations(
        load.read_payloads(spark, _payload_path(data_dir))
    )


def feed_report_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that a source changed without updating the publication time."""
    payloads = load.read_payloads(spark, _payload_path(data_dir))
    return diagnostics.report_conflicts(
        payloads, read_table(spark, data_dir, "daily_stats")
    )


def feed_gap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which gaps in the daily table can be backfilled from the landed payloads."""
    payloads = load.read_payloads(spark, _payload_path(data_dir))
    return diagnostics.gap_coverage(
        payloads, read_table(spark, data_dir, "daily_stats")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types observed for each source, and when they were first seen."""
    return diagnostics.schema_drift(load.read_payloads(spark, _payload_path(data_dir)))


def feed_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last successful fetch and latest stored date for each source."""
    return monitoring.source_freshness(
        read_table(spark, data_dir, "feed_sources"),
        read_table(spark, data_dir, "feed_payloads"),
        read_table(spark, data_dir, "daily_stats"),
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's outages with their length and recovery time."""
    return monitoring.find_outages(read_table(spark, data_dir, "feed_payloads"))


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail publication-to-load delays for each region."""
    daily = read_table(spark, data_dir, "daily_stats")
    sources = read_table(spark, data_dir, "feed_sources")
    return monitoring.delay_quantiles(daily, sources)


def _payload_path(data_dir: str) -> str:
    return table_path(data_dir, "feed_payloads")
