"""Query entry points that run the daily table's checks, reports and models against a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.plans.daily import checks, repair, series, trends
from tallyhouse.plans.daily.curve_clusters import curve_clusters
from tallyhouse.plans.daily.forecast import forecast_last_week
from tallyhouse.sources.data_folder import read_table, table_path, create_working_copy
from tallyhouse.sources.workspace import scratch_path


def daily_stats_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per source and day, with the row count before deduplication as ``loads``."""
    return series.current_rows(_read_daily_stats(spark, data_dir), loads=count("*"))


def daily_stats_repair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each source's gap-filled series to the shared folder and return it; ``filled`` marks interpolated days."""
    return repair.repair_series(
        spark,
        table_path(data_dir, "daily_stats"),
        scratch_path(spark, "repaired_series"),
    )


def daily_stats_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day sums, means and week-over-week ratios per source and day."""
    return series.rolling_week(_read_daily_stats(spark, data_dir))


def daily_stats_weekly_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated daily counts by region and week."""
    return series.weekly_regions(
        _read_daily_stats(spark, data_dir), read_table(spark, data_dir, "feed_sources")
    )


def daily_stats_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of each source as of the end of every load date."""
    return series.point_in_time_figures(_read_daily_stats(spark, data_dir))


def daily_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the revisions that sources made to previously published counts."""
    return checks.find_revisions(_read_daily_stats(spark, data_dir))


def daily_stats_late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving rows, loaded after a later date of the same source."""
    return checks.find_late_loads(_read_daily_stats(spark, data_dir))


def daily_stats_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each source's series."""
    return checks.find_gaps(_read_daily_stats(spark, data_dir))


def daily_stats_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported running totals that do not reconcile with the daily counts."""
    return checks.check_running_totals(_read_daily_stats(spark, data_dir))


def daily_stats_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose cases spike above the source's rolling median."""
    return checks.find_spikes(_read_daily_stats(spark, data_dir))


def case_trend_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's smoothed case levels and one-step-ahead forecasts."""
    return trends.smoothed_cases(_read_daily_stats(spark, data_dir))


def case_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential growth rate of cases per source and month."""
    return trends.growth_rates(_read_daily_stats(spark, data_dir))


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last stored week with a model trained on the preceding weeks."""
    return forecast_last_week(_read_daily_stats(spark, data_dir))


def case_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources into four clusters by the shape of their case curves."""
    return curve_clusters(_read_daily_stats(spark, data_dir))


def _read_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_stats")
