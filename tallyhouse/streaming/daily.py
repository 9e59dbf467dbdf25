"""Streaming jobs over new rows in the daily table, which may be a versioned table or a plain folder.

Late data can retract an earlier result, and Spark's streaming aggregations cannot emit retractions. Each
micro-batch is therefore pre-aggregated and merged into stored tables, so results do not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lead

from tallyhouse.functions.times import is_in_dates, gap_exceeds_hours, utc_date
from tallyhouse.plans.daily.series import (
    PUBLICATION_ORDER,
    SOURCE_AND_DAY,
    current_rows,
    with_region,
)
from tallyhouse.schemas import (
    BIGINT,
    DAILY_STATS,
    DATE,
    FEED_SOURCES,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tallyhouse.sources.versioned import VersionedTable, read_rows
from tallyhouse.streaming.runner import Inbox, compact_log

REGION_TOTALS = build_schema(
    region_code=TEXT, txn_date=DATE, sources=BIGINT, cases=BIGINT, deaths=BIGINT
)
ACTIVE_PERIODS = build_schema(
    source_id=BIGINT, first_load=TIMESTAMP, last_load=TIMESTAMP
)
SILENCES = build_schema(source_id=BIGINT, silent_from=TIMESTAMP, resumed_at=TIMESTAMP)

# Must be at least 24, so that an inactivity gap cannot fall within a single calendar day.
SILENT_AFTER_HOURS = 36


def region_totals(
    spark: SparkSession,
    inbox: Inbox,
    sources_path: str,
    reports_path: str,
    totals_path: str,
) -> DataFrame:
    """Maintain daily totals per region, with revised reports superseding earlier ones.

    ``reports_path`` accumulates each batch's latest report per source and day. Only the dates affected by a batch
    are reaggregated.
    """
    stream_df = _read_daily_stream(spark, inbox).select(
        *SOURCE_AND_DAY, *PUBLICATION_ORDER, "new_case", "new_death"
    )
    reports = VersionedTable(spark, reports_path, stream_df.schema).pinned()
    totals = VersionedTable(spark, totals_path, REGION_TOTALS).pinned()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        reports.append(current_rows(batch_df).sortWithinPartitions("txn_date"), label)
        affected_dates = reports.last_written().agg(collect_set("txn_date")).first()[0]
        is_affected = is_in_dates("txn_date", affected_dates)
        current_df = current_rows(reports.read().filter(is_affected))
        updated_totals_df = (
            with_region(current_df, read_rows(spark, FEED_SOURCES, sources_path))
            .groupBy("region_code", "txn_date")
            .agg(
                count("*").alias("sources"),
                F.sum("new_case").alias("cases"),
                F.sum("new_death").alias("deaths"),
            )
        )
        totals.replace(
            totals.read().filter(~is_affected).unionByName(updated_totals_df), label
        )
        compact_log(reports, current_rows)

    inbox.drain(stream_df, process_batch)
    return totals.read()


def source_silences(
    spark: SparkSession, inbox: Inbox, periods_path: str, alerts_path: str
) -> DataFrame:
    """Maintain alerts for sources inactive for over ``SILENT_AFTER_HOURS``; ``resumed_at`` closes an alert.

    ``periods_path`` stores the active periods between inactivity gaps, the only state that late data can affect.
    """
    periods = VersionedTable(spark, periods_path, ACTIVE_PERIODS).pinned()
    alerts = VersionedTable(spark, alerts_path, SILENCES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        daily_periods_df = batch_df.groupBy(
            "source_id", utc_date("data_updated_dt")
        ).agg(
            F.min("data_updated_dt").alias("first_load"),
            F.max("data_updated_dt").alias("last_load"),
        )
        periods.replace(
            _merge_periods(
                daily_periods_df.select(*ACTIVE_PERIODS.names).union(periods.read())
            ),
            label,
        )
        alerts.replace(_find_silences(periods.read()), label)

    inbox.drain(
        _read_daily_stream(spark, inbox).select("source_id", "data_updated_dt"),
        process_batch,
    )
    return alerts.read()


def _read_daily_stream(spark: SparkSession, inbox: Inbox) -> DataFrame:
    return inbox.stream(spark, DAILY_STATS, repeats_are_harmless=True)


def _merge_periods(periods_df: DataFrame) -> DataFrame:
    """Merge each source's active periods unless the gap between them exceeds ``SILENT_AFTER_HOURS``."""
    source_window = Window.partitionBy("source_id").orderBy("first_load", "last_load")
    previous_end = F.max("last_load").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_df.withColumn(
            "ends_silence",
            gap_exceeds_hours(previous_end, "first_load", SILENT_AFTER_HOURS),
        )
        .withColumn("period", count_if("ends_silence").over(source_window))
        .groupBy("source_id", "period")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )


def _find_silences(periods_df: DataFrame) -> DataFrame:
    resumed_at = lead("first_load").over(
        Window.partitionBy("source_id").orderBy("first_load")
    )
    gaps_df = periods_df.select(
        "source_id",
        col("last_load").alias("silent_from"),
        resumed_at.alias("resumed_at"),
    )
    latest_load = periods_df.agg(F.max("last_load")).scalar()
    return gaps_df.filter(
        gap_exceeds_hours("silent_from", latest_load, SILENT_AFTER_HOURS)
    )
