"""Data quality checks on the daily table: revisions, late-arriving rows, gaps, inconsistent totals and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    expr,
    lead,
    size,
    sort_array,
    struct,
)

from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.plans.daily.series import (
    PUBLICATION_ORDER,
    SOURCE_AND_DAY,
    calendar_day_window,
    current_figures,
)
from tallyhouse.schemas import COUNTERS

MEASURES = tuple(
    name.removeprefix("new_") for name in COUNTERS if name.startswith("new_")
)


def find_revisions(daily: DataFrame) -> DataFrame:
    """Return each source's revised days with their version count, change in cases and revision delay."""
    return (
        daily.withColumn("report", struct(*PUBLICATION_ORDER, "new_case"))
        .groupBy(*SOURCE_AND_DAY, *COUNTERS)
        .agg(F.min("report").alias("first"), F.max("report").alias("last"))
        .groupBy(*SOURCE_AND_DAY)
        .agg(
            count("*").alias("versions"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter("versions > 1")
        .select(
            *SOURCE_AND_DAY,
            "versions",
            expr("first.new_case AS first_new_case"),
            expr("last.new_case AS last_new_case"),
            expr("CAST(last.new_case AS bigint) - first.new_case AS new_case_change"),
            seconds_between("first.updated_dt", "last.updated_dt").alias(
                "revised_after_seconds"
            ),
        )
    )


def find_late_loads(daily: DataFrame) -> DataFrame:
    """Return rows loaded after a later date of the same source, labelled backfill, revision, repeat or stale."""
    load_history = with_running_aggregates(
        daily.select("id", *SOURCE_AND_DAY, "updated_dt", "data_updated_dt"),
        ["source_id", "data_updated_dt", "id"],
        newest_day=RunningAggregate("max", "txn_date", ["source_id"]),
        known_version=RunningAggregate("max", "updated_dt", SOURCE_AND_DAY),
    )
    kind_sql = """
        CASE WHEN known_version IS NULL THEN 'backfill'
             WHEN updated_dt > known_version THEN 'revision'
             WHEN updated_dt = known_version THEN 'repeat'
             ELSE 'stale' END"""
    return load_history.filter("txn_date < newest_day").selectExpr(
        "id",
        *SOURCE_AND_DAY,
        "date_diff(newest_day, txn_date) AS days_behind",
        f"{kind_sql} AS kind",
    )


def find_gaps(daily: DataFrame) -> DataFrame:
    """Return the missing date ranges between each source's first date and the latest date in the table."""
    max_date = daily.agg(F.max("txn_date")).scalar()
    next_date = lead("txn_date").over(
        Window.partitionBy("source_id").orderBy("txn_date")
    )
    return (
        daily.select(*SOURCE_AND_DAY)
        .distinct()
        .select(
            "source_id",
            date_add("txn_date", 1).alias("gap_start"),
            coalesce(date_sub(next_date, 1), max_date).alias("gap_end"),
            next_date.isNull().alias("still_open"),
        )
        .filter("gap_start <= gap_end")
        .selectExpr(
            "* EXCEPT (still_open)",
            "date_diff(gap_end, gap_start) + 1 AS days",
            "still_open",
        )
    )


def check_running_totals(daily: DataFrame) -> DataFrame:
    """Return the running totals that differ from the previous day's total plus the current day's count."""

    def lag_sql(column: str) -> str:
        return f"lag({column}) OVER (PARTITION BY source_id ORDER BY txn_date)"

    expected_exprs = (
        f"CAST({lag_sql(f'total_{m}')} AS bigint) + new_{m} AS expected_{m}"
        for m in MEASURES
    )
    stacked = ", ".join(
        f"'{m}', expected_{m}, CAST(total_{m} AS bigint)" for m in MEASURES
    )
    return (
        current_figures(daily, COUNTERS)
        .selectExpr("*", f"{lag_sql('txn_date')} AS previous_day", *expected_exprs)
        .filter("date_diff(txn_date, previous_day) = 1")
        .selectExpr(
            *SOURCE_AND_DAY,
            f"stack({len(MEASURES)}, {stacked}) AS (measure, expected_total, reported_total)",
        )
        .filter("reported_total <> expected_total")
        .selectExpr("*", "reported_total - expected_total AS difference")
    )


def find_spikes(
    daily: DataFrame, days: int = 14, min_days: int = 7, factor: float = 3.0
) -> DataFrame:
    """Return the days whose cases exceed ``factor`` times the source's median over the previous ``days`` days."""
    median_sql = "(CAST(get(recent, (size(recent) - 1) div 2) AS double) + get(recent, size(recent) div 2)) / 2"
    return (
        current_figures(daily, ["new_case"])
        .withColumn(
            "recent",
            sort_array(collect_list("new_case").over(calendar_day_window(-days, -1))),
        )
        .filter(size("recent") >= min_days)
        .selectExpr(*SOURCE_AND_DAY, "new_case", f"{median_sql} AS baseline")
        .filter((col("baseline") > 0) & (col("new_case") > factor * col("baseline")))
        .selectExpr("*", "new_case / baseline AS ratio")
    )
