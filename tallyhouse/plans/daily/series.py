"""Deduplicated time series from the daily table, and the reports built on them.

Reruns and revisions are deduplicated before the first shuffle. After that, each source has one row per calendar
day regardless of polling frequency, so per-source window partitions stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    size,
    sort_array,
    struct,
    unix_date,
)

from tallyhouse.functions.times import utc_date, week_start
from tallyhouse.operators.columns import project
from tallyhouse.operators.latest import latest_per_key

SOURCE_AND_DAY = ("source_id", "txn_date")
PUBLICATION_ORDER = ("updated_dt", "id")


def current_rows(daily: DataFrame, **also: Column) -> DataFrame:
    """Return the latest published row per source and day. A late-arriving older report never supersedes it."""
    return latest_per_key(daily, SOURCE_AND_DAY, PUBLICATION_ORDER, **also)


def current_figures(daily: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`current_rows`, but read and shuffle only the given counters."""
    return current_rows(
        project(daily, [*SOURCE_AND_DAY, *PUBLICATION_ORDER, *counters])
    )


def calendar_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-source range window between day offsets ``start`` and ``end``; missing days are not filled."""
    return (
        Window.partitionBy("source_id")
        .orderBy(unix_date("txn_date"))
        .rangeBetween(start, end)
    )


def with_region(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``region_code``, null for unmatched sources. Expects at most one row per source and day."""
    return df.join(sources.select("source_id", "region_code"), "source_id", "left")


def rolling_week(daily: DataFrame) -> DataFrame:
    """Return rolling seven-day sums and means, and the week-over-week case ratio."""
    week_window = calendar_day_window(-6, 0)
    prev_week_window = calendar_day_window(-13, -7)
    rolling_sums = current_figures(daily, ["new_case", "new_death"]).select(
        *SOURCE_AND_DAY,
        F.sum("new_case").over(week_window).alias("cases_7d"),
        F.sum("new_death").over(week_window).alias("deaths_7d"),
        count("new_case").over(week_window).cast("int").alias("days_reported"),
        F.sum("new_case").over(prev_week_window).alias("cases_before"),
    )
    return rolling_sums.selectExpr(
        "* EXCEPT (cases_before)",
        "try_divide(cases_7d, days_reported) AS mean_cases",
        "IF(cases_before > 0, cases_7d / cases_before, NULL) AS week_ratio",
    )


def weekly_regions(daily: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the totals and the source with the most cases for each region and Monday-to-Sunday week."""
    measure_exprs = {
        "cases": "new_case",
        "imported": "CAST(new_case AS bigint) - new_case_excludeabroad",
        "deaths": "new_death",
        "recovered": "new_recovered",
    }
    weekly_by_source = (
        current_figures(
            daily, ["new_case", "new_case_excludeabroad", "new_death", "new_recovered"]
        )
        .groupBy("source_id", week_start("txn_date").alias("week_start"))
        .agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in measure_exprs.items())
        )
    )
    return (
        with_region(weekly_by_source, sources)
        .groupBy("region_code", "week_start")
        .agg(
            count("*").alias("sources"),
            *(F.sum(name).alias(name) for name in measure_exprs),
            F.expr(
                "min_by(source_id, (-cases, source_id)) FILTER (WHERE cases IS NOT NULL) AS top_source_id"
            ),
        )
    )


def point_in_time_figures(daily: DataFrame) -> DataFrame:
    """Return each source's latest counts as of the end of every load date."""
    output_cols = ["txn_date", "new_case", "total_case", "total_death"]
    loads = daily.withColumn("load_date", utc_date("data_updated_dt"))
    load_window = Window.partitionBy("source_id").orderBy("load_date")
    snapshots = (
        loads.withColumn(
            "newest", struct("txn_date", *PUBLICATION_ORDER, *output_cols[1:])
        )
        .groupBy("source_id", "load_date")
        .agg(F.max("newest").alias("newest"))
        .withColumns(
            {
                "newest": F.max("newest").over(load_window),
                "until": lead("load_date").over(load_window),
            }
        )
    )
    # Forward-fill each snapshot until the source's next load. The array has at most one entry per calendar day.
    load_dates = loads.agg(sort_array(collect_set("load_date"))).scalar()
    start_pos = array_position(load_dates, col("load_date"))
    end_pos = coalesce(array_position(load_dates, col("until")), size(load_dates) + 1)
    effective_dates = F.slice(
        load_dates, start_pos.cast("int"), (end_pos - start_pos).cast("int")
    )
    return snapshots.select(
        "source_id", explode(effective_dates).alias("load_date"), "newest"
    ).selectExpr(
        "source_id",
        "load_date",
        *(f"newest.{name}" for name in output_cols),
        "date_diff(load_date, newest.txn_date) AS age_days",
    )
