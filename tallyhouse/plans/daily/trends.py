"""Trends in each source's daily cases: exponential smoothing and monthly growth rates."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    dayofmonth,
    exp,
    log,
    regr_intercept,
    regr_slope,
    trunc,
)

from tallyhouse.plans.daily.series import SOURCE_AND_DAY, current_figures


def smoothed_cases(
    daily: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing, returning a ``level`` and one-step forecast ``next_expected`` per reported day.

    Each step depends on the previous result, which window functions cannot express. Spark sorts each
    partition, and tasks stream through the rows keeping only the running level and trend as state.
    """
    observations = current_figures(daily, ["new_case"]).filter("new_case IS NOT NULL")
    return (
        observations.select(*SOURCE_AND_DAY, "new_case")
        .repartition("source_id")
        .sortWithinPartitions(*SOURCE_AND_DAY)
        .mapInArrow(
            partial(_holt_smooth, level_weight, trend_weight),
            "source_id bigint, txn_date date, level double, next_expected double",
        )
    )


def growth_rates(daily: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit ``start_level * daily_factor ** day`` to positive cases per source and month by log-linear least squares."""
    log_cases = log("new_case")
    day_offset = dayofmonth("txn_date") - 1
    return (
        current_figures(daily, ["new_case"])
        .filter("new_case > 0")
        .groupBy("source_id", trunc("txn_date", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("days_used"),
            exp(regr_slope(log_cases, day_offset)).alias("daily_factor"),
            exp(regr_intercept(log_cases, day_offset)).alias("start_level"),
        )
        .filter(F.col("days_used") >= min_days)
    )


def _holt_smooth(
    alpha: float, beta: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_source, level, trend = None, 0.0, 0.0
    for batch in batches:
        levels, forecasts = [], []
        for source, cases in zip(
            *(batch[col].to_numpy().tolist() for col in ("source_id", "new_case")),
            strict=True
        ):
            if source == current_source:
                prev_level = level
                level = alpha * cases + (1 - alpha) * (level + trend)
                trend = beta * (level - prev_level) + (1 - beta) * trend
            else:
                current_source = source
                level = float(cases)
                trend = 0.0
            levels.append(level)
            forecasts.append(level + trend)
        yield (
            batch.drop_columns("new_case")
            .append_column("level", pa.array(levels, pa.float64()))
            .append_column("next_expected", pa.array(forecasts, pa.float64()))
        )
