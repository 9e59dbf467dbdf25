"""Seven-day forecasts of each source's daily cases, using one linear model for all sources.

Counts are modelled as ``ln(1 + cases)`` relative to the source's level (the median of its last reported
week), so that large and small sources are on the same scale. Each past week supplies training labels, with
features computed from the weeks before it.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_diff,
    date_sub,
    explode,
    expm1,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    pmod,
    sequence,
    signum,
    zeroifnull,
)

from tallyhouse.functions.times import floor_div
from tallyhouse.plans.daily.series import SOURCE_AND_DAY, current_figures
from tallyhouse.sources.workspace import materialize

WEEK = 7
FEATURES = (
    "growth",
    "growth_by_day",
    "earlier_growth",
    "late_drift",
    "skew",
    "weekday_effect",
)
_WEEKDAY_EFFECT_WEEKS = 8

# Clip log ratios to this magnitude to limit the influence of outliers, such as a backlog reported in one day.
_MAX_ABS_LOG_RATIO = 1.0


def forecast_last_week(daily: DataFrame) -> DataFrame:
    """Hold out the table's last seven days and return their ``forecast`` and ``actual`` counts."""
    cutoff = date_sub(lit(daily.agg(F.max("txn_date")).first()[0]).cast("date"), WEEK)
    current_cases = materialize(
        current_figures(daily, ["new_case"]).drop("updated_dt", "id"), "current-cases"
    )
    holdout = current_cases.filter(col("txn_date") > cutoff).withColumnRenamed(
        "new_case", "actual"
    )
    return forecast_week(current_cases, cutoff).join(
        holdout, list(SOURCE_AND_DAY), "left"
    )


def forecast_week(current_cases: DataFrame, cutoff: Column) -> DataFrame:
    """Return a ``forecast`` for each of the seven days after ``cutoff``, trained only on data up to that date."""
    examples = materialize(
        _build_training_examples(current_cases, cutoff), "forecast-examples"
    )
    predicted_change = _fit(examples.filter("change IS NOT NULL"))
    forecast = greatest(
        expm1(col("level") + _clip_log_ratio(predicted_change)), lit(0.0)
    )
    return examples.filter("change IS NULL").select(
        *SOURCE_AND_DAY, forecast.alias("forecast")
    )


def _build_training_examples(current_cases: DataFrame, cutoff: Column) -> DataFrame:
    """Return the ``level`` and features from prior weeks, plus the ``change`` label, per source and day."""
    history = current_cases.filter((col("txn_date") <= cutoff) & isnotnull("new_case"))
    days_ahead = explode(sequence(lit(1), lit(WEEK))).alias("ahead")
    future = history.select("source_id").distinct().select("source_id", days_ahead)
    day_offset = date_diff("txn_date", cutoff) - 1
    series = (
        history.selectExpr(*SOURCE_AND_DAY, "log1p(greatest(new_case, 0)) AS y")
        .unionByName(
            future.select("source_id", date_add(cutoff, "ahead").alias("txn_date")),
            allowMissingColumns=True,
        )
        .withColumns(
            {"week": floor_div(day_offset, WEEK), "day": pmod(day_offset, lit(WEEK))}
        )
        .repartition("source_id")
        .withColumn(
            "median", F.median("y").over(Window.partitionBy("source_id", "week"))
        )
        .withColumn("deviation", _clip_log_ratio(col("y") - col("median")))
    )

    week_window = Window.partitionBy("source_id").orderBy("week")
    weekday_window = Window.partitionBy("source_id", "day").orderBy("week")

    def lagged_mean(value: Column, lag_weeks: int) -> Column:
        return avg(value).over(week_window.rangeBetween(-lag_weeks, -lag_weeks))

    median = col("median")
    deviation = col("deviation")
    level = last(median, ignorenulls=True).over(
        week_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    growth = _clip_log_ratio(lagged_mean(median, 1) - lagged_mean(median, 2))
    features = {
        "growth": growth,
        "growth_by_day": growth * (col("day") - WEEK // 2) / WEEK,
        "earlier_growth": _clip_log_ratio(
            lagged_mean(median, 2) - lagged_mean(median, 3)
        ),
        "late_drift": lagged_mean(deviation * (col("day") - WEEK // 2), 1),
        "skew": lagged_mean(deviation, 1),
        "weekday_effect": avg(deviation).over(
            weekday_window.rangeBetween(-_WEEKDAY_EFFECT_WEEKS, -1)
        ),
    }
    return series.select(
        *SOURCE_AND_DAY,
        level.alias("level"),
        _clip_log_ratio(col("y") - level).alias("change"),
        *(zeroifnull(features[name]).alias(name) for name in FEATURES),
    ).filter("level IS NOT NULL")


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the predicted change as a column expression, or zero if there are no examples."""
    label_range, label_mean = examples.selectExpr(
        "max(change) - min(change)", "coalesce(avg(change), 0D)"
    ).first()
    if not label_range:
        return lit(label_mean)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
    model = LinearRegression(labelCol="change", solver="normal", regParam=0.001).fit(
        vectors
    )
    terms = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in terms), lit(model.intercept))


def _clip_log_ratio(log_ratio: Column) -> Column:
    return signum(log_ratio) * least(F.abs(log_ratio), lit(_MAX_ABS_LOG_RATIO))
