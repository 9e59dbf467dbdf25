"""Gap filling for each source's daily series, interpolating missing days from the surrounding running totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lead, struct
from pyspark.sql.types import BooleanType

from tallyhouse.plans.daily.series import current_figures
from tallyhouse.schemas import BIGINT, COUNTERS, DAILY_STATS, DATE, build_schema
from tallyhouse.sources.versioned import VersionedTable, read_rows

REPAIRED_SERIES = build_schema(
    source_id=BIGINT,
    txn_date=DATE,
    **dict.fromkeys(COUNTERS, BIGINT),
    filled=BooleanType(),
)


def repair_series(spark: SparkSession, daily_path: str, series_path: str) -> DataFrame:
    """Overwrite the table at ``series_path`` with each source's gap-filled daily series and read it back."""
    series_table = VersionedTable(spark, series_path, REPAIRED_SERIES)
    series_table.replace(with_gaps_filled(read_rows(spark, DAILY_STATS, daily_path)))
    return series_table.read()


def with_gaps_filled(daily: DataFrame) -> DataFrame:
    """Return the latest counts, plus an interpolated row marked ``filled`` for each day missing between reports.

    The change in a running total is distributed evenly across the gap, rounding the total down so that the filled
    counts sum exactly. A new/total counter pair stays null if a required value on either side of the gap is null.
    """
    next_row = lead(struct("txn_date", *COUNTERS)).over(
        Window.partitionBy("source_id").orderBy("txn_date")
    )
    date_spine = (
        current_figures(daily, COUNTERS)
        .withColumn("following", next_row)
        .withColumn(
            "missing", expr("zeroifnull(date_diff(following.txn_date, txn_date) - 1)")
        )
        .withColumn("step", expr("explode(sequence(0, missing))"))
    )
    exprs = []
    for new_col, total_col in zip(COUNTERS[::2], COUNTERS[1::2], strict=True):
        gap_delta = (
            f"(bigint(following.{total_col}) - following.{new_col} - {total_col})"
        )
        cumulative, prev_cumulative = (
            _per_missing_day_sql(f"{gap_delta} * {step}")
            for step in ("step", "(step - 1)")
        )
        exprs.append(
            f"IF(step = 0, {new_col}, {cumulative} - {prev_cumulative}) AS {new_col}"
        )
        exprs.append(
            f"IF(step = 0, {total_col}, {total_col} + {cumulative}) AS {total_col}"
        )
    return date_spine.selectExpr(
        "source_id",
        "date_add(txn_date, step) AS txn_date",
        *exprs,
        "step > 0 AS filled",
    )


def _per_missing_day_sql(amount: str) -> str:
    return (
        f"(({amount} - pmod({amount}, greatest(missing, 1))) DIV greatest(missing, 1))"
    )
