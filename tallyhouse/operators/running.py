"""Running aggregates over groups of any size.

A plain window processes a whole group, or the whole table if there are no groups, in a single task. Here the rows
are range-partitioned into balanced slices. A window runs within each slice, and the contribution of the other slices
(the carry) is computed from one total per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from tallyhouse.functions.text import quoted, quoted_list
from tallyhouse.sources.workspace import materialize

_SLICE_COLUMN = "_slice"

# SQL templates that combine two partial results of each aggregate.
_COMBINE_TEMPLATES = {
    "max": "greatest({}, {})",
    "min": "least({}, {})",
    "sum": "zeroifnull({}) + zeroifnull({})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` over the rows preceding the current row.

    The window is partitioned by the ``within`` columns. Set ``following`` to aggregate the rows after the current
    row instead. Over an empty frame, a sum is 0 and the other aggregates are null.
    """

    aggregate: Literal["max", "min", "sum"]
    value: str
    within: Sequence[str] = ()
    following: bool = False


def with_running_aggregates(
    df: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates ordered by ``order_by``, which must uniquely identify each row.

    Put the grouping columns first in ``order_by``, so that only groups spanning a slice boundary need a carry.
    """
    # Spark resamples range boundaries on every execution. Materialize so that rows and totals use the same slices.
    sliced_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        ),
        "slices",
    )
    slice_aggregates = {
        name: expr(
            _window_sql(spec, spec.value, [*spec.within, _SLICE_COLUMN], order_by)
        )
        for name, spec in aggregates.items()
    }
    # Each slice was written as one file and gets its own task; hash partitioning would give some tasks several.
    result_df = sliced_df.repartitionById(
        len(sliced_df.inputFiles()), _SLICE_COLUMN
    ).withColumns(slice_aggregates)
    for name, spec in aggregates.items():
        join_key = f"struct({quoted_list([*spec.within, _SLICE_COLUMN])})"
        carries_df = (
            sliced_df.groupBy(*spec.within, _SLICE_COLUMN)
            .agg(expr(f"{spec.aggregate}({spec.value}) AS _total"))
            .selectExpr(
                f"{join_key} AS _place",
                f"{_window_sql(spec, '_total', spec.within, [_SLICE_COLUMN])} AS _carry",
            )
            .filter("_carry IS NOT NULL")
        )
        if list(spec.within) == list(order_by[: len(spec.within)]):
            # Safe to broadcast: each slice boundary splits at most one group, so it produces at most one carry.
            carries_df = broadcast(carries_df)
        result_df = (
            result_df.join(carries_df, expr(f"{join_key} = _place"), "left")
            .withColumn(
                name,
                expr(_COMBINE_TEMPLATES[spec.aggregate].format(quoted(name), "_carry")),
            )
            .drop("_place", "_carry")
        )
    return result_df.drop(_SLICE_COLUMN)


def _window_sql(
    spec: RunningAggregate,
    value: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> str:
    """Build the window SQL. ``following`` reverses the sort order, which Spark runs in linear, not quadratic, time."""
    partitioning = f"PARTITION BY {quoted_list(partition_by)}" if partition_by else ""
    ordering = ", ".join(
        f"{quoted(name)} {'DESC' if spec.following else 'ASC'}" for name in order_by
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        f"{spec.aggregate}({value}) OVER ({partitioning} ORDER BY {ordering} {frame})"
    )
