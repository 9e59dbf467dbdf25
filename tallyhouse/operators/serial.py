"""Assign gapless serial ids without moving all rows to a single partition.

The rows are range-partitioned by the sort order and numbered within each partition. Once they are materialized, a
per-partition offset closes the gaps between partitions.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize

_TASK = "_task"
_PLACE = "_place"
_RANGE = "_range"
# Ranges are hash-partitioned across tasks, so several per task are needed to balance the load.
_RANGES_PER_TASK = 8


def with_serial_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive ids starting at ``after + 1``, ordered by ``order_by``."""
    numbered_df = with_partition_row_numbers(df.repartitionByRange(*order_by), order_by)
    return row_numbers_to_ids(materialize(numbered_df, "placed-rows"), id_col, after)


def with_ids_by_quantiles(
    materialized_df: DataFrame, id_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add ids like :func:`with_serial_ids`, but without materializing the rows again.

    ``order_by`` must be unique and start with a non-null integer column whose rows per value fit in one task. Range
    boundaries (quantiles) and row counts are computed up front from that column alone, so task retries give the same ids.
    """
    key = order_by[0]
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(materialized_df.sparkSession)
    fractions = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    bounds = materialized_df.selectExpr(
        f"percentile_approx({key}, array({fractions}), {4 * num_ranges})"
    ).first()[0] or [0]
    steps = _long_array_sql(
        1 << bit for bit in reversed(range(len(bounds).bit_length()))
    )
    exceeds_bound = f"{key} > get({_long_array_sql(bounds)}, int(at + step - 1))"
    binary_search_sql = (
        f"aggregate({steps}, 0L, (at, step) -> IF({exceeds_bound}, at + step, at))"
    )
    bucketed_df = materialized_df.withColumn(
        _RANGE, expr(binary_search_sql).cast("int")
    )

    counts = dict(bucketed_df.groupBy(_RANGE).count().collect())
    offsets_sql = _long_array_sql(
        accumulate((counts.get(i, 0) for i in range(len(bounds))), initial=after)
    )
    row_number = F.row_number().over(Window.partitionBy(_RANGE).orderBy(*order_by))
    return bucketed_df.withColumn(
        id_col, expr(f"{offsets_sql}[{_RANGE}]") + row_number
    ).drop(_RANGE)


def with_partition_row_numbers(
    partitioned_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number rows within each partition (phase 1), for jobs that already materialize their range-partitioned rows."""
    position_cols = {_TASK: spark_partition_id(), _PLACE: monotonically_increasing_id()}
    return partitioned_df.sortWithinPartitions(*order_by).withColumns(position_cols)


def row_numbers_to_ids(
    materialized_df: DataFrame, id_col: str, after: int = 0
) -> DataFrame:
    """Convert row numbers to gapless ids (phase 2). Rows at either end of a partition may have been filtered out."""
    # Safe to collect: one row per phase 1 partition, regardless of data size.
    partition_stats = (
        materialized_df.groupBy(_TASK).agg(F.min(_PLACE), F.count("*")).collect()
    )
    offsets, next_id = {}, after + 1
    for partition_id, first_row_number, count in sorted(partition_stats):
        offsets[partition_id] = next_id - first_row_number
        next_id += count
    offsets_sql = _long_array_sql(
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return materialized_df.withColumn(
        id_col, expr(f"{_PLACE} + {offsets_sql}[{_TASK}]")
    ).drop(_TASK, _PLACE)


def _long_array_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
