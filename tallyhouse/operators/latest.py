"""Deduplicate by key, keeping the latest or earliest row.

These use aggregations rather than windows, so each task shuffles one row per key however many duplicates it has.
Ties are broken by the remaining columns, so the result never depends on partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted, quoted_list
from tallyhouse.operators.lookup import has_hot_key


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    /,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Aggregates in ``extra_aggs`` add or replace columns."""
    return _deduplicate_by_key(
        rows, key, order_by, {"_row": F.max("_row"), **extra_aggs}
    )


def latest_per_step(
    rows: DataFrame, series_cols: Sequence[str], step_col: str, order_by: str
) -> DataFrame:
    """Apply :func:`latest_per_key` to each step of a series, leaving rows partitioned by series and sorted by step.

    A downstream window over a series then needs no extra shuffle or sort, which helps for wide rows with few
    duplicates. Only hot series are deduplicated before the shuffle, so their duplicates do not all land in one task.
    """
    key = [*series_cols, step_col]
    if (is_hot := has_hot_key(rows, series_cols, spread_by=order_by)) is not None:
        rows = rows.filter(~is_hot).unionByName(
            latest_per_key(rows.filter(is_hot), key, [order_by])
        )
    return latest_per_key(rows.repartition(*series_cols), key, [order_by])


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``."""
    return _deduplicate_by_key(rows, key, order_by, {"_row": F.min("_row")})


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    retained_cols = [name for name in rows.columns if name not in aggregates]
    struct_cols = [
        *order_by,
        *(name for name in retained_cols if name not in (*key, *order_by)),
    ]
    packed_df = rows.selectExpr("*", f"struct({quoted_list(struct_cols)}) AS _row")
    deduplicated_df = packed_df.groupBy(*key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    select_exprs = (
        quoted(name) if name in key else f"_row.{quoted(name)}"
        for name in retained_cols
    )
    return deduplicated_df.selectExpr(
        *select_exprs, *(name for name in aggregates if name != "_row")
    )
