"""Upserts and soft deletes that compute a master table's next state from its current one.

A master table has four audit columns. ``created_dt`` is the first run that received the key, ``updated_dt`` the last
run that received it (changed or not), ``data_updated_dt`` the most recent run overall, and ``record_status``
indicates whether the key was present in that run.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.text import quoted

ACTIVE, INACTIVE = "A", "I"
AUDIT_TIMESTAMP_COLUMNS = ("created_dt", "updated_dt", "data_updated_dt")


def is_active() -> Column:
    """Return a predicate for active master rows. A null status counts as inactive."""
    return col("record_status").eqNullSafe(ACTIVE)


def fill_audit_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Fill missing or null audit columns with the values for a new row inserted at ``run_time``."""
    defaults = dict.fromkeys(AUDIT_TIMESTAMP_COLUMNS, lit(run_time)) | {
        "record_status": lit(ACTIVE)
    }
    return df.withColumns(
        {
            name: coalesce(name, default) if name in df.columns else default
            for name, default in defaults.items()
        }
    )


def mark_inactive(
    master_df: DataFrame, run_time: datetime, skip_when: Column | None = None
) -> DataFrame:
    """Soft-delete all master rows as of ``run_time``, except those matching ``skip_when``."""
    updates = {"data_updated_dt": lit(run_time), "record_status": lit(INACTIVE)}
    if skip_when is not None:
        updates = {
            name: when(skip_when, col(name)).otherwise(value)
            for name, value in updates.items()
        }
    return master_df.withColumns(updates)


def join_for_merge(
    stored_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames with unique keys, aliased as ``stored`` and ``incoming``.

    ``is_stored`` and ``is_incoming`` are true where that side has the key, and null where it does not.
    """
    left_df = stored_df.selectExpr("*", "true AS is_stored").alias("stored")
    right_df = incoming_df.selectExpr("*", "true AS is_incoming").alias("incoming")
    return left_df.join(right_df, list(key), "full")


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Insert new keys and overwrite existing ones, even with nulls. Other stored rows are unchanged.

    For existing keys, the ``insert_only`` columns keep their stored value, even if it is null. Keys must be unique
    on both sides, which also means that the join has no hot key.
    """

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        if name in key:
            return column
        if name in insert_only:
            return f"IF(is_stored, stored.{column}, incoming.{column}) AS {column}"
        return f"IF(is_incoming, incoming.{column}, stored.{column}) AS {column}"

    return join_for_merge(stored_df, incoming_df, key).selectExpr(
        *map(build_merge_expr, stored_df.columns)
    )


def sync_snapshot(
    master_df: DataFrame,
    snapshot_df: DataFrame,
    key: Sequence[str],
    run_time: datetime,
    insert_only: Collection[str] = (),
    skip_delete_when: Column | None = None,
) -> DataFrame:
    """Apply a full snapshot: upsert its rows as active, and soft-delete the keys missing from it.

    The soft delete and upsert run as one plan with one join, so an all-inactive master is never materialized.
    """
    deactivated_df = mark_inactive(master_df, run_time, skip_delete_when)
    return upsert(
        deactivated_df,
        fill_audit_columns(snapshot_df, run_time),
        key,
        {"created_dt", *insert_only},
    )
