"""Streaming jobs over incoming personnel rows.

Neither job deactivates people: a micro-batch may hold a partial snapshot, so a missing row does not imply a deletion.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct
from pyspark.sql.types import BooleanType

from tallyhouse.operators.constraints import violates_any
from tallyhouse.operators.lookup import bloom_prefilter
from tallyhouse.plans.personnel import staging
from tallyhouse.schemas import (
    ADVISOR_SOURCE,
    ATTRIBUTES,
    DATE,
    HR_SOURCE,
    TEXT,
    build_schema,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.parquet import repartition_if_needed
from tallyhouse.sources.versioned import VersionedTable, read_rows
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.runner import Inbox

CHECKED_ROWS = build_schema(HR_SOURCE, advisor_id=TEXT, fits=BooleanType())
LATEST_ROWS = build_schema(HR_SOURCE, first_seen=DATE)

_ROW_KEYS = ("officer_code", "snapshot_date", "row_seq")
# Pruning superseded rows is worthwhile once they make up a third of all rows.
_MIN_ROWS_PER_PERSON = 1.5


def stage_rows(
    spark: SparkSession, inbox: Inbox, advisor_path: str, stage_path: str
) -> DataFrame:
    """Append new rows to a staging table with advisors, recoded campuses and a ``fits`` validation flag."""
    staging_table = VersionedTable(spark, stage_path, CHECKED_ROWS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Filter the lookup to the batch's date range to avoid rescanning all advisors for each batch.
        min_date, max_date = batch_df.selectExpr(
            "min(snapshot_date)", "max(snapshot_date)"
        ).first()
        in_date_range = col("snapshot_date").between(lit(min_date), lit(max_date))
        advisors_df = read_rows(spark, ADVISOR_SOURCE, advisor_path).filter(
            in_date_range
        )
        enriched_df = staging.recode_campus(
            staging.join_all_advisors(
                repartition_if_needed(batch_df, "row_seq"), advisors_df
            )
        )
        staging_table.append(
            enriched_df.withColumn("fits", ~violates_any(staging.row_rules())), label
        )

    inbox.drain(inbox.stream(spark, HR_SOURCE), write_batch)
    return staging_table.read()


def upsert_people(spark: SparkSession, inbox: Inbox, people_path: str) -> DataFrame:
    """Upsert each person's latest raw values, along with their first and last seen dates.

    The table stores each row's snapshot date and sequence number, so a late row never overwrites a newer one.
    It is rewritten for each batch, since a daily snapshot updates ``last_seen`` for nearly everyone.
    """
    people_table = VersionedTable(spark, people_path, LATEST_ROWS).pinned()

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if people_table.has(label):
            return
        candidates_df = batch_df.selectExpr(
            "*", "snapshot_date AS first_seen"
        ).unionByName(people_table.read())
        people_table.replace(
            staging.last_rows(
                _prune_superseded_rows(candidates_df), first_seen=F.min("first_seen")
            ),
            label,
        )

    inbox.drain(
        staging.filter_and_pad_codes(inbox.stream(spark, HR_SOURCE)), upsert_batch
    )
    return people_table.read().selectExpr(
        "officer_code", *ATTRIBUTES, "first_seen", "snapshot_date AS last_seen"
    )


def _prune_superseded_rows(candidates_df: DataFrame) -> DataFrame:
    """Prune superseded rows while preserving each person's latest row and earliest ``first_seen``.

    The latest rows are identified from the key columns alone, so most superseded rows are dropped before the shuffle.
    """
    keys_df = candidates_df.select(*_ROW_KEYS, "first_seen")
    latest_keys_df = materialize(
        staging.last_rows(keys_df, first_seen=F.min("first_seen"), rows=count("*")),
        "winners",
    )
    num_people, num_rows = latest_keys_df.selectExpr(
        "count(*)", "coalesce(sum(rows), 0)"
    ).first()
    if num_rows <= _MIN_ROWS_PER_PERSON * num_people:
        return candidates_df
    if (
        filtered_df := bloom_prefilter(
            candidates_df, latest_keys_df, _ROW_KEYS, keys=num_people
        )
    ) is None:
        return candidates_df

    # Bloom filter false positives on a hot key could still skew a task. There are at most two hot keys per partition.
    is_hot_key = col("rows") > num_rows / (
        2 * get_shuffle_partitions(candidates_df.sparkSession)
    )
    hot_keys_df = latest_keys_df.filter(is_hot_key).select(
        struct(*_ROW_KEYS).alias("winner")
    )
    is_superseded = (col("officer_code") == col("winner.officer_code")) & (
        struct(*_ROW_KEYS) != col("winner")
    )
    filtered_df = filtered_df.join(broadcast(hot_keys_df), is_superseded, "anti")

    # The key rows supply first_seen. Their attributes are null, so they never outrank the full row with the same keys.
    with_first_seen_df = filtered_df.unionByName(
        latest_keys_df.drop("rows"), allowMissingColumns=True
    )
    # Few duplicates remain, so partial aggregation before the shuffle would only cost memory.
    return with_first_seen_df.repartition(*staging.KEY)
