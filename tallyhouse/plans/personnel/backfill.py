"""Backfill jobs that update the master outside the daily sync: full rebuilds and upserts of partial extracts.

As in the syncs, ``source_dir`` is a data folder and every other path points to a versioned table. Each job updates
the master in a single atomic write and returns the result.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import enforce_primary_key
from tallyhouse.operators.merge import fill_audit_columns, upsert
from tallyhouse.plans.personnel import staging
from tallyhouse.plans.personnel.runs import RunCalendar
from tallyhouse.plans.personnel.staging import KEY
from tallyhouse.plans.personnel.tables import open_master, set_aside, snapshot_label
from tallyhouse.schemas import PERSONNEL_STAGE
from tallyhouse.sources.data_folder import read_table
from tallyhouse.sources.versioned import VersionedTable


def rebuild_master(
    spark: SparkSession, source_dir: str, master_path: str, skipped_path: str
) -> DataFrame:
    """Rebuild the master from all complete snapshots for an initial load or recovery, skipping invalid rows."""
    master = open_master(spark, master_path).pinned()
    runs = RunCalendar.of(read_table(spark, source_dir, "hr_extracts")).complete()
    if runs:
        people = runs.select(read_table(spark, source_dir, "hr_source"))
        valid_rows = set_aside(people, staging.row_rules(), skipped_path)
        advisors = read_table(spark, source_dir, "advisor_source")
        rebuilt = staging.collapse_staged_runs(valid_rows, advisors, runs)
        master.replace(rebuilt, snapshot_label(runs.last.day), once=False)
    return master.read()


def upsert_stage(
    spark: SparkSession, stage_path: str, master_path: str, clock: datetime
) -> DataFrame:
    """Upsert a staged partial extract. Missing records are not deactivated, since the extract is incomplete."""
    master = open_master(spark, master_path).pinned()
    staged = VersionedTable(spark, stage_path, PERSONNEL_STAGE).read()
    enforce_primary_key(staged, KEY)
    master.replace(
        upsert(
            master.read(),
            fill_audit_columns(staged, clock),
            KEY,
            insert_only=["created_dt"],
        )
    )
    return master.read()


def upsert_backlog(
    spark: SparkSession,
    source_dir: str,
    master_path: str,
    skipped_path: str,
    clock: datetime,
) -> DataFrame:
    """Upsert the latest valid source row for each code, including rows from partial extracts.

    No records are deactivated, and existing records keep their ``created_dt`` and ``advisor_id``.
    """
    master = open_master(spark, master_path).pinned()
    valid_rows = set_aside(
        read_table(spark, source_dir, "hr_source"), staging.row_rules(), skipped_path
    )
    incoming = fill_audit_columns(
        staging.with_null_advisor(
            staging.last_rows(staging.conform_to_master(valid_rows))
        ),
        clock,
    )
    master.replace(
        upsert(master.read(), incoming, KEY, insert_only=["created_dt", "advisor_id"])
    )
    return master.read()
