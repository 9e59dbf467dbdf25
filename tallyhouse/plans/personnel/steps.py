"""Individual sync steps run against one data folder, for tracing the lineage of a value in the master table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.columns import project
from tallyhouse.operators.constraints import (
    violates_any,
    not_null,
    find_duplicate_keys,
    violation_counts,
)
from tallyhouse.operators.merge import ACTIVE, mark_inactive, fill_audit_columns, upsert
from tallyhouse.plans.personnel import staging, sync
from tallyhouse.plans.personnel.queries import STAGE_CLOCK
from tallyhouse.plans.personnel.tables import open_stage
from tallyhouse.schemas import ATTRIBUTES, PERSONNEL_STAGE
from tallyhouse.sources.data_folder import read_table, create_working_copy
from tallyhouse.sources.workspace import scratch_path


def hr_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the officer code and attributes of every source row, as exposed by the HR view."""
    return project(
        read_table(spark, data_dir, "hr_source"), ["officer_code", *ATTRIBUTES]
    )


def hr_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per snapshot that would violate a not-null constraint on each column."""
    rules = [not_null(name, name) for name in ("officer_code", *ATTRIBUTES)]
    return violation_counts(
        read_table(spark, data_dir, "hr_source"), rules, by=["snapshot_date"]
    )


def hr_padded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, active flag and type of every valid row, conformed to the master table's widths and types."""
    valid_df = read_table(spark, data_dir, "hr_source").filter(
        ~violates_any(staging.row_rules())
    )
    return staging.conform_to_master(valid_df).select(
        "row_seq", "officer_code", "active_flag", "officer_type"
    )


def hr_repeated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find officer codes that are duplicated within a snapshot after padding."""
    return find_duplicate_keys(
        staging.filter_and_pad_codes(read_table(spark, data_dir, "hr_source")),
        staging.DAY_AND_CODE,
    )


def hr_recoded_campuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's source campus code alongside the warehouse code it maps to."""
    hr_df = read_table(spark, data_dir, "hr_source")
    return staging.recode_campus(
        hr_df.selectExpr("row_seq", "campus_code AS source_campus", "campus_code")
    )


def hr_with_advisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every source row to all of its advisor IDs and recode its campus, as the staged sync does."""
    hr_df = read_table(spark, data_dir, "hr_source")
    advisors_df = read_table(spark, data_dir, "advisor_source")
    return staging.recode_campus(staging.join_all_advisors(hr_df, advisors_df))


def hr_without_advisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every source row an active status and a null advisor, as the direct sync does."""
    return staging.with_null_advisor(hr_view_columns(spark, data_dir)).withColumn(
        "record_status", lit(ACTIVE)
    )


def personnel_stage_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the staging table, load the latest usable snapshot and return the rows ready to merge."""
    stage_path = create_working_copy(spark, data_dir, "personnel_stage")
    sync.stage_snapshots(
        spark, data_dir, stage_path, scratch_path(spark, "run_report"), latest_only=True
    )
    return project(open_stage(spark, stage_path).read(), PERSONNEL_STAGE.names)


def personnel_stage_stamped(
    spark: SparkSession, data_dir: str, clock: datetime = STAGE_CLOCK
) -> DataFrame:
    """Return the staged rows with their audit columns populated as they would be on insert."""
    return fill_audit_columns(read_table(spark, data_dir, "personnel_stage"), clock)


def personnel_all_inactive(
    spark: SparkSession, data_dir: str, clock: datetime = STAGE_CLOCK
) -> DataFrame:
    """Return the master table with every record marked inactive, as after a run with no source rows."""
    return mark_inactive(read_table(spark, data_dir, "personnel_master"), clock)


def personnel_advisors_kept(
    spark: SparkSession, data_dir: str, clock: datetime = STAGE_CLOCK
) -> DataFrame:
    """Return the master table with the staged rows upserted, preserving the advisor of existing records."""
    master_df = read_table(spark, data_dir, "personnel_master")
    staged_df = personnel_stage_stamped(spark, data_dir, clock)
    return upsert(
        master_df, staged_df, staging.KEY, insert_only=["created_dt", "advisor_id"]
    )
