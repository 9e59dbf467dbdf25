"""Entry points for the personnel jobs and reports, each of which runs against one data folder.

The data folder is never modified: jobs write to new tables in the shared folder.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.personnel import backfill, history, profiling, quality, reports
from tallyhouse.plans.personnel.leaver_risk import score_leaver_risk
from tallyhouse.plans.personnel.runs import RunCalendar
from tallyhouse.sources.data_folder import read_table, create_working_copy
from tallyhouse.sources.parquet import repartition_if_needed
from tallyhouse.sources.workspace import scratch_path

# Default run timestamps for jobs that have no extract to supply one.
STAGE_CLOCK = datetime(2024, 2, 29, tzinfo=UTC)
BACKLOG_CLOCK = datetime(2024, 3, 13, tzinfo=UTC)


def personnel_master_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master from the landed snapshots alone."""
    master_path = scratch_path(spark, "personnel_master")
    skipped_path = scratch_path(spark, "skipped_rows")
    return backfill.rebuild_master(spark, data_dir, master_path, skipped_path)


def personnel_upsert_set(
    spark: SparkSession, data_dir: str, clock: datetime = STAGE_CLOCK
) -> DataFrame:
    """Upsert the staging table without deactivating anyone and return the updated master."""
    stage_path = create_working_copy(spark, data_dir, "personnel_stage")
    return backfill.upsert_stage(
        spark,
        stage_path,
        create_working_copy(spark, data_dir, "personnel_master"),
        clock,
    )


def personnel_upsert_last_wins(
    spark: SparkSession, data_dir: str, clock: datetime = BACKLOG_CLOCK
) -> DataFrame:
    """Upsert the latest landed row for each code and return the updated master."""
    master_path = create_working_copy(spark, data_dir, "personnel_master")
    return backfill.upsert_backlog(
        spark, data_dir, master_path, scratch_path(spark, "skipped_rows"), clock
    )


def personnel_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the direct and staged syncs accept each extract, and why."""
    extracts = read_table(spark, data_dir, "hr_extracts")
    return quality.build_run_log(
        extracts, _read_people(spark, data_dir), _read_advisors(spark, data_dir)
    )


def hr_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that violate a not-null, width or range constraint."""
    return quality.find_constraint_violations(_read_people(spark, data_dir))


def hr_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that would violate the staging table's unique key."""
    return quality.find_duplicate_keys(
        _read_people(spark, data_dir), _read_advisors(spark, data_dir)
    )


def advisor_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find advisor rows that the enrichment join silently drops or that cause fan-out."""
    return quality.audit_advisor_links(
        _read_people(spark, data_dir), _read_advisors(spark, data_dir)
    )


def personnel_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master rows with invalid timestamps, incorrect statuses or campus codes that were not recoded."""
    return quality.audit_master(_read_master(spark, data_dir))


def hr_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for every column of every snapshot."""
    return profiling.profile_columns(
        repartition_if_needed(_read_people(spark, data_dir), "row_seq")
    )


def hr_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people in each faculty, per snapshot and cumulatively."""
    return profiling.estimate_distinct_codes(_read_people(spark, data_dir))


def hr_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder values among codes, ID cards and login accounts."""
    return profiling.find_frequent_values(_read_people(spark, data_dir))


def org_unit_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every organisational unit with its current names and distinct spelling counts."""
    return profiling.build_unit_directory(_read_people(spark, data_dir))


def personnel_sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the action that merging the staging table would take for each person."""
    return reports.preview_sync(
        _read_master(spark, data_dir), read_table(spark, data_dir, "personnel_stage")
    )


def personnel_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people for whom the direct and staged syncs would store different values."""
    people = _read_people(spark, data_dir)
    advisors = _read_advisors(spark, data_dir)
    return reports.compare_sync_variants(
        _read_master(spark, data_dir),
        people,
        advisors,
        _read_complete_runs(spark, data_dir),
    )


def personnel_headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and advisor coverage by campus, faculty and department, with subtotals."""
    return reports.compute_headcount_rollup(_read_master(spark, data_dir))


def personnel_retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention curves per officer type, treating active people as right-censored."""
    return reports.compute_retention_curves(_read_master(spark, data_dir))


def personnel_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active staff within their department by when their master record was created."""
    return reports.rank_by_seniority(_read_master(spark, data_dir))


def personnel_deactivation_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each faculty that each complete snapshot would deactivate."""
    return history.check_deactivation_rates(
        _read_people(spark, data_dir), _read_complete_runs(spark, data_dir)
    )


def personnel_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the fields that each sync changes."""
    return history.detect_field_changes(
        _read_people(spark, data_dir), _read_complete_runs(spark, data_dir)
    )


def personnel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each person's post and placement."""
    path = scratch_path(spark, "personnel_history")
    return history.write_history(
        _read_people(spark, data_dir), _read_complete_runs(spark, data_dir), path
    )


def personnel_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who were deactivated and later reactivated, which suggests gaps in the source."""
    return history.find_absences(
        _read_people(spark, data_dir), _read_complete_runs(spark, data_dir)
    )


def personnel_department_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each department's joiners, leavers and transfers between consecutive snapshots."""
    return history.compute_department_flows(
        _read_people(spark, data_dir), _read_complete_runs(spark, data_dir)
    )


def personnel_leaver_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each person in the latest snapshot will be missing from the next."""
    return score_leaver_risk(
        _read_people(spark, data_dir), _read_complete_runs(spark, data_dir)
    )


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hr_source")


def _read_advisors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advisor_source")


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "personnel_master")


def _read_complete_runs(spark: SparkSession, data_dir: str) -> RunCalendar:
    return RunCalendar.of(read_table(spark, data_dir, "hr_extracts")).complete()
