"""Reports on the master, and previews of the changes that a sync would make."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    date_diff,
    desc,
    grouping_id,
    isnotnull,
    lit,
    product,
    zeroifnull,
)

from tallyhouse.functions.text import remap
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.merge import ACTIVE, INACTIVE, join_for_merge, is_active
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.plans.personnel import staging
from tallyhouse.plans.personnel.history import deduplicate_snapshots
from tallyhouse.plans.personnel.runs import RunCalendar
from tallyhouse.schemas import ATTRIBUTES

HIERARCHY_COLUMNS = ("campus_code", "faculty_code", "department_code")


def preview_sync(master: DataFrame, stage: DataFrame) -> DataFrame:
    """Preview a merge of the staging table, returning the action and changed columns for each person."""
    changed_columns_sql = ", ".join(
        f"IF(stored.{name} <=> incoming.{name}, NULL, '{name}')"
        for name in (*ATTRIBUTES, "advisor_id")
    )
    compared = join_for_merge(master, stage, staging.KEY).selectExpr(
        "officer_code",
        "is_stored",
        "is_incoming",
        f"record_status <=> '{ACTIVE}' AS is_active",
        f"IF(is_stored AND is_incoming, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
    )
    action_sql = """
        CASE WHEN is_stored IS NULL THEN 'insert'
             WHEN is_incoming IS NULL THEN IF(is_active, 'deactivate', 'stay_inactive')
             WHEN NOT is_active THEN 'reactivate'
             WHEN changed_columns <> '' THEN 'update'
             ELSE 'unchanged' END"""
    return compared.selectExpr(
        "officer_code", f"{action_sql} AS action", "changed_columns"
    )


def compare_sync_variants(
    master: DataFrame, people: DataFrame, advisors: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Find people in the latest run whose campus or advisor differs between the direct and staged syncs."""
    latest_run = runs.newest()
    latest_snapshot = deduplicate_snapshots(
        staging.with_raw_code(people), latest_run, ["raw_code", "campus_code"]
    )
    return (
        staging.join_max_advisor(latest_snapshot, latest_run.select(advisors))
        .join(
            master.selectExpr("officer_code", "advisor_id AS direct_advisor"),
            "officer_code",
            "left",
        )
        .select(
            "officer_code",
            col("campus_code").alias("direct_campus"),
            remap(col("campus_code"), staging.CAMPUS_RECODING).alias("staged_campus"),
            "direct_advisor",
            col("advisor_id").alias("staged_advisor"),
        )
        .filter(
            "NOT (direct_campus <=> staged_campus AND direct_advisor <=> staged_advisor)"
        )
    )


def compute_headcount_rollup(master: DataFrame) -> DataFrame:
    """Compute headcount and advisor coverage overall (depth 0) and by campus, faculty and department (1 to 3)."""
    metrics = {
        "people": lit(True),
        "active": is_active(),
        "active_advisors": is_active() & isnotnull("advisor_id"),
        "active_flagged_off": is_active() & (col("active_flag") == "N"),
    }
    departments = master.groupBy(*HIERARCHY_COLUMNS).agg(
        *(count_if(condition).alias(name) for name, condition in metrics.items())
    )
    depth = (len(HIERARCHY_COLUMNS) - bit_count(grouping_id())).alias("depth")
    subtotals = departments.rollup(*HIERARCHY_COLUMNS).agg(
        depth, *(F.sum(name).alias(name) for name in metrics)
    )
    # A rollup of empty input has no grand total, so add a depth-0 row to guarantee one.
    grand_total = master.sparkSession.sql("SELECT 0 AS depth")
    grouped = subtotals.unionByName(grand_total, allowMissingColumns=True).groupBy(
        "depth", *HIERARCHY_COLUMNS
    )
    return grouped.agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))


def rank_by_seniority(master: DataFrame) -> DataFrame:
    """Rank active staff within their department by ``created_dt``; ties share a rank.

    The rank is derived from running counts, so neither a large department nor a large group of ties needs to fit
    in one task.
    """
    active_staff = master.filter(is_active() & isnotnull("created_dt")).select(
        "officer_code",
        "department_code",
        "created_dt",
        date_diff(utc_date("updated_dt"), utc_date("created_dt")).alias("days_known"),
    )
    running_counts = with_running_aggregates(
        active_staff,
        ["department_code", "created_dt", "officer_code"],
        ahead=RunningAggregate("sum", "1", ["department_code"]),
        tied_ahead=RunningAggregate("sum", "1", ["department_code", "created_dt"]),
        behind=RunningAggregate("sum", "1", ["department_code"], following=True),
    )
    return running_counts.selectExpr(
        "officer_code",
        "department_code",
        "ahead - tied_ahead + 1 AS seniority_rank",
        "ahead + behind + 1 AS department_size",
        "days_known",
    )


def compute_retention_curves(master: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share ``retained`` after ``days_known`` days, per officer type.

    Active people are right-censored: they count as at risk for their observed tenure but not as leavers. Each window
    partition holds one row per distinct tenure, regardless of headcount.
    """
    tenure_counts = (
        master.filter(
            col("record_status").isin(ACTIVE, INACTIVE)
            & (col("created_dt") <= col("updated_dt"))
        )
        .groupBy(
            "officer_type",
            date_diff(utc_date("updated_dt"), utc_date("created_dt")).alias(
                "days_known"
            ),
        )
        .agg(
            count_if(~is_active()).alias("ended"),
            count_if(is_active()).alias("ongoing"),
        )
    )
    type_window = Window.partitionBy("officer_type")
    at_risk = F.sum(col("ended") + col("ongoing")).over(
        type_window.orderBy(desc("days_known"))
    )
    retained = product(1 - col("ended") / col("at_risk")).over(
        type_window.orderBy("days_known")
    )
    risk_table = tenure_counts.select(
        "officer_type", "days_known", at_risk.alias("at_risk"), "ended", "ongoing"
    )
    return risk_table.withColumn("retained", retained)
