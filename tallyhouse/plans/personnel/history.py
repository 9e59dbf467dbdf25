"""Changes, validity periods and headcount flows between snapshots, which the master does not retain.

All transformations start from one row per person and complete snapshot date. Codes are deduplicated first, so
a window partitioned by person never holds more rows than there are dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lag, lead, lit, struct

from tallyhouse.operators.columns import project
from tallyhouse.operators.latest import latest_per_key, latest_per_step
from tallyhouse.plans.personnel.runs import RunCalendar
from tallyhouse.plans.personnel.staging import DAY_AND_CODE, KEY, filter_and_pad_codes
from tallyhouse.schemas import ATTRIBUTES
from tallyhouse.sources.versioned import VersionedTable

PLACEMENT_COLUMNS = (
    "officer_type",
    "officer_status_code",
    "campus_code",
    "faculty_code",
    "department_code",
    "project_code",
)


def deduplicate_snapshots(
    people: DataFrame,
    runs: RunCalendar,
    columns: Sequence[str],
    by_person: bool = False,
) -> DataFrame:
    """Return the last-fetched row per person and run date, with the raw values of ``columns``.

    ``by_person`` avoids a shuffle for a downstream window partitioned by person, at the cost of an extra scan
    of the codes.
    """
    snapshots = project(
        filter_and_pad_codes(runs.select(people)), [*DAY_AND_CODE, "row_seq", *columns]
    )
    if by_person:
        return latest_per_step(snapshots, KEY, "snapshot_date", "row_seq").drop(
            "row_seq"
        )
    return latest_per_key(snapshots, DAY_AND_CODE, ["row_seq"]).drop("row_seq")


def is_in_previous_run(runs: RunCalendar) -> Column:
    """Return whether the person is also in the previous run. Use on :func:`deduplicate_snapshots` output."""
    previous_snapshot_date = lag("snapshot_date").over(_person_history_window())
    return (previous_snapshot_date == runs.previous_day("snapshot_date")).eqNullSafe(
        True
    )


def is_in_next_run(runs: RunCalendar) -> Column:
    """Return whether the person is also in the next run. Use on :func:`deduplicate_snapshots` output."""
    next_snapshot_date = lead("snapshot_date").over(_person_history_window())
    return (next_snapshot_date == runs.next_day("snapshot_date")).eqNullSafe(True)


def detect_field_changes(people: DataFrame, runs: RunCalendar) -> DataFrame:
    """Build a change feed with one row per attribute that differs from the person's previous record."""
    values_sql = ", ".join(f"CAST({name} AS string)" for name in ATTRIBUTES)
    names_sql = ", ".join(f"'{name}'" for name in ATTRIBUTES)
    snapshots = deduplicate_snapshots(people, runs, ATTRIBUTES, by_person=True)
    value_arrays = snapshots.selectExpr(
        *DAY_AND_CODE, f"array({values_sql}) AS new_value"
    )
    with_previous = value_arrays.withColumns(
        {
            "previous_date": lag("snapshot_date").over(_person_history_window()),
            "old_value": lag("new_value").over(_person_history_window()),
        }
    )
    return (
        with_previous.filter("old_value <> new_value")
        .selectExpr("*", f"array({names_sql}) AS column_name")
        .selectExpr(
            *DAY_AND_CODE,
            "previous_date",
            "inline(arrays_zip(column_name, old_value, new_value))",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "officer_code",
            "snapshot_date",
            "column_name",
            "previous_date",
            "old_value",
            "new_value",
        )
    )


def build_placement_periods(people: DataFrame, runs: RunCalendar) -> DataFrame:
    """Build SCD Type 2 periods of consecutive runs in which a person had the same post and placement.

    ``valid_to`` is exclusive, and null for a period that is still open.
    """
    placement = struct(*PLACEMENT_COLUMNS)
    is_same_period = is_in_previous_run(runs) & placement.eqNullSafe(
        lag(placement).over(_person_history_window())
    )
    return (
        deduplicate_snapshots(people, runs, PLACEMENT_COLUMNS)
        .withColumn("starts_period", ~is_same_period)
        .withColumn(
            "version",
            count_if("starts_period").over(_person_history_window()).cast("int"),
        )
        .groupBy("officer_code", "version", *PLACEMENT_COLUMNS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max("snapshot_date").alias("last_day"),
        )
        .select(
            "officer_code",
            "version",
            "valid_from",
            runs.next_day("last_day").alias("valid_to"),
            *PLACEMENT_COLUMNS,
        )
    )


def write_history(people: DataFrame, runs: RunCalendar, history_path: str) -> DataFrame:
    """Overwrite the history table with :func:`build_placement_periods` output and return the written table."""
    periods = build_placement_periods(people, runs)
    table = VersionedTable(people.sparkSession, history_path, periods.schema)
    table.replace(periods)
    return table.read()


def find_absences(people: DataFrame, runs: RunCalendar) -> DataFrame:
    """Find gaps where a person was missing from one or more runs and then reappeared.

    A sync deactivates and later reactivates such a person, and the master keeps no record of the gap.
    """
    return (
        deduplicate_snapshots(people, runs, [])
        .withColumn("last_seen", lag("snapshot_date").over(_person_history_window()))
        .select(
            "officer_code",
            runs.next_day("last_seen").alias("deactivated_on"),
            col("snapshot_date").alias("reactivated_on"),
            (runs.index("snapshot_date") - runs.index("last_seen") - 1).alias(
                "runs_missed"
            ),
        )
        .filter("runs_missed > 0")
    )


def compute_department_flows(people: DataFrame, runs: RunCalendar) -> DataFrame:
    """Break down each department's headcount change between runs into joiners, leavers and transfers."""
    return _compute_unit_flows(people, runs, "department_code")


def check_deactivation_rates(
    people: DataFrame, runs: RunCalendar, alarm_threshold: float = 0.2
) -> DataFrame:
    """Compute the share of each faculty that a run would deactivate, setting ``alarm`` above the threshold."""
    return (
        _compute_unit_flows(people, runs, "faculty_code")
        .filter("opening > 0")
        .selectExpr(
            "snapshot_date",
            "faculty_code",
            "opening AS people_before",
            "leavers AS missing",
            "leavers / opening AS missing_share",
        )
        .withColumn("alarm", col("missing_share") > alarm_threshold)
    )


def _compute_unit_flows(
    people: DataFrame, runs: RunCalendar, unit_column: str
) -> DataFrame:
    """Compute opening and closing headcount, joiners, leavers and transfers per unit for each run after the first.

    Each snapshot row counts twice: towards the closing figures of its own run, compared with the previous run,
    and towards the opening figures of the next run, compared with that run.
    """

    def build_flow_entry(
        run_date: Column, is_closing: bool, in_both_runs: Column, other_unit: Column
    ) -> Column:
        return struct(
            run_date.alias("snapshot_date"),
            lit(is_closing).alias("is_closing"),
            in_both_runs.alias("in_both"),
            other_unit.eqNullSafe(col(unit_column)).alias("same_unit"),
        )

    flow_entries = array(
        build_flow_entry(
            col("snapshot_date"),
            True,
            is_in_previous_run(runs),
            lag(unit_column).over(_person_history_window()),
        ),
        build_flow_entry(
            runs.next_day("snapshot_date"),
            False,
            is_in_next_run(runs),
            lead(unit_column).over(_person_history_window()),
        ),
    )
    return (
        deduplicate_snapshots(people, runs, [unit_column])
        .withColumn("sides", flow_entries)
        .selectExpr(unit_column, "inline(sides)")
        .filter(runs.previous_day("snapshot_date").isNotNull())
        .groupBy("snapshot_date", unit_column)
        .agg(
            expr("count_if(NOT is_closing) AS opening"),
            expr("count_if(is_closing AND NOT in_both) AS joiners"),
            expr("count_if(is_closing AND in_both AND NOT same_unit) AS moved_in"),
            expr("count_if(NOT is_closing AND NOT in_both) AS leavers"),
            expr("count_if(NOT is_closing AND in_both AND NOT same_unit) AS moved_out"),
            expr("count_if(is_closing) AS closing"),
        )
    )


def _person_history_window() -> WindowSpec:
    return Window.partitionBy("officer_code").orderBy("snapshot_date")
