"""Prepare raw personnel rows for the master: validation, padding, advisor enrichment and campus recoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse.functions.text import pad_to_width, remap
from tallyhouse.operators.columns import project
from tallyhouse.operators.constraints import (
    Rule,
    violates_any,
    fits_type,
    max_width,
    not_null,
)
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.merge import ACTIVE, INACTIVE
from tallyhouse.plans.personnel.runs import RunCalendar
from tallyhouse.schemas import ADVISOR_SOURCE

KEY = ("officer_code",)
DAY_AND_CODE = ("snapshot_date", "officer_code")

# Widths of the master's two fixed-width columns.
CODE_WIDTH, FLAG_WIDTH = 8, 1

# Mapping from source to warehouse campus codes, where they differ.
CAMPUS_RECODING = {"Z": "S", "S": "C"}


def code_rules() -> list[Rule]:
    """Return the constraints that a valid officer code must satisfy."""
    return [
        not_null("code_null", "officer_code"),
        max_width("code_too_long", "officer_code", CODE_WIDTH),
    ]


def row_rules() -> list[Rule]:
    """Return the row-level constraints of the staging table and the master."""
    return [
        *code_rules(),
        max_width("flag_too_long", "active_flag", FLAG_WIDTH),
        fits_type("type_out_of_range", "officer_type", "smallint"),
    ]


def padded_code() -> Column:
    """Return the officer code padded to the master's fixed width."""
    return pad_to_width("officer_code", CODE_WIDTH)


def filter_and_pad_codes(people: DataFrame) -> DataFrame:
    """Keep rows with a valid officer code and pad the code, leaving other columns unchanged."""
    return people.filter(~violates_any(code_rules())).withColumn(
        "officer_code", padded_code()
    )


def conform_to_master(people: DataFrame) -> DataFrame:
    """Pad and cast columns to match the master schema. Rows must satisfy :func:`row_rules`."""
    return people.withColumns(
        {
            "officer_code": padded_code(),
            "active_flag": pad_to_width("active_flag", FLAG_WIDTH),
            "officer_type": col("officer_type").try_cast("smallint"),
        }
    )


def recode_campus(people: DataFrame) -> DataFrame:
    """Map source campus codes to warehouse codes. Not idempotent, so apply it only to source rows."""
    return people.withColumn("campus_code", remap(col("campus_code"), CAMPUS_RECODING))


def with_null_advisor(people: DataFrame) -> DataFrame:
    """Add a null ``advisor_id`` for a sync that does not read the advisor lookup."""
    return people.selectExpr("*", "CAST(NULL AS string) AS advisor_id")


def join_all_advisors(people: DataFrame, advisors: DataFrame) -> DataFrame:
    """Left join advisors on date and raw code, giving one row per match or a null ``advisor_id`` if unmatched."""
    return lookup_join(
        people,
        project(advisors, ADVISOR_SOURCE.names),
        DAY_AND_CODE,
        spread_by="row_seq",
    )


def join_max_advisor(people: DataFrame, advisors: DataFrame) -> DataFrame:
    """Add the maximum ``advisor_id`` for each ``snapshot_date`` and ``raw_code``. Expects one row per padded code."""
    lookup = (
        advisors.groupBy(*DAY_AND_CODE)
        .agg(F.max("advisor_id").alias("advisor_id"))
        .select(
            padded_code().alias("advisor"),
            struct(*DAY_AND_CODE).alias("listed_as"),
            "advisor_id",
        )
    )
    # The rows are already partitioned by padded code. Match date and raw code with array_contains, because a second
    # equality would make them join keys and trigger another shuffle.
    raw_key = struct("snapshot_date", col("raw_code").alias("officer_code"))
    join_condition = (col("officer_code") == col("advisor")) & array_contains(
        array("listed_as"), raw_key
    )
    return people.join(lookup, join_condition, "left").drop("advisor", "listed_as")


def with_raw_code(people: DataFrame) -> DataFrame:
    """Copy the code to ``raw_code`` before it is padded, because advisors are matched on the raw value."""
    return people.selectExpr("*", "officer_code AS raw_code")


def count_rows_by_code(people: DataFrame, advisors: DataFrame) -> DataFrame:
    """Count ``source_rows``, ``bad_rows`` and the resulting ``staged_rows`` per date and padded code.

    The inputs are unioned and counted instead of joined, which avoids fan-out when a code is duplicated in both.
    """
    combined = people.select(
        *DAY_AND_CODE, violates_any(row_rules()).alias("is_bad")
    ).unionByName(
        advisors.selectExpr(*DAY_AND_CODE, "officer_code IS NOT NULL AS is_advisor"),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy(*DAY_AND_CODE)
        .agg(
            expr("count(is_bad) AS source_rows"),
            expr("count_if(is_bad) AS bad_rows"),
            expr("count_if(is_advisor) AS advisor_rows"),
        )
        .filter("source_rows > 0")
        .groupBy("snapshot_date", padded_code().alias("officer_code"))
        .agg(
            expr("sum(source_rows) AS source_rows"),
            expr("sum(source_rows * greatest(advisor_rows, 1)) AS staged_rows"),
            expr("sum(bad_rows) AS bad_rows"),
        )
    )


def count_staged_violations(people: DataFrame, advisors: DataFrame) -> DataFrame:
    """Count rows and violations per date. A staged run is rejected if it has ``bad_rows`` or ``repeated_codes``."""
    return (
        count_rows_by_code(people, advisors)
        .groupBy("snapshot_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("source_rows", "staged_rows", "bad_rows")
            ),
            expr(
                "count_if(officer_code IS NOT NULL AND staged_rows > 1) AS repeated_codes"
            ),
        )
    )


def count_direct_violations(people: DataFrame) -> DataFrame:
    """Count ``bad_rows`` for each date that a direct run rejects. Direct runs allow duplicate codes."""
    return (
        people.filter(violates_any(row_rules()))
        .groupBy("snapshot_date")
        .agg(count("*").alias("bad_rows"))
    )


def last_rows(people: DataFrame, **also: Column) -> DataFrame:
    """Return the latest row for each code, ordered by snapshot date and then fetch order."""
    return latest_per_key(people, KEY, ["snapshot_date", "row_seq"], **also)


def collapse_runs(people: DataFrame, runs: RunCalendar) -> DataFrame:
    """Compute in one pass the result of syncing valid rows run by run into an empty master.

    Each code keeps its latest row and the timestamps of the first and last runs that contain it, and is active if it
    is in the latest run. A backlog of any length therefore needs only one merge and one write of the master.
    """
    latest_records = last_rows(
        conform_to_master(runs.select(people)), first_day=F.min("snapshot_date")
    )
    is_in_latest_run = runs.next_day("snapshot_date").isNull()
    return latest_records.withColumns(
        {
            "created_dt": runs.clock("first_day"),
            "updated_dt": runs.clock("snapshot_date"),
            "data_updated_dt": lit(runs.last.clock),
            "record_status": when(is_in_latest_run, ACTIVE).otherwise(INACTIVE),
        }
    )


def collapse_staged_runs(
    people: DataFrame, advisors: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Apply :func:`collapse_runs`, then join advisors and recode campuses for the deduplicated rows only."""
    collapsed = collapse_runs(with_raw_code(people), runs)
    return recode_campus(join_max_advisor(collapsed, runs.select(advisors)))
