"""Profile the landed snapshots to detect source drift before it overwrites the master."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    rtrim,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tallyhouse.schemas import ATTRIBUTES

IDENTIFYING_COLUMNS = ("officer_code", "idcard", "login_account")
UNIT_KINDS = ("campus", "faculty", "department", "project")
LANGUAGES = ("th", "en")

# A sketch of 2**14 hashes is exact up to that many values, and has a standard error of 0.8 % beyond.
_SKETCH_BITS = 14
_SUMMARY_MERGE_PARTITIONS = 64


def profile_columns(people: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum length per date and column."""
    unpivoted = _unpivot_columns(
        people, ["snapshot_date"], ["officer_code", *ATTRIBUTES]
    )
    return (
        unpivoted.groupBy("snapshot_date", "column_name", "value")
        .agg(count("*").alias("n"))
        .groupBy("snapshot_date", "column_name")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS null_count"),
            F.expr("sum(IF(rtrim(value) = '', n, 0)) AS blank_count"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def estimate_distinct_codes(people: DataFrame) -> DataFrame:
    """Estimate the number of distinct codes in each faculty, per date and cumulatively.

    Only sketches are shuffled. A theta sketch keeps the smallest hashes, so unlike a HyperLogLog estimate
    it is unaffected by row order or duplicates.
    """
    # Sketches ignore empty strings, so hash first to count a blank code like any other.
    code_hash = when(isnotnull("officer_code"), xxhash64(rtrim("officer_code")))
    sketches = people.groupBy("snapshot_date", "faculty_code").agg(
        theta_sketch_agg(code_hash, _SKETCH_BITS).alias("codes")
    )
    cumulative_window = Window.partitionBy("faculty_code").orderBy("snapshot_date")
    return sketches.select(
        "snapshot_date",
        "faculty_code",
        theta_sketch_estimate("codes").alias("codes_on_date"),
        theta_sketch_estimate(
            theta_union_agg("codes", _SKETCH_BITS).over(cumulative_window)
        ).alias("codes_so_far"),
    )


def find_frequent_values(people: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find likely placeholders: values that make up at least ``min_share`` of an identifier column.

    Each task shuffles a fixed-size frequent-items summary instead of its mostly unique values. The estimation
    error is less than a quarter of ``min_share``, so values down to half of ``min_share`` may also be returned.
    """
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    unpivoted = _unpivot_columns(people, [], IDENTIFYING_COLUMNS)
    # Merge summaries in two stages so that no single task receives one from every other task.
    partial_summaries = unpivoted.groupBy(
        "column_name",
        F.expr(f"spark_partition_id() % {_SUMMARY_MERGE_PARTITIONS} AS merger"),
    ).agg(
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS summary"),
        count("*").alias("n"),
    )
    merged_summaries = partial_summaries.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        F.sum("n").alias("n"),
    )
    return (
        merged_summaries.selectExpr(
            "column_name", "n", f"inline(approx_top_k_estimate(summary, {top_k}))"
        )
        .filter(isnotnull("item") & (col("count") >= 0.75 * min_share * col("n")))
        .selectExpr("column_name", "item AS frequent_value", "count AS estimated_rows")
    )


def build_unit_directory(people: DataFrame) -> DataFrame:
    """List campuses, faculties, departments and projects with their current names and distinct spelling counts.

    The current name is the most frequent one on the latest date that contains the unit's code.
    """
    stack_args = ", ".join(
        f"'{kind}', {kind}_code, '{language}', {kind}_name_{language}"
        for kind in UNIT_KINDS
        for language in LANGUAGES
    )
    stack_sql = f"stack({len(UNIT_KINDS) * len(LANGUAGES)}, {stack_args}) AS (unit_kind, unit_code, language, name)"
    name_counts = (
        people.selectExpr("snapshot_date", stack_sql)
        .filter("unit_code IS NOT NULL")
        .groupBy("unit_kind", "unit_code", "language", "name", "snapshot_date")
        .agg(count("*").alias("uses"))
    )
    sort_key = "struct(-unix_date(snapshot_date), -uses, name, snapshot_date)"
    per_language = name_counts.groupBy("unit_kind", "unit_code", "language").agg(
        F.expr(f"min(IF(name IS NULL, NULL, {sort_key})) AS best"),
        F.expr("count(DISTINCT name) AS spellings"),
        F.expr("min(snapshot_date) AS first_seen"),
        F.expr("max(snapshot_date) AS last_seen"),
    )
    pivot_exprs = {
        "name": "IF(best.snapshot_date = last_seen, best.name, NULL)",
        "spellings": "spellings",
    }
    return per_language.groupBy("unit_kind", "unit_code").agg(
        *(
            F.expr(
                f"max(IF(language = '{language}', {expr}, NULL)) AS {name}_{language}"
            )
            for name, expr in pivot_exprs.items()
            for language in LANGUAGES
        ),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )


def _unpivot_columns(
    df: DataFrame, id_columns: list[str], value_columns: list[str] | tuple[str, ...]
) -> DataFrame:
    """Unpivot ``value_columns`` into ``column_name`` and ``value`` rows, casting the values to strings."""
    as_strings = df.selectExpr(
        *id_columns, *(f"CAST({name} AS string) AS {name}" for name in value_columns)
    )
    return as_strings.unpivot(id_columns, None, "column_name", "value")
