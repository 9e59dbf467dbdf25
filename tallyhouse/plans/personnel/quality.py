"""Data quality checks that explain why a sync was or would be rejected, and find invalid rows in the master."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, rtrim, when

from tallyhouse.operators.columns import project
from tallyhouse.operators.constraints import Rule, violates_any, find_violations
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.merge import ACTIVE, AUDIT_TIMESTAMP_COLUMNS, INACTIVE
from tallyhouse.plans.personnel import staging
from tallyhouse.plans.personnel.runs import COMPLETE
from tallyhouse.plans.personnel.staging import CAMPUS_RECODING, DAY_AND_CODE
from tallyhouse.schemas import ATTRIBUTES
from tallyhouse.sources.workspace import materialize


def build_run_log(
    extracts: DataFrame, people: DataFrame, advisors: DataFrame
) -> DataFrame:
    """Report whether the direct and staged syncs accept each extract, with the supporting counts."""
    count_columns = ["source_rows", "staged_rows", "bad_rows", "repeated_codes"]

    def build_outcome_sql(violation_count_sql: str) -> str:
        return (
            f"CASE WHEN extract_status <> '{COMPLETE}' THEN 'skipped' "
            f"WHEN {violation_count_sql} > 0 THEN 'rejected' ELSE 'accepted' END"
        )

    return (
        extracts.join(
            staging.count_staged_violations(people, advisors), "snapshot_date", "left"
        )
        .fillna(0, count_columns)
        .selectExpr(
            "snapshot_date",
            *count_columns,
            f"{build_outcome_sql('bad_rows')} AS direct_outcome",
            f"{build_outcome_sql('bad_rows + repeated_codes')} AS staged_outcome",
        )
    )


def find_constraint_violations(people: DataFrame) -> DataFrame:
    """Return one row per source row and violated not-null, width or range constraint."""
    return find_violations(people, staging.row_rules()).select(
        "row_seq", "rule", "snapshot_date", "bad_value"
    )


def find_duplicate_keys(people: DataFrame, advisors: DataFrame) -> DataFrame:
    """Find codes that would be staged more than once for the same date.

    ``source_rows`` of 1 means that the advisor join caused the duplicates, and ``variants`` of 1 means that the
    source rows are exact duplicates. Duplicates are found from the codes alone; only their rows are compared in full.
    """
    code_counts = staging.count_rows_by_code(
        people.filter(~violates_any(staging.code_rules())), advisors
    )
    duplicate_keys = materialize(
        code_counts.filter("staged_rows > 1").drop("bad_rows"), "duplicate-keys"
    )
    duplicate_rows = lookup_join(
        staging.filter_and_pad_codes(people),
        duplicate_keys,
        DAY_AND_CODE,
        spread_by="row_seq",
        how="inner",
    )
    variants = project(
        duplicate_rows, [*duplicate_keys.columns, *ATTRIBUTES]
    ).distinct()
    return variants.groupBy(*duplicate_keys.columns).agg(count("*").alias("variants"))


def audit_advisor_links(people: DataFrame, advisors: DataFrame) -> DataFrame:
    """Find advisor rows that the enrichment join drops (null code, orphan, padding mismatch) or that cause fan-out."""
    combined = advisors.selectExpr(
        *DAY_AND_CODE, "advisor_id", "false AS is_person"
    ).unionByName(
        people.selectExpr(*DAY_AND_CODE, "true AS is_person"), allowMissingColumns=True
    )
    code_stats = combined.groupBy(*DAY_AND_CODE).agg(
        expr("count_if(NOT is_person) AS advisor_rows"),
        expr("count(DISTINCT advisor_id) AS advisor_ids"),
        expr("any(is_person) AS has_person"),
    )
    # After aggregation, each window partition holds one row per padding variant of a code.
    trimmed_code_window = Window.partitionBy("snapshot_date", rtrim("officer_code"))
    verdict = (
        when(isnull("officer_code"), "null_code")
        .when(~F.max("has_person").over(trimmed_code_window), "orphan")
        .when(~col("has_person"), "padding_mismatch")
        .when(col("advisor_rows") > 1, "multiple")
    )
    classified = code_stats.select(
        *DAY_AND_CODE, verdict.alias("verdict"), "advisor_rows", "advisor_ids"
    )
    return classified.filter("advisor_rows > 0 AND verdict IS NOT NULL")


def audit_master(master: DataFrame) -> DataFrame:
    """Check the master against the invariants of a successful staged sync, returning one row per violation."""
    created_at, last_seen_at, modified_at = map(col, AUDIT_TIMESTAMP_COLUMNS)
    status = col("record_status")
    last_run = col("last_run")
    source_only_codes = [
        code for code in CAMPUS_RECODING if code not in CAMPUS_RECODING.values()
    ]
    rules = [
        Rule(
            "missing_time",
            created_at.isNull() | last_seen_at.isNull() | modified_at.isNull(),
        ),
        Rule("time_order", (created_at > last_seen_at) | (last_seen_at > modified_at)),
        Rule("missed_run", modified_at < last_run),
        Rule("bad_status", status.isNull() | ~status.isin(ACTIVE, INACTIVE)),
        Rule("active_unseen", (status == ACTIVE) & (last_seen_at < last_run)),
        Rule("inactive_seen", (status == INACTIVE) & (last_seen_at == last_run)),
        Rule("unrecoded_campus", col("campus_code").isin(source_only_codes)),
    ]
    with_last_run = master.withColumn(
        "last_run", master.agg(F.max("data_updated_dt")).scalar()
    )
    return find_violations(with_last_run, rules).select("officer_code", "rule")
