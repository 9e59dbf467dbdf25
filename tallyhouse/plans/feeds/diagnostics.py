"""Dry-run payload diagnostics: validation, conflicts, gap coverage and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline

from tallyhouse.functions.strict_json import json_type, value_of
from tallyhouse.plans.daily.checks import find_gaps
from tallyhouse.plans.feeds.records import (
    REQUIRED_KEYS,
    parse_elements,
    faults,
    extract_valid_records,
    with_document,
    with_records,
)
from tallyhouse.schemas import COUNTERS


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload's shape and the number of rows each loader would append (null if rejected)."""
    payload_counts = with_records(payloads).selectExpr(
        "payload_id",
        "shape",
        "array_size(records) AS elements",
        "array_size(array_compact(records)) AS valid_elements",
        "IF(get(records, 0) IS NULL, NULL, 1) AS first_load_rows",
    )
    return payload_counts.selectExpr(
        "*", "IF(valid_elements = elements, elements, NULL) AS all_load_rows"
    )


def field_violations(payloads: DataFrame) -> DataFrame:
    """Return the required fields that are missing, null, out of range or malformed, by payload and position."""
    invalid_elements = parse_elements(payloads).filter("record IS NULL")
    return invalid_elements.select("payload_id", "pos", inline(faults(col("refused"))))


def report_conflicts(payloads: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the feed reports whose counters changed while their publication timestamp stayed the same.

    An incremental load of only new reports would miss these corrections.
    """
    report_key = ["source_id", "txn_date", "updated_dt"]
    variants = (
        extract_valid_records(payloads)
        .unionByName(daily, allowMissingColumns=True)
        .groupBy(*report_key, *COUNTERS)
        .agg(F.max("payload_id").alias("payload_id"), F.max("id").alias("id"))
    )
    variant_counts = variants.groupBy(*report_key).agg(
        count("*").alias("variants"),
        count("id").alias("stored_variants"),
        F.max("payload_id").alias("last_payload_id"),
    )
    return variant_counts.filter("variants > greatest(stored_variants, 1)")


def gap_coverage(payloads: DataFrame, daily: DataFrame) -> DataFrame:
    """For each gap in the daily table, count the days that valid payload records could backfill.

    The remaining days must be requested from the source. Both join sides have at most one row per source and day.
    """
    gaps = find_gaps(daily).drop("still_open")
    feed_dates = (
        extract_valid_records(payloads)
        .selectExpr("source_id AS offered_by", "txn_date")
        .distinct()
    )
    return (
        gaps.join(
            feed_dates,
            expr("source_id = offered_by AND txn_date BETWEEN gap_start AND gap_end"),
            "left",
        )
        .groupBy(*gaps.columns)
        .agg(count("txn_date").cast("int").alias("days_offered"))
    )


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Return the occurrence count and the first and last fetch times per source, field and JSON type."""
    objects = explode(value_of(col("document"), "array<map<string, variant>>")).alias(
        "object"
    )
    return (
        with_document(payloads)
        .select("source_id", "fetched_at", objects)
        .selectExpr("source_id", "fetched_at", "explode(object) AS (field_name, value)")
        .groupBy("source_id", "field_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("elements"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("expected", col("field_name").isin(*REQUIRED_KEYS))
    )
