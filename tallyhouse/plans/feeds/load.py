"""Jobs that load feed payloads into the daily table.

``payload_path`` holds raw responses in any layout, such as a landing folder; all other paths refer to versioned
tables. Each load is a single atomic write, so a payload is never partially loaded. Timestamps without an offset are
interpreted in ``source_tz``.
"""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnull, lit, when

from tallyhouse.functions.strict_json import raw_array_elements
from tallyhouse.operators.latest import earliest_per_key, latest_per_key
from tallyhouse.operators.serial import (
    row_numbers_to_ids,
    with_ids_by_quantiles,
    with_partition_row_numbers,
)
from tallyhouse.plans.daily.table import append_numbered, highest_id, open_daily
from tallyhouse.plans.feeds import records
from tallyhouse.plans.feeds.records import PAYLOAD_COLUMNS, to_daily_rows
from tallyhouse.schemas import (
    BIGINT,
    DAILY_STATS,
    FEED_PAYLOADS,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
    drop_fields,
)
from tallyhouse.sources.parquet import (
    get_parallelism,
    has_too_few_splits,
    repartition_if_needed,
)
from tallyhouse.sources.versioned import VersionedTable, read_rows
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

REJECTED_PAYLOADS = build_schema(
    payload_id=BIGINT, source_id=BIGINT, fetched_at=TIMESTAMP, reason=TEXT
)
QUARANTINED_RECORDS = build_schema(REJECTED_PAYLOADS, pos=INT, text=TEXT)
LATEST_FIGURES = build_schema(drop_fields(DAILY_STATS, "id"), origin=TEXT)
_REPORT_KEY = ["source_id", "txn_date", "updated_dt"]
_LINEAGE_COLUMNS = ["payload_id", "pos"]
_SPLITS_PER_CORE = 2


def load_feed(
    spark: SparkSession,
    payload_path: str,
    daily_path: str,
    rejected_path: str,
    first_only: bool = False,
    source_tz: str = "UTC",
    label: str | None = None,
) -> DataFrame:
    """Append the records of fully valid payloads with new ids, and return the updated table.

    With ``first_only``, only the first record of each payload is validated and loaded. Reloading a payload
    appends duplicates unless both runs use the same ``label``.
    """
    daily = open_daily(spark, daily_path).pinned()
    payloads = read_rows(spark, FEED_PAYLOADS, payload_path)
    if not daily.has(label):
        append_payloads(daily, payloads, rejected_path, first_only, source_tz, label)
    return daily.read()


def load_new_reports(
    spark: SparkSession,
    payload_path: str,
    daily_path: str,
    rejected_path: str,
    source_tz: str = "UTC",
) -> DataFrame:
    """Append the first occurrence of each report not already in the table, and return the appended rows.

    Reports are deduplicated by source, date and publication time, so the load is idempotent.
    """
    daily = open_daily(spark, daily_path).pinned()
    payloads = read_payloads(spark, payload_path)
    accepted = _materialise_and_write_rejects(
        _parse_and_validate(payloads, source_tz),
        rejected_path,
        _attempt_label(daily, payloads),
    )
    incoming = earliest_per_key(accepted, _REPORT_KEY, _LINEAGE_COLUMNS)
    # Feeds mostly repeat recent dates. A literal lower bound can be pushed down so the scan skips older history.
    min_date = accepted.selectExpr("min(txn_date)").first()[0]
    existing_keys = (
        daily.read()
        .filter(col("txn_date") >= lit(min_date))
        .select(*_REPORT_KEY)
        .distinct()
    )
    new_reports = materialize(
        incoming.join(existing_keys, _REPORT_KEY, "anti").select(*incoming.columns),
        "new-reports",
    )
    append_numbered(daily, new_reports, _LINEAGE_COLUMNS)
    return new_reports


def load_with_quarantine(
    spark: SparkSession,
    payload_path: str,
    daily_path: str,
    quarantine_path: str,
    source_tz: str = "UTC",
    label: str | None = None,
) -> DataFrame:
    """Append the valid records of every payload, and quarantine invalid records and unparseable bodies as raw text.

    Returns the ``outcome`` of every element. An unparseable body counts as one element at ``pos`` -1. Reloading a
    payload appends duplicates unless both runs use the same ``label``.
    """
    daily = open_daily(spark, daily_path).pinned()
    payloads = read_payloads(spark, payload_path)
    parsed = records.with_rejection_reasons(payloads, source_tz).selectExpr(
        *PAYLOAD_COLUMNS,
        "shape = 'array' AS is_array",
        "coalesce(records, array(NULL)) AS records",
        "coalesce(reasons, array(shape)) AS reasons",
        "IF(shape <> 'array' OR exists(records, record -> record IS NULL), body, NULL) AS body",
    )
    parsed = materialize(parsed, "examined-records")
    pos = expr("IF(is_array, pos, -1)")

    raw_texts = when(
        col("is_array"), raw_array_elements(expr("IF(is_array, body, NULL)"))
    ).otherwise(array("body"))
    invalid_records = (
        parsed.filter("exists(reasons, reason -> reason IS NOT NULL)")
        .withColumn("texts", raw_texts)
        .selectExpr("*", "posexplode(arrays_zip(reasons, texts)) AS (pos, element)")
        .filter("element.reasons IS NOT NULL")
        .withColumns(
            {"pos": pos, "reason": col("element.reasons"), "text": col("element.texts")}
        )
    )
    quarantine = VersionedTable(spark, quarantine_path, QUARANTINED_RECORDS)
    quarantine.append(invalid_records, label or _attempt_label(daily, payloads))

    outcome = expr("IF(record IS NULL, 'quarantined', 'loaded')")
    elements = parsed.selectExpr("*", "posexplode(records) AS (pos, record)")
    outcomes = to_daily_rows(
        elements.withColumns({"pos": pos, "outcome": outcome}),
        *_LINEAGE_COLUMNS,
        "outcome",
    )
    append_numbered(
        daily, outcomes.filter("outcome = 'loaded'"), _LINEAGE_COLUMNS, label
    )
    return outcomes


def merge_latest(
    spark: SparkSession,
    payload_path: str,
    daily_path: str,
    latest_path: str,
    rejected_path: str,
    source_tz: str = "UTC",
) -> DataFrame:
    """Upsert payloads into a table with one row per source and date, and return the updated table.

    The latest publication is kept, so revisions overwrite existing values and stale reports do not. Incoming rows
    take precedence on ties. The first run is seeded from the daily table; later runs build on the previous result.
    """
    latest = VersionedTable(spark, latest_path, LATEST_FIGURES).pinned()
    if latest.is_loaded():
        existing = latest.read().selectExpr("*", "0L AS arrival")
    else:
        existing = (
            open_daily(spark, daily_path).read().selectExpr("*", "'stored' AS origin")
        )
        existing = existing.withColumnRenamed("id", "arrival")
    payloads = read_payloads(spark, payload_path)
    accepted = _materialise_and_write_rejects(
        _parse_and_validate(payloads, source_tz),
        rejected_path,
        _attempt_label(latest, payloads),
    )
    incoming = accepted.withColumnRenamed("payload_id", "arrival")
    candidates = existing.selectExpr(
        "*", "false AS is_offered", "0 AS pos"
    ).unionByName(incoming.selectExpr("*", "true AS is_offered", "'feed' AS origin"))
    precedence = ["updated_dt", "is_offered", "arrival", "pos"]
    latest.replace(latest_per_key(candidates, ["source_id", "txn_date"], precedence))
    return latest.read()


def read_payloads(spark: SparkSession, payload_path: str) -> DataFrame:
    """Read raw responses, repartitioning if needed: parsing costs far more than a shuffle, so skewed splits matter."""
    return repartition_if_needed(
        read_rows(spark, FEED_PAYLOADS, payload_path), "payload_id", _SPLITS_PER_CORE
    )


def append_payloads(
    daily: VersionedTable,
    payloads: DataFrame,
    rejected_path: str,
    first_only: bool = False,
    source_tz: str = "UTC",
    label: str | None = None,
) -> DataFrame:
    """Append the records of valid payloads, assigning ids in order of ``payload_id`` and position.

    Returns the appended rows with their lineage columns. Bodies are parsed once, in the scan stage, and only the
    typed records are sorted.
    """
    daily = daily.pinned()
    rejects_label = label or _attempt_label(daily, payloads, first_only)
    if has_too_few_splits(payloads, _SPLITS_PER_CORE):
        # With so few splits, parsing needs a repartition anyway, so use the same shuffle to order the payloads.
        parsed = _parse_and_validate(
            payloads.repartitionByRange(get_parallelism(payloads), "payload_id"),
            source_tz,
            first_only,
        )
        accepted = _materialise_and_write_rejects(
            with_partition_row_numbers(parsed, [isnull("pos"), *_LINEAGE_COLUMNS]),
            rejected_path,
            rejects_label,
        )
        rows_with_ids = row_numbers_to_ids(accepted, "id", after=highest_id(daily))
    else:
        accepted = _materialise_and_write_rejects(
            _parse_and_validate(payloads, source_tz, first_only),
            rejected_path,
            rejects_label,
        )
        rows_with_ids = with_ids_by_quantiles(
            accepted, "id", _LINEAGE_COLUMNS, after=highest_id(daily)
        )
    daily.append(rows_with_ids, label)
    return rows_with_ids


def _attempt_label(
    target: VersionedTable, payloads: DataFrame, first_only: bool = False
) -> str:
    """Return a label that is stable across retries, so rejects written before the load commits are not duplicated."""
    attempt_key = (
        target.path,
        len(target.versions()),
        sorted(payloads.inputFiles()),
        first_only,
    )
    return f"attempt-{hashlib.sha256(repr(attempt_key).encode()).hexdigest()[:20]}"


def _parse_and_validate(
    payloads: DataFrame, source_tz: str, first_only: bool = False
) -> DataFrame:
    """Return one row per record of an accepted payload, and one row with a ``reason`` per rejected payload."""
    reason = f"""
        CASE WHEN shape <> 'array' THEN shape
             WHEN exists(records, record -> record IS NULL) THEN 'invalid_record'
             WHEN {first_only} AND size(records) = 0 THEN 'no_record' END"""
    exploded = (
        records.with_records(payloads, first_only, source_tz)
        .selectExpr(*PAYLOAD_COLUMNS, "records", f"{reason} AS reason")
        .selectExpr(
            "*", "posexplode_outer(IF(reason IS NULL, records, NULL)) AS (pos, record)"
        )
    )
    return to_daily_rows(exploded, *_LINEAGE_COLUMNS, "reason")


def _materialise_and_write_rejects(
    parsed: DataFrame, rejected_path: str, label: str
) -> DataFrame:
    """Materialise the rows so parsing runs once, write the rejected payloads, and return the accepted records."""
    parsed = materialize(parsed, "examined-payloads")
    rejected = parsed.filter("reason IS NOT NULL").withColumnRenamed(
        "data_updated_dt", "fetched_at"
    )
    VersionedTable(parsed.sparkSession, rejected_path, REJECTED_PAYLOADS).append(
        rejected, label
    )
    log.info("rejected payloads are listed in %s", rejected_path)
    return parsed.filter("pos IS NOT NULL").drop("reason")
