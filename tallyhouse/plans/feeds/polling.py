"""End-to-end feed ingestion: fetch every source, land the raw responses and load the valid ones."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit
from pyspark.sql.types import BinaryType

from tallyhouse.functions.times import is_in_dates, utc_date
from tallyhouse.operators.columns import by_name, empty_dataframe, with_defaults
from tallyhouse.operators.serial import with_serial_ids
from tallyhouse.plans.daily.table import open_daily
from tallyhouse.plans.feeds.load import REJECTED_PAYLOADS, append_payloads
from tallyhouse.schemas import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
    drop_fields,
)
from tallyhouse.sources import folders
from tallyhouse.sources.http import FetchPolicy, fetch
from tallyhouse.sources.versioned import VersionedTable, read_rows
from tallyhouse.sources.workspace import materialize

LANDED_PAYLOADS = build_schema(
    payload_id=BIGINT,
    source_id=BIGINT,
    fetched_at=TIMESTAMP,
    fetch_date=DATE,
    http_status=INT,
    body=TEXT,
    body_bytes=BIGINT,
    raw_body=BinaryType(),
    error=TEXT,
)
_BODY_BYTES = "CAST(coalesce(octet_length(body), octet_length(raw_body)) AS bigint)"


def write_landing(payloads: DataFrame, landing_path: str) -> None:
    """Append raw responses to a landing folder partitioned by UTC ``fetch_date``. Existing files are not modified."""
    if VersionedTable(
        payloads.sparkSession, landing_path, LANDED_PAYLOADS
    ).is_versioned():
        raise ValueError(f"{landing_path} is a versioned table and no landing folder")
    defaulted = with_defaults(
        payloads, {"raw_body": lit(None).cast("binary"), "error": lit(None)}
    )
    enriched = defaulted.withColumns(
        {"fetch_date": utc_date("fetched_at"), "body_bytes": expr(_BODY_BYTES)}
    )
    by_name(enriched, LANDED_PAYLOADS).write.mode("append").partitionBy(
        "fetch_date"
    ).parquet(landing_path)


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all landed payloads. Filtering on ``fetch_date`` enables partition pruning."""
    if not folders.glob_paths(spark, landing_path):
        return empty_dataframe(spark, LANDED_PAYLOADS)
    return read_rows(spark, LANDED_PAYLOADS, landing_path)


def poll(sources: DataFrame, policy: FetchPolicy | None = None) -> DataFrame:
    """Eagerly fetch each source's ``url`` and materialise the responses, so later actions do not refetch them."""
    return materialize(fetch(sources, "source_id", policy), "responses")


def poll_and_load(
    sources: DataFrame,
    landing_path: str,
    daily_path: str,
    rejected_path: str,
    policy: FetchPolicy | None = None,
    source_tz: str = "UTC",
) -> DataFrame:
    """Fetch every source once, land the responses and append the records of the valid ones.

    Returns each source's ``outcome``: 'unreachable' if it did not respond, otherwise 'rejected' or 'loaded'. Responses
    are first checkpointed under a label. If the job stops after that, the next call resumes that poll instead of
    fetching. Payload ids continue from the previous poll, so nothing else may write to the folder between polls.
    """
    spark = sources.sparkSession
    polls = VersionedTable(
        spark,
        f"{landing_path}/_polls",
        drop_fields(LANDED_PAYLOADS, "fetch_date", "body_bytes"),
    )
    polls = polls.pinned()
    label = polls.labels()[-1] if polls.labels() else None
    if label and not folders.is_file(spark, f"{polls.path}/_done/{label}"):
        write_landing(_exclude_landed(polls.read(), landing_path), landing_path)
    else:
        label = _store_poll(
            polls, poll(sources, policy), _last_payload_id(spark, label, landing_path)
        )
        write_landing(polls.read(), landing_path)

    daily = open_daily(spark, daily_path).pinned()
    if not daily.has(label):
        append_payloads(
            daily, polls.read(), rejected_path, source_tz=source_tz, label=label
        )
    folders.write_text_file(spark, f"{polls.path}/_done/{label}", "")
    rejected = VersionedTable(spark, rejected_path, REJECTED_PAYLOADS)
    return _summarise_outcomes(
        polls.read(), daily.written_as(label), rejected.written_as(label)
    )


def _store_poll(polls: VersionedTable, responses: DataFrame, last_id: int) -> str:
    """Store the responses and return their label, which encodes the last id so the next poll avoids a full scan."""
    label = f"poll-{last_id + responses.count()}-{uuid.uuid4().hex[:12]}"
    polls.replace(
        with_serial_ids(responses, "payload_id", ["source_id"], after=last_id), label
    )
    return label


def _last_payload_id(
    spark: SparkSession, last_label: str | None, landing_path: str
) -> int:
    if last_label:
        return int(last_label.split("-")[1])
    return (
        read_landing(spark, landing_path)
        .selectExpr("greatest(max(payload_id), 0)")
        .first()[0]
    )


def _exclude_landed(payloads: DataFrame, landing_path: str) -> DataFrame:
    fetch_dates = payloads.agg(collect_set(utc_date("fetched_at"))).first()[0]
    landed = read_landing(payloads.sparkSession, landing_path).filter(
        is_in_dates("fetch_date", fetch_dates)
    )
    return payloads.join(landed, "payload_id", "anti")


def _summarise_outcomes(
    payloads: DataFrame, appended: DataFrame, rejected: DataFrame
) -> DataFrame:
    load_stats = appended.groupBy("source_id").agg(
        count("*").alias("rows"), F.max("txn_date").alias("newest_txn_date")
    )
    outcome = """
        CASE WHEN http_status IS NULL THEN 'unreachable'
             WHEN reason IS NOT NULL THEN 'rejected'
             ELSE 'loaded' END"""
    return (
        payloads.selectExpr("source_id", "http_status", f"{_BODY_BYTES} AS body_bytes")
        .join(load_stats, "source_id", "left")
        .join(rejected.select("source_id", "reason"), "source_id", "left")
        .selectExpr(
            "source_id",
            f"{outcome} AS outcome",
            "body_bytes",
            "coalesce(rows, 0L) AS rows_loaded",
            "newest_txn_date",
        )
    )
