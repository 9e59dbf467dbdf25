"""Streaming jobs over incoming feed responses.

No job sets a watermark, because late responses must never be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, sha2, window

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.plans.feeds.load import append_payloads
from tallyhouse.plans.feeds.monitoring import is_success
from tallyhouse.schemas import (
    BIGINT,
    DAILY_STATS,
    FEED_PAYLOADS,
    FEED_SOURCES,
    INT,
    build_schema,
)
from tallyhouse.sources.versioned import VersionedTable, read_rows
from tallyhouse.streaming.runner import Inbox, compact_log

# The daily schema plus lineage columns for streamed rows. Batch jobs read and append without these columns.
TRACED_DAILY_STATS = build_schema(DAILY_STATS, payload_id=BIGINT, pos=INT)


def ingest(
    spark: SparkSession,
    inbox: Inbox,
    daily_path: str,
    rejected_path: str,
    source_tz: str = "UTC",
) -> DataFrame:
    """Append the records of new payloads to the daily table, exactly once across restarts.

    Returns all rows appended by streaming, with their source ``payload_id`` and ``pos``.
    """
    daily_table = VersionedTable(
        spark, daily_path, TRACED_DAILY_STATS
    ).create_if_absent()

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if not daily_table.has(label):
            append_payloads(
                daily_table, batch_df, rejected_path, source_tz=source_tz, label=label
            )

    inbox.drain(inbox.stream(spark, FEED_PAYLOADS), write_batch)
    return (
        daily_table.read()
        .filter("payload_id IS NOT NULL")
        .selectExpr("payload_id", "pos", *DAILY_STATS.names)
    )


def distinct_bodies(spark: SparkSession, inbox: Inbox, bodies_path: str) -> DataFrame:
    """Deduplicate bodies per source, returning each one's first payload, first and last fetch time and ``fetches``.

    The state store holds hashes rather than bodies. Each micro-batch appends only the rows it updated, so the
    row with the highest fetch count is the latest one for a body.
    """
    key_cols = ["source_id", "body_sha256"]
    body_stats_df = (
        inbox.stream(spark, FEED_PAYLOADS)
        .filter("body IS NOT NULL")
        .withColumn("body_sha256", sha2("body", 256))
        .groupBy(*key_cols)
        .agg(
            F.min("payload_id").alias("first_payload_id"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("fetches"),
        )
    )
    bodies_table = VersionedTable(spark, bodies_path, body_stats_df.schema)
    inbox.drain_aggregate(body_stats_df, bodies_table, "update")

    def get_latest_records(changelog_df: DataFrame) -> DataFrame:
        return latest_per_key(changelog_df, key_cols, ["fetches"])

    compact_log(bodies_table, get_latest_records)
    return get_latest_records(bodies_table.read())


def fetch_health(
    spark: SparkSession, inbox: Inbox, sources_path: str, health_path: str
) -> DataFrame:
    """Aggregate fetches, failures and bytes per region over 24-hour windows that slide every 6 hours."""
    regions_df = read_rows(spark, FEED_SOURCES, sources_path).select(
        "source_id", "region_code"
    )
    fetches_df = inbox.stream(spark, FEED_PAYLOADS).selectExpr(
        "* EXCEPT (body)", "octet_length(body) AS bytes"
    )
    health_df = (
        lookup_join(fetches_df, regions_df, ["source_id"], spread_by="payload_id")
        .groupBy("region_code", window("fetched_at", "24 hours", "6 hours"))
        .agg(
            count("*").alias("fetches"),
            count_if(~is_success()).alias("failures"),
            F.sum("bytes").alias("bytes"),
        )
        .selectExpr(
            "region_code",
            "window.start AS window_start",
            "fetches",
            "failures",
            "failures / fetches AS failure_rate",
            "zeroifnull(bytes) AS body_bytes",
        )
    )
    health_table = VersionedTable(spark, health_path, health_df.schema)
    inbox.drain_aggregate(health_df, health_table, "complete")
    return health_table.read()
