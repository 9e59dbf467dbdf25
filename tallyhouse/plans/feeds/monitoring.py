"""Endpoint health metrics: freshness, outages and publication-to-load delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    percentile_approx,
    when,
)

from tallyhouse.functions.times import gap_exceeds_hours, seconds_between
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates

_PERCENTILES = (50, 90, 99)


def is_success() -> Column:
    """Return whether a fetch has HTTP status 200, regardless of its body. Never null."""
    return col("http_status").eqNullSafe(200)


def source_freshness(
    sources: DataFrame,
    payloads: DataFrame,
    daily: DataFrame,
    stale_after_hours: int = 48,
) -> DataFrame:
    """Return the last successful fetch and latest stored date for each source, including those never polled."""
    fetch_stats = payloads.groupBy("source_id").agg(
        count("*").alias("fetches"),
        count_if(~is_success()).alias("failures"),
        F.max(when(is_success(), col("fetched_at"))).alias("last_success"),
    )
    latest_dates = daily.groupBy("source_id").agg(
        F.max("txn_date").alias("newest_stored_date")
    )
    latest_fetch = payloads.agg(F.max("fetched_at")).scalar()
    is_stale = isnull("last_success") | gap_exceeds_hours(
        "last_success", latest_fetch, stale_after_hours
    )
    return (
        sources.select("source_id")
        .join(fetch_stats, "source_id", "left")
        .join(latest_dates, "source_id", "left")
        .fillna(0, ["fetches", "failures"])
        .withColumn("stale", is_stale)
    )


def find_outages(payloads: DataFrame) -> DataFrame:
    """Find runs of consecutive failed fetches per source; ``recovered_at`` is null for an ongoing outage.

    Failures are grouped into outages by their next successful fetch.
    """
    fetch_log = with_running_aggregates(
        payloads.select(
            "source_id", "fetched_at", "payload_id", is_success().alias("is_success")
        ),
        ["source_id", "fetched_at", "payload_id"],
        recovery=RunningAggregate(
            "min",
            "IF(is_success, struct(fetched_at, payload_id), NULL)",
            ["source_id"],
            following=True,
        ),
    )
    return (
        fetch_log.filter("NOT is_success")
        .groupBy("source_id", "recovery")
        .agg(
            expr("min(struct(fetched_at, payload_id)) AS start"),
            expr("max(fetched_at) AS last_failed_at"),
            expr("count(*) AS failures"),
        )
        .selectExpr(
            "start.payload_id AS first_payload_id",
            "source_id",
            "start.fetched_at AS started_at",
            "last_failed_at",
            "failures",
            "recovery.fetched_at AS recovered_at",
        )
    )


def delay_quantiles(
    daily: DataFrame, sources: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate quantiles of the publication-to-load delay in seconds per region, with rank error ``1 / accuracy``."""
    delays = daily.select(
        "id",
        "source_id",
        seconds_between("updated_dt", "data_updated_dt").alias("delay"),
    )
    quantiles = percentile_approx(
        "delay", [percentile / 100 for percentile in _PERCENTILES], accuracy
    )
    return (
        lookup_join(
            delays,
            sources.select("source_id", "region_code"),
            ["source_id"],
            spread_by="id",
        )
        .groupBy("region_code")
        .agg(count("*").alias("loads"), quantiles.alias("quantiles"))
        .selectExpr(
            "region_code",
            "loads",
            *(
                f"quantiles[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )
