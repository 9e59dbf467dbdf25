"""Command-line interface: one subcommand per job, with options derived from the job function's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.daily import queries as daily_queries
from tallyhouse.plans.daily import table as daily_table
from tallyhouse.plans.daily.repair import repair_series
from tallyhouse.plans.feeds import load, polling
from tallyhouse.plans.feeds import queries as feed_queries
from tallyhouse.plans.feeds import steps as feed_steps
from tallyhouse.plans.identity import queries as identity_queries
from tallyhouse.plans.personnel import backfill, database_sync, extract, sync
from tallyhouse.plans.personnel import queries as personnel_queries
from tallyhouse.plans.personnel import steps as personnel_steps
from tallyhouse.schemas import FEED_SOURCES, TABLES
from tallyhouse.session import build_session
from tallyhouse.sources.http import FetchPolicy
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.versioned import VersionedTable, read_rows
from tallyhouse.streaming import daily as daily_streams
from tallyhouse.streaming import feeds as feed_streams
from tallyhouse.streaming import personnel as personnel_streams
from tallyhouse.streaming import queries as stream_queries
from tallyhouse.streaming.runner import Inbox

_QUERY_MODULES = (
    personnel_queries,
    personnel_steps,
    identity_queries,
    feed_queries,
    feed_steps,
    daily_queries,
    stream_queries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a query on a data directory, and write the result to a new Parquet directory or show its first rows."""
    if name not in QUERIES:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def adopt(spark: SparkSession, name: str, parquet_path: str, table_path: str) -> None:
    """Create a versioned table, such as personnel_master or daily_stats, from existing Parquet files."""
    VersionedTable(spark, table_path, TABLES[name]).create_if_absent(adopt=parquet_path)


def poll(
    spark: SparkSession,
    sources_path: str,
    landing_path: str,
    daily_path: str,
    rejected_path: str,
    timeout_seconds: float = FetchPolicy.timeout_seconds,
    retries: int = FetchPolicy.retries,
    source_tz: str = "UTC",
    max_body_bytes: int | None = None,
    max_body_seconds: float | None = None,
) -> None:
    """Fetch every listed source, land the responses and append the records from valid responses."""
    sources_df = read_rows(spark, FEED_SOURCES, sources_path)
    policy = FetchPolicy(
        timeout_seconds,
        retries,
        max_body_bytes=max_body_bytes,
        max_body_seconds=max_body_seconds,
    )
    polling.poll_and_load(
        sources_df, landing_path, daily_path, rejected_path, policy, source_tz
    )


COMMANDS: dict[str, Callable[..., object]] = {
    "query": run_query,
    "adopt": adopt,
    "land-snapshot": extract.land_snapshot,
    "sync-staged": sync.sync_staged,
    "sync-resume": sync.resume_sync,
    "sync-direct": sync.sync_direct,
    "sync-quarantine": sync.sync_with_quarantine,
    "sync-database": database_sync.sync_database,
    "sync-live": database_sync.sync_live,
    "rebuild-master": backfill.rebuild_master,
    "upsert-stage": backfill.upsert_stage,
    "upsert-backlog": backfill.upsert_backlog,
    "publish-master": database_sync.publish_master,
    "load-extract-files": extract.load_extract_files,
    "poll": poll,
    "load-feed": load.load_feed,
    "load-new-reports": load.load_new_reports,
    "load-quarantine": load.load_with_quarantine,
    "merge-latest": load.merge_latest,
    "compact-daily": daily_table.compact,
    "repair-series": repair_series,
    "publish-daily": daily_table.publish_to_database,
    "stream-ingest": feed_streams.ingest,
    "stream-distinct-bodies": feed_streams.distinct_bodies,
    "stream-fetch-health": feed_streams.fetch_health,
    "stream-stage": personnel_streams.stage_rows,
    "stream-upsert": personnel_streams.upsert_people,
    "stream-region-totals": daily_streams.region_totals,
    "stream-silences": daily_streams.source_silences,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session unless one is given."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    if "inbox" in options:
        options["inbox"] = Inbox(*options["inbox"])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job(spark or build_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    param_type, *other_types = typing.get_args(parameter.annotation) or [
        parameter.annotation
    ]
    if param_type is bool:
        return {"action": "store_true"}
    type_kwargs = {
        date: {"type": date.fromisoformat, "metavar": "ISO_DATE"},
        datetime: {"type": _instant, "metavar": "ISO_TIME"},
        Database: {"type": Database.from_file, "metavar": "CONNECTION_FILE"},
        extract.ColumnNames: {"type": _column_names, "metavar": "OURS=THEIRS,..."},
        Inbox: {"nargs": 2, "metavar": ("LANDING_PATH", "CHECKPOINT_PATH")},
    }.get(param_type, {"type": param_type})
    if parameter.default is parameter.empty:
        return type_kwargs | {"required": type(None) not in other_types}
    return type_kwargs | {"default": parameter.default}


def _column_names(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(","))


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
