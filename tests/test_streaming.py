"""Tests that streaming jobs match batch results regardless of arrival order, batch boundaries and interruptions."""

import random

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.feeds.load import load_feed
from tallyhouse.plans.feeds.polling import write_landing
from tallyhouse.schemas import FEED_PAYLOADS
from tallyhouse.sources.data_folder import table_path
from tallyhouse.streaming import daily, duckdb_sql, feeds, personnel, runner
from tallyhouse.streaming.runner import Inbox
from tests.comparing import assert_results_equal, run_sql, to_sorted_tuples
from tests.made_up import (
    make_json_array,
    make_timestamp,
    make_df,
    make_payload,
    make_record_json,
    write_parquet_file,
)
from tests.stopping import stop_while_writing

# Stream name -> (job, streaming source table, static tables, number of output tables).
STREAMING_JOBS = {
    "STREAM_PERSONNEL_STAGE": (
        personnel.stage_rows,
        "hr_source",
        ["advisor_source"],
        1,
    ),
    "STREAM_PERSONNEL_UPSERT": (personnel.upsert_people, "hr_source", [], 1),
    "STREAM_FEED_DISTINCT_BODIES": (feeds.distinct_bodies, "feed_payloads", [], 1),
    "STREAM_FETCH_HEALTH": (feeds.fetch_health, "feed_payloads", ["feed_sources"], 1),
    "STREAM_REGION_TOTALS": (daily.region_totals, "daily_stats", ["feed_sources"], 2),
    "STREAM_SOURCE_SILENCES": (daily.source_silences, "daily_stats", [], 2),
}


def run_with_interruptions(job, input_path, tmp_path, output_paths):
    """Stream a table as four randomly split files, interrupting the job both during and just after writes."""
    table = pq.read_table(input_path)
    shuffled_indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
    (tmp_path / "landing").mkdir()
    source = Inbox(
        str(tmp_path / "landing"), str(tmp_path / "checkpoint"), files_per_batch=1
    )

    def write_input_file(part):
        pq.write_table(
            table.take(shuffled_indices[part::4]),
            tmp_path / "landing" / f"{part}.parquet",
        )

    write_input_file(0)
    job(source)
    write_input_file(1)
    write_input_file(2)
    with stop_while_writing(output_paths[0]):
        job(source)
    for path in output_paths:
        with stop_while_writing(path, finished=True):
            job(source)
    write_input_file(3)
    job(source)
    return job(source)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rows_are_processed_exactly_once(spark, odd_dir, tmp_path, monkeypatch, name):
    monkeypatch.setattr(runner, "MOST_BATCHES_IN_A_LOG", 2)
    job, source_table, static_tables, num_outputs = STREAMING_JOBS[name]
    output_paths = [str(tmp_path / f"table-{i}") for i in range(num_outputs)]
    paths = [*(table_path(odd_dir, table) for table in static_tables), *output_paths]
    input_path = table_path(odd_dir, source_table)
    result_df = run_with_interruptions(
        lambda source: job(spark, source, *paths), input_path, tmp_path, output_paths
    )
    assert_results_equal(result_df, run_sql(odd_dir, getattr(duckdb_sql, name)))


def test_date_partitioned_landing_directory_is_ingested_incrementally(spark, tmp_path):
    source = Inbox(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    for payload_id, day_number in ((7, 2), (3, 1)):
        payload = make_payload(
            payload_id,
            make_json_array(make_record_json()),
            fetched_at=make_timestamp(day_number),
        )
        write_landing(make_df(spark, FEED_PAYLOADS, [payload]), source.landing_path)
        ingested_df = feeds.ingest(
            spark, source, str(tmp_path / "daily"), str(tmp_path / "rejected")
        )
    assert to_sorted_tuples(ingested_df.select("id", "payload_id")) == [(1, 7), (2, 3)]


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    landing_path = write_parquet_file(
        tmp_path / "landing.parquet",
        FEED_PAYLOADS,
        [make_payload(1, make_json_array(make_record_json()))],
    )
    for checkpoint in ("first", "second"):
        source = Inbox(landing_path, str(tmp_path / checkpoint))
        ingested_df = feeds.ingest(
            spark, source, str(tmp_path / "daily"), str(tmp_path / "rejected")
        )
    assert to_sorted_tuples(ingested_df.select("id")) == [(1,), (2,)]
