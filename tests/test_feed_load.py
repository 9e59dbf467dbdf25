"""Tests for the feed loaders and daily table maintenance. The malformed bodies are synthetic."""

import pytest
from tallyhouse.plans.feeds import polling
from tallyhouse.schemas import FEED_PAYLOADS
from tests.comparing import to_sorted_tuples
from tests.made_up import (
    EDGE_CASE_TEXTS,
    make_json_array,
    make_timestamp,
    day,
    make_df,
    make_payload,
    make_record_json,
)

BODIES = {
    1: make_json_array(make_record_json(), make_record_json()),
    2: "[]",
    3: make_record_json(),
    4: "<html>",
    5: None,
    6: make_json_array(
        make_record_json(new_case='"12"', extra="true"),
        make_record_json(new_case="2.5"),
        make_record_json(new_case="null"),
    ),
    7: make_json_array(
        make_record_json(new_case="-3"), make_record_json(without="new_case"), "5"
    ),
    8: make_json_array(make_record_json(new_case="3000000000", txn_date="null")),
}


def collect_new_cases(daily_df):
    return to_sorted_tuples(daily_df.filter("id > 40").select("id", "new_case"))


def test_write_landing_preserves_bodies_and_existing_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    polling.write_landing(
        make_df(
            spark,
            FEED_PAYLOADS,
            [make_payload(*item) for item in enumerate(EDGE_CASE_TEXTS)],
        ),
        str(landing_dir),
    )
    existing_files = {
        path: path.read_bytes() for path in landing_dir.rglob("*.parquet")
    }
    polling.write_landing(
        make_df(
            spark,
            FEED_PAYLOADS,
            [
                make_payload(98, "a"),
                make_payload(99, "b", fetched_at=make_timestamp(3)),
            ],
        ),
        str(landing_dir),
    )

    assert all(path.read_bytes() == content for path, content in existing_files.items())
    assert sorted(path.name for path in landing_dir.glob("fetch_*")) == [
        f"fetch_date={day(2)}",
        f"fetch_date={day(3)}",
    ]
    landing_df = polling.read_landing(spark, str(landing_dir)).select(
        "payload_id", "body"
    )
    assert [body for _, body in to_sorted_tuples(landing_df)] == [
        *EDGE_CASE_TEXTS,
        "a",
        "b",
    ]


BATCH_SCHEMA = "place int, updated_dt timestamp, txn_date date, source_id bigint"
