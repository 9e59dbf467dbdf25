"""Tests that the streaming upsert keeps the latest values and shuffles few superseded rows. All data is synthetic."""

import pytest

from tallyhouse.operators.lookup import BROADCAST_LIMIT_CONF
from tallyhouse.plans.personnel import staging
from tallyhouse.schemas import HR_SOURCE
from tallyhouse.streaming.personnel import upsert_people
from tallyhouse.streaming.runner import Inbox
from tests.comparing import to_sorted_tuples
from tests.made_up import day, make_person, write_parquet_file


@pytest.fixture
def upsert(spark, tmp_path):
    """Return a function that writes rows to a named file in the landing directory and runs the stream."""
    source = Inbox(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))

    def run_upsert(file_stem, rows):
        write_parquet_file(
            tmp_path / "landing" / f"{file_stem}.parquet", HR_SOURCE, rows
        )
        people_df = upsert_people(spark, source, str(tmp_path / "people"))
        return to_sorted_tuples(
            people_df.select("officer_code", "idcard", "first_seen", "last_seen")
        )

    return run_upsert


def make_snapshots(people, days):
    return [
        make_person(
            day_number,
            f"P{code:07}",
            row_seq=day_number * people + code,
            idcard=f"{code}-{day_number}",
        )
        for day_number in range(1, days + 1)
        for code in range(people)
    ]


def test_excludes_superseded_rows_and_hot_key_duplicates_from_full_row_shuffle(
    upsert, monkeypatch
):
    original_last_rows = staging.last_rows
    shuffled_codes = []

    def spy_last_rows(people, **kwargs):
        if "idcard" in people.columns:
            shuffled_codes.extend(
                row.officer_code
                for row in people.filter("idcard IS NOT NULL").collect()
            )
        return original_last_rows(people, **kwargs)

    monkeypatch.setattr(staging, "last_rows", spy_last_rows)
    hot_key_rows = [
        make_person(5, "00000000", row_seq=-i, idcard=str(i)) for i in range(1000)
    ]
    assert upsert("backlog", [*make_snapshots(people=200, days=10), *hot_key_rows]) == [
        ("00000000", "0", day(5), day(5)),
        *((f"P{code:07}", f"{code}-10", day(1), day(10)) for code in range(200)),
    ]
    assert len(shuffled_codes) < 400
    assert shuffled_codes.count("00000000") == 1


@pytest.mark.parametrize(
    "limit", [1_000_000, 24, -1], ids=["roomy filter", "crowded filter", "no filter"]
)
def test_resolves_nulls_ties_and_late_rows_consistently_across_filter_sizes(
    upsert, configure, limit
):
    configure({BROADCAST_LIMIT_CONF: str(limit)})
    expected_snapshot_rows = [
        (f"P{code:07}", f"{code}-2", day(1), day(2)) for code in range(20)
    ]
    assert upsert("empty", []) == []
    edge_case_rows = [
        *(make_person(2, code, row_seq=1) for code in (None, "123456789")),
        *[make_person(2, "", row_seq=2, idcard="twice")] * 2,
        *(
            make_person(2, "A", row_seq=3, idcard=idcard)
            for idcard in (None, "b", "a") * 3
        ),
        make_person(2, "B", row_seq=4, idcard="cleared"),
        make_person(3, "B ", row_seq=None),
        {"officer_code": "C", "row_seq": 5, "idcard": "undated"},
        *({"officer_code": "D", "idcard": str(i)} for i in range(9)),
    ]
    assert upsert("odd", [*edge_case_rows, *make_snapshots(people=20, days=2)]) == [
        ("        ", "twice", day(2), day(2)),
        ("A       ", "b", day(2), day(2)),
        ("B       ", None, day(2), day(3)),
        ("C       ", "undated", None, None),
        ("D       ", "8", None, None),
        *expected_snapshot_rows,
    ]
    late_rows = [
        make_person(1, code, row_seq=seq, idcard="late")
        for code in "ABC"
        for seq in range(100, 110)
    ]
    assert upsert("late", late_rows) == [
        ("        ", "twice", day(2), day(2)),
        ("A       ", "b", day(1), day(2)),
        ("B       ", None, day(1), day(3)),
        ("C       ", "late", day(1), day(1)),
        ("D       ", "8", None, None),
        *expected_snapshot_rows,
    ]
