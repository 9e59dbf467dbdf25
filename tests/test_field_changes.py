"""Tests for the change feed with duplicate, skewed and null officer codes. All personnel data is synthetic."""

import pytest

from tallyhouse.plans.personnel.history import detect_field_changes
from tallyhouse.plans.personnel.runs import RunCalendar, Run
from tallyhouse.schemas import HR_SOURCE
from tests.comparing import to_sorted_tuples
from tests.made_up import make_timestamp, day, make_df, make_person

RUNS = RunCalendar(
    tuple(Run(day(day_number), make_timestamp(day_number)) for day_number in (1, 2, 3))
)


def make_placeholder_rows(rows_per_day):
    """Build two days of rows for one officer code. The latest rows by ``row_seq`` have ID cards 1-0 and 2-0."""
    return [
        make_person(
            day_number,
            "0",
            row_seq=1000 * day_number - offset,
            idcard=f"{day_number}-{offset}",
        )
        for day_number in (1, 2)
        for offset in range(rows_per_day)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("repeats", [1, 300])
def test_nulls_and_ties_produce_same_changes_with_and_without_hot_key(spark, repeats):
    rows = [
        *make_placeholder_rows(repeats),
        *[make_person(1, "A", row_seq=1, idcard="x")] * 2,
        make_person(3, "A ", row_seq=2, login_account="x"),
        make_person(1, "", row_seq=3),
        make_person(2, " ", row_seq=4),
        make_person(2, "", row_seq=4, idcard=""),
        make_person(2, "", row_seq=None, idcard="unnumbered"),
        *(
            make_person(day_number, code, row_seq=5, idcard=str(day_number))
            for day_number in (1, 2)
            for code in (None, "123456789")
        ),
        {"officer_code": "A", "row_seq": 6, "idcard": "undated"},
    ]
    assert to_sorted_tuples(
        detect_field_changes(make_df(spark, HR_SOURCE, rows), RUNS)
    ) == [
        ("        ", day(2), "idcard", day(1), None, ""),
        ("0       ", day(2), "idcard", day(1), "1-0", "2-0"),
        ("A       ", day(3), "idcard", day(1), "x", None),
        ("A       ", day(3), "login_account", day(1), None, "x"),
    ]


def test_hot_key_is_partially_aggregated_before_shuffle(spark, capsys):
    detect_field_changes(
        make_df(spark, HR_SOURCE, make_placeholder_rows(300)), RUNS
    ).explain()
    assert "partial_max" in capsys.readouterr().out.rpartition("Exchange")[2]
