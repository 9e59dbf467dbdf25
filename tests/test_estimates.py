"""Tests that sketch-based estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tallyhouse.plans.feeds.monitoring import delay_quantiles
from tallyhouse.plans.personnel.profiling import (
    IDENTIFYING_COLUMNS,
    estimate_distinct_codes,
    find_frequent_values,
)
from tallyhouse.sources.data_folder import read_table
from tests.comparing import run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "odd_dir", "crowd"])
def people(request, spark):
    """Return sample, edge-case or high-cardinality HR data. The last forces the sketches to approximate."""
    if request.param != "crowd":
        return read_table(spark, request.getfixturevalue(request.param), "hr_source")
    return spark.range(0, 150_000, numPartitions=3).selectExpr(
        "DATE '2024-03-01' + CAST(id % 3 AS int) AS snapshot_date",
        "IF(id % 10 = 0, NULL, 'F1') AS faculty_code",
        "CAST(id % 70001 AS string) AS officer_code",
        "CASE WHEN id % 500 = 0 THEN '-' WHEN id % 1010 = 1 THEN '?' ELSE CAST(id AS string) END AS idcard",
        "CASE WHEN id < 300 THEN '' WHEN id % 3 > 0 THEN CAST(id AS string) END AS login_account",
    )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(people):
    rows = to_sorted_tuples(
        people.selectExpr("snapshot_date", "faculty_code", "rtrim(officer_code)")
    )
    estimates = to_sorted_tuples(estimate_distinct_codes(people))
    assert {row[:2] for row in estimates} == {row[:2] for row in rows}
    for date, faculty, daily_estimate, cumulative_estimate in estimates:
        codes_to_date = [
            (d, code)
            for d, f, code in rows
            if f == faculty and d <= date and code is not None
        ]
        assert daily_estimate == pytest.approx(
            len({code for d, code in codes_to_date if d == date}), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len({code for _, code in codes_to_date}), rel=0.05, abs=2
        )
    assert (
        to_sorted_tuples(estimate_distinct_codes(people.union(people).repartition(7)))
        == estimates
    )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(people):
    actual = to_sorted_tuples(find_frequent_values(people))
    table = people.select(*IDENTIFYING_COLUMNS).toArrow()
    error_bound = table.num_rows / 1000
    assert actual
    for column in IDENTIFYING_COLUMNS:
        counts = Counter(table[column].drop_null().to_pylist())
        estimates = {
            value: estimate for name, value, estimate in actual if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 2 * error_bound
        } <= set(estimates)
        assert all(
            counts[v] >= error_bound and abs(estimate - counts[v]) <= error_bound
            for v, estimate in estimates.items()
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_delay_quantiles_are_within_rank_error_bound(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    delays_sql = """
        SELECT region_code, list_sort(list(floor((epoch_us(data_updated_dt) - epoch_us(updated_dt)) / 1e6)))
        FROM daily_stats LEFT JOIN feed_sources USING (source_id) GROUP BY ALL"""
    exact_delays = dict(to_sorted_tuples(run_sql(data_dir, delays_sql)))
    daily_df = read_table(spark, data_dir, "daily_stats").repartition(5)
    actual = to_sorted_tuples(
        delay_quantiles(daily_df, read_table(spark, data_dir, "feed_sources"))
    )
    assert [row[:2] for row in actual] == [
        (region, len(delays)) for region, delays in exact_delays.items()
    ]
    for region, load_count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(exact_delays[region], value) + 1,
                bisect_right(exact_delays[region], value) + 1,
            )
            assert any(
                abs(rank - probability * load_count) <= 0.002 * load_count + 1
                for rank in ranks
            )
