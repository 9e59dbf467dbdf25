"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from tallyhouse.cli import QUERIES
from tallyhouse.plans.personnel.runs import RunCalendar
from tallyhouse.plans.personnel.staging import collapse_staged_runs
from tallyhouse.sources.data_folder import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    """Return a function that captures the physical plan of a DataFrame or named query."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def explain(query):
        (
            QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("as_if_large")
def test_advisor_join_does_not_reshuffle_people(spark, sample_dir, plan_of):
    table_names = ("hr_source", "advisor_source", "hr_extracts")
    people_df, advisors_df, extracts_df = (
        read_table(spark, sample_dir, name) for name in table_names
    )
    plan = plan_of(
        collapse_staged_runs(
            people_df, advisors_df, RunCalendar.of(extracts_df).complete()
        )
    )
    plan_above_people_scan = plan.partition("FileScan")[0]
    assert (
        plan_above_people_scan.count("SortMergeJoin"),
        plan_above_people_scan.count("Exchange"),
    ) == (1, 1)


def test_field_changes_shuffle_and_sort_people_once(plan_of):
    plan = plan_of("personnel_field_changes")
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    "name", ["feed_payload_verdicts", "feed_field_violations", "feed_valid_records"]
)
def test_payload_body_is_parsed_once_in_jvm_and_validated_without_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("parseJson(concat(") == 1
    assert not re.search("ENSURE_REQUIREMENTS|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["daily_stats_spikes", "case_growth_rates", "case_trend_smoothing"]
)
def test_time_series_queries_prune_columns_and_partially_aggregate_before_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    assert "total_case" not in plan
    assert "partial_max" in plan.rpartition("Exchange")[2]


def test_source_freshness_does_not_read_body_column(plan_of):
    assert "body" not in plan_of("feed_source_freshness")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["hr_with_advisors", "feed_delay_quantiles", "daily_stats_weekly_regions"]
)
def test_lookup_above_size_limit_is_not_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name)
