"""Tests for ML models against brute-force references or held-out ground truth. All data is synthetic."""

import math
import random
import string
from datetime import timedelta
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.plans.daily.curve_clusters import curve_clusters
from tallyhouse.plans.daily.duckdb_sql import DAILY_STATS_CURRENT
from tallyhouse.plans.daily.forecast import forecast_last_week
from tallyhouse.plans.daily.queries import case_curve_clusters, case_forecast
from tallyhouse.plans.daily.trends import smoothed_cases
from tallyhouse.plans.identity import match_model
from tallyhouse.plans.identity.candidates import generate_candidate_pairs
from tallyhouse.plans.identity.match_model import score_match_candidates
from tallyhouse.plans.identity.similar_names import find_similar_names
from tallyhouse.plans.personnel.queries import personnel_leaver_risk
from tallyhouse.schemas import DAILY_STATS, PERSONNEL_MASTER
from tallyhouse.sources.data_folder import read_table
from tallyhouse.sources.workspace import materialize
from tests.comparing import assert_results_equal, run_sql, to_sorted_tuples
from tests.made_up import (
    make_extract,
    make_df,
    make_person,
    make_report,
    write_data_folder,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_current_cases(data_dir):
    rows = run_sql(
        data_dir, f"SELECT source_id, txn_date, new_case FROM ({DAILY_STATS_CURRENT})"
    )
    return {(source, date): cases for source, date, cases in to_sorted_tuples(rows)}


def test_leaver_risk_matches_logistic_regression_on_unaggregated_examples(
    spark, data_dir
):
    complete_extracts = run_sql(
        data_dir,
        "SELECT snapshot_date FROM hr_extracts WHERE extract_status = 'complete'",
    )
    days = [day for (day,) in to_sorted_tuples(complete_extracts)]
    columns = (
        "row_seq, snapshot_date, officer_code, officer_type, active_flag, project_code"
    )
    features_by_day = {day: {} for day in days}
    for _, day, code, officer_type, active_flag, project in to_sorted_tuples(
        run_sql(data_dir, f"SELECT {columns} FROM hr_source")
    ):
        if day in features_by_day and code is not None and len(code.rstrip(" ")) <= 8:
            features = [
                1,
                *(officer_type == category for category in range(1, 7)),
                active_flag == "N",
                project is not None,
            ]
            features_by_day[day][code.rstrip(" ").ljust(8)] = features
    examples = [
        (*x, code not in features_by_day[b])
        for a, b in pairwise(days)
        for code, x in features_by_day[a].items()
    ]
    x = np.array(examples, float)[:, :-1]
    y = np.array(examples, float)[:, -1]

    ridge, weights = np.diag([0] + [0.0001] * 8), np.zeros(9)
    inverse_hessian_bound = np.linalg.inv(x.T @ x / (4 * len(x)) + ridge)
    for _ in range(5_000):
        weights -= inverse_hessian_bound @ (
            x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(x) + ridge @ weights
        )

    expected = {
        code: 1 / (1 + math.exp(-np.dot(row, weights)))
        for code, row in features_by_day[days[-1]].items()
    }
    assert dict(
        to_sorted_tuples(personnel_leaver_risk(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-7)


def test_leaver_risk_is_null_without_positive_examples(spark, tmp_path):
    hr_rows = [make_person(1, "A"), make_person(2, "A")]
    input_dir = write_data_folder(
        tmp_path, hr_extracts=[make_extract(1), make_extract(2)], hr_source=hr_rows
    )
    assert to_sorted_tuples(personnel_leaver_risk(spark, input_dir)) == [
        ("A       ", None)
    ]


def test_forecasts_cover_last_week_of_every_source_with_history(spark, data_dir):
    cases = read_current_cases(data_dir)
    cutoff = max(date for _, date in cases) - timedelta(7)
    sources_with_history = {
        source
        for (source, date), count in cases.items()
        if date <= cutoff and count is not None
    }
    expected_keys = [
        (source, cutoff + timedelta(horizon))
        for source in sorted(sources_with_history)
        for horizon in range(1, 8)
    ]
    forecasts = to_sorted_tuples(case_forecast(spark, data_dir))
    assert [(s, d, actual) for s, d, _, actual in forecasts] == [
        (*key, cases.get(key)) for key in expected_keys
    ]
    assert all(0 <= forecast < math.inf for _, _, forecast, _ in forecasts)


def test_forecasts_outperform_seasonal_naive_baseline(spark, sample_dir):
    cases = read_current_cases(sample_dir)
    eval_rows = [
        (forecast, cases.get((source, date - timedelta(7))), actual)
        for source, date, forecast, actual in to_sorted_tuples(
            case_forecast(spark, sample_dir)
        )
    ]
    forecast, baseline, actual = np.log1p(
        np.maximum([row for row in eval_rows if None not in row], 0)
    ).T
    assert len(actual) >= 500
    assert np.abs(forecast - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()


def test_held_out_counts_do_not_leak_into_forecasts(spark, sample_dir):
    daily_df = read_table(spark, sample_dir, "daily_stats")
    is_held_out = col("txn_date") > daily_df.agg(F.max("txn_date")).first()[
        0
    ] - timedelta(7)
    modified_df = daily_df.withColumn(
        "new_case", when(is_held_out, 1_000_000).otherwise(col("new_case"))
    )
    assert_results_equal(
        forecast_last_week(modified_df).drop("actual"),
        forecast_last_week(daily_df).drop("actual"),
    )


@pytest.mark.parametrize("days", [8, 200])
def test_constant_series_has_constant_forecast(spark, days):
    daily_df = make_df(
        spark, DAILY_STATS, [make_report(n, 1, n, new_case=5) for n in range(days)]
    )
    assert [
        row.forecast for row in forecast_last_week(daily_df).collect()
    ] == pytest.approx([5] * 7)


def test_single_growing_series_has_increasing_forecast(spark):
    daily_df = make_df(
        spark,
        DAILY_STATS,
        [make_report(n, 1, n, new_case=round(10 * 1.1**n)) for n in range(35)],
    )
    forecasts = [
        forecast for _, _, forecast, _ in to_sorted_tuples(forecast_last_week(daily_df))
    ]
    assert all(
        previous < current for previous, current in pairwise([10 * 1.1**26, *forecasts])
    )


def test_clusters_are_compact_and_centroid_distances_are_exact(spark, data_dir):
    cases = {
        key: count
        for key, count in read_current_cases(data_dir).items()
        if count and count > 0
    }
    sources = sorted({source for source, _ in cases})
    weeks = sorted({date - timedelta(date.weekday()) for _, date in cases})
    weekly_cases = np.zeros((len(sources), len(weeks)), dtype=np.int64)
    for (source, date), count in cases.items():
        weekly_cases[
            sources.index(source), weeks.index(date - timedelta(date.weekday()))
        ] += count
    normalized_curves = weekly_cases / weekly_cases.sum(axis=1, keepdims=True)

    actual = to_sorted_tuples(case_curve_clusters(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (s, w.sum(), weeks[w.argmax()])
        for s, w in zip(sources, weekly_cases, strict=True)
    ]
    labels = np.array([row[3] for row in actual])
    distances = np.array([row[4] for row in actual])
    assert set(labels) <= {0, 1, 2, 3}
    centroid_distances = {
        label: np.linalg.norm(
            normalized_curves - normalized_curves[labels == label].mean(axis=0), axis=1
        )
        for label in set(labels)
    }
    assert distances == pytest.approx(
        [centroid_distances[label][i] for i, label in enumerate(labels)], abs=1e-9
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.95
    )
    assert (distances**2).sum() <= 0.5 * (
        (normalized_curves - normalized_curves.mean(axis=0)) ** 2
    ).sum()


def test_sources_with_same_normalized_curve_form_one_cluster(spark):
    daily_df = make_df(
        spark,
        DAILY_STATS,
        [make_report(source, source, 1, new_case=source) for source in (1, 2)],
    )
    assert (
        len(
            set(
                to_sorted_tuples(
                    curve_clusters(daily_df).select("cluster_id", "distance")
                )
            )
        )
        == 1
    )


def test_smoothing_preserves_state_across_arrow_batches(spark, configure, odd_dir):
    daily_df = read_table(spark, odd_dir, "daily_stats")
    single_batch_result = smoothed_cases(daily_df).toArrow()
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.execution.arrow.maxBytesPerBatch": "64",
        }
    )
    assert_results_equal(smoothed_cases(daily_df), single_batch_result)


def make_staff_with_rehires(rng):
    """Generate records for 1,500 people and return them with the ground-truth rehire pairs.

    120 people are rehired under a second code with a corrupted name, and 20 share an unrelated person's ID card.
    """

    def make_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def to_thai_script(name):
        return "".join(chr(ord("ก") + ord(letter) - ord("a")) for letter in name)

    def make_attributes():
        department = rng.randrange(60)
        org_units = {
            "faculty_code": f"F{department // 10}",
            "department_code": f"D{department}",
        }
        return {
            "idcard": str(rng.randrange(10**12, 10**13)),
            "login_account": make_word(),
        } | org_units

    first_names = [make_word() for _ in range(300)]
    last_names = [make_word() for _ in range(3000)]
    staff = []
    for i in range(1500):
        names = {
            "first_name_en": rng.choice(first_names),
            "last_name_en": rng.choice(last_names),
        }
        names |= {
            column.replace("_en", "_th"): to_thai_script(name)
            for column, name in names.items()
        }
        staff.append({"officer_code": f"A{i}"} | names | make_attributes())
    for i in range(120):
        rehire = (
            staff[i]
            | dict(rng.sample(sorted(make_attributes().items()), 2))
            | {"officer_code": f"B{i}"}
        )
        column = rng.choice(["first_name_en", "last_name_en", "last_name_th"])
        staff.append(
            rehire
            | {
                column: rng.choice(
                    [None, rehire[column][1:], f" {rehire[column].upper()}\u200b"]
                )
            }
        )
    for i in range(200, 220):
        staff[i]["idcard"] = staff[i + 100]["idcard"]
    return staff, {(f"B{i}", f"A{i}") for i in range(120)}


@pytest.mark.usefixtures("as_if_large")
def test_match_model_finds_injected_rehires_without_labels(spark):
    staff, rehires = make_staff_with_rehires(random.Random(4))
    pairs = score_match_candidates(make_df(spark, PERSONNEL_MASTER, staff)).collect()
    predicted_matches = {
        (pair.officer_code, pair.other_code)
        for pair in pairs
        if pair.match_probability > 0.5
    }
    assert len(pairs) >= len(rehires) + 20
    assert len(predicted_matches & rehires) >= 0.95 * max(
        len(rehires), len(predicted_matches)
    )


def test_candidate_pair_count_is_linear_for_identical_names(spark):
    same_name_staff = [
        {"officer_code": f"C{i}", "first_name_en": "An", "last_name_en": "Lee"}
        for i in range(300)
    ]
    pairs = score_match_candidates(
        make_df(spark, PERSONNEL_MASTER, same_name_staff)
    ).collect()
    assert len(pairs) == 299
    assert all(0 <= pair.match_probability <= 1 for pair in pairs)


@pytest.mark.parametrize("namesakes", [1, 200])
def test_near_duplicates_are_paired_when_others_share_their_name(spark, namesakes):
    rng = random.Random(6)
    staff, _ = make_staff_with_rehires(rng)
    name = {"first_name_en": "An", "last_name_en": "Lee"}
    staff += [
        name | {"officer_code": f"C{n}", "idcard": str(rng.randrange(10**12, 10**13))}
        for n in range(namesakes)
    ]
    staff += [
        name | {"officer_code": f"D{digit}", "idcard": f"123456{digit}890123"}
        for digit in (7, 8)
    ]
    pairs_df = score_match_candidates(make_df(spark, PERSONNEL_MASTER, staff)).filter(
        "officer_code = 'D8'"
    )
    assert (
        max(pairs_df.collect(), key=lambda pair: pair.match_probability).other_code
        == "D7"
    )


def test_pair_with_typos_in_both_names_is_found_in_large_department(spark):
    rng, staff = random.Random(9), []
    names = [
        ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(2)]
        for _ in range(60)
    ]
    # The pair's first and last names each resemble many other records, so only their combination identifies the pair.
    for i in range(20):
        names[i][0], names[20 + i][1] = "marina", "okafor"
    names += [["marina", "okafor"], ["marona", "okafr"]]
    shared_fields = {
        "login_account": "none",
        "faculty_code": "F0",
        "department_code": "D0",
    }
    for i, (first, last) in enumerate(names):
        staff.append(
            shared_fields
            | {"officer_code": f"C{i:02}", "first_name_en": first, "last_name_en": last}
        )
    pairs_df = generate_candidate_pairs(
        materialize(
            match_model.profiles(make_df(spark, PERSONNEL_MASTER, staff)), "profiles"
        )
    )
    assert ("C61", "C60") in to_sorted_tuples(
        pairs_df.select("officer_code", "other_code")
    )


def test_best_scores_are_no_worse_than_exhaustive_comparison_within_blocks(
    spark, sample_dir, monkeypatch
):
    master_df = read_table(
        spark, str(Path(sample_dir).with_name("sf0.1")), "personnel_master"
    )
    models = []
    original_fit = match_model.fit
    monkeypatch.setattr(
        match_model,
        "fit",
        lambda *counts: models.append(original_fit(*counts)) or models[0],
    )

    def collect_best_scores(pairs_df):
        scores_df = pairs_df.selectExpr(
            "explode(array(officer_code, other_code)) AS code", "match_probability"
        )
        return dict(to_sorted_tuples(scores_df.groupBy("code").max()))

    actual = collect_best_scores(score_match_candidates(master_df))
    language_pairs = product(("en", "th"), repeat=2)
    full_names_sql = ", ".join(
        f"first_name_{first} || ' ' || last_name_{last}"
        for first, last in language_pairs
    )
    profiles_df = materialize(match_model.profiles(master_df), "profiles")
    keyed_df = profiles_df.selectExpr(
        "struct(*) AS a", f"posexplode(array(idcard, login_account, {full_names_sql}))"
    )
    block_pairs_df = keyed_df.join(
        keyed_df.withColumnRenamed("a", "b"), ["pos", "col"]
    ).filter("a.officer_code > b.officer_code")
    expected = collect_best_scores(
        match_model.compare_pairs(block_pairs_df).withColumn(
            "match_probability", models[0].probability()
        )
    )
    assert len(expected) > 500
    assert [code for code, score in expected.items() if actual[code] < score] == []


def test_fit_logs_non_convergence(monkeypatch, caplog):
    monkeypatch.setattr(match_model, "_MOST_STEPS", 1)
    match_model.fit({("same",) * 5: 10}, {("different",) * 5: 100}, 1000)
    assert "not converged" in caplog.text


def test_very_long_names_match_at_edit_distance_one(spark):
    name = "".join(random.Random(8).choices("abc", k=40_000))
    last_names = {
        "A": name,
        "B": name[:20_000] + name[20_001:],
        "C": name[:-1] + "x",
        "D": "xx" + name[2:],
    }
    staff = [
        {"officer_code": code, "first_name_en": "An", "last_name_en": last}
        for code, last in last_names.items()
    ]
    matches_df = find_similar_names(make_df(spark, PERSONNEL_MASTER, staff))
    assert to_sorted_tuples(matches_df) == [
        ("A", 0, 2, "B"),
        ("B", 0, 1, "A"),
        ("C", 0, 1, "A"),
    ]
