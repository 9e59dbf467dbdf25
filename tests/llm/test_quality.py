import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tallyhouse.llm import quality
from tallyhouse.llm.duckdb_sql import QUALITY_COUNTS
from tallyhouse.llm.queries import quality_verdicts
from tests.comparing import assert_results_equal
from tests.llm.corpora import (
    column_by_id,
    make_documents,
    make_df,
    generate_text,
    read_rows,
    run_sql,
)


def test_counts_match_reference_sql(spark, any_corpus):
    verdicts = quality_verdicts(spark, any_corpus)
    expected = run_sql(any_corpus, QUALITY_COUNTS)
    assert_results_equal(verdicts.select(*expected.column_names), expected)
    assert verdicts.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_keeps_good_sample_documents_and_rejects_most_bad_ones(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    labelled = [
        (row["quality"], verdicts[row["doc_id"]])
        for row in read_rows(sample_dir, "labels")
    ]
    good_passed = [
        verdict.kept for label, verdict in labelled if label and not verdict.base_failed
    ]
    bad_passed = [verdict.kept for label, verdict in labelled if not label]
    assert sum(good_passed) >= 0.95 * len(good_passed)
    assert sum(bad_passed) < 0.5 * len(bad_passed)


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 200), (3, 50), (40, 1000)]
)
def test_upper_bound_inverts_binomial_tail(failures, trials):
    rate = quality.binomial_upper_bound(failures, trials, 0.001)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.001, rel=1e-6)


def test_per_stratum_cutoffs_meet_false_rejection_bound_on_unlabelled_documents(spark):
    # Synthetic symbol counts: good code has more symbols than bad prose, and the good and bad code ranges overlap.
    symbol_ranges = {
        "code": ((10, 40), (30, 90)),
        None: ((0, 1), (5, 9)),
        "rare": ((0, 1), (5, 9)),
    }
    rng, rows = random.Random(1), []
    for stratum, size in (("code", 3000), (None, 1000), ("rare", 60)):
        for _ in range(size):
            is_bad = rng.random() < 0.25
            text = generate_text(len(rows), 50) + "#" * rng.randint(
                *symbol_ranges[stratum][is_bad]
            )
            rows.append((len(rows), text, stratum, "bad" if is_bad else "good"))
    labels = make_df(
        spark, "labels", [(row[0], int(row[3] == "good")) for row in rows[::2]]
    )
    counts_df = quality.with_counts(make_df(spark, "documents", rows))

    verdicts = quality.with_verdicts(
        counts_df, quality.calibrate(counts_df, labels)
    ).filter("doc_id % 2 = 1")
    stats_df = verdicts.groupBy("lang", "source").agg(
        avg(col("kept").cast("int")), F.max("false_rejection_bound")
    )
    stats = {
        (stratum, label): (pass_rate, bound)
        for stratum, label, pass_rate, bound in stats_df.collect()
    }
    for stratum in ("code", None):
        pass_rate, bound = stats[stratum, "good"]
        assert 1 - pass_rate <= bound <= 0.05
        assert stats[stratum, "bad"][0] < 0.6
    assert stats["rare", "bad"] == stats["rare", "good"] == (1, 0)


def test_metric_equal_to_cutoff_passes(spark):
    counts_df = quality.with_counts(
        make_documents(
            spark, [generate_text(1, 20) + "#" * count for count in (10, 11)]
        )
    )
    cutoffs = spark.sql(
        "SELECT string(NULL) AS stratum, 'symbols' AS rule, 0.5D AS cutoff, 0.01D AS bound"
    )
    assert column_by_id(quality.with_verdicts(counts_df, cutoffs), "failed_rules") == {
        0: [],
        1: ["symbols"],
    }
