import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import array, col, inline, lit

from tallyhouse.llm.mixing import MixConfig, mix, with_mix
from tallyhouse.llm.queries import source_mix
from tallyhouse.llm.quotas import min_cost_flow, allocate_budget
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import read_rows, words_of


def compute_reference_targets(sizes: dict) -> dict:
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target(spark, any_corpus):
    docs = [
        (row["doc_id"], len(words_of(row["text"])), row["source"])
        for row in read_rows(any_corpus)
    ]
    sizes = Counter()
    max_doc_size = Counter()
    sampled = Counter()
    for (_, size, source), count in Counter(docs).items():
        sizes[source] += size * count
        max_doc_size[source] = max(max_doc_size[source], size * count)
    targets = compute_reference_targets(sizes)
    source_by_doc = {doc[:2]: doc[2] for doc in docs}

    rows = source_mix(spark, any_corpus).collect()
    assert Counter(row[:2] for row in rows) == Counter(doc[:2] for doc in docs)
    for row in rows:
        source = source_by_doc[row[:2]]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled[source] += row.taken
    assert all(
        abs(sampled[source] - target) <= max_doc_size[source] / 2 + 1
        for source, target in targets.items()
    )


def test_short_document_fills_remaining_quota(spark):
    docs = spark.createDataFrame(
        list(enumerate([1000] * 9 + [500, 300, 200])), "doc_id long, size long"
    )
    for seed in range(2):
        mixed = mix(
            docs,
            array(lit("only")),
            col("size"),
            MixConfig({"only": 1}, budget=0.03, seed=seed),
        )
        assert sum(row.size for row in mixed.collect()) in (200, 300)


def test_redistributes_excess_budget_until_targets_are_within_limits():
    assert allocate_budget(
        100, {"a": 5, "b": 2, "c": 1, "d": 0}, {"a": 10, "b": 30, "c": 99, "d": 99}
    ) == {
        "a": 10,
        "b": 30,
        "c": 60,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.choice([1, 2, 4])
        for pattern in rng.sample([("a",), ("a", "b"), ("b", "c"), ("c",)], 4)
    }
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        supplied, received = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            supplied[pattern] += amount
            received[source] += amount
        feasible = all(supplied[p] <= 2 * sizes[p] for p in sizes) and all(
            received[s] <= quotas[s] for s in quotas
        )
        return (
            feasible,
            sum(amounts),
            -sum(n * (n + 1) / sizes[pattern] for pattern, n in supplied.items()),
        )

    flow = min_cost_flow(sizes, quotas, max_epochs=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == best_score


@pytest.fixture
def overlapping(spark):
    patterns = (
        [["web"]] * 6 + [["web", "science", "web"]] * 2 + [["science"], ["unwanted"]]
    )
    rows = [(n, patterns[n % 10], 10) for n in range(1000)] + [
        (-1, None, 0),
        (-2, ["web"], None),
        (-3, [], 0),
    ]
    return spark.createDataFrame(rows, "doc_id long, tags array<string>, size long")


@pytest.mark.usefixtures("as_if_large")
def test_assigns_multi_source_documents_to_minimise_upsampling(overlapping):
    mixed = with_mix(
        overlapping, col("tags"), col("size"), MixConfig({"web": 2, "science": 3})
    )
    copy_counts = (
        mixed.select("tags", inline("shares"))
        .groupBy("tags", "source")
        .sum("copies")
        .collect()
    )
    assert {
        (len(tags), source): copies for tags, source, copies in copy_counts if copies
    } == {
        (1, "web"): 400,
        (3, "science"): 400,
        (1, "science"): 200,
    }
    assert mixed.filter("copies > 2 OR doc_id < 0 AND copies <> 0").isEmpty()


def test_mix_depends_on_seed_but_not_on_partitioning(overlapping):
    def run_mix(num_partitions, seed):
        config = MixConfig({"web": 1}, budget=1.2, seed=seed)
        return to_sorted_tuples(
            mix(
                overlapping.repartition(num_partitions),
                col("tags"),
                col("size"),
                config,
            )
        )

    baseline = run_mix(1, 0)
    assert len(baseline) == 1200
    assert baseline == run_mix(5, 0) != run_mix(1, 1)


def test_rejects_too_many_patterns_before_collect(overlapping):
    with pytest.raises(ValueError, match="too many"):
        with_mix(
            overlapping, col("tags"), col("size"), MixConfig({}, max_pattern_bytes=10)
        )
