from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import hnsw
from tallyhouse.llm.embedding_dedup import (
    IndexConfig,
    _search_shard_pair,
    with_near_duplicates,
)
from tallyhouse.llm.queries import embedding_components
from tests.llm.corpora import make_df, read_rows, min_reachable_ids


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    similarities = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T
    return (
        (similarities >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


@pytest.fixture(scope="module")
def clustered():
    """Generate isolated vectors, loose clusters near the threshold, and a dense cluster (a third of the rows) with many exact duplicates."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(400, 32))
    loose_clusters = centres[rng.integers(0, 100, 400)] + 0.26 * rng.normal(
        size=(400, 32)
    )
    dense_cluster = centres[0] + 0.05 * rng.normal(size=(400, 32)) * rng.integers(
        0, 2, (400, 1)
    )
    vectors = rng.permutation(
        np.vstack([centres, loose_clusters, dense_cluster])
    ).astype(np.float32)
    return vectors, (rng.random(len(vectors)) < 0.2).astype(int)


def deduplicate(spark, vectors, labels, index_config):
    embeddings_df = make_df(
        spark,
        "embeddings",
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
    )
    return (
        with_near_duplicates(embeddings_df, index=index_config)
        .orderBy("vec_id")
        .toPandas()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("shard_rows", [10_000, 250])
def test_links_and_components_match_brute_force_regardless_of_sharding(
    spark, clustered, shard_rows
):
    result = deduplicate(spark, *clustered, IndexConfig(shard_rows=shard_rows))
    adjacency = links(*clustered)
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert (result.n_links == adjacency.sum(axis=1)).mean() >= 0.99
    assert (
        result.component_id == min_reachable_ids(range(len(result)), adjacency)
    ).mean() >= 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_recall_audit_widens_narrow_beam(spark, clustered):
    def measure_recall(target_recall):
        result = deduplicate(
            spark, *clustered, IndexConfig(degree=2, beam=2, recall=target_recall)
        )
        assert result.audited_recall.min() >= target_recall
        return (result.n_links / links(*clustered).sum(axis=1)).mean()

    assert measure_recall(0) < 0.9 < measure_recall(0.97)


def test_recall_audit_detects_unreachable_nodes():
    rng = np.random.default_rng(5)
    isolated, duplicates = rng.normal(size=(2, 300, 32))
    vectors = unit(
        np.vstack(
            [
                isolated,
                duplicates,
                duplicates + 0.05 * rng.normal(size=duplicates.shape),
            ]
        )
    ).astype(np.float32)
    layers = hnsw.build(vectors[:300], degree=12, beam=48).layers
    # The near-duplicates have outgoing edges but no incoming edges, so they are unreachable.
    layers[0] = np.tile(layers[0], (3, 1))
    nodes = range(len(vectors))
    neighbours = [
        [layer[node] for layer in layers if node < len(layer)] for node in nodes
    ]
    shard = pa.table(
        {
            "content": nodes,
            "vector": list(vectors),
            "copies": [1] * len(nodes),
            "neighbours": neighbours,
        }
    )
    assert (
        _search_shard_pair(shard, shard, 0.93, IndexConfig())["n_links"].to_pylist()
        == [0] * 300 + [1] * 600
    )


def test_hnsw_search_finds_most_nearest_neighbours():
    points = unit(np.random.default_rng(2).normal(size=(2200, 24))).astype(np.float32)
    vectors, queries = points[:2000], points[2000:]
    graph = hnsw.build(vectors, degree=12, beam=32)
    assert [len(layer) for layer in graph.layers] == [2000, 166, 13]
    assert (
        hnsw.search(graph, queries, 32)[0][:, 0] == (queries @ vectors.T).argmax(axis=1)
    ).mean() >= 0.9


@pytest.mark.parametrize("count", [1, 2, 13, 700])
def test_hnsw_search_returns_unique_nodes_by_descending_similarity(count):
    vectors = unit(np.random.default_rng(4).normal(size=(count, 8))).astype(np.float32)
    results = hnsw.search(hnsw.build(vectors, degree=12, beam=48), vectors, 96)
    for query, nodes, similarities in zip(vectors, *results, strict=True):
        neighbours = nodes[nodes >= 0]
        assert 0 < len(neighbours) == len(set(neighbours))
        assert similarities[: len(neighbours)] == pytest.approx(
            np.sort(vectors[neighbours] @ query)[::-1], abs=1e-5
        )


def test_dense_cluster_does_not_degrade_recall_for_isolated_vectors():
    rng = np.random.default_rng(3)
    isolated = rng.normal(size=(1000, 64))
    vectors = unit(
        rng.permutation(
            np.vstack([isolated, isolated[0] + 0.05 * rng.normal(size=(1000, 64))])
        )
    )
    graph = hnsw.build(
        vectors.astype(np.float32), degree=12, beam=48, cloud_cosine=0.98
    )
    _, similarities = hnsw.search(graph, unit(isolated[1:]).astype(np.float32), 48)
    assert (similarities[:, 0] > 0.999).mean() >= 0.99


def test_falls_back_to_exact_search_when_widest_beam_fails_audit(spark, clustered):
    result = deduplicate(
        spark, *clustered, IndexConfig(degree=2, beam=2, widest_beam=2)
    )
    assert (result.n_links == links(*clustered).sum(axis=1)).all()


def test_handles_edge_case_vectors_ids_and_labels(spark):
    inf, nan = float("inf"), float("nan")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    expected = {(100 + n, 0, 100 + n, True): 2 for n in range(len(invalid_vectors))}
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)] * 2
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (None, [3e38, 0.0], 1),
        (2, [0.931, 0.365], 1),
    ]
    expected |= {(1, 3, 1, True): 2, (None, 3, 1, False): 1, (2, 3, 1, False): 1}
    rows += [
        (3, [0.929, -0.37], 1),
        (4, [1.0, 0.0, 0.0], 1),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
    ]
    rows += [(None, [1.0, 0.0], 2)]
    expected |= {(vec_id, 0, vec_id, True): 1 for vec_id in (3, 4, 5, 6, None)}
    result = with_near_duplicates(make_df(spark, "embeddings", rows)).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    assert Counter(map(tuple, result.collect())) == expected


def test_double_precision_vectors_are_not_rounded(spark):
    above_threshold, below_threshold = (
        [cosine, (1 - cosine**2) ** 0.5] for cosine in (0.93 + 1e-12, 0.93 - 1e-12)
    )
    rows = [
        (1, [1.0, 0.0], "a"),
        (2, above_threshold, "a"),
        (3, [1.0, 0.0], "b"),
        (4, below_threshold, "b"),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    assert [
        row.component_id
        for row in with_near_duplicates(embeddings_df).orderBy("vec_id").collect()
    ] == [1, 1, 3, 4]


def test_embedding_components_query_matches_brute_force(
    spark, sample_dir, empty_corpus
):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    adjacency = links(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    result = embedding_components(spark, sample_dir).orderBy("vec_id").collect()
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()
    assert embedding_components(spark, empty_corpus).collect() == []
