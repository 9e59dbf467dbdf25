"""Near-duplicate detection for embeddings, using one HNSW graph (:mod:`tallyhouse.llm.hnsw`) per shard.

Identical vectors are deduplicated, and each label's distinct vectors are hash-partitioned into shards of bounded size,
however large the label. The task that builds a shard's graph also queries it with the shard's own vectors. Each pair
of shards within a label is then cogrouped, and the later shard's vectors query the earlier shard's graph. Cosine
similarity is symmetric, so this searches for each pair of vectors exactly once. Tasks return link counts and a
spanning forest rather than the matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.llm import hnsw
from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.groups import find_group_leaders, precedence_key
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize

_QUERY_BATCH_SIZE = 256
# Exceeds float32 rounding error. Candidates up to this far below the threshold are still verified in float64.
_ROUNDING_TOLERANCE = 1e-4
# Angular radius of a dense cluster, as a fraction of the threshold angle.
_DENSE_CLUSTER_ANGLE = 0.5

_SEARCH_RESULT_SCHEMA = "other string, n_links long, recall double"
_LINKABLE_CONDITION = """space.label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the HNSW graphs.

    A shard holds about ``shard_rows`` distinct vectors. Each task checks ``audit_queries`` of its searches against
    brute force, and doubles the beam width until they reach the target ``recall``. Beyond ``widest_beam`` a graph
    search would cost more than a full scan, so the task falls back to scanning the shard.
    """

    shard_rows: int = 16_384
    degree: int = 12
    beam: int = 48
    widest_beam: int = 384
    audit_queries: int = 256
    recall: float = 0.99


def with_near_duplicates(
    df: DataFrame, threshold: float = 0.93, index: IndexConfig = IndexConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity, in float64, is at least ``threshold``.

    Adds ``n_links``, the number of directly linked rows; ``component_id``, the smallest ``vec_id`` in the connected
    component; ``kept``, whether that is the row's own id; and ``audited_recall``, the lowest recall measured across
    the row's searches.

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite element. Vectors
    of different dimensions never link. Duplicate rows link to each other and get identical results. Null ids sort
    last, so ``component_id`` is null only if every id in the component is. Other columns are materialized once and
    passed through.
    """
    if not 0 < threshold < 1 or index.degree < 2:
        raise ValueError(
            "the threshold must lie between 0 and 1, and the degree be at least 2"
        )
    # Upcast float32 vectors only inside the tasks, which halves the data stored and shuffled.
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    space = struct(col("label").alias("label"), size(vector).alias("dimensions"))
    vectors_df, restore_columns = stash_columns(
        df, vector=vector, space=space, own=precedence_key(col("vec_id"), lit(0))
    )
    content_hash = concat_ws(
        "-", *(F.hex(xxhash64(lit(seed), "space", "vector")) for seed in range(2))
    )
    vectors_df = materialize(
        vectors_df.withColumn("content", when(expr(_LINKABLE_CONDITION), content_hash)),
        "vectors",
    )

    graphs_df = _build_graphs(vectors_df, threshold, index)
    cross_shard_df = _query_graphs(graphs_df, threshold, index)
    links_df = cross_shard_df.union(graphs_df.select(*cross_shard_df.columns))
    totals_df = links_df.groupBy("content").agg(
        F.sum("n_links").alias("n_links"), F.min("recall").alias("audited_recall")
    )
    results_df = materialize(
        totals_df.join(find_group_leaders(graphs_df, links_df), "content", "left"),
        "vector-results",
    )
    component_id = coalesce("leader", "own")["id"]
    return restore_columns(
        lookup_join(vectors_df, results_df, ["content"], spread_by="own"),
        n_links=zeroifnull("n_links"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("own.id")),
        audited_recall=col("audited_recall"),
    )


def _build_graphs(
    vectors_df: DataFrame, threshold: float, index: IndexConfig
) -> DataFrame:
    """Materialize one row per distinct vector with its ``shard``, per-layer ``neighbours`` and within-shard results."""
    by_content = vectors_df.filter("content IS NOT NULL").groupBy("space", "content")
    distinct_df = by_content.agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("own").alias("first"),
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    shard_counts_df = distinct_df.groupBy("space").agg(
        ceil(count("*") / index.shard_rows).alias("shards")
    )
    sharded_df = lookup_join(
        distinct_df,
        materialize(shard_counts_df, "spaces"),
        ["space"],
        spread_by="content",
    )
    sharded_df = sharded_df.withColumn("shard", pmod(xxhash64("content"), "shards"))

    def build_and_search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("content")
        cluster_cosine = np.cos(_DENSE_CLUSTER_ANGLE * np.arccos(threshold))
        graph = hnsw.build(
            _unit_vectors(shard).astype(np.float32),
            index.degree,
            index.beam,
            cluster_cosine,
        )
        neighbours = [
            [layer[node] for layer in graph.layers if node < len(layer)]
            for node in range(len(shard))
        ]
        shard = shard.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        )
        results = _search_shard_pair(shard, shard, threshold, index).drop_columns(
            "content"
        )
        return pa.table(
            [*shard.columns, *results.columns],
            [*shard.column_names, *results.column_names],
        )

    schema = StructType(
        [
            *sharded_df.schema,
            *StructType.fromDDL(
                f"neighbours array<array<int>>, {_SEARCH_RESULT_SCHEMA}"
            ),
        ]
    )
    return materialize(
        _group_without_coalescing(sharded_df, "space", "shard").applyInArrow(
            build_and_search_shard, schema
        ),
        "graphs",
    )


def _query_graphs(
    graphs_df: DataFrame, threshold: float, index: IndexConfig
) -> DataFrame:
    """Return ``n_links``, a connected vector (``other``) and ``recall`` for each vector in each pair of shards."""
    node_cols = ["space", "content", "vector", "copies"]
    later_shards = "explode(sequence(shard + 1, shards - 1))"
    earlier_shards = "explode(sequence(0L, shard - 1))"
    indexed_df = graphs_df.filter("shard < shards - 1").selectExpr(
        *node_cols, "neighbours", "shard AS host", f"{later_shards} AS guest"
    )
    queries_df = graphs_df.filter("shard > 0").selectExpr(
        *node_cols, f"{earlier_shards} AS host", "shard AS guest"
    )
    shard_pairs = _group_without_coalescing(
        indexed_df, "space", "host", "guest"
    ).cogroup(_group_without_coalescing(queries_df, "space", "host", "guest"))
    links_df = shard_pairs.applyInArrow(
        lambda index_shard, query_shard: _search_shard_pair(
            index_shard.sort_by("content"),
            query_shard.sort_by("content"),
            threshold,
            index,
        ),
        f"content string, {_SEARCH_RESULT_SCHEMA}",
    )
    return materialize(links_df, "vector-links")


def _group_without_coalescing(df: DataFrame, *keys: str):
    """Group by ``keys`` with a fixed partition count, so Spark does not coalesce small but CPU-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _search_shard_pair(
    index_shard: pa.Table, query_shard: pa.Table, threshold: float, index: IndexConfig
) -> pa.Table:
    content_hashes = pa.concat_arrays(
        [
            index_shard["content"].combine_chunks(),
            query_shard["content"].combine_chunks(),
        ]
    )
    copies = np.concatenate(
        [index_shard["copies"].to_numpy(), query_shard["copies"].to_numpy()]
    )
    roots, n_links, recall = (
        np.arange(len(content_hashes)),
        np.zeros(len(content_hashes), np.int64),
        1.0,
    )
    if len(index_shard) and len(query_shard):
        is_self_join = query_shard is index_shard
        searcher = _ShardSearcher(index_shard, threshold)
        queries = _unit_vectors(query_shard)
        beam, recall = searcher.audit(queries, is_self_join, index)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for query_ids, nodes in searcher.links(
                queries[start : start + _QUERY_BATCH_SIZE], beam
            ):
                query_ids = (
                    query_ids + start + (0 if is_self_join else len(index_shard))
                )
                query_ids, nodes = (
                    query_ids[nodes < query_ids],
                    nodes[nodes < query_ids],
                )
                np.add.at(n_links, query_ids, copies[nodes])
                np.add.at(n_links, nodes, copies[query_ids])
                _union_sets(roots, query_ids, nodes)
        if is_self_join:
            content_hashes, roots, n_links = (
                values[: len(index_shard)]
                for values in (content_hashes, roots, n_links + copies - 1)
            )
    recalls = np.full(len(content_hashes), recall)
    return pa.table(
        {
            "content": content_hashes,
            "other": content_hashes.take(roots),
            "n_links": n_links,
            "recall": recalls,
        }
    )


class _ShardSearcher:
    """Finds the vectors in one shard whose cosine similarity to a query meets the threshold."""

    def __init__(self, shard: pa.Table, threshold: float) -> None:
        self.vectors = _unit_vectors(shard)
        self.threshold = threshold
        neighbours = shard["neighbours"].combine_chunks()
        layer_counts, adjacency = (
            neighbours.value_lengths().to_numpy(),
            neighbours.flatten(),
        )
        adjacency, offsets = (
            adjacency.flatten().to_numpy().reshape(len(adjacency), -1),
            np.cumsum(layer_counts) - layer_counts,
        )
        layers = [
            adjacency[offsets[layer_counts > layer] + layer]
            for layer in range(layer_counts.max())
        ]
        self.graph = hnsw.Graph(self.vectors.astype(np.float32), layers)

    def links(
        self, queries: np.ndarray, beam: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching query and node indices. Queries without a reliable beam use a full scan."""
        needs_scan = np.ones(len(queries), bool)
        if beam:
            nodes, cosines, needs_scan = self._candidates(queries, beam)
            query_ids, columns = np.nonzero(
                (cosines >= self.threshold - _ROUNDING_TOLERANCE) & ~needs_scan[:, None]
            )
            nodes = nodes[query_ids, columns]
            verified = (
                np.einsum("ij,ij->i", queries[query_ids], self.vectors[nodes])
                >= self.threshold
            )
            yield query_ids[verified], nodes[verified]
        for query_ids in np.array_split(np.flatnonzero(needs_scan), 8):
            rows, nodes = np.nonzero(
                queries[query_ids] @ self.vectors.T >= self.threshold
            )
            yield query_ids[rows], nodes

    def audit(
        self, queries: np.ndarray, is_self_join: bool, index: IndexConfig
    ) -> tuple[int | None, float]:
        """Return the first beam width that meets the target recall (``None`` for a full scan) and its recall.

        Recall is measured against brute force. Links may be too rare for the sampled queries to have any, so synthetic
        probes with matches near the threshold are checked too. Both are seeded samples over all positions, since the
        first nodes are in the upper layers and easiest to find.
        """
        rng = np.random.default_rng(0)
        query_ids, target_ids = (
            rng.permutation(len(vectors))[: index.audit_queries]
            for vectors in (queries, self.vectors)
        )
        queries, probes = queries[query_ids], self.vectors[target_ids]
        noise = rng.normal(size=probes.shape)
        probes = _l2_normalise(
            probes + _l2_normalise(noise) * np.sqrt(1 - self.threshold**2)
        )
        audit_sets = [
            (sample, sample @ self.vectors.T >= self.threshold)
            for sample in (queries, probes)
        ]
        if is_self_join:
            audit_sets[0][1][np.arange(len(query_ids)), query_ids] = False
        beam = index.beam
        while beam <= index.widest_beam:
            if (
                recall := min(
                    self._recall(*audit_set, beam) for audit_set in audit_sets
                )
            ) >= index.recall:
                return beam, recall
            beam *= 2
        return None, 1.0

    def _recall(
        self, queries: np.ndarray, ground_truth: np.ndarray, beam: int
    ) -> float:
        """Return the mean recall over queries that have at least one true match."""
        queries = queries[ground_truth.any(axis=1)]
        ground_truth = ground_truth[ground_truth.any(axis=1)]
        if not len(queries):
            return 1.0
        nodes, _, needs_scan = self._candidates(queries, beam)
        hits = np.take_along_axis(ground_truth, nodes, axis=1).sum(axis=1)
        return float(np.where(needs_scan, 1, hits / ground_truth.sum(axis=1)).mean())

    def _candidates(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate nodes, their cosines, and a mask of the queries that need a full scan.

        A query near a dense cluster needs one: if it matches a hidden member, the reachable members lie within the
        threshold angle plus the cluster radius. So does a query whose beam is not full, since its search could not
        reach part of the graph.
        """
        nodes, cosines = hnsw.search(
            self.graph, queries.astype(np.float32), min(beam, len(self.vectors))
        )
        n_reachable = min(self.graph.layers[0].shape[1] // 2, nodes.shape[1])
        near_cluster = (
            cosines[:, n_reachable - 1]
            >= np.cos((1 + _DENSE_CLUSTER_ANGLE) * np.arccos(self.threshold))
            - _ROUNDING_TOLERANCE
        )
        return nodes, cosines, near_cluster | (nodes[:, -1] < 0)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return _l2_normalise(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each node pair in place, compressing every path to the set's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
