"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in the component size, and no task has to hold a whole component or neighbourhood.
Throughout this module, an edge points from a ``node`` to a smaller ``parent``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import materialize

_MAX_NODES_IN_MEMORY = 500_000


def connected_components(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to.

    The smallest node of each component gets no row of its own.
    """
    edges_df = pairs_df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        edges_df = edges_df.filter("node <> parent").distinct()
        edges_df = materialize(
            edges_df.mapInArrow(_compress_paths, edges_df.schema), "edges"
        )
        if _has_converged(edges_df):
            return edges_df.withColumnRenamed("parent", "component")
        edges_df = _small_star(materialize(_large_star(edges_df), "edges"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (vertex, outgoing)"
    )
    degrees_df = endpoints_df.groupBy("vertex").agg(
        F.sum("outgoing").alias("parents"), count("*").alias("degree")
    )
    return degrees_df.filter("parents > 0 AND degree > 1").isEmpty()


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges_df, grandparents_df, ["parent"], spread_by="node")
    return joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined_df = lookup_join(
        edges_df, _min_parents(edges_df), ["node"], spread_by="parent"
    )
    return joined_df.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within a partition, pointing each node at its smallest connected node to save iterations."""
    parents = {}

    def find_root(node):
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parents)
        star_edges = pa.RecordBatch.from_pydict(
            {"node": nodes, "parent": list(map(find_root, nodes))}, schema
        )
        parents.clear()
        return star_edges

    for batch in batches:
        for edge in zip(
            batch["node"].to_pylist(), batch["parent"].to_pylist(), strict=True
        ):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _MAX_NODES_IN_MEMORY:
            yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)
