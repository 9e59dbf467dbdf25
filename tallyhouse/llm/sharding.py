"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level every child scores ``ln(u) / weight``, where ``u`` is a hash of the document's key and the child's path,
and the highest score is selected (Weil et al., "CRUSH", 2006). Children therefore receive rows in proportion to their
weights. Scores are independent of siblings, so changing a node's weight moves rows only into or out of that node's
subtree, never into or out of its parent's. The assignment runs entirely in Spark SQL.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    from_json,
    get,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.carrying import stash_columns
from tallyhouse.operators.serial import with_serial_ids
from tallyhouse.sources.workspace import materialize

_LEVEL_SCHEMA = "array<array<struct<path: string, weight: double, number: int>>>"


@dataclass(frozen=True)
class Node:
    """A region or rack with its children, or a shard named by its id. The weight is relative to its siblings."""

    name: str | int
    weight: float = 1.0
    children: Sequence["Node"] = ()


def even_tree(shards: int, regions: int = 2, racks_per_region: int = 2) -> list[Node]:
    """Build equally weighted regions and racks, with shards ``0`` to ``shards - 1`` assigned to racks round-robin.

    Adding a shard changes no other node's weight, so at any shard count rows move only to the new shard. Shards
    receive equal shares of the rows whenever all racks have the same number of shards.
    """
    if min(shards, regions, racks_per_region) < 1:
        raise ValueError("a tree needs at least one region, rack and shard")
    racks = regions * racks_per_region

    def build_rack(rack_id: int) -> Node:
        return Node(
            f"rack{rack_id}",
            children=[Node(shard) for shard in range(rack_id, shards, racks)],
        )

    return [
        Node(
            f"region{region}",
            children=[
                build_rack(rack_id)
                for rack_id in range(region, min(racks, shards), regions)
            ],
        )
        for region in range(min(regions, shards))
    ]


def assign_shard(key: Column, tree: Sequence[Node]) -> Column:
    """Return the shard for a key. A row costs one hash per child along its path, whatever the total shard count."""

    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(child["path"], key.cast("string")), 12) + 0.5
        ) / 2.0**52
        return struct(
            (log(uniform) / child["weight"]).alias("draw"),
            child["number"].alias("number"),
        )

    selected_node = lit(0)
    for level in _levels(tree):
        children = from_json(lit(json.dumps(level)), _LEVEL_SCHEMA)
        selected_node = array_max(transform(get(children, selected_node), score_child))[
            "number"
        ]
    return selected_node


def with_shards(
    docs: DataFrame, tree: Sequence[Node], key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its gapless zero-based position within the shard in key order.

    Null is a valid key and sorts first. Rows with equal keys share a shard, with the ``ties`` columns as tie-breakers;
    rows that are still tied get consecutive slots in arbitrary order. Slots are numbered over balanced range
    partitions, so no task has to hold a whole shard or a whole key. Other columns are preserved.
    """
    working_df, restore_columns = stash_columns(
        docs,
        shard=assign_shard(col(key), tree),
        order=struct(key, *ties),
        arrival=monotonically_increasing_id(),
    )
    numbered_df = with_serial_ids(
        materialize(working_df, "sharded"), "serial", ["shard", "order", "arrival"]
    )
    # Safe to broadcast: one row per shard.
    offsets_df = broadcast(
        numbered_df.groupBy("shard").agg(F.min("serial").alias("first"))
    )
    return restore_columns(
        numbered_df.join(offsets_df, "shard"),
        "shard",
        slot=col("serial") - col("first"),
    )


def write_shards(
    docs: DataFrame, path: str, tree: Sequence[Node], key: str = "doc_id"
) -> None:
    """Write the rows and their slots as Parquet to a new directory, with one ``shard=N`` partition per shard."""
    with_shards(docs, tree, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _levels(tree: Sequence[Node]) -> list[list[list[dict]]]:
    """Flatten the tree into levels of nodes grouped by parent. ``number`` is the index in the level, or the shard id."""
    levels, parents = [], [("", tree)]
    while any(children for _, children in parents):
        level, next_parents = [], []
        for parent, children in parents:
            eligible = [child for child in children if child.weight > 0]
            if not eligible or len({child.name for child in eligible}) < len(eligible):
                raise ValueError(
                    f"{parent or 'the tree'} needs children of positive weight and distinct names"
                )
            level.append([])
            for child in eligible:
                path = f"{parent}/{child.name}"
                number = len(next_parents) if child.children else int(child.name)
                level[-1].append(
                    {"path": path, "weight": child.weight, "number": number}
                )
                next_parents.append((path, child.children))
        levels.append(level)
        parents = next_parents
    if not levels:
        raise ValueError("the tree has no shards")
    return levels
