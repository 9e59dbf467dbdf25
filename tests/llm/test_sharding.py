import re
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.queries import shard_placement
from tallyhouse.llm.sharding import (
    Node,
    even_tree,
    assign_shard,
    with_shards,
    write_shards,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import make_df, make_edge_case_documents, read_rows


def assign_shards(spark, *trees, keys=24_000):
    return (
        spark.range(keys)
        .select(*(assign_shard(col("id"), tree) for tree in trees))
        .collect()
    )


def test_rows_get_sizes_checksums_and_contiguous_slots(spark, any_corpus):
    rows = shard_placement(spark, any_corpus).collect()
    docs = [
        (row["doc_id"], (row["text"] or "").encode()) for row in read_rows(any_corpus)
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        (key, len(text) + 8, zlib.crc32(text)) for key, text in docs
    )
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in range(24) for n in range(sizes[shard])
    }
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    assignments_by_count = zip(
        *assign_shards(spark, *map(even_tree, range(1, 28)), keys=2000), strict=True
    )
    for added_shard, (before, after) in enumerate(pairwise(assignments_by_count), 1):
        assert {new for old, new in zip(before, after, strict=True) if old != new} == {
            added_shard
        }


def test_equal_weight_shards_are_balanced(spark):
    sizes = Counter(shard for (shard,) in assign_shards(spark, even_tree(24)))
    assert [sizes[shard] for shard in range(24)] == pytest.approx([1000] * 24, rel=0.12)


def test_shard_sizes_follow_weights_and_rebalancing_stays_within_subtree(spark):
    def make_tree(weight):
        west = [
            Node("a", weight, [Node(0, 3), Node(1)]),
            Node("b", 1, [Node(2), Node(9, 0)]),
            Node("c", 2, [Node(3)]),
        ]
        return [
            Node("west", 2, west),
            Node("east", 1, [Node("a", 1, [Node(4), Node(5)])]),
        ]

    rows = assign_shards(spark, make_tree(1), make_tree(3))
    fractions = {
        shard: count / len(rows)
        for shard, count in Counter(before for before, _ in rows).items()
    }
    assert fractions == pytest.approx(
        {0: 1 / 8, 1: 1 / 24, 2: 1 / 6, 3: 1 / 3, 4: 1 / 6, 5: 1 / 6}, abs=0.01
    )
    assert {tuple(row) for row in rows if row[0] != row[1]} == {
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    }


@pytest.mark.parametrize(
    "tree",
    [[], [Node(0, 0)], [Node(0), Node(0)], [Node(0), Node("rack", 1, [Node(1)])]],
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        assign_shard(col("id"), tree)


@pytest.mark.usefixtures("as_if_large")
def test_slots_do_not_depend_on_partitioning_even_with_a_hot_key(spark, capsys):
    docs = make_df(
        spark, "documents", make_edge_case_documents() + [(7, "hot")] * 200
    ).select("doc_id", "text")
    first, second = (
        with_shards(docs.repartition(count), even_tree(4), ties=["text"])
        for count in (1, 5)
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)
    first.explain()
    assert not re.search("Python|Arrow|Pandas|Window", capsys.readouterr().out)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = make_df(spark, "documents", make_edge_case_documents())
    write_shards(docs, str(tmp_path / "shards"), even_tree(3))
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")).select(*docs.columns)
    ) == to_sorted_tuples(docs)
