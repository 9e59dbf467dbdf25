"""Tests for the generic operators against native Spark or Python baselines, including on skewed data."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import (
    ColumnMismatchError,
    by_name,
    by_position,
    with_defaults,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import (
    ConstraintViolation,
    fits_type,
    max_width,
    not_null,
    enforce_constraints,
    enforce_primary_key,
    find_violations,
)
from tallyhouse.operators.latest import earliest_per_key, latest_per_key
from tallyhouse.operators.lookup import BROADCAST_LIMIT_CONF, lookup_join
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.operators.serial import with_serial_ids
from tallyhouse.sources.workspace import materialize
from tests.comparing import assert_results_equal, to_sorted_tuples
from tests.made_up import make_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and timestamp, and some keys are null."""
    return spark.range(20_000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, nullif(id % 700, 13)) AS key",
        "timestamp_micros(IF(id % 2 = 0, 123456, id * 7919 % 1000)) AS time",
        "nullif(hash(id) % 100, 5) AS value",
    )


def max_partition_share(df):
    sizes = [
        count
        for _, count in df.groupBy(spark_partition_id())
        .agg(F.count(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_exchange_row_counts(df, metric):
    """Execute ``df`` and return the row count of each shuffle or broadcast exchange that reports ``metric``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() in (
            "Exchange",
            "BroadcastExchange",
        ) and node.metrics().contains(metric):
            counts.append(node.metrics().apply(metric).value())
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return counts


def test_upsert_overwrites_with_nulls_and_preserves_insert_only_columns(spark):
    schema = "a int, b int, value string, since string"
    target_df = make_df(spark, schema, [(1, 1, "old", None), (1, 2, "old", "then")])
    source_df = make_df(spark, schema, [(1, 1, None, "now"), (2, 1, "new", "now")])
    merged_df = upsert(target_df, source_df, ["a", "b"], insert_only=["since"])
    assert to_sorted_tuples(merged_df) == [
        (1, 1, None, None),
        (1, 2, "old", "then"),
        (2, 1, "new", "now"),
    ]


def test_latest_per_key_breaks_ties_independently_of_partitioning(spark):
    df = make_df(
        spark,
        "key int, seq int, value string",
        [(1, 2, "a"), (1, 2, "b"), (1, 1, "z"), (None, 1, None)],
    )
    for num_partitions in (1, 3):
        latest_df = latest_per_key(
            df.repartition(num_partitions), ["key"], ["seq"], rows=F.count("*")
        )
        assert to_sorted_tuples(latest_df) == [(1, 2, "b", 3), (None, 1, None, 1)]
    assert to_sorted_tuples(earliest_per_key(df, ["key"], ["seq"])) == [
        (1, 1, "z"),
        (None, 1, None),
    ]


def test_binds_columns_by_name_and_by_position(spark):
    df = make_df(spark, "b int, A int", [(1, 2)])
    schema = StructType.fromDDL("a bigint, b bigint")
    assert to_sorted_tuples(by_name(df, schema)) == [(2, 1)]
    assert to_sorted_tuples(by_position(df, schema)) == [(1, 2)]
    for bind in (by_name, by_position):
        with pytest.raises(ColumnMismatchError):
            bind(df.drop("b"), schema)


def test_with_defaults_preserves_explicit_nulls(spark):
    result_df = with_defaults(
        make_df(spark, "a int", [(None,)]), {"a": lit(1), "b": lit(2)}
    )
    assert to_sorted_tuples(result_df) == [(None, 2)]


def test_constraint_violations_are_reported_and_raised(spark):
    df = make_df(
        spark,
        "id int, code string, kind int",
        [(1, "ok  ", None), (2, None, 40_000), (3, "wide", 1)],
    )
    rules = [
        not_null("null", "code"),
        max_width("wide", "code", 2),
        fits_type("range", "kind", "smallint"),
    ]
    violations_df = find_violations(df, rules).select("id", "rule", "bad_value")
    assert to_sorted_tuples(violations_df) == [
        (2, "null", None),
        (2, "range", "40000"),
        (3, "wide", "wide"),
    ]
    enforce_constraints(df.filter("id = 1"), rules)
    with pytest.raises(ConstraintViolation, match=r"wide \(1 rows\)"):
        enforce_constraints(df, rules)


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_primary_key_rejects_duplicates_and_nulls(spark, keys):
    with pytest.raises(ConstraintViolation):
        enforce_primary_key(make_df(spark, "id int", [(key,) for key in keys]), ["id"])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_native_join_and_splits_hot_key(spark, skewed, how):
    lookup_df = spark.range(600).selectExpr("id % 500 AS key", "id AS found")
    joined_df = lookup_join(skewed, lookup_df, ["key"], spread_by="id", how=how)
    baseline_df = skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    assert_results_equal(joined_df, baseline_df)
    assert (
        max_partition_share(joined_df) < 0.35 < 0.6 < max_partition_share(baseline_df)
    )


@pytest.mark.parametrize(
    ("how", "limit"), [("left", 24_000), ("inner", 24_000), ("left", 3_600)]
)
def test_large_lookup_join_excludes_unmatched_rows_from_shuffle(
    spark, configure, how, limit
):
    configure({BROADCAST_LIMIT_CONF: str(limit)})
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id % 7, 3) AS day", "string(id DIV 2) AS code"
    )
    lookup_df = df.filter("id % 10 = 0").selectExpr(
        "day", "code", "explode(array(id, NULL)) AS found"
    )
    joined_df = lookup_join(df, lookup_df, ["day", "code"], spread_by="id", how=how)
    assert sum(get_exchange_row_counts(joined_df, "shuffleRecordsWritten")) < 10_000
    assert max(get_exchange_row_counts(joined_df, "numOutputRows")) * 24 <= limit
    assert_results_equal(
        joined_df, df.join(lookup_df, ["day", "code"], how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("first_key", [0, 1])
def test_prefiltered_join_matches_native_join_with_or_without_hot_key_in_lookup(
    spark, configure, skewed, first_key
):
    configure({BROADCAST_LIMIT_CONF: "1000"})
    lookup_df = spark.range(100).selectExpr(
        f"nullif(id % 50 + {first_key}, 7) AS key", "id AS found"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], spread_by="id")
    assert sum(get_exchange_row_counts(joined_df, "shuffleRecordsWritten")) < 13_000
    assert_results_equal(
        joined_df, skewed.join(lookup_df, "key", "left").select(*joined_df.columns)
    )


@pytest.mark.parametrize(
    ("key", "listed"),
    [
        ("-double(id)", "double(-id)"),
        ("('a' || id) COLLATE UTF8_LCASE", "('A' || id) COLLATE UTF8_LCASE"),
    ],
)
def test_large_lookup_join_matches_equal_keys_with_different_bytes(
    spark, configure, key, listed
):
    configure({BROADCAST_LIMIT_CONF: "1000"})
    df = spark.range(2000).selectExpr("id", f"{key} AS key")
    lookup_df = spark.range(100).selectExpr(f"{listed} AS key")
    assert (
        lookup_join(df, lookup_df, ["key"], spread_by="id", how="inner").count() == 100
    )


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError):
        lookup_join(skewed, make_df(spark, "key int", []), ["key"], spread_by="id")


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_match_window_functions_and_split_hot_key(skewed):
    result_df = with_running_aggregates(
        skewed,
        ["key", "time", "id"],
        most=RunningAggregate("max", "value", ["key"]),
        least_after=RunningAggregate("min", "value", ["key"], following=True),
        same_value=RunningAggregate("sum", "1", ["key", "value"]),
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    baseline_df = skewed.selectExpr(
        "*",
        f"max(value) OVER (PARTITION BY key ORDER BY time, id {window_frame}) AS most",
        f"min(value) OVER (PARTITION BY key ORDER BY time DESC, id DESC {window_frame}) AS least_after",
        f"count(*) OVER (PARTITION BY key, value ORDER BY time, id {window_frame}) AS same_value",
    )
    assert_results_equal(result_df, baseline_df)
    assert max_partition_share(result_df) < 0.25


@pytest.mark.usefixtures("as_if_large")
def test_serial_ids_are_contiguous_regardless_of_key_distribution(spark):
    keys = sorted(
        [*range(500), -(2**63), 2**63 - 1, *(2**power for power in range(10, 62))]
    )
    df = make_df(spark, "key bigint", [(key,) for key in keys]).repartition(5)
    assert to_sorted_tuples(with_serial_ids(df, "id", ["key"], after=40)) == [
        (k, 41 + i) for i, k in enumerate(keys)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_serial_ids_are_stable_across_task_retries(spark, skewed):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this attempt is failed by the test")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    numbered_df = with_serial_ids(
        inject_task_failures(skewed.select("id").coalesce(2)), "serial", ["id"]
    )
    materialized_df = materialize(
        inject_task_failures(numbered_df.coalesce(2)), "numbered"
    )
    assert to_sorted_tuples(materialized_df) == [(i, i + 1) for i in range(20_000)]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_long_chain_star_and_ring_graphs(spark):
    nodes = random.Random(3).sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
        (1, None),
    ]
    components_df = connected_components(
        make_df(spark, "a int, b int", 2 * edges), "a", "b"
    )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert to_sorted_tuples(components_df) == sorted(expected)
