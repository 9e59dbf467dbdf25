"""Sample a corpus to match target source weights, where a document may belong to several sources.

Document sizes are aggregated by membership *pattern* (the document's set of sources), and a min-cost flow
(:mod:`tallyhouse.llm.quotas`) determines how many tokens each pattern supplies to each source. Within a pattern,
documents are ordered by a seeded hash, the *sampling key* (``ticket``). Sources are allocated consecutive ranges of
that order, wrapping around for each new epoch. Only the cutoff keys of those ranges are joined back, so the documents
themselves are never shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.quotas import Pattern, Source, min_cost_flow, allocate_budget
from tallyhouse.operators.lookup import lookup_join, size_in_bytes
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.sources.workspace import materialize

Weights = Mapping[Source, float]

_ALLOCATION_SCHEMA = """
    pattern array<string>, turn int, source string, source_size long, target double,
    laps long, rest long, ends_supply boolean"""


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    ``weights`` maps sources to weights, defaulting to 0. It may also be a callable that builds this mapping from the
    sources, sorted by code point with null last. The total token budget is ``budget`` times the corpus size. Each
    source is capped at ``max_epochs`` times its own size, and each document at ``max_epochs`` copies. The flow is
    solved on the driver, so an error is raised if the patterns exceed ``max_pattern_bytes`` in total.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    max_pattern_bytes: int = 32 << 20


def cyclic_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns ``weights`` to the sorted sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def with_mix(
    docs: DataFrame, sources: Column, size: Column, config: MixConfig
) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled, and ``shares``, its breakdown by source.

    ``sources`` is an array of source names and ``size`` is a token count. ``shares`` has one entry per source of the
    document, with the ``source``, its ``source_size`` and ``target``, and the ``copies`` sampled for it. Documents are
    never split, so a pattern's allocation to a source may be off by about one document, or by at most half a document
    for single-source patterns. If sources overlap too much to meet every target, the total supplied is maximised.

    Null is treated as a regular source. Documents with a null array, or a null or zero size, are not sampled. Rows
    with the same ``doc_id`` (including null), size and sources share a sampling key and are sampled together. Results
    do not depend on partitioning. ``docs`` is scanned twice, and its other columns are preserved.
    """
    source_names = coalesce(
        sources.cast("array<string>"), array().cast("array<string>")
    )
    work_df, restore_columns = stash_columns(
        docs,
        doc_id=col("doc_id"),
        pattern=array_sort(array_distinct(source_names)),
        size=greatest(size.cast("long"), lit(0)),
    )
    work_df = work_df.withColumn("ticket", xxhash64(lit(config.seed), "doc_id", "size"))
    key_sizes_df = materialize(
        work_df.groupBy("pattern", "ticket").agg(F.sum("size").alias("size")), "tape"
    )
    allocations_df = _plan_allocations(
        docs.sparkSession, _pattern_sizes(key_sizes_df, config), config
    )
    joined_df = lookup_join(
        work_df,
        _with_sampling_cutoffs(allocations_df, key_sizes_df),
        ["pattern"],
        spread_by="ticket",
    )

    # Cumulative number of times the document has been sampled by the end of each allocation.
    cumulative_copies_sql = """transform(stretches, s ->
        IF(size > 0, s.laps + IF(ticket <= s.last_ticket OR ticket = s.filler, 1, 0), 0))"""
    shares_sql = """transform(stretches, (s, at) ->
        struct(s.source, s.source_size, s.target, int(passes[at] - zeroifnull(get(passes, at - 1))) AS copies))"""
    return restore_columns(
        joined_df.withColumn("passes", expr(cumulative_copies_sql)),
        copies=expr("int(zeroifnull(array_max(passes)))"),
        shares=expr(f"coalesce({shares_sql}, array())"),
    )


def mix(docs: DataFrame, sources: Column, size: Column, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` by its ``copies`` from :func:`with_mix`."""
    work_df, restore_columns = stash_columns(
        docs, doc_id=col("doc_id"), sources=sources, size=size
    )
    sampled_df = with_mix(work_df, col("sources"), col("size"), config)
    return restore_columns(
        sampled_df.withColumn("copy", explode(array_repeat(lit(0), col("copies"))))
    )


def _pattern_sizes(key_sizes_df: DataFrame, config: MixConfig) -> dict[Pattern, int]:
    totals_df = materialize(
        key_sizes_df.groupBy("pattern").agg(F.sum("size").alias("size")), "patterns"
    )
    if size_in_bytes(totals_df) > config.max_pattern_bytes:
        raise ValueError(
            "too many distinct sets of sources: merge small sources, or raise max_pattern_bytes"
        )
    return dict(
        sorted(
            ((tuple(pattern), size) for pattern, size in totals_df.collect()), key=repr
        )
    )


def _plan_allocations(
    spark: SparkSession, sizes: Mapping[Pattern, int], config: MixConfig
) -> DataFrame:
    """Return the end offset of each (pattern, source) allocation, as full epochs (``laps``) plus tokens (``rest``)."""
    source_sizes = Counter()
    for pattern, size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = config.weights(sources) if callable(config.weights) else config.weights
    targets = allocate_budget(
        config.budget * sum(sizes.values()),
        {source: weights.get(source, 0) for source in sources},
        {source: config.max_epochs * source_sizes[source] for source in sources},
    )
    flow = min_cost_flow(
        sizes,
        {source: round(target) for source, target in targets.items()},
        config.max_epochs,
    )
    allocations = []
    for pattern, tokens_by_source in flow.items():
        ends = list(accumulate(tokens_by_source.values()))
        for source_idx, (source, end) in enumerate(
            zip(tokens_by_source, ends, strict=True)
        ):
            boundary = *divmod(end, max(sizes[pattern], 1)), end == ends[-1]
            allocations.append(
                (
                    pattern,
                    source_idx,
                    source,
                    source_sizes[source],
                    targets[source],
                    *boundary,
                )
            )
    rows = pa.array(
        allocations, pa.struct(to_arrow_schema(StructType.fromDDL(_ALLOCATION_SCHEMA)))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(rows))


def _with_sampling_cutoffs(
    allocations_df: DataFrame, key_sizes_df: DataFrame
) -> DataFrame:
    """Collect each pattern's allocations into ``stretches``, each with the last key that fits in its partial epoch.

    At the end of a pattern's total allocation, the later key that best fills the remaining gap (``filler``) is also
    sampled.
    """
    cumulative_df = with_running_aggregates(
        key_sizes_df,
        ["pattern", "ticket"],
        before=RunningAggregate("sum", "size", within=["pattern"]),
    )
    cumulative_df = materialize(cumulative_df, "laid-tape")

    def with_aggregates(df: DataFrame, condition: str, *aggregates: str) -> DataFrame:
        matched_df = lookup_join(
            cumulative_df, df, ["pattern"], spread_by="ticket", how="inner"
        ).where(condition)
        aggregated_df = matched_df.groupBy("pattern", "turn").agg(
            *map(expr, aggregates)
        )
        return materialize(
            df.join(aggregated_df, ["pattern", "turn"], "left"), "stretches"
        )

    cutoffs_df = with_aggregates(
        allocations_df,
        "before + size <= rest",
        "max(ticket) AS last_ticket",
        "sum(size) AS covered",
    )
    filled_df = with_aggregates(
        cutoffs_df.withColumn("gap", expr("rest - zeroifnull(covered)")),
        "ends_supply AND before + size > rest AND abs(size - gap) < gap",
        "min_by(ticket, (abs(size - gap), ticket)) AS filler",
    )
    allocation = struct(
        "turn", "source", "source_size", "target", "laps", "last_ticket", "filler"
    )
    return filled_df.groupBy("pattern").agg(
        sort_array(collect_list(allocation)).alias("stretches")
    )
