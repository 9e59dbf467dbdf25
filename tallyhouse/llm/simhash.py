"""Detect near-duplicate documents by clustering SimHash fingerprints within a small Hamming distance.

Fingerprints are deduplicated, then self-joined on their Golay keys (:mod:`tallyhouse.llm.golay`), which have no false
negatives, and the Hamming distance is verified in the join. A large cluster of near-duplicates would create a hot key
and make that join quadratic, so fingerprints with hot keys are linked by a separate search that is exact and linear.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.llm import golay
from tallyhouse.llm.batches import apply_row_udf
from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.groups import find_group_leaders, precedence_key
from tallyhouse.llm.texts import sanitise_text
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_MAX_HAMMING_DISTANCE = 4


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the SimHash ``fingerprint`` of each full ``text``: a long holding the bitwise majority of its shingles' XXH64.

    ASCII letters are lowercased, repeated shingles count each time, and a tie clears the bit. A text shorter than a
    shingle is treated as one shingle, and a null text or one without words has the fingerprint 0.
    """
    fingerprint = apply_row_udf(
        partial(_compute_simhash, shingle_words=shingle_words),
        "long",
        sanitise_text().cast("binary"),
    )
    working_df, restore_columns = stash_columns(docs, fingerprint=fingerprint)
    return restore_columns(working_df, "fingerprint")


def with_components(
    fingerprinted_df: DataFrame, max_distance: int = 2, hot_key_threshold: int = 64
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable in steps of at most ``max_distance`` bits, and ``kept``.

    ``kept`` is true for exactly one row per component, one with the smallest id, even among duplicate rows. Null ids
    sort last, so ``component_id`` is null only if all ids in the component are. A null fingerprint is treated as 0.
    A key shared by more than ``hot_key_threshold`` fingerprints is hot; the threshold does not affect the result.
    Other columns are preserved.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_HAMMING_DISTANCE}")
    fingerprint = zeroifnull("fingerprint")
    working_df, restore_columns = stash_columns(
        fingerprinted_df,
        content=fingerprint,
        own=precedence_key(col("doc_id"), fingerprint),
    )
    working_df = materialize(working_df, "fingerprinted")
    distinct_df = working_df.groupBy("content").agg(
        count("*").alias("copies"), F.min("own").alias("first")
    )
    distinct_df = materialize(distinct_df, "fingerprints")

    leaders_df = materialize(
        find_group_leaders(
            distinct_df,
            _find_near_duplicate_pairs(distinct_df, max_distance, hot_key_threshold),
        ),
        "fingerprint-leaders",
    )
    leader = coalesce("leader", "own")
    joined_df = lookup_join(working_df, leaders_df, ["content"], spread_by="own")
    return restore_columns(
        joined_df, component_id=leader["id"], kept=leader["place"] == col("own.place")
    )


def _find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Return enough near-duplicate pairs to connect all fingerprints within ``max_distance`` of each other."""

    @arrow_udf("array<long>")
    def compute_golay_keys(fingerprints: pa.Array) -> pa.Array:
        keys = golay.fuzzy_keys(fingerprints.to_numpy(), max_distance)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    keyed_df = fingerprints_df.select(
        "content", explode(array_distinct(compute_golay_keys("content"))).alias("key")
    )
    hot_keys_df = (
        keyed_df.groupBy("key")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > hot_key_threshold)
    )
    flagged_df = lookup_join(
        keyed_df, materialize(hot_keys_df, "crowded-keys"), ["key"], spread_by="content"
    )

    unskewed_df = flagged_df.filter("crowd IS NULL").select("key", "content")
    is_near_duplicate = (col("content") < col("other")) & (
        expr("bit_count(content ^ other)") <= max_distance
    )
    pairs_df = unskewed_df.join(
        unskewed_df.withColumnRenamed("content", "other").hint("merge"), "key"
    ).filter(is_near_duplicate)
    skewed_df = flagged_df.filter("crowd IS NOT NULL").select("content").distinct()
    return pairs_df.select("content", "other").union(
        _meet_in_the_middle(skewed_df, max_distance)
    )


def _meet_in_the_middle(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that produce a common variant when each flips up to half of the ``max_distance`` bits.

    All fingerprints sharing a variant are within ``max_distance`` of the smallest one that needs at most
    ``max_distance // 2`` flips, so they are linked to it in a star. Each variant comes from at most one fingerprint
    per mask, which bounds the size of a window partition.
    """
    masks = np.array(golay.bit_flip_masks(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    variants_df = fingerprints_df.select("content", explode(lit(masks)).alias("mask"))
    hub = F.min(when(bit_count("mask") <= max_distance // 2, col("content")))
    return variants_df.select(
        "content", hub.over(Window.partitionBy(expr("content ^ mask"))).alias("other")
    )


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
