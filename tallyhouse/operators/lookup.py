"""Join a DataFrame to a lookup table when the join key may be heavily skewed."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.functions.text import quoted
from tallyhouse.operators.columns import project
from tallyhouse.session import get_shuffle_partitions

BROADCAST_LIMIT_CONF = "spark.tallyhouse.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_STREAM_SALTS = 32

# Sample sizes for hot key detection. A key gets one extra salt for each half partition that it would fill.
_DRAWS_PER_PARTITION = 16
_DRAWS_PER_SALT = 8
_MOST_DRAWS = 16_384

# Probe the lookup with part of the sample, and build a Bloom filter of its keys if at least this fraction is unmatched.
_PROBES, _LEAST_UNMATCHED = 256, 1 / 3
# The filter is a table of 64-bit words. Its false positive rate is about 4% at 8 keys per word, and about 50% at 32.
_KEYS_PER_WORD = 8
_MOST_KEYS_PER_WORD = 32
_BYTES_PER_WORD = 24


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join the lookup's non-key columns onto ``df``. ``how`` must be ``left`` or ``inner``.

    The lookup's size is measured first, so it should be materialized or cheap to compute. A small lookup is broadcast
    to avoid shuffling ``df``. Otherwise each hot key is salted by ``spread_by``, a column that varies within the key,
    and its lookup rows are replicated for every salt. If many rows have no match, a Bloom filter keeps them out of
    the shuffle. Both sides may be read several times and must be deterministic.
    """
    if any(df.schema[name].dataType != lookup_df.schema[name].dataType for name in on):
        raise TypeError(
            f"the key columns {list(on)} must have the same types on both sides"
        )
    max_bytes = _broadcast_limit(df)
    if size_in_bytes(lookup_df) <= max_bytes:
        joined_df = df.join(broadcast(lookup_df), list(on), how)
    elif df.isStreaming:
        # A stream cannot be sampled in advance, so treat every key as hot.
        joined_df = _salted_join(df, lookup_df, on, spread_by, how, lit(_STREAM_SALTS))
    else:
        sampled_hashes = _sample_key_hashes(df, on, spread_by)
        candidates_df, unmatched_df = _split_off_unmatched(
            df, lookup_df, on, sampled_hashes[:_PROBES], max_bytes
        )
        joined_df = _salted_join(
            candidates_df,
            lookup_df,
            on,
            spread_by,
            how,
            _salts_per_key(sampled_hashes, on),
        )
        if unmatched_df is not None and how != "inner":
            joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return project(
        joined_df,
        [*df.columns, *(name for name in lookup_df.columns if name not in on)],
    )


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size: 8 bytes per row and per field, plus variable-length and nested values."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct", "variant")):
            size_exprs.append(
                f"coalesce(octet_length(CAST({quoted(name)} AS string)), 0)"
            )
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def has_hot_key(df: DataFrame, on: Sequence[str], spread_by: str) -> Column | None:
    """Return a predicate for keys that would fill about half a shuffle partition or more, or ``None`` if none would.

    This is estimated from one scan of the named columns. Use it for load balancing, never to determine a result.
    """
    num_salts = _salts_per_key(_sample_key_hashes(df, on, spread_by), on)
    return None if num_salts is None else num_salts > 1


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], keys: int
) -> DataFrame | None:
    """Filter ``df``, without shuffling it, to the rows whose key is in the lookup plus some false positives.

    ``keys`` is the number of keys in the lookup. Matching is null-safe, and only a Bloom filter is broadcast.
    Return ``None`` if no filter within the broadcast limit would be selective enough.
    """
    num_words = _bloom_words_for_keys(
        keys, _max_bloom_words(lookup_df, on, _broadcast_limit(df))
    )
    return (
        _split_by_bloom_filter(df, lookup_df, on, num_words)[0] if num_words else None
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str,
    num_salts: Column | None,
) -> DataFrame:
    # Force a sort-merge join: Spark estimates size from compressed files and could broadcast an oversized lookup.
    if num_salts is None:
        return df.join(lookup_df.hint("merge"), list(on), how)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how)


def _sample_key_hashes(df: DataFrame, on: Sequence[str], spread_by: str) -> list[int]:
    """Return the join key hashes of a bounded sample of rows, in pseudorandom order."""
    sample_size = min(
        _DRAWS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MOST_DRAWS
    )
    row_hash = xxhash64(*on, spread_by)
    sample_df = df.groupBy(pmod(row_hash, lit(sample_size))).agg(
        min_by(xxhash64(*on), row_hash)
    )
    return [key_hash for _, key_hash in sorted(sample_df.collect())]


def _salts_per_key(sampled_hashes: list[int], on: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts each key needs, or ``None`` if no key is hot.

    The estimate is embedded in the plan as a literal, so it is consistent across both join sides and task retries.
    It affects only the load balance of the join, never its result.
    """
    hot_keys = [
        (key_hash, count)
        for key_hash, count in Counter(sampled_hashes).items()
        if count >= _DRAWS_PER_SALT
    ]
    if not hot_keys:
        return None
    map_entries = ", ".join(
        f"{key_hash}L, {count // _DRAWS_PER_SALT + 1}" for key_hash, count in hot_keys
    )
    return coalesce(try_element_at(expr(f"map({map_entries})"), xxhash64(*on)), lit(1))


def _split_off_unmatched(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    probes: list[int],
    max_bytes: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Split into possible matches and definite non-matches, or return ``(df, None)`` if no filter is worthwhile."""
    num_words = _choose_bloom_filter_size(lookup_df, on, probes, max_bytes)
    return (
        _split_by_bloom_filter(df, lookup_df, on, num_words)
        if num_words
        else (df, None)
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split into possible matches and definite non-matches. Each lookup key sets three bits of one filter word."""
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = expr(f"pmod({hash_sql}, {num_words})")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    may_match = expr(f"(({mask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
        ~may_match
    ).drop("_word", "_bits")


def _choose_bloom_filter_size(
    lookup_df: DataFrame, on: Sequence[str], probes: list[int], max_bytes: int
) -> int:
    """Return the size in words of a Bloom filter within ``max_bytes``, or 0 if it would filter out too few rows."""
    max_words = _max_bloom_words(lookup_df, on, max_bytes)
    if not max_words or not probes:
        return 0
    key_hash = xxhash64(*on)
    probed_hash = when(key_hash.isin(probes), key_hash)
    keys, matched_hashes = lookup_df.agg(
        approx_count_distinct(key_hash), collect_set(probed_hash)
    ).first()
    if sum(probe not in matched_hashes for probe in probes) < _LEAST_UNMATCHED * len(
        probes
    ):
        return 0
    return _bloom_words_for_keys(keys, max_words)


def _max_bloom_words(lookup_df: DataFrame, on: Sequence[str], max_bytes: int) -> int:
    # Under a collation, equal keys may have different hashes.
    is_collated = any(
        "collate" in dtype for name, dtype in lookup_df.dtypes if name in on
    )
    return 0 if is_collated else max(max_bytes // _BYTES_PER_WORD, 0)


def _bloom_words_for_keys(keys: int, max_words: int) -> int:
    return (
        min(keys // _KEYS_PER_WORD + 1, max_words)
        if keys <= max_words * _MOST_KEYS_PER_WORD
        else 0
    )
