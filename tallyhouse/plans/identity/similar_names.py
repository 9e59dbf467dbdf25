"""Find all names within an edit distance of one, without approximation or pairwise comparison.

Each distinct name is indexed under itself and each of its single-character deletion variants. Two names are one
substitution apart if they share a variant with the same position deleted, and one insertion apart if one is a
deletion variant of the other. Counts and best matches are then sums and minima per index key. The number of rows
per key depends on the alphabet size, not on the number of people.
"""

import secrets
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    least,
    length,
    lit,
    nth_value,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.text import fold_ascii
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize

# Strings of at least this length are indexed by a hex rolling hash, which cannot collide with a shorter string.
_DIGEST_LENGTH, _MODULUS = 64, 2**255 - 19


def normalize_latin_name() -> Column:
    """Return the case-folded Latin first and last names joined by a space, or null if either is missing."""
    return concat(fold_ascii("first_name_en"), lit(" "), fold_ascii("last_name_en"))


def find_similar_names(master: DataFrame) -> DataFrame:
    """Return codes that have exact or fuzzy name matches, with a count of each and the ``best_match``."""
    people = master.select("officer_code", normalize_latin_name().alias("name")).filter(
        "name IS NOT NULL"
    )
    similar = with_fuzzy_matches(aggregate_by_name(people)).filter(
        "bearers > 1 OR near_bearers > 0"
    )
    matched = lookup_join(
        people,
        materialize(similar, "similar-names"),
        ["name"],
        "officer_code",
        how="inner",
    )
    return matched.selectExpr(
        "officer_code",
        "bearers - 1 AS same_name",
        "near_bearers AS near_name",
        "coalesce(nullif(first_code, officer_code), second_code, near_code) AS best_match",
    )


def aggregate_by_name(people: DataFrame) -> DataFrame:
    """Return the row count (``bearers``) and the two smallest codes for each ``name``."""
    salt = pmod(
        xxhash64("officer_code"), lit(get_shuffle_partitions(people.sparkSession))
    )
    # Salt the window to avoid skew on common names, then keep only the two smallest codes per salt bucket.
    salted_window = Window.partitionBy("name", salt)
    ranked = people.withColumns(
        {
            "place": row_number().over(salted_window.orderBy("officer_code")),
            "n": count("*").over(salted_window),
        }
    )
    return (
        ranked.filter("place <= 2")
        .groupBy("name")
        .agg(
            expr("sum(IF(place = 1, n, 0)) AS bearers"),
            expr("sort_array(array_agg(officer_code)) AS codes"),
        )
        .selectExpr(
            "name", "bearers", "codes[0] AS first_code", "get(codes, 1) AS second_code"
        )
    )


def with_fuzzy_matches(names: DataFrame) -> DataFrame:
    """Add fuzzy match columns to the output of :func:`aggregate_by_name`.

    ``near_bearers`` counts the codes whose name is one edit away, and ``near_code`` is the smallest of them.
    """
    is_original = col("deleted") == 0
    starts_run = col("starts_run")
    first_code = col("first_code")
    key_window = Window.partitionBy("text")
    position_window = (
        Window.partitionBy("text", "deleted")
        .orderBy(first_code)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def aggregate_indel_matches(
        agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        """Aggregate insertion/deletion matches per key: longer names for the original name, and vice versa."""
        longer, original = (
            agg_func(when(cond, value)).over(key_window)
            for cond in (starts_run, is_original)
        )
        return when(is_original, longer).when(starts_run, original)

    indel_matches = build_deletion_index(names).withColumns(
        {
            "company": count("*").over(key_window),
            "near_bearers": zeroifnull(aggregate_indel_matches(F.sum, col("bearers"))),
            "near_code": aggregate_indel_matches(F.min, first_code),
        }
    )
    substitution_count = F.sum("bearers").over(position_window) - col("bearers")
    min_code, second_min_code = (
        nth_value(first_code, rank).over(position_window) for rank in (1, 2)
    )
    all_matches = indel_matches.filter((col("company") > 1) | is_original).withColumns(
        {
            "near_bearers": col("near_bearers") + substitution_count,
            "near_code": least(
                "near_code",
                when(min_code == first_code, second_min_code).otherwise(min_code),
            ),
        }
    )
    return all_matches.groupBy("first_code").agg(
        *(F.max(column).alias(column) for column in ("name", "bearers", "second_code")),
        F.sum("near_bearers").alias("near_bearers"),
        F.min("near_code").alias("near_code"),
    )


def build_deletion_index(names: DataFrame) -> DataFrame:
    """Explode each name into its index keys (``text``) with the ``deleted`` position, or 0 for the original name.

    Deleting any character in a run of identical characters gives the same key, so ``starts_run`` flags the first
    one to avoid double counting.
    """
    base = secrets.randbelow(_MODULUS)

    @arrow_udf("array<struct<text: string, starts_run: boolean>>")
    def hash_long_names(batch: pa.Array) -> pa.Array:
        entries = [
            name and _hash_deletion_variants(name, base) for name in batch.to_pylist()
        ]
        return pa.array(
            entries,
            pa.list_(pa.struct({"text": pa.string(), "starts_run": pa.bool_()})),
        )

    short_name_entries_sql = """transform(sequence(0, length(name)), at -> struct(
        IF(at = 0, name, concat(substr(name, 1, at - 1), substr(name, at + 1))) AS text,
        at = 1 OR (at > 1 AND substr(name, at, 1) <> substr(name, at - 1, 1)) AS starts_run))"""
    long_name = when(length("name") >= _DIGEST_LENGTH, col("name"))
    # Store the name only on the first entry to avoid copying it once per character.
    entries_sql = "transform(entries, (e, at) -> struct(e.text, e.starts_run, IF(at = 0, name, NULL) AS name))"
    return (
        names.withColumn(
            "entries",
            coalesce(hash_long_names(long_name), expr(short_name_entries_sql)),
        )
        .selectExpr(
            "first_code",
            "bearers",
            "second_code",
            f"posexplode({entries_sql}) AS (deleted, entry)",
        )
        .selectExpr(
            "entry.*",
            "deleted",
            "first_code",
            "bearers",
            "IF(deleted = 0, second_code, NULL) AS second_code",
        )
    )


def _hash_deletion_variants(name: str, base: int) -> list[tuple[str, bool]]:
    """Hash a name and its deletion variants in linear time.

    Consecutive variants differ in one character, so each hash is derived from the previous one. With a random base,
    two distinct strings of n characters collide with probability below n / 2 ** 254.
    """
    char_values = [ord(character) + 1 for character in name]
    powers = list(
        accumulate(char_values[1:], lambda power, _: power * base % _MODULUS, initial=1)
    )
    name_hash, suffix_hash = (
        sum(map(int.__mul__, values, powers))
        for values in (char_values, char_values[1:])
    )
    deltas = (
        (char_values[i] - char_values[i + 1]) * powers[i] for i in range(len(name) - 1)
    )
    keys = [
        f"{value % _MODULUS:064x}"
        for value in (name_hash, *accumulate(deltas, initial=suffix_hash))
    ]
    if len(name) == _DIGEST_LENGTH:
        keys[1:] = (name[:i] + name[i + 1 :] for i in range(len(name)))
    return list(zip(keys, [False, True, *map(str.__ne__, name, name[1:])], strict=True))
