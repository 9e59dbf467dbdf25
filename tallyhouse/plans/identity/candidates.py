"""Generate candidate pairs of master records to score, with a bounded number per record even for common names.

Records are candidates if they share a *block*: they have the same identifier or full name, or their Latin names
differ by a typo. Small blocks are compared exhaustively. In an oversized block, a record's best match is one that
agrees on more fields, so the block is split into sub-blocks by each scored field in turn, as is any sub-block that
remains oversized. As a result, two records in a block are either paired directly, or each is paired with a record
that has the other's null pattern and matches it at least as closely on all the remaining
fields.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.lookup import lookup_join
from tallyhouse.plans.identity.similar_names import (
    aggregate_by_name,
    build_deletion_index,
)
from tallyhouse.sources.workspace import materialize

_MAX_CANDIDATES_PER_ROW = 16
_IDCARD_DIGITS = 13
_NAME_COLUMNS = ("first_name_en", "last_name_en", "first_name_th", "last_name_th")
_COMPARISON_COLUMNS = (
    *_NAME_COLUMNS,
    "idcard",
    "login_account",
    "faculty_code",
    "department_code",
)


def generate_candidate_pairs(people: DataFrame) -> DataFrame:
    """Return pairs of ``officer_code`` and a smaller ``other_code``; ``leads`` flags a shared block's lowest code."""
    members = materialize(
        _filter_multi_member_blocks(_build_blocking_keys(people)), "block-members"
    )
    leader_pairs = members.selectExpr(
        "officer_code", "leader AS other_code", "true AS leads"
    )
    block_pairs = _pair_within_blocks(
        _with_sub_blocks(members, people), people
    ).withColumn("leads", lit(False))
    code_columns = ("officer_code", "other_code")
    return (
        leader_pairs.union(block_pairs)
        .filter("officer_code <> other_code")
        .groupBy(
            greatest(*code_columns).alias("officer_code"),
            least(*code_columns).alias("other_code"),
        )
        .agg(F.max("leads").alias("leads"))
    )


def _build_blocking_keys(people: DataFrame) -> DataFrame:
    full_names = (
        f"first_name_{first} || ' ' || last_name_{last}"
        for first in ("en", "th")
        for last in ("en", "th")
    )
    keys_expr = f"posexplode(array(idcard, login_account, {', '.join(full_names)})) AS (kind, value)"
    exact_keys = people.selectExpr("officer_code", keys_expr).filter(
        "value IS NOT NULL"
    )

    latin_names = people.selectExpr(
        "officer_code", "first_name_en || ' ' || last_name_en AS name"
    ).filter("name IS NOT NULL")
    names = materialize(aggregate_by_name(latin_names), "latin-names")
    # The number of names sharing a deletion variant is bounded by its length and the alphabet size.
    shared_variants = (
        build_deletion_index(names)
        .groupBy("text")
        .agg(collect_set("first_code").alias("codes"))
        .filter("size(codes) > 1")
    )
    name_variants = (
        shared_variants.selectExpr("text", "explode(codes) AS first_code")
        .join(names, "first_code")
        .select("name", "text")
    )
    fuzzy_keys = lookup_join(
        latin_names,
        materialize(name_variants, "typos"),
        ["name"],
        spread_by="officer_code",
        how="inner",
    )
    all_keys = exact_keys.union(fuzzy_keys.selectExpr("officer_code", "-1", "text"))
    return all_keys.selectExpr("officer_code", "xxhash64(kind, value) AS block")


def _with_sub_blocks(members: DataFrame, people: DataFrame) -> DataFrame:
    """Return block members and ``size``, adding sub-blocks of oversized blocks for each set of matching fields."""
    members = members.select("officer_code", "block", "size")
    is_oversized = col("size") > _MAX_CANDIDATES_PER_ROW + 1
    if members.filter(is_oversized).isEmpty():
        return members
    oversized_block_people = materialize(
        people.join(members.filter(is_oversized), "officer_code", "semi"),
        "crowded-people",
    )
    keys_by_field = _build_sub_blocking_keys(oversized_block_people)
    tagged_keys = (df.withColumn("field", lit(i)) for i, df in enumerate(keys_by_field))
    sub_blocking_keys = materialize(reduce(DataFrame.union, tagged_keys), "traits")
    for i in range(len(keys_by_field)):
        oversized_blocks = members.filter(is_oversized).join(
            sub_blocking_keys.filter(col("field") == i), "officer_code"
        )
        members = members.union(
            _deduplicate_sub_blocks(
                oversized_blocks.selectExpr(
                    "officer_code", "xxhash64(block, trait) AS part"
                )
            )
        )
    return members


def _build_sub_blocking_keys(people: DataFrame) -> list[DataFrame]:
    """Return a DataFrame of ``trait`` keys per scored field. Rows share a key only if the field is equal or similar."""

    def explode_keys(*keys: Column) -> DataFrame:
        exploded = people.select(
            "officer_code", explode(array_distinct(array(*keys))).alias("trait")
        )
        return exploded.filter("trait IS NOT NULL")

    def hash_key(kind: str, *values: str) -> Column:
        all_not_null = " AND ".join(f"{value} IS NOT NULL" for value in values)
        return expr(
            f"IF({all_not_null}, xxhash64('{kind}', {', '.join(values)}), NULL)"
        )

    def delete_char(text: str, pos: int) -> str:
        return f"overlay({text}, '', {pos}, 1)"

    def build_name_keys(name: str) -> DataFrame:
        columns = (f"{name}_en", f"{name}_th")
        exact_keys = explode_keys(
            hash_key(name, *columns), *(hash_key(column, column) for column in columns)
        )
        return exact_keys.union(
            fuzzy_keys.filter(col("kind").isin(*columns)).drop("kind")
        )

    fuzzy_keys = _build_fuzzy_name_keys(people)
    positions = range(1, _IDCARD_DIGITS + 1)
    # ID card numbers have a fixed length, so two edits are either two substitutions or a deletion and an insertion.
    substitution_keys = (
        hash_key(f"idcard {a} {b}", delete_char(delete_char("idcard", b), a))
        for a, b in combinations(positions, 2)
    )
    deletion_keys = (
        hash_key("idcard moved", delete_char("idcard", pos)) for pos in positions
    )
    return [
        explode_keys(hash_key("idcard", "idcard"), *substitution_keys, *deletion_keys),
        build_name_keys("first_name"),
        build_name_keys("last_name"),
        explode_keys(
            hash_key("faculty", "faculty_code"),
            hash_key("department", "department_code"),
        ),
        explode_keys(hash_key("account", "login_account")),
    ]


def _build_fuzzy_name_keys(people: DataFrame) -> DataFrame:
    """Build ``trait`` keys by substituting or inserting a wildcard at each position. Names within one edit share one."""
    person_names = people.unpivot(
        "officer_code", list(_NAME_COLUMNS), "kind", "name"
    ).filter("name IS NOT NULL")
    person_names = person_names.withColumn("first_code", xxhash64("name"))
    names = aggregate_by_name(
        person_names.selectExpr("first_code AS officer_code", "name").distinct()
    )
    positions_expr = "explode(IF(deleted = 0, sequence(1, length(name) + 1), array(deleted))) AS place"
    wildcard_keys = build_deletion_index(names).selectExpr(
        "first_code", "text", positions_expr
    )
    wildcard_keys = materialize(
        wildcard_keys.selectExpr("first_code", "xxhash64(text, place) AS blank"),
        "name-blanks",
    )
    person_keys = lookup_join(
        person_names.drop("name"),
        wildcard_keys,
        ["first_code"],
        spread_by="officer_code",
        how="inner",
    )
    return person_keys.selectExpr(
        "officer_code", "kind", "xxhash64(kind, blank) AS trait"
    )


def _deduplicate_sub_blocks(members: DataFrame) -> DataFrame:
    """Return multi-member sub-blocks as blocks with their ``size``, deduplicated by membership."""
    members = materialize(members, "parts")
    membership_hashes = [
        bit_xor(xxhash64(lit(seed), "officer_code")) for seed in range(2)
    ]
    sub_blocks = members.groupBy("part").agg(
        count("*").alias("size"), struct(*membership_hashes).alias("roster")
    )
    unique_sub_blocks = (
        sub_blocks.filter("size > 1")
        .groupBy("size", "roster")
        .agg(F.min("part").alias("part"))
        .drop("roster")
    )
    deduplicated = lookup_join(
        members,
        materialize(unique_sub_blocks, "shared-parts"),
        ["part"],
        spread_by="officer_code",
        how="inner",
    )
    return materialize(
        deduplicated.selectExpr("officer_code", "part AS block", "size"), "crowd-parts"
    )


def _filter_multi_member_blocks(members: DataFrame) -> DataFrame:
    """Drop singleton blocks, and add each remaining block's ``size`` and ``leader`` (its lowest officer code)."""
    members = materialize(members, "blocks")
    blocks = members.groupBy("block").agg(
        count("*").alias("size"), F.min("officer_code").alias("leader")
    )
    multi_member_blocks = materialize(blocks.filter("size > 1"), "shared-blocks")
    return lookup_join(
        members, multi_member_blocks, ["block"], spread_by="officer_code", how="inner"
    )


def _pair_within_blocks(members: DataFrame, people: DataFrame) -> DataFrame:
    """Generate all pairs in small blocks. In oversized blocks, pair each row with the first row of each null pattern.

    A null field scores higher than a mismatch, so rows with nothing else in common differ only by null pattern.
    """
    is_small = col("size") <= _MAX_CANDIDATES_PER_ROW + 1
    small_blocks = (
        members.filter(is_small)
        .groupBy("block")
        .agg(collect_list("officer_code").alias("codes"))
    )
    small_block_pairs = small_blocks.selectExpr(
        "codes", "posexplode(codes) AS (at, officer_code)"
    ).selectExpr(
        "officer_code",
        f"explode(slice(codes, at + 2, {_MAX_CANDIDATES_PER_ROW})) AS other_code",
    )
    oversized_blocks = members.filter(~is_small).select("officer_code", "block")
    by_null_pattern = oversized_blocks.join(people, "officer_code").groupBy(
        "block", *map(isnull, _COMPARISON_COLUMNS)
    )
    representatives = materialize(
        by_null_pattern.agg(F.min("officer_code").alias("other_code")).select(
            "block", "other_code"
        ),
        "firsts",
    )
    return small_block_pairs.union(
        lookup_join(
            oversized_blocks, representatives, ["block"], "officer_code", how="inner"
        ).drop("block")
    )
