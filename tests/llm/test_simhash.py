import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import golay, simhash
from tallyhouse.llm.queries import simhash_components
from tests.llm.corpora import column_by_id, read_rows, min_reachable_ids, words_of


def reference_simhash(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def within_hamming_distance(fingerprints: list[int], distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= distance


def to_signed_int64(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def test_query_matches_brute_force(spark, any_corpus):
    docs = read_rows(any_corpus)
    ids = [row["doc_id"] for row in docs]
    hashes = [reference_simhash(row["text"]) for row in docs]
    expected = zip(
        ids,
        (f"{value:016x}" for value in hashes),
        min_reachable_ids(ids, within_hamming_distance(hashes, 2)),
        strict=True,
    )
    rows = simhash_components(spark, any_corpus).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert sum(row.kept for row in rows) == len(
        set(min_reachable_ids(range(len(ids)), within_hamming_distance(hashes, 2)))
    )
    assert all(row.doc_id == row.component_id for row in rows if row.kept)


def test_words_within_two_bits_share_a_codeword_index_for_every_syndrome():
    words = np.arange(2048) | 0x5A5 << 11
    indices = golay.codeword_indices(words)
    assert Counter(len(set(row)) for row in indices.tolist()) == {6: 1771, 1: 277}
    for mask in golay.bit_flip_masks(23, 2):
        assert (
            (indices[:, :, None] == golay.codeword_indices(words ^ mask)[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


def test_every_fingerprint_within_two_bits_shares_a_key():
    rng = random.Random(1)
    for value in (rng.getrandbits(64) for _ in range(30)):
        keys = golay.fuzzy_keys(
            to_signed_int64([value ^ mask for mask in golay.bit_flip_masks(64, 2)]), 2
        )
        assert np.isin(keys, keys[0]).any(axis=1).all()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("distance", "crowded_above"), [(2, 10_000), (2, 8), (1, 8), (3, 40)]
)
def test_clusters_and_chains_match_brute_force_with_and_without_hot_keys(
    spark, distance, crowded_above
):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(40)]
    hashes = [
        flip_bits(rng.choice([centres[0], *rng.sample(centres, 1)]), rng.randint(0, 4))
        for _ in range(400)
    ]
    for _ in range(12):
        hashes.append(flip_bits(hashes[-1], distance))
    df = spark.createDataFrame(
        list(enumerate(to_signed_int64(hashes).tolist())),
        "doc_id long, fingerprint long",
    )
    actual = column_by_id(
        simhash.with_components(df, distance, crowded_above), "component_id"
    )
    assert actual == dict(
        enumerate(
            min_reachable_ids(
                range(len(hashes)), within_hamming_distance(hashes, distance)
            )
        )
    )
