import json
import os
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.merges import Merges
from tallyhouse.llm.queries import token_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    generate_text,
    read_rows,
)


def read_tokenizer_file(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return bpe.Codec(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


def test_token_digests_match_tokenizers_library(spark, any_corpus):
    reference = Tokenizer.from_str(read_tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    for row in read_rows(any_corpus):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected[
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        ] += 1
    assert Counter(map(tuple, token_digests(spark, any_corpus).collect())) == expected


def test_codec_matches_tokenizers_library_on_edge_case_and_random_texts(both):
    codec, reference = both
    rng = random.Random(4)
    fragments = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
    fragments += ["'s", "'LL", "''t", " ", "\n", "aaa", "7", "é"]
    code_points = [
        *range(0x500),
        *range(0x2000, 0x2200),
        *range(0x3000, 0x3100),
        *rng.sample(range(0xE000, 0x20000), 3000),
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1, 2000).replace(" ", ""),
        "ab" * 999,
        "!" * 333,
    ]
    texts += [f"{chr(cp)} A{chr(cp)}b 1{chr(cp) * 2}. '{chr(cp)}" for cp in code_points]
    texts += [
        "".join(rng.choices([*fragments, *map(chr, rng.sample(code_points, 6))], k=20))
        for _ in range(1500)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts))
    assert [
        text
        for text, actual_ids, expected_ids in zip(
            texts, ids.to_pylist(), expected, strict=True
        )
        if actual_ids != expected_ids
    ] == []
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def merge_naively(word: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    merge_ranks = {merge[:2]: merge[2] for merge in merges}
    while candidates := [
        (merge_ranks[pair], pos)
        for pos, pair in enumerate(pairwise(word))
        if pair in merge_ranks
    ]:
        token, pos = min(candidates)
        word = [*word[:pos], token, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(15))
def test_random_merges_with_ties_and_unreachable_tokens(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 25:
        pairs.setdefault(
            tuple(int(rng.random() ** 2 * (2 + len(pairs))) for _ in range(2)),
            2 + len(pairs),
        )
    rules = [(*pair, token) for pair, token in pairs.items()]
    merges = Merges(np.array(rules), 27)

    words = [
        rng.choices([0, 1], k=rng.choice([1, 2, 5, 9, 20, 64, 65, 150]))
        for _ in range(100)
    ]
    encoded = merges.encode(
        np.concatenate(words), lengths_to_offsets(list(map(len, words)))
    )
    assert encoded[encoded >= 0].tolist() == [
        token for word in words for token in merge_naively(word, rules)
    ]

    vocab = {0: [0], 1: [1]}
    for left, right, token in rules:
        vocab[token] = vocab[left] + vocab[right]
    reachable_tokens = [
        token for token, word in vocab.items() if merge_naively(word, rules) == [token]
    ]
    candidate_pairs = [
        [left, right] for left in reachable_tokens for right in reachable_tokens
    ]
    expected = [
        merge_naively(vocab[left] + vocab[right], rules) == [left, right]
        for left, right in candidate_pairs
    ]
    assert merges.compatible(*np.array(candidate_pairs).T).tolist() == expected


def test_encoding_and_decoding_as_separate_steps(spark, both):
    codec, reference = both
    texts = [None, " ", "Hello, wörld <|endoftext|>"]
    decoded_df = bpe.with_decoded_text(
        bpe.with_token_ids(make_documents(spark, texts), codec), codec
    )
    ids = [reference.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert column_by_id(decoded_df, "decoded_text") == dict(
        enumerate(reference.decode_batch(ids, skip_special_tokens=False))
    )

    invalid_df = spark.createDataFrame(
        [(0, None), (1, [-1, 70, None, 10**6, 127])],
        "doc_id long, token_ids array<int>",
    )
    assert column_by_id(bpe.with_decoded_text(invalid_df, codec), "decoded_text") == {
        0: "",
        1: reference.decode([70, 127]),
    }


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(read_tokenizer_file("word_bpe_49k.json"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(config))
