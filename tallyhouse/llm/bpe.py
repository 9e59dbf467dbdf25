"""Byte-level BPE encoding and decoding from a tokenizer file, matching the ``tokenizers`` library exactly.

The words in a batch of texts are deduplicated and encoded by :mod:`tallyhouse.llm.merges`, then Arrow gathers
the ids for each text. Only the library's normaliser and pre-tokenizer are used, never its model.
"""

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, sha2, size
from tokenizers import Tokenizer

from tallyhouse.llm.batches import apply_arrow_udf, lengths_to_offsets
from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.merges import Merges
from tallyhouse.llm.texts import sanitise_text

_PIECE_BATCH_SIZE = 32_768

# Byte-level vocabularies map printable bytes to themselves, and the rest to code points from U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
)

# Latin, Cyrillic, kana and Han characters that are unchanged by NFC and consistent across the Unicode versions in use.
_NORMALISED_TEXT_PATTERN = (
    "^[!-~\u00a1-\u024f\u0400-\u0481\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5]*$"
)
_LOWERCASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Prefix that distinguishes added tokens from regular words; this byte never occurs in UTF-8.
_ADDED_TOKEN_MARKER = b"\xff"


def with_token_ids(docs: DataFrame, codec: "Codec", decoded: bool = False) -> DataFrame:
    """Encode ``text`` into ``token_ids``, optionally adding ``decoded_text`` in the same pass.

    No special tokens are added, and nothing is truncated or padded. Null text is treated as empty and has no ids. Every
    row is encoded independently, including duplicates, without a shuffle. Other columns pass through unchanged.
    """
    if not decoded:
        work_df, restore = stash_columns(
            docs, token_ids=apply_arrow_udf(codec.encode, "array<int>", sanitise_text())
        )
        return restore(work_df, "token_ids")
    schema = "token_ids array<int>, decoded_text string"
    work_df, restore = stash_columns(
        docs, both=apply_arrow_udf(partial(_round_trip, codec), schema, sanitise_text())
    )
    return restore(work_df.select("*", "both.*"), "token_ids", "decoded_text")


def with_decoded_text(df: DataFrame, codec: "Codec") -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, including special tokens. Null and unknown ids are skipped."""
    ids = coalesce(col("token_ids").cast("array<int>"), array().cast("array<int>"))
    work_df, restore = stash_columns(
        df, decoded_text=apply_arrow_udf(codec.decode, "string", ids)
    )
    return restore(work_df, "decoded_text")


def digest_columns() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digests of the space-separated ids and decoded text, for comparing encodings."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


class Codec:
    """BPE encoder and decoder. Its lookup tables are serialized with the tasks, so only the driver needs the file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (*vocab.items(), *added_tokens.items())
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]

        self.merges = Merges(
            np.array(merges, np.int64).reshape(-1, 3), max(id_to_token) + 1
        )
        self._inner, self._final = (
            np.array([vocab[byte + end] for byte in alphabet]) for end in ("", suffix)
        )
        self._splitter = _PreTokenizer(Tokenizer.from_str(tokenizer_json), config)
        self._added_words = pa.array(
            [_ADDED_TOKEN_MARKER + content.encode() for content in added_tokens],
            pa.binary(),
        )
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )
        self._joins_bytes = config["decoder"] is not None
        to_bytes = _to_bytes if self._joins_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 2)
            ]
        )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer saved as JSON."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token ids."""

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            return _encode_deduplicated(
                self._splitter.words(chunks), self._encode_words
            )

        return _encode_deduplicated(self._splitter.chunks(texts), encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into text. If the tokenizer has no decoder, tokens are joined with spaces."""
        # Unknown ids are clamped to the last lookup entry, which is null.
        unsigned_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._spellings.take(
            np.minimum(unsigned_ids, len(self._spellings) - 1)
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens),
            b"" if self._joins_bytes else b" ",
        )
        if self._joins_bytes:
            return pa.array(
                [data.decode(errors="replace") for data in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols = self._inner[word_bytes]
        symbols[offsets[1:] - 1] = self._final[word_bytes[offsets[1:] - 1]]
        merged_ids = self.merges.encode(symbols, offsets)
        is_start = merged_ids >= 0
        encoded = pa.ListArray.from_arrays(
            lengths_to_offsets(is_start)[offsets], merged_ids[is_start].astype(np.int32)
        )
        word_indices = pa.array(
            np.arange(len(words), dtype=np.int32) + len(self._added_ids)
        )
        added_token_indices = pc.index_in(words, self._added_words)
        return pa.concat_arrays([self._added_ids, encoded]).take(
            pc.coalesce(added_token_indices, word_indices)
        )


class _PreTokenizer:
    """Splits texts into independently encodable chunks, and chunks into the words that BPE merges apply to."""

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._word_pattern = _word_pattern(config)

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split on whitespace if the tokenizer discards it; otherwise return each text as a single chunk."""
        if self._word_pattern:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into normalised words, as bytes."""
        if not self._word_pattern:
            return self._words_one_by_one(chunks)
        fast_mask = np.asarray(
            pc.match_substring_regex(chunks, _NORMALISED_TEXT_PATTERN)
        )
        for content in self._added:
            fast_mask = fast_mask & ~np.asarray(pc.match_substring(chunks, content))
        word_arrays = [
            self._words_at_once(chunks.filter(fast_mask)),
            self._words_one_by_one(chunks.filter(~fast_mask)),
        ]
        return pa.concat_arrays(word_arrays).take(
            np.where(
                fast_mask, fast_mask.cumsum(), fast_mask.sum() + (~fast_mask).cumsum()
            )
            - 1
        )

    def _words_at_once(self, chunks: pa.Array) -> pa.ListArray:
        lines = "\n".join(["", *chunks.to_numpy(zero_copy_only=False), ""]).lower()
        pieces = pa.array(regex.findall(f"\n|{self._word_pattern}", lines), pa.binary())
        is_sep = np.asarray(pc.equal(pieces, b"\n"))
        return pa.ListArray.from_arrays(
            np.flatnonzero(is_sep) - np.arange(len(chunks) + 1), pieces.filter(~is_sep)
        )

    def _words_one_by_one(self, chunks: pa.Array) -> pa.ListArray:
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )
        words = [[] for _ in range(len(chunks))]
        for chunk_words, chunk in zip(words, chunks.to_pylist(), strict=True):
            for i, part in enumerate(added_token_pattern.split(chunk)):
                if i % 2:
                    chunk_words.append(_ADDED_TOKEN_MARKER + part.encode())
                elif part:
                    normalised = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer is not None
                        else part
                    )
                    chunk_words.extend(
                        _to_bytes(word)
                        for word, _ in self._pre_tokenizer.pre_tokenize_str(normalised)
                    )
        return pa.array(words, pa.list_(pa.binary()))


def _word_pattern(config: dict) -> str | None:
    """Return the word regex if the tokenizer lowercases text and discards whitespace, otherwise None."""
    match config["normalizer"], config["pre_tokenizer"].get("pretokenizers"):
        case (
            {"normalizers": normalisers},
            [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ],
        ) if (
            normalisers == _LOWERCASE_NORMALISERS and not regex.compile(pattern).groups
        ):
            tokens = [
                *regex.findall(pattern, " a b 1 2 . ' "),
                *(token["content"] for token in config["added_tokens"]),
            ]
            return None if any(map(str.isspace, "".join(tokens))) else pattern
    return None


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token.get(name)
        ]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(decoder["type"])
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


def _to_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes. An added token outside the byte alphabet is encoded as UTF-8."""
    codepoints = list(map(ord, token))
    return (
        bytes(map(_CODEPOINT_TO_BYTE.get, codepoints))
        if all(map(_CODEPOINT_TO_BYTE.__contains__, codepoints))
        else token.encode()
    )


def _encode_deduplicated(
    pieces: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct piece once, then concatenate the token ids of the pieces in each list."""
    dict_array = pieces.flatten().dictionary_encode()
    starts = range(0, max(len(dict_array.dictionary), 1), _PIECE_BATCH_SIZE)
    encoded = pa.concat_arrays(
        [
            encode(dict_array.dictionary.slice(start, _PIECE_BATCH_SIZE))
            for start in starts
        ]
    )
    ids_per_piece = encoded.take(dict_array.indices)
    piece_offsets = lengths_to_offsets(pieces.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(
        ids_per_piece.offsets.take(piece_offsets), ids_per_piece.values
    )


def _round_trip(codec: Codec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, codec.decode(ids)], ["token_ids", "decoded_text"]
    )
