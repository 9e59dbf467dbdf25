"""Deduplicate text across a corpus by hashing normalised units and keeping the first occurrence of each.

Units are lines or paragraphs. A passage pasted into the middle of a line shares no complete line with its source, so
fixed-length sliding *windows* of words, one starting at each word, are used as a second kind of unit.

Shuffling one digest per word would move many times the size of the text, so windows are first compared in *runs*. Each
window selects a *seed*, a shorter n-gram within it, based only on its own words (Schleimer et al., "Winnowing", 2003).
A run is a sequence of consecutive windows that select the same seed. Since equal windows have equal seeds, a run that
matches the first run of its seed is entirely a duplicate. Windows only need to be compared individually when the runs
of a seed differ.
"""

import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    first,
    inline,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import apply_row_udf, apply_arrow_udf, lengths_to_offsets
from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.texts import SPANS_SCHEMA, merge_spans, replace_spans, sanitise_text
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import materialize

_SEPARATORS = {"line": b"\n", "paragraph": rb"\n\s*\n"}
_MAX_RANK = 2**63 - 1
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("high", "i8"),
        ("low", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("is_line", "?"),
        ("beaten", "?"),
    ]
)
_OCCURRENCES_SCHEMA = "array<struct<high: long, low: long, start: int, end: int, is_line: boolean, beaten: boolean>>"
_RUN_DTYPE = np.dtype(
    [
        ("seed", "i8"),
        ("digest", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("mixed", "?"),
        ("beaten", "?"),
    ]
)
_RUNS_SCHEMA = "array<struct<seed: long, digest: long, start: int, end: int, mixed: boolean, beaten: boolean>>"

# Window index ranges as [start, end (exclusive), is_known_duplicate].
Ranges = list[list[int]]


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text into units, which are compared by words after NFC normalisation and case folding.

    Every non-blank line or paragraph is a unit, regardless of length. Repeated passages of at least ``passage_words``
    words are removed in full; if ``passage_words`` is None, only whole lines or paragraphs are compared.
    ``anchor_gap`` is the maximum distance in words between seeds. It affects performance but never the result.
    """

    unit: Literal["line", "paragraph"] = "line"
    passage_words: int | None = 36
    anchor_gap: int = 12


def deduplicate_text(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Add ``deduped_text``, the full ``text`` with previously seen units removed, and ``removed_spans``.

    Spans are code point offsets into the original text and include trailing whitespace. ``n_repeated_lines`` counts
    the removed lines or paragraphs, and ``passage_chars`` counts the characters covered by repeated passages.

    Occurrences are ordered by the document's integer ``rank`` (``doc_id`` by default, nulls last), then by a hash of
    its id and text, then by offset. Rows with the same rank, id and text are treated as one document and get the same
    result. Null text is treated as empty. ``docs`` is scanned three times, and its other columns are preserved.
    """
    doc_rank = coalesce(
        (col("doc_id") if rank is None else rank).cast("long"), lit(_MAX_RANK)
    )
    work_df, restore_columns = stash_columns(
        docs,
        text=sanitise_text(),
        rank=doc_rank,
        owner=xxhash64("doc_id", sanitise_text()),
    )
    removals_df = (
        _find_duplicate_occurrences(work_df, units)
        .groupBy("rank", "owner")
        .agg(
            collect_set(array("start", "end", col("is_line").cast("int"))).alias(
                "spans"
            )
        )
    )
    summary = apply_row_udf(
        _summarise,
        f"removed_spans {SPANS_SCHEMA}, n_repeated_lines long, passage_chars long",
        col("spans"),
    )
    removals_df = materialize(
        removals_df.select("rank", "owner", summary.alias("removal")), "removals"
    )

    joined_df = lookup_join(work_df, removals_df, ["rank", "owner"], spread_by="owner")
    spans = coalesce("removal.removed_spans", array().cast(SPANS_SCHEMA))
    return restore_columns(
        joined_df,
        deduped_text=apply_row_udf(
            _remove_spans, "string", col("text"), spans["start"], spans["end"]
        ),
        removed_spans=spans,
        n_repeated_lines=zeroifnull("removal.n_repeated_lines"),
        passage_chars=zeroifnull("removal.passage_chars"),
    )


def _find_duplicate_occurrences(docs: DataFrame, units: UnitConfig) -> DataFrame:
    """Return every occurrence of each digest except the first.

    Duplicates found within a batch (``beaten``) are not shuffled to their digest's window partition. Even for a very
    common unit, that partition therefore has one narrow row per batch, which the window function streams through.
    Sorting makes the batches deterministic, so a retried task produces the same shuffle output as the failed one.
    """
    texts = docs.select("rank", "owner", "text")
    if units.passage_words:
        texts = lookup_join(
            texts,
            _find_candidate_ranges(texts, units),
            ["rank", "owner"],
            spread_by="owner",
        )
    else:
        texts = texts.withColumn("ranges", lit(None).cast("array<array<int>>"))
    occurrences_df = _flat_map_texts(
        texts, partial(_find_batch_occurrences, units=units), _OCCURRENCES_SCHEMA
    )
    occurrence_rank = F.rank().over(
        Window.partitionBy("high", "low", "beaten").orderBy("rank", "owner", "start")
    )
    return occurrences_df.withColumn("place", occurrence_rank).filter(
        "beaten OR place > 1"
    )


def _find_candidate_ranges(texts: DataFrame, units: UnitConfig) -> DataFrame:
    """Return each document's ``ranges`` of known or possible duplicate windows. No other window affects the result."""
    seed_window = Window.partitionBy("seed", "beaten").orderBy("rank", "owner", "start")
    full_window = seed_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_superseded = col("beaten")
    is_mixed = col("mixed")
    digest = col("digest")
    duplicates_first = (F.rank().over(seed_window) > 1) & (
        digest == first(digest).over(full_window)
    )
    runs_differ = F.max(is_mixed).over(full_window) | (
        F.min(digest).over(full_window) != F.max(digest).over(full_window)
    )
    candidates_df = (
        _flat_map_texts(texts, partial(_find_batch_runs, units=units), _RUNS_SCHEMA)
        .withColumns(
            {
                "is_copy": when(is_superseded, ~is_mixed).otherwise(duplicates_first),
                "runs_differ": runs_differ,
            }
        )
        .filter("is_copy OR runs_differ")
        .groupBy("rank", "owner")
        .agg(
            collect_set(array("start", "end", col("is_copy").cast("int"))).alias(
                "ranges"
            )
        )
    )
    return materialize(
        candidates_df.withColumn(
            "ranges", apply_row_udf(_merge_ranges, "array<array<int>>", col("ranges"))
        ),
        "ranges",
    )


def _flat_map_texts(
    texts: DataFrame, batch_fn: Callable[..., pa.Array], return_type: str
) -> DataFrame:
    """Call ``batch_fn`` with each batch's texts followed by its other columns, and explode the results into rows."""
    records = apply_arrow_udf(
        batch_fn, return_type, col("text"), *map(col, texts.drop("text").columns)
    )
    sorted_df = texts.sortWithinPartitions("rank", "owner")
    return sorted_df.select("rank", "owner", records.alias("found")).select(
        "rank", "owner", inline("found")
    )


def _find_batch_runs(
    texts: pa.Array, ranks: pa.Array, owners: pa.Array, units: UnitConfig
) -> pa.Array:
    """Return the runs of each text in a batch.

    All but the first run of each seed are flagged ``beaten`` and have their seed replaced with the document hash.
    If such a run differs from the first one, both are flagged ``mixed``.
    """
    runs_per_text = [_extract_runs(text, units) for text in texts.to_pylist()]
    counts = list(map(len, runs_per_text))
    runs = np.concatenate(runs_per_text)
    rank, doc_hash = (
        np.repeat(values.to_numpy(), counts) for values in (ranks, owners)
    )

    order = np.lexsort((doc_hash, rank))
    _, first_indices, group_ids = np.unique(
        runs["seed"][order], return_index=True, return_inverse=True
    )
    first_run = np.empty_like(order)
    first_run[order] = order[first_indices[group_ids]]
    is_superseded = first_run != np.arange(len(runs))
    differs = runs["digest"] != runs["digest"][first_run]
    runs["mixed"][differs] = runs["mixed"][first_run[differs]] = True
    runs["beaten"], runs["seed"][is_superseded] = is_superseded, doc_hash[is_superseded]
    return _to_list_array(runs, counts, ranks, owners)


def _extract_runs(text: str, units: UnitConfig) -> np.ndarray:
    words = _normalise_text(text).split()
    if len(words) < units.passage_words:
        return np.zeros(0, _RUN_DTYPE)
    gap = min(units.anchor_gap, units.passage_words)
    seed_words = units.passage_words - gap + 1
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    # Combine the hashes of each seed's first and last word to avoid ties on frequent words.
    last_hashes = word_hashes[seed_words - 1 :]
    seed_hashes = (
        (word_hashes[: len(last_hashes)] * np.uint32(0x9E3779B1) + last_hashes) >> 16
    ).astype(np.uint16)
    windows = sliding_window_view(seed_hashes, gap)
    anchors = windows.argmin(axis=1) + np.arange(len(windows))
    starts = np.flatnonzero(np.diff(anchors, prepend=-1)).tolist()
    ends = [*starts[1:], len(windows)]

    digests = b"".join(
        xxhash.xxh3_64_digest(b" ".join(words[anchor : anchor + seed_words]))
        + xxhash.xxh3_64_digest(
            b" ".join(words[start : end - 1 + units.passage_words]), 1
        )
        for anchor, start, end in zip(
            anchors[starts].tolist(), starts, ends, strict=True
        )
    )
    runs = np.zeros(len(starts), _RUN_DTYPE)
    runs["start"], runs["end"] = starts, ends
    runs["seed"], runs["digest"] = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return runs


def _find_batch_occurrences(
    texts: pa.Array,
    ranks: pa.Array,
    owners: pa.Array,
    ranges: pa.Array,
    units: UnitConfig,
) -> pa.Array:
    """Return the unit occurrences of each text in a batch.

    Known duplicates (``beaten``) have their digest replaced with the document hash to avoid skew from hot keys.
    """
    pairs = zip(texts.to_pylist(), ranges.to_pylist(), strict=True)
    units_per_text = [
        _extract_units(text, candidate_ranges or [], units)
        for text, candidate_ranges in pairs
    ]
    counts = list(map(len, units_per_text))
    occurrences = np.concatenate(units_per_text)
    rank, doc_hash = (
        np.repeat(values.to_numpy(), counts) for values in (ranks, owners)
    )

    _, group_ids, group_sizes = np.unique(
        occurrences["high"], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(group_sizes[group_ids] > 1)
    keys = np.stack(
        [
            values[candidates]
            for values in (
                occurrences["start"],
                doc_hash,
                rank,
                occurrences["low"],
                occurrences["high"],
            )
        ]
    )
    order = np.lexsort(keys)
    positions = keys[:3, order]
    digests = keys[3:, order]
    is_group_start = (digests != np.roll(digests, 1, axis=1)).any(axis=0)
    group_starts = np.maximum.accumulate(
        np.where(is_group_start, np.arange(len(order)), 0)
    )
    is_duplicate = occurrences["beaten"]
    is_duplicate[candidates[order]] |= (positions != positions[:, group_starts]).any(
        axis=0
    )
    occurrences["high"][is_duplicate], occurrences["low"][is_duplicate] = (
        doc_hash[is_duplicate],
        0,
    )
    return _to_list_array(occurrences, counts, ranks, owners)


def _to_list_array(
    records: np.ndarray, counts: list[int], ranks: pa.Array, owners: pa.Array
) -> pa.Array:
    """Group records into one list per text. Duplicate rows after the first get an empty list."""
    is_first_copy = np.zeros(len(counts), bool)
    is_first_copy[
        np.unique(
            np.stack([ranks.to_numpy(), owners.to_numpy()]), axis=1, return_index=True
        )[1]
    ] = True
    rows = pa.StructArray.from_arrays(
        [records[name].copy() for name in records.dtype.names], records.dtype.names
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts * is_first_copy),
        rows.filter(np.repeat(is_first_copy, counts)),
    )


def _normalise_text(text: str) -> bytes:
    return unicodedata.normalize("NFC", text).casefold().encode()


def _extract_units(text: str, ranges: Ranges, units: UnitConfig) -> np.ndarray:
    normalised = _normalise_text(text)
    words = normalised.split()
    code_points = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
    is_space = (code_points == 0x20) | (code_points - 0x09 <= 0x0D - 0x09)
    # Normalisation changes word lengths but not the word count, so offsets can be taken from the original text.
    offsets = [*np.flatnonzero(is_space[:-1] & ~is_space[1:]).tolist(), len(text)]

    spans = list(_iter_unit_spans(normalised, ranges, units))
    digests = b"".join(
        xxhash.xxh3_128_digest(b" ".join(words[start:end]), is_line)
        for start, end, is_line, _ in spans
    )
    occurrences = np.array(
        [(0, 0, offsets[start], offsets[end], *flags) for start, end, *flags in spans],
        _OCCURRENCE_DTYPE,
    )
    occurrences["high"], occurrences["low"] = (
        np.frombuffer(digests, np.int64).reshape(-1, 2).T
    )
    return occurrences


def _iter_unit_spans(
    normalised: bytes, ranges: Ranges, units: UnitConfig
) -> Iterator[tuple[int, int, bool, bool]]:
    """Yield (start word, exclusive end word, is line or paragraph, is known duplicate) for each unit."""
    offset = 0
    for line in re.split(_SEPARATORS[units.unit], normalised):
        n_words = len(line.split())
        if n_words:
            yield offset, offset + n_words, True, False
        offset += n_words

    for start, end, is_duplicate in ranges:
        if is_duplicate:
            yield start, end - 1 + units.passage_words, False, True
        else:
            yield from (
                (offset, offset + units.passage_words, False, False)
                for offset in range(start, end)
            )


def _merge_ranges(ranges: Ranges) -> Ranges:
    return [
        [*span, is_duplicate]
        for is_duplicate in (0, 1)
        for span in merge_spans(run[:2] for run in ranges if run[2] == is_duplicate)
    ]


def _summarise(occurrences: list[list[int]]) -> tuple:
    passages = merge_spans(
        (start, end) for start, end, is_line in occurrences if not is_line
    )
    lines = [(start, end) for start, end, is_line in occurrences if is_line]
    return (
        merge_spans([*passages, *lines]),
        len(lines),
        sum(end - start for start, end in passages),
    )


def _remove_spans(text: str, starts: list[int], ends: list[int]) -> str:
    return replace_spans(text, zip(starts, ends, strict=True), "")
