"""Text conventions and helpers shared by all operators.

A *word* is a run of characters other than U+0020 and U+0009 to U+000D, matching ``bytes.split`` on UTF-8.
A *span* is a start and an exclusive end, given as zero-based code point offsets.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tallyhouse.llm.batches import apply_row_udf

WHITESPACE_BYTES = b" \t\n\v\f\r"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

Span = tuple[int, int]


def sanitise_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def word_count(column: str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return apply_row_udf(
        lambda data: len(data.split()), "long", sanitise_text(column).cast("binary")
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[Span], replacement: str) -> str:
    """Merge the spans, then replace each one in the text with ``replacement``."""
    offsets = [
        0,
        *(offset for span in merge_spans(spans) for offset in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )
