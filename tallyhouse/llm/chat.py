"""Build training text from chat event logs: replay each message's events, render the messages, and digest the output.

An event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a ``seq`` that orders the message's events,
a ``kind``, a ``role`` and a ``text``:

- ``message``, ``edit`` and ``regenerate`` replace the message's text, and may set its role;
- ``delta`` appends to the text;
- ``delete`` removes the message, until an event of the first three kinds restores it.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    floor,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.texts import SPANS_SCHEMA, Span

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
# Events are numerous and small, so each kind is encoded as its 1-based position in this list to reduce shuffle size.
_EVENT_KINDS = ["delete", "delta", "edit", "message", "regenerate"]
_DELETE, _DELTA, *_RESTARTING = range(1, len(_EVENT_KINDS) + 1)
_BATCH_ROWS, _BATCH_CHARS = 10_000, 4 << 20

_PARTS_SCHEMA = f"conv_id long, block long, part int, is_whole boolean, formatted string, loss_spans {SPANS_SCHEMA}"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, formatted_chars long"
_DIGEST_OR_PENDING_SCHEMA = f"""conv_id long, digest struct<{_DIGEST_SCHEMA}>,
    waiting struct<block long, part int, formatted string, loss_spans {SPANS_SCHEMA}>"""


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    block_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render the final messages of each conversation as ``formatted`` text, with the ``loss_spans`` of ``loss_role``.

    A typical conversation produces one row, flagged ``is_whole``. A very large one is distributed across tasks, one
    ``block`` per ``block_turns`` turns, and a block starts a new ``part`` at the next message boundary whenever
    ``part_chars`` is reached. To get the full text, concatenate its rows ordered by block (nulls last) and part.

    Messages are ordered by turn (nulls last) and ``message_id``, which may be of any sortable type. A null ``conv_id``
    or ``message_id`` is a valid key, a null text or role is treated as empty, and events of unknown kinds are ignored.
    Identical events are deduplicated; other ties on ``seq`` (nulls first) are broken by kind, role and text. A
    conversation with no messages produces no row. Other columns are ignored.
    """
    events_df = events.select(
        col("conv_id").cast("long"),
        floor(col("turn") / block_turns).cast("long").alias("block"),
        col("turn").cast("long"),
        "message_id",
        col("seq").cast("long"),
        array_position(lit(_EVENT_KINDS), col("kind").cast("string")).alias("kind"),
        *(
            make_valid_utf8(col(name).cast("string")).alias(name)
            for name in ("role", "text")
        ),
    ).where("kind > 0")
    sort_cols = [
        "conv_id",
        asc_nulls_last("block"),
        isnotnull("kind"),
        asc_nulls_last("turn"),
        *events_df.columns[3:],
    ]
    # A marker row with a null kind sorts first in block 0 and signals that the conversation has other blocks.
    other_blocks_df = events.where(
        col("turn").isNull() | (col("turn") < 0) | (col("turn") >= block_turns)
    )
    markers_df = other_blocks_df.selectExpr(
        "bigint(conv_id) AS conv_id", "0L AS block"
    ).distinct()
    marked_df = events_df.unionByName(markers_df, allowMissingColumns=True)
    render = partial(_render_blocks, loss_role=loss_role, part_chars=part_chars)
    return _map_partitions(
        marked_df.repartition("conv_id", "block").sortWithinPartitions(*sort_cols),
        render,
        _PARTS_SCHEMA,
    )


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute digests of the training text produced by :func:`format_conversations`, one row per conversation.

    ``turns_sha256`` hashes each parsed turn as role, newline, text, newline. ``loss_sha256`` and ``loss_chars`` cover
    the unescaped text under the loss mask. ``parts`` is read once. Whole conversations are hashed map-side, so only
    their digests are shuffled. Hashing is sequential, so the parts of a split conversation stream through a single
    task, in constant memory.
    """
    partial_df = _map_partitions(
        parts.select(StructType.fromDDL(_PARTS_SCHEMA).names),
        _digest_whole_conversations,
        _DIGEST_OR_PENDING_SCHEMA,
    )
    sort_cols = "conv_id", asc_nulls_last("waiting.block"), "waiting.part"
    digests_df = _map_partitions(
        partial_df.repartition("conv_id").sortWithinPartitions(*sort_cols),
        _digest_split_conversations,
        f"conv_id long, {_DIGEST_SCHEMA}",
    )
    return digests_df.withColumns(
        {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )


def escape(text: str) -> str:
    """Insert an extra backslash between every ``<`` and ``|``, so that the text cannot contain a control token."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def _resolve_final_messages(events: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    """Replay sorted events and yield the final role and text of each message that is not deleted."""
    for _, message_events in groupby(events, itemgetter(2, 3)):
        current_role, chunks, is_deleted = None, [], False
        for (*_, kind, role, text), _ in groupby(message_events):
            if kind in _RESTARTING:
                current_role = role or current_role
                chunks = [text or ""]
                is_deleted = False
            elif kind == _DELTA:
                current_role = current_role or role
                chunks.append(text or "")
            elif kind == _DELETE:
                is_deleted = True
        if chunks and not is_deleted:
            yield current_role or "", "".join(chunks)


def _render(
    messages: Iterable[tuple[str, str]], loss_role: str, part_chars: int
) -> Iterator[tuple[str, list[Span]]]:
    turns, spans, length = [], [], 0
    for role, text in messages:
        header = f"{TURN_START}{quote(role)}\n"
        body = escape(text)
        if role == loss_role:
            spans.append((length + len(header), length + len(header) + len(body)))
        turns.append(header + body + TURN_END)
        length += len(turns[-1])
        if length >= part_chars:
            yield "".join(turns), spans
            turns, spans, length = [], [], 0
    if turns:
        yield "".join(turns), spans


def _render_blocks(
    events: Iterable[tuple], loss_role: str, part_chars: int
) -> Iterator[tuple]:
    for (conv_id, block), block_events in groupby(events, itemgetter(0, 1)):
        *_, first_kind, _, _ = first_event = next(block_events)
        messages = _resolve_final_messages(chain([first_event], block_events))
        for part, (formatted, spans) in enumerate(
            _render(messages, loss_role, part_chars)
        ):
            is_whole = (
                block == part == 0
                and first_kind is not None
                and len(formatted) < part_chars
            )
            yield conv_id, block, part, is_whole, formatted, spans


def _digest_whole_conversations(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, block, part, is_whole, formatted, spans in parts:
        part_record = {
            "block": block,
            "part": part,
            "formatted": formatted,
            "loss_spans": spans,
        }
        yield (
            (conv_id, _compute_digest([part_record]), None)
            if is_whole
            else (conv_id, None, part_record)
        )


def _digest_split_conversations(rows: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, digest), conv_rows in groupby(rows, itemgetter(0, 1)):
        yield conv_id, *(
            digest.values()
            if digest
            else _compute_digest(map(itemgetter(2), conv_rows))
        )


def _compute_digest(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for formatted, spans in map(itemgetter("formatted", "loss_spans"), parts):
        for role, text in _TURN_PATTERN.findall(formatted):
            turns_hash.update(f"{unquote(role)}\n{unescape(text)}\n".encode())
            n_turns += 1
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return n_turns, turns_hash.digest(), loss_chars, loss_hash.digest(), formatted_chars


def _map_partitions(
    rows: DataFrame,
    func: Callable[[Iterable[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply a generator function to each partition's rows, holding one bounded batch in memory at a time."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))
    return rows.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema),
        output_schema,
    )


def _count_chars(values: Iterable[object]) -> int:
    nested = (
        value.values() if isinstance(value, dict) else [value] for value in values
    )
    return sum(
        len(value) for value in chain.from_iterable(nested) if isinstance(value, str)
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += _count_chars(row)
        if len(buffer) >= _BATCH_ROWS or buffered_chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
