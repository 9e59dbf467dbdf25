"""Read and write headerless, delimited UTF-8 text, mapping fields to columns by position.

Quoting follows RFC 4180. Records end in LF or CRLF, and line breaks inside quotes are preserved. An empty
field is null and ``""`` is an empty string; whitespace is not trimmed.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.binding import let
from tallyhouse.operators.columns import (
    ColumnMismatchError,
    by_position,
    with_column_evaluated_once,
)
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.sources.workspace import materialize

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_SCHEMA_MISMATCH_MESSAGE = "a record does not fit the columns"
_SPLIT_KEYS = ("file", "split")
_BATCH_SIZE = "spark.sql.inMemoryColumnarStorage.batchSize"
_LINES_PER_BATCH = 256


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write a DataFrame to a new folder so that it round-trips exactly through :func:`read_delimited`."""
    df.write.options(**_CSV_OPTIONS, sep=delimiter).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    delimiter: str = ",",
    exit_stack: ExitStack | None = None,
) -> DataFrame:
    """Read delimited files with ``schema``, splitting large files across tasks.

    Spark's multiline CSV reader uses one task per file, and cannot distinguish a CR that ends a record from one inside
    a value. Finding record boundaries takes two passes. If ``exit_stack`` is given, both passes share a single scan,
    which is persisted to executor disk until the stack closes.
    """
    lines = _read_lines(spark, path, delimiter, len(schema))
    if exit_stack is not None:
        exit_stack.enter_context(_persist_on_disk(lines))

    delimiter_pattern = rf"\Q{delimiter}\E"
    field_pattern = rf'\G("(?:[^"]++|"")*+"|[^"]*?){delimiter_pattern}'

    def validate_and_unquote(fields: Column) -> Column:
        is_valid = (size(fields) == len(schema)) & (
            array_join(fields, delimiter) == col("record")
        )
        return when(is_valid, transform(fields, _unquote)).otherwise(
            raise_error(_SCHEMA_MISMATCH_MESSAGE)
        )

    def cast_field(i: int) -> Column:
        text = col("texts")[i]
        return when(
            text.isNotNull(),
            coalesce(
                text.try_cast(schema[i].dataType), raise_error(_SCHEMA_MISMATCH_MESSAGE)
            ),
        )

    fields = regexp_extract_all(concat("record", lit(delimiter)), lit(field_pattern), 1)
    parsed_df = with_column_evaluated_once(
        _assemble_records(lines), "texts", let(fields, validate_and_unquote)
    )
    return by_position(parsed_df.select(*map(cast_field, range(len(schema)))), schema)


def load_delimited(
    source_path: str, table: VersionedTable, delimiter: str = ","
) -> DataFrame:
    """Overwrite the table from delimited files, creating it if absent, and return its new contents.

    Columns are matched by position and the overwrite is atomic. A record with the wrong number of fields, a stray quote
    or a field of the wrong type raises :class:`ColumnMismatchError` and leaves the table unchanged.
    """
    table.create_if_absent()
    try:
        with ExitStack() as exit_stack:
            table.replace(
                read_delimited(
                    table.spark, source_path, table.schema, delimiter, exit_stack
                )
            )
    except (Py4JJavaError, PySparkException) as error:
        if _SCHEMA_MISMATCH_MESSAGE not in str(error):
            raise
        raise ColumnMismatchError(
            f"{source_path} does not hold the table's {len(table.schema)} columns"
        ) from error
    return table.read()


def _read_lines(
    spark: SparkSession, path: str, delimiter: str, num_columns: int
) -> DataFrame:
    """Read each ``line`` with its position, its quote parity (``odd``) and whether it looks like a complete record."""
    quote_parity = _count_occurrences("value", '"') % 2
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        quote_parity.alias("odd"),
        (
            (quote_parity == 0)
            & (_count_occurrences("value", delimiter) >= num_columns - 1)
        ).alias("looks_whole"),
        col("value").alias("line"),
    )


@contextmanager
def _persist_on_disk(lines: DataFrame) -> Iterator[None]:
    """Persist the lines in small batches, since a task holds a whole batch in memory and lines can be long."""
    conf = lines.sparkSession.conf
    original_batch_size = conf.get(_BATCH_SIZE)
    conf.set(_BATCH_SIZE, _LINES_PER_BATCH)
    try:
        lines.persist(StorageLevel.DISK_ONLY)
        yield
    finally:
        conf.set(_BATCH_SIZE, original_batch_size)
        lines.unpersist()


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into one row per ``record``, without the line terminator.

    A multiline record spans from one line with an odd quote count to the next. Lines that look complete are
    shuffled only in splits where :func:`_summarize_splits` shows that one of them is inside a multiline record.
    """
    summary_df = materialize(_summarize_splits(lines), "outline")
    offsets_df = materialize(_compute_split_offsets(summary_df), "splits")
    counted_df = _with_prior_odd_line_count(summary_df, offsets_df)
    ambiguous_df = _find_ambiguous_splits(counted_df)

    is_single_line = expr("odd = 0 AND odd_before % 2 = 0")
    if ambiguous_df.isEmpty():
        complete_df = lines.filter("looks_whole").select("line")
        fragments_df = counted_df.filter("NOT looks_whole")
    else:
        flagged_df = lookup_join(
            lines, materialize(ambiguous_df, "doubtful"), _SPLIT_KEYS, spread_by="place"
        )
        is_complete = expr("looks_whole AND is_doubtful IS NULL")
        counted_df = _with_prior_odd_line_count(
            flagged_df.filter(~is_complete), offsets_df
        )
        complete_df = (
            flagged_df.filter(is_complete)
            .select("line")
            .union(counted_df.filter(is_single_line).select("line"))
        )
        fragments_df = counted_df.filter(~is_single_line)

    assembled_df = fragments_df.groupBy(
        "file", expr("odd_before DIV 2"), when(is_single_line, col("place"))
    ).agg(
        expr(
            r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n') AS line"
        )
    )
    record_expr = (
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    return (
        complete_df.union(assembled_df.select("line"))
        .selectExpr(record_expr)
        .filter("record <> ''")
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Keep the lines that look incomplete, and collapse the rest into one row per split with a null ``line``."""
    fragment_pos, fragment_line = (
        when(~col("looks_whole"), col(name)) for name in ("place", "line")
    )
    return (
        lines.groupBy(
            *_SPLIT_KEYS,
            "looks_whole",
            "odd",
            fragment_pos.alias("own_place"),
            fragment_line.alias("line"),
        )
        .agg(F.min("place").alias("place"), F.max("place").alias("last_place"))
        .drop("own_place")
    )


def _compute_split_offsets(summary_df: DataFrame) -> DataFrame:
    """Compute each split's exclusive end position and the number of odd-parity lines in its file's earlier splits."""
    splits_df = summary_df.groupBy(*_SPLIT_KEYS).agg(
        expr("sum(odd) AS odd"), expr("max(last_place) + 1 AS split_end")
    )
    prior_odd_count = F.sum("odd").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("odd")
    return splits_df.select(
        *_SPLIT_KEYS, prior_odd_count.alias("odd_in_earlier_splits"), "split_end"
    )


def _with_prior_odd_line_count(lines: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add the number of preceding odd-parity lines in the file. Window partitions never exceed one split."""
    prior_odd_count = F.sum("odd").over(
        _split_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return lookup_join(lines, offsets_df, _SPLIT_KEYS, spread_by="place").withColumn(
        "odd_before", col("odd_in_earlier_splits") + zeroifnull(prior_odd_count)
    )


def _find_ambiguous_splits(summary_df: DataFrame) -> DataFrame:
    """Find splits where part of a value looks like a record, i.e. the summary omits a line inside an open quote."""
    next_pos = coalesce(lead("place").over(_split_window()), "split_end")
    return (
        summary_df.withColumn(
            "skips", col("looks_whole") | (next_pos > col("place") + 1)
        )
        .filter("skips AND (odd_before + odd) % 2 = 1")
        .selectExpr(*_SPLIT_KEYS, "true AS is_doubtful")
        .distinct()
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEYS).orderBy("place")


def _count_occurrences(column: str, substring: str) -> Column:
    removed_bytes = octet_length(column) - octet_length(
        replace(column, lit(substring), lit(""))
    )
    return (removed_bytes / len(substring.encode())).cast("int")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
