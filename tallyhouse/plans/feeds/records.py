"""Validate feed bodies and parse them into typed records.

A body must be a single strict JSON array. An element is valid if it is an object with every required key: a valid
date, a timestamp, and eight counters that are null or numeric, optionally quoted. Other keys are ignored.

A payload's elements are processed as an array column, so accepting or rejecting the whole payload needs no
shuffle, and all processing stays in the JVM. Building the expressions takes longer than parsing a
micro-batch, so they are cached per process.
"""

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    forall,
    from_json,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    posexplode,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallyhouse.functions.binding import let
from tallyhouse.functions.coercion import is_number, to_date, to_instant, to_integer
from tallyhouse.functions.strict_json import (
    allow_duplicate_keys,
    element_of,
    json_type,
    may_be_too_large,
    parse_strict,
    value_of,
)
from tallyhouse.operators.columns import with_column_evaluated_once
from tallyhouse.schemas import COUNTERS

REQUIRED_KEYS = ("txn_date", *COUNTERS, "update_date")
PAYLOAD_COLUMNS = ("payload_id", "source_id", "fetched_at")

# Read object values as strings so that quoted and unquoted numbers parse identically. A JSON null becomes null.
FIELD_MAP_TYPE = "map<string, string>"

# Healthy sources send "plain" bodies: objects with exactly the required keys, in order, and small integer counters.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_PLAIN_COUNTER = "(?:-?+(?:[1-9][0-9]{0,8}+|0)|null)"
_PLAIN_TIME = '"[-+0-9: TZ]{10,25}+"'
_PLAIN_MEMBERS = ",".join(
    f'{_JSON_WHITESPACE}"{key}":{_JSON_WHITESPACE}{_PLAIN_COUNTER if key in COUNTERS else _PLAIN_TIME}'
    for key in REQUIRED_KEYS
)
_PLAIN_OBJECT = rf"{_JSON_WHITESPACE}\{{{_PLAIN_MEMBERS}{_JSON_WHITESPACE}\}}"
_PLAIN_BODY = rf"\A{_JSON_WHITESPACE}\[{_PLAIN_OBJECT}(?:,{_PLAIN_OBJECT})*+{_JSON_WHITESPACE}\]{_JSON_WHITESPACE}\z"
_PLAIN_FIELDS = ", ".join(
    f"{key} {'int' if key in COUNTERS else 'string'}" for key in REQUIRED_KEYS
)


def with_document(payloads: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its ``shape``: 'no_body', 'not_json', 'too_large', 'not_array' or 'array'."""
    allow_duplicate_keys(payloads.sparkSession)
    document, shape = _parse_and_classify_body()
    return with_column_evaluated_once(payloads, "document", document).withColumn(
        "shape", shape
    )


def with_records(
    payloads: DataFrame, first_only: bool = False, source_tz: str = "UTC"
) -> DataFrame:
    """Add the :func:`with_document` columns and ``records``: the typed array elements, with null for invalid ones.

    Plain bodies whose records are all valid take a much cheaper fast path, which leaves ``document`` null.
    """
    allow_duplicate_keys(payloads.sparkSession)
    (document, shape), is_plain = _parse_and_classify_body(), isnotnull("_plain")
    df = with_column_evaluated_once(
        payloads, "_plain", _parse_records_fast_path(first_only, source_tz)
    )
    df = with_column_evaluated_once(df, "document", when(~is_plain, document))
    df = df.withColumn("shape", when(is_plain, "array").otherwise(shape))
    records = when(is_plain, col("_plain")).when(
        col("shape") == "array", _parse_records(first_only, source_tz)
    )
    return with_column_evaluated_once(df, "records", records).drop("_plain")


def with_rejection_reasons(payloads: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Add the :func:`with_records` columns and ``reasons``: each element's :func:`faults` as text, or null if valid."""

    def format_reason(record: Column, pos: Column) -> Column:
        errors = let(element_of(col("document"), pos, "variant"), faults)
        messages = transform(
            errors, lambda error: concat_ws(": ", error["field_name"], error["problem"])
        )
        return when(record.isNull(), array_join(messages, "; "))

    return with_records(payloads, source_tz=source_tz).withColumn(
        "reasons", transform("records", format_reason)
    )


def parse_elements(payloads: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Return one row per element with its ``pos`` and typed ``record``, or the raw value in ``refused`` if invalid."""
    invalid_elements = transform(
        "records",
        lambda record, pos: when(
            record.isNull(), element_of(col("document"), pos, "variant")
        ),
    )
    return (
        with_records(payloads, source_tz=source_tz)
        .withColumn("refused", invalid_elements)
        .selectExpr(
            *PAYLOAD_COLUMNS,
            "posexplode(arrays_zip(records, refused)) AS (pos, examined)",
        )
        .selectExpr(
            "* EXCEPT (examined)", "examined.records AS record", "examined.refused"
        )
    )


def explode_raw_elements(payloads: DataFrame) -> DataFrame:
    """Explode array bodies into one row per untyped ``element``, with its ``pos``."""
    elements = posexplode(value_of(col("document"), "array<variant>")).alias(
        "pos", "element"
    )
    return with_document(payloads).select(*PAYLOAD_COLUMNS, elements)


def faults(element: Column) -> Column:
    """Return an element's validation errors as an array of ``field_name`` and ``problem`` structs, empty if valid."""

    def classify_error(name: Column, value: Column) -> Column:
        text = value.cast("string")
        is_counter = name.isin(*COUNTERS)
        parses_to_null = (
            when(is_counter, to_integer(text).isNull())
            .when(name == "txn_date", to_date(text).isNull())
            .otherwise(to_instant(text).isNull())
        )
        return when(
            parses_to_null,
            when(value.isNull(), "missing")
            .when(is_variant_null(value), when(~is_counter, "null"))
            .when(
                is_counter & (is_number(text) | (json_type(value) == "number")),
                "out_of_range",
            )
            .otherwise("malformed"),
        )

    fields = element.try_cast("map<string, variant>")
    field_results = transform(
        lit(list(REQUIRED_KEYS)),
        lambda name: struct(
            name.alias("field_name"),
            let(fields[name], partial(classify_error, name)).alias("problem"),
        ),
    )
    not_object_error = expr("array(struct('*' AS field_name, 'not_object' AS problem))")
    return when(fields.isNull(), not_object_error).otherwise(
        F.filter(field_results, lambda f: f["problem"].isNotNull())
    )


def extract_valid_records(payloads: DataFrame, first_only: bool = False) -> DataFrame:
    """Return each valid record with its ``payload_id`` and ``pos``, even if its payload also has invalid elements."""
    exploded = with_records(payloads, first_only).selectExpr(
        "*", "posexplode(records) AS (pos, record)"
    )
    return to_daily_rows(exploded.filter("record IS NOT NULL"), "payload_id", "pos")


def to_daily_rows(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Flatten ``record`` into the daily table's columns, preceded by ``leading_columns``."""
    return df.selectExpr(
        *leading_columns,
        "source_id",
        "record.txn_date",
        *(f"record.counters[{i}] AS {name}" for i, name in enumerate(COUNTERS)),
        "record.updated_dt",
        "fetched_at AS data_updated_dt",
    )


@cache
def _parse_and_classify_body() -> tuple[Column, Column]:
    body = col("body")
    shape = (
        when(body.isNull(), "no_body")
        .when(
            isnull("document"),
            when(may_be_too_large(body), "too_large").otherwise("not_json"),
        )
        .when(body.rlike(r"\A\s*\["), "array")
        .otherwise("not_array")
    )
    return parse_strict(body), shape


@cache
def _parse_records_fast_path(first_only: bool, source_tz: str) -> Column:
    """Return a plain body's records if all are valid, else null. Spark's lenient parser is exact for plain bodies."""

    def to_record(fields: Column) -> Column:
        return struct(
            to_date(fields["txn_date"]).alias("txn_date"),
            array(*(fields[name] for name in COUNTERS)).alias("counters"),
            to_instant(fields["update_date"], source_tz).alias("updated_dt"),
        )

    body = col("body")
    json_text = concat(substring_index(body, "}", 1), lit("}]")) if first_only else body
    parsed = transform(
        from_json(
            when(body.rlike(_PLAIN_BODY), json_text), f"array<struct<{_PLAIN_FIELDS}>>"
        ),
        to_record,
    )
    return let(
        parsed, lambda records: when(forall(records, _has_required_dates), records)
    )


@cache
def _parse_records(first_only: bool, source_tz: str) -> Column:
    document = col("document")
    if first_only:
        first = array_compact(array(element_of(document, lit(0), "variant")))
        objects = first.try_cast(f"array<{FIELD_MAP_TYPE}>")
    else:
        objects = value_of(document, f"array<{FIELD_MAP_TYPE}>")
    return transform(objects, lambda fields: _parse_record(fields, source_tz))


def _parse_record(fields: Column, source_tz: str) -> Column:
    """Parse an element into a struct of ``txn_date``, ``counters`` and ``updated_dt``, or null if it is invalid."""
    raw_counters = array(*(fields[name] for name in COUNTERS))
    parsed = struct(
        to_date(fields["txn_date"]).alias("txn_date"),
        transform(raw_counters, lambda text: to_integer(text)).alias("counters"),
        let(fields["update_date"], lambda text: to_instant(text, source_tz)).alias(
            "updated_dt"
        ),
    )

    def is_invalid_counter(name: Column, counter: Column) -> Column:
        return counter.isNull() & (
            fields[name].isNotNull() | ~map_contains_key(fields, name)
        )

    def null_if_invalid(record: Column) -> Column:
        invalid_flags = zip_with(
            lit(list(COUNTERS)), record["counters"], is_invalid_counter
        )
        return when(
            _has_required_dates(record) & ~array_contains(invalid_flags, True), record
        )

    return let(parsed, null_if_invalid)


def _has_required_dates(record: Column) -> Column:
    return record["txn_date"].isNotNull() & record["updated_dt"].isNotNull()
