"""Strict RFC 8259 JSON parsing on top of Spark's variant type."""

import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    expr,
    format_string,
    from_json,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha2,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.functions.binding import let
from tallyhouse.functions.coercion import truncate_number, is_number

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
# Tokenizes any text losslessly. A malformed string consumes the rest of the input.
_TOKEN = rf'{_STRING}|"(?s:.*)|[-0-9][-+.0-9eE]*|[\[\]{{}}]|[^-0-9"\[\]{{}}]+'

# Spark parser limits: digits a double preserves, key length, nesting depth, and input bytes guaranteed to fit.
_EXACT_DIGITS = 15
_LONGEST_KEY = 50_000
_DEEPEST = 1000
_SAFE_BYTES = 16 << 20
_LEVELS_KEPT = 100
# This regex runs on every body. Java matches it about twice as fast without a range or a quantifier.
_LONG_NUMBER = "[0123456789.]" * (_EXACT_DIGITS + 1)

# Maps each Spark type that a parsed value can have to its JSON type.
_JSON_TYPES = {
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate object key instead of rejecting the whole document.

    Spark exposes this only as a session setting. It does not affect documents without duplicate keys.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(text: Column) -> Column:
    """Parse exactly one JSON value into a document for :func:`value_of` and :func:`element_of`, or return null.

    Spark's parser rounds long numbers, and rejects very long tokens and very deep nesting. The rare input with any of
    these is shortened first, preserving its validity and every integer, date and timestamp in it.
    """

    def try_parse(document: Column, attempt: Column) -> Column:
        has_long_number = text.rlike(_LONG_NUMBER)
        raw_text = when(~has_long_number, text)
        may_exceed_limits = (octet_length(text) > _LONGEST_KEY) | (
            regexp_count(text, lit(r"[\[{]")) >= _DEEPEST
        )
        shortened_text = when(
            has_long_number | may_exceed_limits, _fit_parser_limits(text)
        )
        return coalesce(
            document,
            let(
                when(attempt == 1, raw_text).otherwise(shortened_text),
                _parse_with_sentinel,
            ),
        )

    return aggregate(lit([1, 2]), lit(None).cast("variant"), try_parse)


def may_be_too_large(text: Column) -> Column:
    """Check whether text that failed to parse is well-formed JSON that may exceed the 128 MiB variant limit."""
    return (octet_length(text) > _SAFE_BYTES) & _is_well_formed(text, levels=2**31 - 1)


def raw_array_elements(json_array: Column) -> Column:
    """Split a valid JSON array into the raw text of its elements. This is a Python UDF, so use it on few rows."""

    @arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_array(text or "") for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    return split(json_array)


def value_of(document: Column, data_type: str) -> Column:
    """Extract the document's value as ``data_type``, with null for any part that cannot be cast."""
    return try_variant_get(document, "$[0]", data_type)


def element_of(document: Column, pos: Column, data_type: str) -> Column:
    """Return the element at ``pos`` of an array document, or null if there is no such element."""
    return try_variant_get(
        document, concat(lit("$[0]["), pos.cast("string"), lit("]")), data_type
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    spark_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    map_entries = ", ".join(
        f"'{spark_name}', '{json_name}'"
        for spark_name, json_name in _JSON_TYPES.items()
    )
    return try_element_at(expr(f"map({map_entries})"), spark_type)


def _parse_with_sentinel(text: Column) -> Column:
    """Parse JSON and reject content after the first value, which Spark's parser would ignore.

    The text is parsed as ``[text, hash of text]``: the hash is the second element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return let(
        parsed,
        lambda pair: when(try_variant_get(pair, "$[1]", "bigint") == sentinel, pair),
    )


def _is_well_formed(text: Column, levels: int) -> Column:
    """Check that Spark's streaming parser can skip the text, without materializing it, within ``levels`` of nesting."""
    options = {
        "maxNestingDepth": str(levels),
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    wrapped = concat(lit('{"skipped":'), text, lit(',"reached":true}'))
    return from_json(wrapped, "reached boolean", options)["reached"].isNotNull()


def _fit_parser_limits(text: Column) -> Column:
    def join_tokens(tokens: Column) -> Column:
        json_text = array_join(tokens, "")
        is_too_deep = ~_is_well_formed(json_text, _DEEPEST) & _is_well_formed(
            json_text, levels=2**31 - 1
        )
        return when(is_too_deep, _truncate_nesting(tokens)).otherwise(json_text)

    return let(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), _shorten_token), join_tokens
    )


def _shorten_token(token: Column) -> Column:
    """Truncate long numbers, preserving how they round. Very long strings are truncated if numeric, else hashed."""

    def build_replacement(unquoted: Column) -> Column:
        truncated = when(is_number(unquoted), truncate_number(unquoted, _EXACT_DIGITS))
        is_long_string = (octet_length(unquoted) > _LONGEST_KEY) & token.rlike(
            rf"\A{_STRING}\z"
        )
        quoted = format_string('"%s"', coalesce(truncated, sha2(unquoted, 256)))
        return when(is_long_string, quoted).when(unquoted == token, truncated)

    unquoted = regexp_replace(token, r'\A"|"\z', "")
    return coalesce(
        when(octet_length(token) > _EXACT_DIGITS, let(unquoted, build_replacement)),
        token,
    )


def _truncate_nesting(tokens: Column) -> Column:
    """Join the tokens, dropping the contents of deeply nested arrays and objects."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] - token.isin("]", "}").cast("int")
        output_text = when(depth <= _LEVELS_KEPT, concat(acc["text"], token)).otherwise(
            acc["text"]
        )
        return struct(
            (depth + token.isin("[", "{").cast("int")).alias("depth"),
            output_text.alias("text"),
        )

    return aggregate(tokens, expr("struct(0 AS depth, '' AS text)"), append_token)[
        "text"
    ]


def _split_array(text: str) -> list[str]:
    elements, depth, start = [], 0, 0
    for token in re.finditer(rf"{_STRING}|[][{{}},]", text):
        depth += token[0] in ("[", "{")
        if depth == 1 and token[0] in ("[", ",", "]"):
            elements.append(text[start : token.start()].strip(" \t\r\n"))
            start = token.end()
        depth -= token[0] in ("]", "}")
    return [element for element in elements if element]
