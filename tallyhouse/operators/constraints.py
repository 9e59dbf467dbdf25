"""Validate table constraints on DataFrames, since Parquet does not enforce any."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.text import quoted, exceeds_width


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of the target table."""


@dataclass(frozen=True)
class Rule:
    """A row-level constraint, violated where ``broken_when`` is true. A null condition is not a violation."""

    name: str
    broken_when: Column
    column: str | None = None


def not_null(name: str, column: str) -> Rule:
    """Build a rule requiring the column to be non-null."""
    return Rule(name, isnull(column), column)


def max_width(name: str, column: str, width: int) -> Rule:
    """Build a rule requiring the text to fit a fixed-width column."""
    return Rule(name, exceeds_width(column, width), column)


def fits_type(name: str, column: str, data_type: str) -> Rule:
    """Build a rule requiring the value to be within the range of a narrower type."""
    quoted_col = quoted(column)
    return Rule(
        name,
        expr(
            f"{quoted_col} IS NOT NULL AND try_cast({quoted_col} AS {data_type}) IS NULL"
        ),
        column,
    )


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true where a row violates at least one rule."""
    return reduce(operator.or_, (rule.broken_when for rule in rules)).eqNullSafe(True)


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return an array column with the names of the rules that each row violates."""
    return array_compact(array(*(when(rule.broken_when, rule.name) for rule in rules)))


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per violated ``rule``, with the invalid value as a string in ``bad_value``."""
    rule_results = (
        struct(
            lit(rule.name).alias("rule"),
            (col(rule.column) if rule.column else lit(None))
            .cast("string")
            .alias("bad_value"),
            rule.broken_when.alias("_broken"),
        )
        for rule in rules
    )
    invalid_df = df.filter(violates_any(rules))
    return (
        invalid_df.select("*", inline(array(*rule_results)))
        .filter("_broken")
        .drop("_broken")
    )


def violation_counts(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count the violating rows in each group, with one column per rule."""
    return df.groupBy(*by).agg(
        *(count_if(rule.broken_when).alias(rule.name) for rule in rules)
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their count in ``occurrences``."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def enforce_constraints(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise :class:`ConstraintViolation` if any row violates a rule."""
    counts = violation_counts(df.filter(violates_any(rules)), rules).first().asDict()
    if violations := [
        f"{name} ({count} rows)" for name, count in counts.items() if count
    ]:
        raise ConstraintViolation(f"broken constraints: {', '.join(violations)}")


def enforce_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`ConstraintViolation` if a key contains a null or is duplicated."""
    has_null_key = violates_any([not_null(name, name) for name in key])
    invalid_key = (
        df.groupBy(*key).count().filter((col("count") > 1) | has_null_key).first()
    )
    if invalid_key is not None:
        raise ConstraintViolation(f"null or repeated key: {invalid_key.asDict()}")
