"""Align a DataFrame's columns with a table schema: by name, by position, and with defaults."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quoted


class ColumnMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match the target schema."""


def project(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return rows.selectExpr(*map(quoted, columns))


def by_name(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns by name to match ``schema``. Extra columns are dropped."""
    target_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if rows.dtypes == target_dtypes:
        return rows
    existing_cols = {name.lower() for name in rows.columns}
    if missing_cols := [
        name for name in schema.names if name.lower() not in existing_cols
    ]:
        raise ColumnMismatchError(f"missing columns: {', '.join(missing_cols)}")
    return rows.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in target_dtypes
        )
    )


def by_position(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``."""
    if len(rows.columns) != len(schema):
        raise ColumnMismatchError(
            f"expected {len(schema)} columns, found {len(rows.columns)}"
        )
    return by_name(rows.toDF(*schema.names), schema)


def with_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    existing_cols = {name.lower() for name in rows.columns}
    return rows.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name.lower() not in existing_cols
        }
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however it is used downstream.

    The optimizer inlines the expression of an ordinary column into every filter on that column. It does not
    push filters through a generator, so the value is exploded from a single-element array.
    """
    return rows.select("*", explode(array(value)).alias(name))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
