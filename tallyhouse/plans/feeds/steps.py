"""Individual feed loader steps that run against a single data folder, for tracing the lineage of loaded values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_keys,
)

from tallyhouse.functions.coercion import to_date, to_instant, to_integer
from tallyhouse.functions.strict_json import json_type
from tallyhouse.plans.daily.table import open_daily
from tallyhouse.plans.feeds import load, records
from tallyhouse.schemas import COUNTERS
from tallyhouse.sources.data_folder import read_table, table_path, create_working_copy
from tallyhouse.sources.workspace import scratch_path


def feed_body_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each body as missing, invalid JSON, too large, non-array JSON or an array."""
    return records.with_document(_read_payloads(spark, data_dir)).select(
        "payload_id", "shape"
    )


def feed_element_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and JSON type of each array element."""
    return _read_elements(spark, data_dir).select(
        "payload_id", "pos", json_type(col("element")).alias("json_type")
    )


def feed_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required keys missing from each object. A key with a JSON null value counts as present."""
    missing_keys = array_except(
        lit(list(records.REQUIRED_KEYS)), map_keys(_element_as_map())
    )
    return _read_elements(spark, data_dir).select(
        "payload_id", "pos", explode(missing_keys).alias("field_name")
    )


def feed_counter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each parsed counter value; parse failures are counted under a null ``value``."""
    return _count_parsed_values(_read_elements(spark, data_dir), COUNTERS, to_integer)


def feed_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each parsed ``txn_date``; parse failures are counted under a null ``value``."""
    return _count_parsed_values(_read_elements(spark, data_dir), ["txn_date"], to_date)


def feed_time_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each parsed ``update_date``; parse failures are counted under a null ``value``."""
    return _count_parsed_values(
        _read_elements(spark, data_dir), ["update_date"], to_instant
    )


def feed_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid elements as typed records with the daily table's column names."""
    return records.extract_valid_records(_read_payloads(spark, data_dir))


def feed_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first element of each payload if it is valid, ignoring later elements."""
    return records.extract_valid_records(
        _read_payloads(spark, data_dir), first_only=True
    )


def feed_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id a load would assign to each record, linking stored rows to their payloads."""
    daily = open_daily(spark, create_working_copy(spark, data_dir, "daily_stats"))
    payloads = read_table(spark, data_dir, "feed_payloads")
    rejected_path = scratch_path(spark, "rejected")
    return load.append_payloads(daily, payloads, rejected_path).select(
        "payload_id", "pos", "id"
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.read_payloads(spark, table_path(data_dir, "feed_payloads"))


def _read_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.explode_raw_elements(_read_payloads(spark, data_dir))


def _element_as_map() -> Column:
    return col("element").try_cast(records.FIELD_MAP_TYPE)


def _count_parsed_values(
    elements: DataFrame, keys: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    fields = elements.select(explode(_element_as_map()).alias("field_name", "text"))
    non_null_fields = fields.filter(col("field_name").isin(*keys) & isnotnull("text"))
    return non_null_fields.groupBy(
        "field_name", convert(col("text")).alias("value")
    ).agg(count("*").alias("fields"))
