"""Tests that operators are unaffected by column name collisions and task retries."""

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import (
    quality,
)
from tallyhouse.llm.batches import apply_arrow_udf
from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.texts import sanitise_text, word_count
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import make_documents


def apply_quality_verdicts(docs_df):
    counts_df = quality.with_counts(docs_df)
    return quality.with_verdicts(
        counts_df, quality.calibrate(counts_df, docs_df.withColumn("quality", lit(1)))
    )


def test_stash_columns_preserves_columns_with_duplicate_names(spark):
    working_df, restore_columns = stash_columns(
        spark.sql("SELECT 1 AS a, 2 AS b, 3 AS a"), a=col("b") * 10
    )
    result = restore_columns(working_df, b=col("a"))
    assert (result.columns, tuple(result.first())) == (["a", "b", "a"], (1, 20, 3))


def test_arrow_udf_slices_cover_every_row_in_order(spark):
    docs_df = make_documents(
        spark, ["x" * (n % 9) for n in range(200)] + [None, "y" * 500]
    )
    assert to_sorted_tuples(
        docs_df.select(
            "doc_id",
            apply_arrow_udf(lambda texts: texts, "string", col("text"), size=10),
        )
    ) == to_sorted_tuples(docs_df.select("doc_id", "text"))


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Deliberately corrupted for the test.
    docs_df = spark.sql("SELECT CAST(X'61FF2062' AS string) AS text")
    assert tuple(docs_df.select(sanitise_text(), word_count()).first()) == (
        "a\ufffd b",
        2,
    )
