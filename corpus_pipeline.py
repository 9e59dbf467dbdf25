"""Five-stage pipeline that turns raw documents into token ids for training.

Every stage takes a session, the previous stage's output, and the data directory. Its result is materialized
as Parquet in the shared directory, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, length, size, when

from tallyhouse.llm import bpe, language_id, mixing, secret_scan, simhash
from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.queries import MAX_BIT_DISTANCE, MIX_CONFIG, SHINGLE_WORDS
from tallyhouse.llm.tables import load_corpus_codec, read_corpus_table
from tallyhouse.llm.texts import word_count
from tallyhouse.session import build_session
from tallyhouse.sources.parquet import repartition_if_needed
from tallyhouse.sources.workspace import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mostly in one of the languages learned from ``lang``.

    A null ``lang`` is filled with the prediction. If there are no labeled documents to train on, all rows are kept.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs
    work_df, restore = stash_columns(
        repartition_if_needed(docs, "doc_id"), text=col("text"), lang=col("lang")
    )
    identified_df = language_id.with_languages(work_df, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return restore(identified_df, lang=coalesce("lang", "lang_pred"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Texts without words form one cluster."""
    work_df, restore = stash_columns(
        repartition_if_needed(docs, "doc_id"), doc_id=col("doc_id"), text=col("text")
    )
    fingerprinted_df = simhash.with_fingerprints(work_df, SHINGLE_WORDS).drop("text")
    return restore(
        simhash.with_components(fingerprinted_df, MAX_BIT_DISTANCE).filter("kept")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Other rows, including null texts, are unchanged."""
    work_df, restore = stash_columns(
        docs, text=col("text").cast("string"), n_chars=col("n_chars").cast("long")
    )
    is_clean = size("secrets") == 0
    return restore(
        secret_scan.with_secrets(work_df),
        text=when(is_clean, col("text")).otherwise(col("redacted_text")),
        n_chars=when(is_clean, col("n_chars")).otherwise(length("redacted_text")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source, including null, has its target share of words."""
    return mixing.mix(docs, array("source"), word_count(), MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add digests of the token ids and the decoded text."""
    texts_df = repartition_if_needed(
        docs.select("doc_id", "text", "lang", "source"), "doc_id"
    )
    encoded_df = bpe.with_token_ids(texts_df, load_corpus_codec(), decoded=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", *bpe.digest_columns()
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory. An empty table gives an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_path", help="a new folder for the encoded corpus")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
