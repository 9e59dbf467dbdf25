"""Queries that run each operator on its full input table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, crc32, length, lit, lower, lpad

from tallyhouse.llm import (
    bpe,
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    quality,
    sharding,
    simhash,
)
from tallyhouse.llm.tables import load_corpus_codec, read_corpus_table
from tallyhouse.llm.texts import word_count
from tallyhouse.sources.parquet import repartition_if_needed
from tallyhouse.sources.workspace import materialize

SHARDS = 24
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_COSINE = 0.93
MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), budget=1.0, max_epochs=3)

_RECORD_HEADER_BYTES = 8


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality filter result, calibrated to at most 5% false rejections per language."""
    counts_df = materialize(
        quality.with_counts(_read_documents(spark, data_dir, "lang")).drop("text"),
        "counted",
    )
    cutoffs_df = quality.calibrate(
        counts_df, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.with_verdicts(counts_df, cutoffs_df).drop(
        "lang", "n_lines", "n_capitals"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned after adding one more shard."""
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    records_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.with_shards(
        records_df, sharding.even_tree(SHARDS), ties=["size", "text_crc32"]
    )
    return sharded_df.withColumn(
        "grown_shard",
        sharding.assign_shard(col("doc_id"), sharding.even_tree(SHARDS + 1)),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint, its near-duplicate cluster, and whether to keep it."""
    fingerprints_df = simhash.with_fingerprints(
        _read_documents(spark, data_dir), SHINGLE_WORDS
    ).drop("text")
    components_df = simhash.with_components(fingerprints_df, MAX_BIT_DISTANCE)
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, with its source's size and target."""
    sizes_df = _read_documents(spark, data_dir, "source").select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed_df = mixing.with_mix(
        materialize(sizes_df, "sizes"), array("source"), col("size"), MIX_CONFIG
    )
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "shares[0].source_size AS source_size",
        "shares[0].target AS target",
        "size * copies AS taken",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from model training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language_id.fit(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = language_id.with_languages(_read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, returning each document's text and removed spans."""
    return line_dedup.deduplicate_text(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "deduped_text AS text",
        "removed_spans",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "n_repeated_lines",
        "passage_chars",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster, and whether to keep it."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    return embedding_dedup.with_near_duplicates(vectors_df, MIN_COSINE).drop(
        "embedding", "label"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = bpe.with_token_ids(
        _read_documents(spark, data_dir), load_corpus_codec(), decoded=True
    )
    return encoded_df.select("doc_id", *bpe.digest_columns())


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and ``columns``, repartitioning so that even one small file uses all cores."""
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *columns
        ),
        "doc_id",
    )
