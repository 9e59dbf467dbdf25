"""Language identification with a byte-level recurrent network (:mod:`tallyhouse.llm.gru`).

The network is fitted on a bounded sample of labelled documents. At inference it processes every byte of every text in
both directions, window by window, and mean-pools the per-byte probabilities for each document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import gru
from tallyhouse.llm.batches import apply_arrow_udf
from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.texts import sanitise_text

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_READING_WINDOW, _WINDOWS_AT_ONCE = 128, 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    The sample holds at most ``sample_rows`` distinct texts, with an equal quota per language. Each text contributes up
    to ``excerpt_chars`` characters from a seeded random offset. ``units`` is the hidden state size in each direction;
    increase it, and ``steps``, for more than a handful of languages.
    """

    sample_rows: int = 4000
    excerpt_chars: int = 1000
    units: int = 8
    steps: int = 200
    batch_windows: int = 64
    window_bytes: int = 64
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted network and the language label of each output class."""

    languages: tuple[str, ...]
    network: gru.Network

    def pooled(self, texts: pa.Array) -> pa.Array:
        """Return the language probabilities of each UTF-8 encoded text, averaged over its bytes."""
        encoded_texts = texts.to_pylist()
        windows, text_indices = _to_byte_windows(encoded_texts, _READING_WINDOW)
        totals = np.zeros((len(encoded_texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            np.add.at(
                totals,
                text_indices[batch],
                gru.predict_positions(self.network, windows[batch].T.copy())
                .sum(axis=0)
                .T,
            )
        totals /= np.maximum(totals.sum(axis=1, keepdims=True), 0.5)
        return pa.ListArray.from_arrays(
            np.arange(len(encoded_texts) + 1) * len(self.languages), totals.ravel()
        )


def fit(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel | None:
    """Train a model on the ``text`` and ``lang`` columns only, or return ``None`` if no rows are usable.

    Rows with a null language or no letters are skipped. Sampling is based on a hash of the text, so duplicate rows
    count once and the result is independent of partitioning.
    """
    examples = _stratified_sample(labelled_df, config)
    if not examples:
        return None
    languages = sorted({language for language, _ in examples})
    windows, text_indices = _to_byte_windows(
        [excerpt.encode() for _, excerpt in examples], config.window_bytes
    )
    labels = np.array([languages.index(language) for language, _ in examples])[
        text_indices
    ]
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    rng = np.random.default_rng(config.seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch_indices in rng.choice(
            len(windows), (config.steps, config.batch_windows), p=sampling_probs
        ):
            yield windows[batch_indices].T, labels[batch_indices]

    learning_rates = np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False
    ).tolist()
    network = gru.train(
        gru.init_network(len(languages), config.units, rng),
        generate_batches(),
        learning_rates,
    )
    return LanguageModel(tuple(languages), network)


def with_languages(docs_df: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and all ``lang_probabilities``, based on the full ``text``.

    A text that is null or has no letters is labelled ``und`` with a score of 0 and null probabilities, as is every
    text if there is no model. Ties go to the language that sorts first. Rows, including duplicates, are scored
    independently without a shuffle, and other columns are passed through.
    """
    languages = array().cast("array<string>")
    probabilities = lit(None).cast("array<double>")
    if model:
        languages = lit(list(model.languages))
        probabilities = apply_arrow_udf(
            model.pooled, "array<double>", sanitise_text().cast("binary")
        )
    scored_df, restore_columns = stash_columns(
        docs_df, pooled=when(sanitise_text().rlike(_LETTER), probabilities)
    )
    best_position = array_position("pooled", array_max("pooled")).cast("int")
    return restore_columns(
        scored_df,
        lang_pred=coalesce(get(languages, best_position - 1), lit(UNDETERMINED)),
        score=zeroifnull(array_max("pooled")),
        lang_probabilities=map_from_arrays(languages, "pooled"),
    )


def _stratified_sample(
    labelled_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Sample (language, excerpt) pairs: each language gets equally many hash buckets, each keeping its lowest hash."""
    texts_df = labelled_df.select(
        col("lang").cast("string"), sanitise_text().alias("text")
    ).filter("lang IS NOT NULL")
    n_languages = texts_df.select("lang").distinct().count()
    if n_languages > config.sample_rows:
        raise ValueError(
            f"a sample of {config.sample_rows} rows cannot cover {n_languages} languages"
        )
    buckets_per_language = config.sample_rows // max(n_languages, 1)
    n_offsets = greatest(length("text") - config.excerpt_chars, lit(0)) + 1
    excerpt = col("text").substr(
        pmod(F.hash("ticket"), n_offsets) + 1, lit(config.excerpt_chars)
    )
    sample_df = (
        texts_df.filter(col("text").rlike(_LETTER))
        .withColumn("ticket", xxhash64(lit(config.seed), "text"))
        .select("lang", "ticket", excerpt.alias("excerpt"))
        .groupBy("lang", pmod("ticket", lit(buckets_per_language)))
        .agg(min_by("excerpt", "ticket").alias("excerpt"))
    )
    return sorted(map(tuple, sample_df.select("lang", "excerpt").collect()))


def _to_byte_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows of ``width`` bytes, and return them with each window's source text index."""
    window_counts = [-(-len(text) // width) for text in texts]
    padding = bytes([gru.PADDING])
    padded = b"".join(
        text.ljust(count * width, padding)
        for text, count in zip(texts, window_counts, strict=True)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, width), np.repeat(
        np.arange(len(texts)), window_counts
    )
