"""Load the corpus tables from a data directory, and the matching tokenizer."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.bpe import Codec
from tallyhouse.sources.data_folder import table_path

_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def load_corpus_codec(tokenizer_dir: str | None = None) -> Codec:
    """Load the corpus tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {_TOKENIZER_FILE}"
        )
    return Codec.from_file(str(Path(tokenizer_dir, _TOKENIZER_FILE)))
