"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

SYLLABLES = {
    "north": "th sk or en vi gr ul da ek st bj ar".split(),
    "south": "la mi ño ci pa que ra te zo lu be sí".split(),
    "east": "ка ро ми зу те на ве ло ши ду ст пр".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "12 34 !?",
    "a\x00b \x1c \x85 no\u00a0break wide\u3000space \U0001f600\U0001f600 e\u0301 İstanbul ΟΔΟΣ ſ",
    "line\r\nline\r\n\n\nline\nline\n \n ",
    "again " * 300,
    "x" * 30_000,
]

# Column names that operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = """_carried0 _place _task _salt both bound content counts cutoffs first found leader measures order own owner
    pattern place pooled rank serial size sources space stratum ticket vector a.b back`tick""".split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate a single line of random words in a synthetic language."""
    rng = random.Random(f"{seed}{language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build a corpus table in Arrow, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row, strict=False)) for row in rows],
        SCHEMAS[table_name],
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus table as a DataFrame with several partitions."""
    return spark.createDataFrame(make_table(table_name, rows)).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with ids starting at 0."""
    return make_df(spark, "documents", enumerate(texts))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, with the name as its value."""
    return rows.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents() -> list[tuple]:
    """Build regular documents plus edge-case texts, a very long document, null ids, duplicate ids and duplicate rows."""
    languages = [*SYLLABLES, None]
    sources = ["web", "Books", "Ünïcode", "\U0001f600", "Ａ", "", None]
    rows = [
        (
            n,
            generate_text(n, 30 + n, languages[n % 4] or "north"),
            languages[n % 4],
            sources[n % 7],
        )
        for n in range(60)
    ]
    rows += [
        (100 + n, text, None, sources[n % 7]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (-5, generate_text(-5, 70_000), "north", "web"),
        (None, generate_text(-6, 40), "north", "web"),
        (None, None, None, None),
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (1, generate_text(-7, 50), "north", "web"),
        (200, *rows[2][1:]),
    ]


def write_data_folder(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all corpus tables to a data folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_table(table_name, rows.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a table from a data folder as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the corpus tables of a data folder."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        return conn.sql(sql).to_arrow_table()


def column_by_id(rows: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by the first column."""
    return {row[0]: row[column] for row in rows.collect()}


def min_reachable_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest id in each row's connected component, given an adjacency matrix."""
    labels = np.arange(len(ids))
    while (
        (
            min_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1, initial=len(ids)
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    components = ([ids[i] for i in np.flatnonzero(labels == label)] for label in labels)
    return [
        min((member for member in component if member is not None), default=None)
        for component in components
    ]
