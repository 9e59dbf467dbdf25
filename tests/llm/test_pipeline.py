from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.sources.workspace import materialize
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def run_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, ""), name)
    return results


@pytest.fixture(scope="module")
def stages(spark):
    # The API key is a fake test value.
    injected_rows = [
        (300, generate_text(300, 4000), "north", "web"),
        (301, generate_text(300, 4000).capitalize() + " vi", "north", "Books"),
        (
            302,
            f"{generate_text(302, 40)} api_key = 'Zx81kQ0pLm3vTt7Ra9Bc' {generate_text(303, 40)}",
            "north",
            "web",
            0,
        ),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "documents", make_edge_case_documents() + injected_rows)
    )
    return {"input": docs} | run_stages(spark, docs)


def test_all_stages_except_last_preserve_input_schema(stages):
    *upstream_dfs, _ = stages.values()
    assert all(docs.dtypes == stages["input"].dtypes for docs in upstream_dfs)


def test_language_id_drops_undetermined_documents_and_keeps_clean_ones(stages):
    id_counts = Counter(row.doc_id for row in stages["language_id"].collect())
    assert not {100, 101, 102, 105} & set(id_counts)
    assert {*range(60), -5, None, 200, 300, 301, 302} <= set(id_counts)
    assert (id_counts[0], id_counts[None]) == (3, 1)
    assert stages["language_id"].filter("lang IS NULL").isEmpty()


def test_simhash_dedup_keeps_one_row_per_duplicate_group(stages):
    before, after = (
        Counter(row.doc_id for row in stages[name].collect())
        for name in ("language_id", "simhash_dedup")
    )
    assert before - after == {0: 2, 200: 1, 301: 1}


def test_secret_scan_redacts_only_the_secret(stages):
    (redacted,) = stages["secret_scan"].exceptAll(stages["simhash_dedup"]).collect()
    assert (
        redacted.text
        == f"{generate_text(302, 40)} api_key = '[SECRET]' {generate_text(303, 40)}"
    )
    assert redacted.n_chars == len(redacted.text)
    assert stages["secret_scan"].count() == stages["simhash_dedup"].count()


def test_mix_upsamples_whole_documents_and_each_copy_is_encoded(stages):
    assert stages["source_mix"].subtract(stages["secret_scan"]).isEmpty()
    assert (
        max(Counter(row.text for row in stages["source_mix"].collect()).values()) == 3
    )
    mixed, encoded = (
        Counter(row.doc_id for row in stages[name].collect())
        for name in ("source_mix", "bpe_encode")
    )
    assert mixed == encoded


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_all_null_rows(spark, name, stage):
    expected = {
        "language_id": 2,
        "simhash_dedup": 1,
        "secret_scan": 2,
        "source_mix": 0,
        "bpe_encode": 2,
    }
    assert (
        len(stage(spark, make_df(spark, "documents", [(), ()]), "").collect())
        == expected[name]
    )


def test_sample_corpus_retains_clean_documents_and_word_count(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    results = run_stages(spark, docs)
    assert results["language_id"].count() >= 0.99 * docs.count()
    before, after = (
        sum(len(words_of(r.text)) for r in results[n].collect())
        for n in ("secret_scan", "source_mix")
    )
    assert after == pytest.approx(before, rel=0.03)


def test_pipeline_handles_untyped_all_null_columns(spark, tmp_path):
    columns = dict.fromkeys(["lang", "source", "n_chars"], [None] * 2) | {
        "doc_id": [1, 2],
        "text": ["a text", None],
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [1]


def test_pipeline_handles_empty_table(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
