import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.line_dedup import UnitConfig, deduplicate_text
from tallyhouse.llm.queries import deduplicated_texts
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    column_by_id,
    make_documents,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    words_of,
)


def test_query_preserves_rows_and_removed_spans_match_output_text(spark, any_corpus):
    docs = read_rows(any_corpus)
    rows = deduplicated_texts(spark, any_corpus).collect()
    assert len(rows) == len(docs)
    for row in rows:
        texts = [doc["text"] or "" for doc in docs if doc["doc_id"] == row.doc_id]
        for start, end in reversed(row.removed_spans):
            texts = [text[:start] + text[end:] for text in texts]
        assert row.text in texts
        assert (
            row.removed_chars
            == sum(end - start for start, end in row.removed_spans)
            >= row.passage_chars
        )


@pytest.mark.usefixtures("as_if_large")
def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(2)
    pool = [generate_text(n, 2 + n % 12) for n in range(150)]
    texts = [
        "".join(f"{rng.choice([pool[9], *rng.sample(pool, 2)])}\n" for _ in range(6))
        for _ in range(120)
    ]
    seen = set()
    expected = dict.fromkeys(range(len(texts)), "")
    for doc_id, text in enumerate(texts):
        for line in text.splitlines(keepends=True):
            expected[doc_id] += "" if line in seen else line
            seen.add(line)
    assert (
        column_by_id(
            deduplicate_text(
                make_documents(spark, texts), UnitConfig(passage_words=None)
            ),
            "deduped_text",
        )
        == expected
    )


def test_keeps_first_occurrence_of_short_lines_and_preserves_blank_lines(spark):
    texts = [
        "Home\n\nAll rights reserved.\n",
        "one\n\ntwo\nAll rights reserved.\nHome",
        "Home\nHome again\n",
    ]
    deduped = column_by_id(
        deduplicate_text(make_documents(spark, texts)), "deduped_text"
    )
    assert deduped == {0: texts[0], 1: "one\n\ntwo\n", 2: "Home again\n"}


def test_units_are_normalised_and_offsets_refer_to_original_text(spark):
    texts = ["Straße café", "\U0001f600 İ\n  STRASSE \t cafe\u0301\r\nend"]
    rows = deduplicate_text(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [
        (row.deduped_text, list(map(tuple, row.removed_spans))) for row in rows
    ] == [
        (texts[0], []),
        ("\U0001f600 İ\n  end", [(6, 23)]),
    ]


def test_deduplicates_paragraphs_with_custom_rank(spark):
    docs = make_documents(spark, ["a b\nc d\n\ne f\ng h", "a b c d\n \ne f\nx y"])
    result = deduplicate_text(docs, UnitConfig("paragraph"), rank=-col("doc_id"))
    assert column_by_id(result, "deduped_text") == {
        0: "e f\ng h",
        1: "a b c d\n \ne f\nx y",
    }


def test_removes_inline_duplicate_passage_and_preserves_surrounding_text(spark):
    passages = [generate_text(-n, 47 + n, "east") for n in range(30)]
    texts = [
        f"{generate_text(n, n % 40)} {passages[n % 30]} {generate_text(1000 + n, n % 17)}"
        for n in range(120)
    ]
    texts.append(generate_text(5000, 900))
    deduped = column_by_id(
        deduplicate_text(make_documents(spark, texts)), "deduped_text"
    )
    assert all(deduped[n] == texts[n] for n in [*range(30), 120])
    for n in range(30, 120):
        before, after = map(words_of, texts[n].split(passages[n % 30]))
        # Adjacent words that also border an earlier occurrence are part of the duplicate span.
        earlier_contexts = [
            list(map(words_of, text.split(passages[n % 30])))
            for text in texts[n % 30 : n : 30]
        ]
        left_overlap = max(
            len(commonprefix([before[::-1], other[::-1]]))
            for other, _ in earlier_contexts
        )
        right_overlap = max(
            len(commonprefix([after, other])) for _, other in earlier_contexts
        )
        assert (
            words_of(deduped[n])
            == before[: len(before) - left_overlap] + after[right_overlap:]
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "units",
    [UnitConfig(), UnitConfig(passage_words=9, anchor_gap=20)],
    ids=["default", "short"],
)
def test_passage_dedup_matches_sliding_window_reference(spark, units):
    rng = random.Random(7)
    source = generate_text(7, 1500).split() + ["again"] * 60
    size = units.passage_words
    texts = []
    for doc_id in range(80):
        chunks = [
            source[i : i + rng.randint(20, 70)]
            for i in rng.sample(range(len(source)), rng.randint(1, 3))
        ]
        chunks.insert(rng.randint(0, len(chunks)), [f"own{doc_id}"])
        texts.append([word for chunk in chunks for word in chunk])
    seen, expected = set(), {}
    for doc_id, words in enumerate(texts):
        duplicate_positions = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            duplicate_positions.update(range(i, i + size) if window in seen else ())
            seen.add(window)
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    deduped = column_by_id(
        deduplicate_text(make_documents(spark, map(" ".join, texts)), units),
        "deduped_text",
    )
    assert {doc_id: text.split() for doc_id, text in deduped.items()} == expected


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark):
    line = generate_text(1, 10)
    result = deduplicate_text(
        make_df(
            spark, "documents", [(None, line), (9, line), *[(5, f"{line}\n{line}")] * 7]
        )
    )
    assert to_sorted_tuples(result.select("doc_id", "deduped_text")) == [
        *[(5, f"{line}\n")] * 7,
        (9, ""),
        (None, ""),
    ]


def test_results_do_not_depend_on_partitioning(spark):
    docs = make_df(spark, "documents", make_edge_case_documents())
    first, second = (
        deduplicate_text(docs.repartition(count)).drop("removed_spans")
        for count in (1, 7)
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)
