import zlib

import numpy as np
import pytest

from tallyhouse.llm import gru, language_id
from tallyhouse.llm.queries import language_predictions
from tests.llm.corpora import (
    SYLLABLES,
    column_by_id,
    make_documents,
    make_df,
    generate_text,
    read_rows,
)

FAST_TRAINING = language_id.TrainingConfig(sample_rows=30, steps=40, batch_windows=16)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 80, language), language)
        for n in range(40)
        for language in SYLLABLES
    ]
    return make_df(
        spark,
        "documents",
        [*rows, (0, None, "void"), (1, "123", "digits"), (2, "unlabelled", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.fit(labelled, FAST_TRAINING)


def test_predicts_language_of_held_out_documents(spark, any_corpus):
    docs = read_rows(any_corpus)
    rows = language_predictions(spark, any_corpus).collect()
    assert len(rows) == len(docs)
    assert all(
        row.held_out
        == (row.doc_id is not None and zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    non_alpha_ids = [
        doc["doc_id"] for doc in docs if not any(map(str.isalpha, doc["text"] or ""))
    ]
    assert sorted(
        (row.doc_id for row in rows if row.lang_pred == "und"), key=str
    ) == sorted(non_alpha_ids, key=str)
    labels = {(doc["doc_id"], doc["lang"]) for doc in docs}
    labelled_ids = {d["doc_id"] for d in docs if d["lang"]}
    correct = [
        (row.doc_id, row.lang_pred) in labels
        for row in rows
        if row.held_out and row.doc_id in labelled_ids
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(np.float64) for weights in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(0, 5, (7, 6)).astype(np.uint8)
    classes = rng.integers(0, 3, 6)
    windows[4:, 0] = gru.PADDING

    def loss(name, delta):
        shifted = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(
            gru.predict_positions(shifted, windows)[:, classes, np.arange(6)][
                windows != gru.PADDING
            ]
        ).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, classes)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding(model):
    def predict_first_two(data):
        return gru.predict_positions(
            model.network, np.frombuffer(data, np.uint8)[:, None]
        )[:2]

    assert np.array_equal(predict_first_two(b"la"), predict_first_two(b"la\xff\xff"))
    assert not np.array_equal(predict_first_two(b"la")[0], predict_first_two(b"lu")[0])
    assert not np.array_equal(predict_first_two(b"la")[1], predict_first_two(b"da")[1])


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 3000, "north") + " " + generate_text(2, 9000, "south")
    (row,) = language_id.with_languages(make_documents(spark, [text]), model).collect()
    assert row.lang_pred == "south"
    assert row.lang_probabilities == pytest.approx(
        {"north": 0.23, "south": 0.77, "east": 0}, abs=0.1
    )


def test_fit_is_independent_of_ids_duplicates_and_partitioning(labelled, model):
    refitted = language_id.fit(
        labelled.union(labelled).select("text", "lang").repartition(5), FAST_TRAINING
    )
    assert refitted.languages == model.languages == ("east", "north", "south")
    assert all(map(np.array_equal, refitted.network, model.network))


def test_ties_resolve_to_first_language(spark):
    zero_network = gru.Network(
        *map(np.zeros_like, gru.init_network(2, 4, np.random.default_rng(0)))
    )
    model = language_id.LanguageModel(("a", "b"), zero_network)
    (row,) = language_id.with_languages(
        make_documents(spark, ["text"]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents(spark, ["some text"])
    assert column_by_id(
        language_id.with_languages(docs, language_id.fit(docs)), "lang_pred"
    ) == {0: "und"}
