from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallylake.llm import language, queries
from tallylake.llm.language import LanguageModel, fit_temperature, count_ngrams
from tallylake.llm.linear import Ftrl, TrainingSample, softmax
from tests.llm.corpus import (
    SYLLABLES,
    generate_prose,
    read_supplied_rows,
    texts,
    with_conflicting_columns,
)
from tests.support import bag, create_df, supplied

DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(4)
    langs = rng.choices(list(SYLLABLES), [6, 2, 1], k=400)
    return [
        (n, generate_prose(rng, rng.randint(3, 60), lang), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark, training) -> LanguageModel:
    invalid_rows = [(None, None, "xx"), (None, "123 !", "yy"), (None, "zzz", None)]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, training + invalid_rows), "stratum", "lot"
    )
    return LanguageModel.train(docs, examples_per_language=100)


def test_model_is_sparse_and_classifies_unseen_texts(model):
    rng = random.Random(5)
    assert model.languages == ("en", "fr", "ru")
    assert all(
        model.predict(generate_prose(rng, 8, lang))[0] == lang
        for lang in [*SYLLABLES] * 30
    )
    assert 0 < np.count_nonzero(model.weights) < 0.05 * model.weights.size


def test_idf_is_computed_over_full_corpus(model, training):
    doc_freqs = Counter(
        bucket for _, text, _ in training for bucket in count_ngrams(text)[0]
    )
    expected = 1 + np.log(
        (1 + len(training)) / (1 + np.array(list(doc_freqs.values())))
    )
    assert model.idf[list(doc_freqs)] == pytest.approx(expected, rel=1e-6)


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(6)
    french = generate_prose(rng, 20, "fr")
    mostly_russian = (
        generate_prose(rng, 5, "en") + generate_prose(rng, 1_000, "ru") * 100
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ …"),
        (4, french),
        (4, french),
        (None, mostly_russian),
    ]
    docs = with_conflicting_columns(texts(spark, rows), "score", "_guess", "lang")
    predictions = model.identify(docs).collect()
    assert Counter(row[:2] for row in predictions) == Counter(
        [(1, "und"), (2, "und"), (3, "und"), (4, "fr"), (4, "fr"), (None, "ru")]
    )
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )
    assert bag(model.keep_identified(docs)) == Counter(
        (*row, *["mine"] * 3) for row in rows[3:]
    )
    assert model.keep_identified(docs, languages=["ru"]).count() == 1


def test_handles_tied_scores_and_empty_training_set(spark, model):
    zero_weight_model = LanguageModel(
        model.languages, model.idf, np.zeros_like(model.weights)
    )
    assert zero_weight_model.predict("text") == ("en", pytest.approx(1 / 3))
    empty_model = LanguageModel.train(create_df(spark, DOCS_SCHEMA, []))
    assert empty_model.predict("text") == ("und", 0.0)
    assert not bag(empty_model.identify(texts(spark, [])))


def test_drops_only_texts_without_letters_from_unlabelled_corpus(spark):
    docs = create_df(
        spark, DOCS_SCHEMA, [(1, "words", None), (2, "12 !", None), (3, None, None)]
    )
    empty_model = LanguageModel.train(docs)
    assert bag(empty_model.keep_identified(docs)) == {(1, "words", None): 1}
    assert not bag(empty_model.keep_identified(docs, languages=["en"]))


@pytest.mark.parametrize("stretch", [1, 2, 3, 7, 64])
def test_counts_ngrams_across_chunk_boundaries(monkeypatch, stretch):
    text = (
        generate_prose(random.Random(7), 60, "fr")
        + " 12, "
        + generate_prose(random.Random(8), 9, "ru")
    )
    expected = dict(zip(*count_ngrams(text)))
    monkeypatch.setattr(language, "_POINTS_AT_ONCE", stretch)
    assert dict(zip(*count_ngrams(text))) == expected


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, (5_000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits / 2.5)])
    assert fit_temperature(logits, labels) == pytest.approx(2.5, rel=0.1)


def test_l1_penalty_zeroes_weak_feature_weights():
    optimiser = Ftrl(l1=0.1)
    state = np.zeros((2, 2, 2))
    optimiser.learn(
        state, (np.array([0, 1]), np.array([1.0, 0.1])), np.array([1.0, 0.0])
    )
    strong_weight = (0.5 - 0.1) / (0.05 + 0.5 + 0.001)
    assert optimiser.weights(state) == pytest.approx(
        np.array([[strong_weight, -strong_weight], [0, 0]])
    )


def test_stratified_sample_is_capped_and_deduplicated(spark):
    rows = [(f"text {n}", "big") for n in range(500)] + [("copy", "small")] * 10
    strata = create_df(spark, "text string, stratum string", rows)
    sample = TrainingSample.draw(strata, {"big": 100, "small": 10}, per_stratum=20)
    assert bag(sample.rows.select("stratum")) == {("big",): 20, ("small",): 1}


def test_excludes_held_out_labels_from_training(spark, training):
    rows = [
        (n, t, "xx" if zlib.crc32(b"%d" % n) % 3 == 1 else lang)
        for n, t, lang in training
    ]
    assert (
        "xx"
        not in queries.train_language_model(
            create_df(spark, DOCS_SCHEMA, rows[:30])
        ).languages
    )


def test_held_out_accuracy_on_supplied_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_supplied_rows("documents")}
    predictions = queries.document_languages(spark, supplied("sf0.01")).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
