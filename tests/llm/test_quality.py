from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallylake.llm import queries
from tallylake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from tallylake.llm.quality import QualityModel
from tests.llm.corpus import (
    generate_prose,
    read_supplied_rows,
    texts,
    with_conflicting_columns,
)
from tests.support import bag, supplied


def generate_mixed_quality_docs(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate clean prose with positive IDs and deliberately corrupted text with negative IDs."""
    rng, rows = random.Random(seed), []
    for n in range(1, count):
        words = generate_prose(rng, rng.randint(30, 200)).split()
        corrupted_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join([words[1]] * len(words)),
        ]
        rows.append(
            (-n, corrupted_texts[n % 3]) if n % 5 == 0 else (n, " ".join(words))
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = generate_mixed_quality_docs(7, 400) + [(None, None), (0, ""), (0, " \n")]
    return QualityModel.train(
        with_conflicting_columns(texts(spark, rows), "stratum", "votes")
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    is_good = rng.random((40_000, 1)) < 0.8
    votes = np.where((rng.random((40_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) >= 0.7] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.shares[GOOD] == pytest.approx(0.8, abs=0.02)


def test_filter_keeps_only_clean_prose_on_held_out_data(spark, model):
    rows = generate_mixed_quality_docs(8, 100)
    filtered_df = model.keep_good(
        with_conflicting_columns(texts(spark, rows), "_score")
    )
    assert bag(filtered_df) == Counter((*row, "mine") for row in rows if row[0] > 0)
    assert min(model.accuracies.values()) > 0.5


def test_score_handles_edge_case_rows(spark, model):
    long_text = generate_prose(random.Random(9), 100_000)
    docs = texts(
        spark, [(1, None), (2, ""), (3, "\t"), (None, long_text), (None, long_text)]
    )
    scored_df = model.score(with_conflicting_columns(docs, "score", "keep"))
    expected = Counter(
        [*((doc_id, True, False) for doc_id in (1, 2, 3)), *[(None, False, True)] * 2]
    )
    assert bag(scored_df.selectExpr("doc_id", "score = 0", "keep")) == expected


def test_model_trained_on_empty_input_gives_neutral_score_and_keeps_document(spark):
    empty_model = QualityModel.train(texts(spark, []))
    assert set(bag(empty_model.score(texts(spark, [(1, "Some words.")])))) == {
        (1, 0.5, True)
    }


def test_predictions_agree_with_held_out_labels(spark):
    predictions = dict(
        queries.document_quality(spark, supplied("sf0.01")).drop("score").collect()
    )
    labels = read_supplied_rows("labels")
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels])
        >= 0.93
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"]])
        >= 0.98
    )
