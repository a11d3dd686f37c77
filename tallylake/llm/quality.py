"""Score document quality using weak supervision instead of manual labels.

Cheap heuristics vote on every document. A label model estimates each heuristic's accuracy from
their agreement, and its probabilistic labels train a linear scorer on hashed features. The scorer
also covers documents on which the heuristics abstain or disagree.

The built-in heuristics need no word list, but assume a script that puts spaces between words.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallylake.llm.columns import unique_column_name
from tallylake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from tallylake.llm.linear import Features, Ftrl, TrainingSample, logits, softmax
from tallylake.llm.workers import map_partitions, apply_row_udf

_BUCKET_BITS = 16
# Vote patterns are collected to the driver, and n labellers can produce 3**n of them.
_MAX_LABELLERS = 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Character classes used to build word shapes. Non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = {
    "a": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": string.whitespace,
    ".": ".?!",
    ",": ",;:'\"()-",
}
_SHAPE_TABLE = bytes(
    ord(
        next(
            (symbol for symbol, chars in _CHAR_CLASSES.items() if chr(c) in chars), "#"
        )
    )
    for c in range(256)
)
_ORDINARY_WORD_SHAPE = re.compile(rb",*(A?a*(,A?a+)*|0+)[,.]?,?")


class WordFeatures:
    """The word hashes and word shapes of a text. For example, ``Hello,`` has the shape ``Aaa,``."""

    def __init__(self, text: str | None) -> None:
        raw = (text or "").encode()
        classes = np.frombuffer(raw.translate(_SHAPE_TABLE), np.uint8)
        keep_mask = np.ones(len(classes), bool)
        keep_mask[2:] = (classes[2:] != classes[1:-1]) | (classes[2:] != classes[:-2])
        self._shapes = classes[keep_mask].tobytes().split()
        self.shape_counts = Counter(self._shapes)
        self.count = len(self._shapes)
        self.hashes = np.fromiter(
            map(crc32, raw.lower().split()), np.uint32, self.count
        )
        self.echoes = self.hashes[1:] == self.hashes[:-1]

    def share(self, predicate: Callable[[bytes], object]) -> float:
        """Return the fraction of words whose shape satisfies ``predicate``."""
        return (
            sum(n for shape, n in self.shape_counts.items() if predicate(shape))
            / self.count
        )

    def features(self) -> Features:
        """Return hashed features for words, shapes, and shape bigrams with a repeated-word flag."""
        shape_hashes = {shape: crc32(shape, 1) for shape in self.shape_counts}
        shapes = np.fromiter(
            map(shape_hashes.__getitem__, self._shapes), np.uint32, self.count
        )
        bigrams = (
            shapes[:-1] * _HASH_MULTIPLIER + shapes[1:]
        ) * _HASH_MULTIPLIER + self.echoes
        hashes = np.concatenate([self.hashes, shapes, bigrams]) * _HASH_MULTIPLIER
        buckets, counts = np.unique(hashes >> (32 - _BUCKET_BITS), return_counts=True)
        return buckets, np.sqrt(counts / len(hashes), dtype=np.float32)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that checks a text's ``measure`` against ``bad`` and ``good`` ranges."""

    name: str
    measure: Callable[[WordFeatures], float]
    bad: tuple[float, float]
    good: tuple[float, float] | None = None
    min_words: int = 1

    def vote(self, words: WordFeatures) -> int:
        if words.count < self.min_words:
            return ABSTAIN
        value = self.measure(words)
        if self.bad[0] <= value <= self.bad[1]:
            return BAD
        return GOOD if self.good and self.good[0] <= value <= self.good[1] else ABSTAIN


def _symbol_word_ratio(words: WordFeatures) -> float:
    return words.share(lambda shape: b"#" in shape or b".." in shape)


def _uppercase_word_ratio(words: WordFeatures) -> float:
    return words.share(lambda shape: b"AA" in shape)


def _non_alpha_word_ratio(words: WordFeatures) -> float:
    return words.share(lambda shape: b"a" not in shape.lower())


def _repeated_word_ratio(words: WordFeatures) -> float:
    return words.echoes.sum() / words.count


def _ordinary_word_ratio(words: WordFeatures) -> float:
    return max(
        0.0, words.share(_ORDINARY_WORD_SHAPE.fullmatch) - _repeated_word_ratio(words)
    )


def _sentence_end_ratio(words: WordFeatures) -> float:
    return words.share(lambda shape: shape.endswith(b"a."))


def _distinct_trigram_ratio(words: WordFeatures) -> float:
    bigrams = words.hashes[:-2] * _HASH_MULTIPLIER + words.hashes[1:-1]
    trigrams = bigrams * _HASH_MULTIPLIER + words.hashes[2:]
    return (1 + np.count_nonzero(np.diff(np.sort(trigrams)))) / len(trigrams)


def _top_word_ratio(words: WordFeatures) -> float:
    return np.unique(words.hashes, return_counts=True)[1].max() / words.count


LABELLERS = (
    Labeller("symbols", _symbol_word_ratio, bad=(0.1, 1)),
    Labeller("capitals", _uppercase_word_ratio, bad=(0.15, 1)),
    Labeller("letterless", _non_alpha_word_ratio, bad=(0.2, 1)),
    Labeller("echoes", _repeated_word_ratio, bad=(0.15, 1), min_words=4),
    Labeller("ordinary_words", _ordinary_word_ratio, bad=(0, 0.82), good=(0.9, 1)),
    Labeller(
        "sentence_ends",
        _sentence_end_ratio,
        bad=(0, 0.01),
        good=(0.03, 0.3),
        min_words=40,
    ),
    Labeller("distinct_triples", _distinct_trigram_ratio, bad=(0, 0.5), min_words=12),
    Labeller(
        "commonest_word",
        _top_word_ratio,
        bad=(0.25, 1),
        good=(0.02, 0.12),
        min_words=40,
    ),
)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The labellers, the fitted label model, and the weights of the linear scorer."""

    labellers: Sequence[Labeller]
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        max_examples: int = 6_000,
        optimiser: Ftrl = Ftrl(rate=2.0, smoothing=0.5, l1=0.05),
    ) -> QualityModel:
        """Train a model using only the ``text`` column of ``docs``.

        Accuracies are estimated from the votes on all documents. The scorer is fitted on at most
        ``max_examples`` distinct texts. Blank and null texts are ignored. If there are no others,
        the model scores every text 0.5.
        """
        if not 0 < len(labellers) <= _MAX_LABELLERS:
            raise ValueError(f"give between 1 and {_MAX_LABELLERS} labellers")
        texts = docs.select("text", lit("all").alias("stratum")).filter(
            col("text").rlike(r"\S")
        )
        patterns, counts = _count_vote_patterns(texts.select("text"), labellers)
        label_model = LabelModel.fit(patterns, counts)

        def build_example(text: str, _: str) -> tuple[Features, np.ndarray]:
            words = WordFeatures(text)
            prob_good = label_model.posterior(
                np.array(_apply_labellers(words, labellers))
            )
            return words.features(), np.array([1 - prob_good, prob_good])

        sample = TrainingSample.draw(texts, {"all": int(counts.sum())}, max_examples)
        return cls(
            labellers,
            label_model,
            optimiser.fit(sample, build_example, 1 << _BUCKET_BITS, 2),
        )

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each labeller, by name."""
        names = (labeller.name for labeller in self.labellers)
        return dict(zip(names, self.label_model.accuracies.tolist()))

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of being good) and ``keep`` for each row.

        Texts are not truncated. A text that is null or has no words scores 0, and ``min_score`` is
        inclusive. Duplicate rows are preserved, and other columns are ignored.
        """
        scored = docs.select("doc_id", self._score(docs).alias("score"))
        return scored.withColumn("keep", col("score") >= min_score)

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``min_score``, leaving columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            docs.withColumn(score_col, self._score(docs))
            .filter(col(score_col) >= min_score)
            .drop(score_col)
        )

    def _score(self, docs: DataFrame) -> Column:
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_text(text: str | None) -> float:
            words = WordFeatures(text)
            return (
                softmax(logits(weights_bc.value, words.features()))[1]
                if words.count
                else 0.0
            )

        return apply_row_udf(docs.sparkSession, score_text, "double", "text")


def _apply_labellers(
    words: WordFeatures, labellers: Sequence[Labeller]
) -> tuple[int, ...]:
    return tuple(labeller.vote(words) for labeller in labellers)


def _count_vote_patterns(
    texts: DataFrame, labellers: Sequence[Labeller]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and the number of texts with each."""

    def count_patterns(rows: Iterator[tuple]) -> Iterator[tuple]:
        return Counter(
            _apply_labellers(WordFeatures(text), labellers) for (text,) in rows
        ).items()

    totals = (
        map_partitions(texts, count_patterns, "votes array<int>, texts long")
        .groupBy("votes")
        .sum("texts")
    )
    pattern_counts = sorted(totals.collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    return patterns, np.array([count for _, count in pattern_counts], np.float64)
