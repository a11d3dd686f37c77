"""Identify the language of a text by logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallylake.llm.columns import unique_column_name
from tallylake.llm.linear import (
    MAX_WEIGHTS,
    Features,
    Ftrl,
    TrainingSample,
    logits,
    softmax,
)
from tallylake.llm.workers import map_partitions, apply_row_udf

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = MAX_WEIGHTS // _NUM_BUCKETS
# 2**32 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POINTS_AT_ONCE = 65_536
_CALIBRATE_ONE_IN = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A classifier with one weight per n-gram hash bucket and language, regardless of corpus size.

    Common languages are downsampled for training, and ``log_priors`` corrects for that.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray | float = 0.0
    temperature: float = 1.0

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        examples_per_language: int = 2_000,
        optimiser: Ftrl = Ftrl(),
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns of ``docs``, for up to 256 languages.

        Rows with no language or no letters are skipped. Document frequencies are computed over all
        remaining rows. The weights are fitted on at most ``examples_per_language`` distinct texts
        per language, of which a fifth are held out for temperature calibration.
        """
        labelled = docs.select("text", col("lang").alias("stratum")).dropna()
        labelled = labelled.filter(col("text").rlike(_LETTER.pattern))
        doc_counts = dict(
            labelled.groupBy("stratum").count().limit(_MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > _MAX_LANGUAGES:
            raise ValueError(f"lang has over {_MAX_LANGUAGES} different values")
        if not doc_counts:
            return cls((), np.empty(0), np.empty(0))
        languages = tuple(sorted(doc_counts))
        idf = _compute_idf(labelled, sum(doc_counts.values()))
        targets = dict(zip(languages, np.eye(len(languages))))

        sample = TrainingSample.draw(labelled, doc_counts, examples_per_language)
        is_holdout = col("place") % _CALIBRATE_ONE_IN == 0
        weights = optimiser.fit(
            replace(sample, rows=sample.rows.filter(~is_holdout)),
            lambda text, language: (_tf_idf(text, idf), targets[language]),
            _NUM_BUCKETS,
            len(languages),
        )
        downsample_factors = [
            max(1, doc_counts[language] / examples_per_language)
            for language in languages
        ]
        model = cls(languages, idf, weights, np.log(downsample_factors))
        return model._calibrated(sample.rows.filter(is_holdout))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row of ``docs``.

        Predictions use only the text, without truncation. The result is ``und`` with a score of 0
        if the text is null or has no letters, or if the model had no training data. Ties go to the
        language that sorts first. Duplicate rows are preserved, empty input returns no rows, and
        other columns are ignored.
        """
        return docs.select("doc_id", self._guess(docs).alias("guess")).select(
            "doc_id", "guess.*"
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        By default, any language is accepted. A model with no training data cannot score texts, so
        it keeps every text that contains a letter, unless specific ``languages`` are requested.
        """
        if not self.languages and languages is None:
            return docs.filter(col("text").rlike(_LETTER.pattern))
        prediction_col = unique_column_name(docs, "guess")
        prediction = col(prediction_col)
        is_allowed = prediction.lang_pred.isin(
            list(self.languages if languages is None else languages)
        )
        passes_filter = (
            is_allowed
            & (prediction.lang_pred != UNDETERMINED)
            & (prediction.score >= min_score)
        )
        return (
            docs.withColumn(prediction_col, self._guess(docs))
            .filter(passes_filter)
            .drop(prediction_col)
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language of ``text`` and its probability."""
        if not self.languages or not _LETTER.search(text or ""):
            return UNDETERMINED, 0.0
        probs = softmax(self._logits(text) / self.temperature + self.log_priors)
        return self.languages[probs.argmax()], float(probs.max())

    def _logits(self, text: str) -> np.ndarray:
        return logits(self.weights, _tf_idf(text, self.idf))

    def _guess(self, docs: DataFrame) -> Column:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "struct<lang_pred: string, score: double>"
        return apply_row_udf(
            docs.sparkSession,
            lambda text: broadcast_model.value.predict(text),
            schema,
            "text",
        )

    def _calibrated(self, holdout: DataFrame) -> LanguageModel:
        """Return this model with the temperature that maximizes the likelihood of ``holdout``."""
        spark = holdout.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        scores = apply_row_udf(
            spark,
            lambda text: broadcast_model.value._logits(text),
            "array<float>",
            "text",
        )
        scored = holdout.select("stratum", scores).toArrow()
        if not len(scored):
            return self
        labels = np.array(
            [self.languages.index(language) for language in scored[0].to_pylist()]
        )
        return replace(
            self, temperature=fit_temperature(np.stack(scored[1].to_numpy()), labels)
        )


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature for the logits ``scores`` that minimizes cross-entropy on ``labels``.

    The targets are smoothed as in Platt scaling, since a perfectly classified sample would
    otherwise drive the temperature to zero.
    """
    n_samples, n_classes = scores.shape
    targets = (n_samples * np.eye(n_classes)[labels] + 1) / (n_samples + n_classes)

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(scores / temperature) + 1e-300)).sum()

    return float(min(_TEMPERATURES, key=loss))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams in ``text`` and their counts.

    The text is lowercased, and consecutive non-letter ASCII characters collapse to one space. Long
    texts are hashed in chunks, which gives the same counts in far less memory.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    is_repeated_separator = np.append(False, is_separator[1:] & is_separator[:-1])
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)[
        ~is_repeated_separator
    ]
    if len(code_points) <= _POINTS_AT_ONCE:
        return np.unique(_hash_ngrams(code_points, 0), return_counts=True)
    chunk_starts = range(0, len(code_points), _POINTS_AT_ONCE)
    counts = sum(
        np.bincount(_hash_ngrams(code_points, start), minlength=_NUM_BUCKETS)
        for start in chunk_starts
    )
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


def _hash_ngrams(code_points: np.ndarray, first: int) -> np.ndarray:
    """Return the hash bucket of each n-gram that starts in the chunk at offset ``first``."""
    code_points = code_points[first : first + _POINTS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
    hashes_by_length = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes_by_length.append(
            (hashes_by_length[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        )
    return np.concatenate(
        [hashes[:_POINTS_AT_ONCE] for hashes in hashes_by_length]
    ) >> (32 - _BUCKET_BITS)


def _tf_idf(text: str, idf: np.ndarray) -> Features:
    buckets, counts = count_ngrams(text)
    values = counts.astype(np.float32) * idf.take(buckets)
    return buckets, values / np.sqrt(values @ values)


def _compute_idf(docs: DataFrame, count: int) -> np.ndarray:
    """Compute each bucket's smoothed IDF, pre-aggregating document frequencies per partition."""

    def count_doc_freqs(rows: Iterator[tuple]) -> Iterator[tuple]:
        doc_freqs = np.zeros(_NUM_BUCKETS, np.int64)
        for (text,) in rows:
            doc_freqs[count_ngrams(text)[0]] += 1
        buckets = np.flatnonzero(doc_freqs)
        return zip(buckets.tolist(), doc_freqs[buckets].tolist())

    partial_counts = map_partitions(
        docs.select("text"), count_doc_freqs, "bucket int, documents long"
    )
    totals = partial_counts.groupBy("bucket").sum("documents").toArrow()
    doc_freqs = np.zeros(_NUM_BUCKETS)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + count) / (1 + doc_freqs))).astype(np.float32)
