"""Estimate labeller accuracies from their agreement alone, without ground-truth labels.

See Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm",
Applied Statistics 1979. Abstention is modelled as a third vote value: it is informative for a
labeller that only ever votes ``BAD``, which would otherwise be best fitted as always wrong.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Possible labeller votes. The first two are also the class labels.
BAD, GOOD, ABSTAIN = 0, 1, 2

_PRIOR_VOTES = 0.5
_TOLERANCE = 1e-7
_MAX_STEPS = 100_000


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Class priors (``shares``) and vote probabilities by class and labeller (``answers``)."""

    shares: np.ndarray
    answers: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation on distinct vote ``patterns`` and their ``counts``.

        Initially, each ``BAD`` vote is assumed to halve the probability that a document is good.
        """
        one_hot_votes = np.eye(3)[patterns.astype(int)]
        p_good = 0.5 ** (patterns == BAD).sum(axis=1)
        for _ in range(_MAX_STEPS):
            expected_counts = counts * np.stack([1 - p_good, p_good])
            model = cls(
                _smoothed_proportions(expected_counts.sum(axis=1)),
                _smoothed_proportions(
                    np.einsum("cp,pla->cla", expected_counts, one_hot_votes)
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                return model
        raise RuntimeError(
            f"the labellers' accuracies did not settle in {_MAX_STEPS} steps"
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each labeller is correct when it does not abstain."""
        joint = self.shares[:, None, None] * self.answers[:, :, :ABSTAIN]
        return np.einsum("clc->l", joint) / joint.sum(axis=(0, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good given its ``votes``."""
        likelihood = self.answers[
            :, np.arange(votes.shape[-1]), votes.astype(int)
        ].prod(axis=-1)
        joint_bad, joint_good = (
            self.shares[label] * likelihood[label] for label in (BAD, GOOD)
        )
        return joint_good / (joint_bad + joint_good)


def _smoothed_proportions(counts: np.ndarray) -> np.ndarray:
    return (counts + _PRIOR_VOTES) / (counts + _PRIOR_VOTES).sum(axis=-1, keepdims=True)
