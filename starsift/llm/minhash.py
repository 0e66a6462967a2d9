"""MinHash signatures and a Bayesian test that prunes unlikely pairs after comparing only part of their signatures.

The test is from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from starsift.llm.arrays import RaggedArray
from starsift.llm.hashing import SHINGLE_WORDS, splitmix64

VALUES_PER_STEP = 32

# Signatures store only one byte per MinHash value, so different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class SimilaritySettings:
    """MinHash LSH settings. Texts are similar if the Jaccard similarity of their shingles is at least `threshold`.

    A shingle has `shingle_words` words and a band has `band_values` values. The number of bands is chosen so that a
    pair exactly at the threshold matches in no band with probability below `tolerance`. A pair is pruned once its
    probability of being similar falls below `tolerance`.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    tolerance: float = 1e-6
    band_values: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "The threshold and the tolerance must lie strictly between 0 and 1."
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**self.band_values))
        )

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Return a signature of `values` bytes per text. Each value uses a different multiplicative permutation."""
        odd_hashes = (shingles.values >> 32).astype(np.uint32) | 1
        multipliers = (
            splitmix64(np.arange(1, self.values + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        minima = [
            np.minimum.reduceat(odd_hashes * multiplier, shingles.offsets[:-1])
            for multiplier in multipliers
        ]
        return splitmix64(np.stack(minima, axis=1).astype(np.uint64)).astype(np.uint8)

    def posterior(self, num_compared: int) -> np.ndarray:
        """Return the probability that a pair is similar given 0 to `num_compared` matches, under a uniform prior."""
        match_rate = (
            _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * self.threshold
        )
        return _beta_tail_probabilities(
            num_compared, match_rate
        ) / _beta_tail_probabilities(num_compared, _COLLISION_PROBABILITY)


class BayesianPruner:
    """Compares signatures incrementally, pruning pairs with too few matching values after each step."""

    def __init__(self, similarity: SimilaritySettings):
        self._steps = []
        for start in range(0, similarity.values, VALUES_PER_STEP):
            end = min(start + VALUES_PER_STEP, similarity.values)
            min_matches = np.argmax(similarity.posterior(end) >= similarity.tolerance)
            self._steps.append((slice(start, end), min_matches))

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass every pruning step, preserving their order."""
        matches = np.zeros(len(left), np.int32)
        for step, min_matches in self._steps:
            values = np.ascontiguousarray(signatures[:, step])
            matches += (values.take(left, axis=0) == values.take(right, axis=0)).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def _beta_tail_probabilities(trials: int, rate: float) -> np.ndarray:
    """Return P(X >= rate) for X ~ Beta(m + 1, trials - m + 1) and each m, as P(Binomial(trials + 1, rate) <= m)."""
    successes = np.arange(trials + 1)
    log_binom = np.concatenate(
        [[0], np.cumsum(np.log((trials + 1 - successes[:-1]) / successes[1:]))]
    )
    return np.cumsum(
        np.exp(
            log_binom
            + successes * math.log(rate)
            + (trials + 1 - successes) * math.log1p(-rate)
        )
    )
