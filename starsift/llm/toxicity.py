"""Score documents with a classifier chain: one linear model per category, each using the preceding probabilities.

A text's terms are its distinct lower-cased words, the punctuation between them, and short word prefixes (stems), which
let the model generalize to inflected forms. Term features are binary and not normalized by text length, so harmless
text does not dilute a toxic passage. Train a chain with `toxicity_training.fit_chain`. See Read et al., "Classifier
chains for multi-label classification" (2011).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, arrow_udf, col, exp

from starsift.functions.expressions import column
from starsift.llm.arrays import RaggedArray, distinct, iter_text_chunks
from starsift.llm.frames import pack_row, unpack_row
from starsift.llm.hashing import NON_ALPHANUMERIC_SEPARATORS, split_words

STEM_BYTES = (4, 5)
GAP_BYTES = 3


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category, with weights for term hashes and the preceding categories."""

    category: str
    intercept: float
    terms: list[int]
    term_weights: list[float]
    earlier_weights: list[float]

    def probability(self, term_sum: Column, prior_probs: Sequence[Column]) -> Column:
        margin = sum(
            (weight * prob for weight, prob in zip(self.earlier_weights, prior_probs)),
            term_sum,
        )
        return 1 / (1 + exp(-(margin + self.intercept)))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain that scores texts without truncation.

    Null or empty texts have no terms and are scored from the intercepts. Rows are scored independently, so duplicate
    rows get the same scores, other columns may hold any data, and an empty input gives an empty result.
    """

    links: list[CategoryClassifier]

    def score(
        self,
        docs: DataFrame,
        reject_on: Sequence[str],
        threshold: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Add a `<category>_probability` column per category and a `rejected` flag.

        A row is rejected if any category in `reject_on` exceeds `threshold`. Existing columns with the same names are
        overwritten.
        """
        scored_df, probabilities, is_rejected = self._judged(
            docs, reject_on, threshold, text_column
        )
        probability_columns = {
            f"{category}_probability": prob for category, prob in probabilities.items()
        }
        return unpack_row(scored_df, probability_columns | {"rejected": is_rejected})

    def drop_rejected(
        self,
        docs: DataFrame,
        reject_on: Sequence[str],
        threshold: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows that `score` does not reject, with their original columns."""
        scored_df, _, is_rejected = self._judged(
            docs, reject_on, threshold, text_column
        )
        return unpack_row(scored_df.filter(~is_rejected))

    def to_json(self) -> str:
        return json.dumps([asdict(classifier) for classifier in self.links])

    @classmethod
    def from_json(cls, json_str: str) -> ToxicityChain:
        return cls([CategoryClassifier(**params) for params in json.loads(json_str)])

    def _judged(
        self,
        docs: DataFrame,
        reject_on: Sequence[str],
        threshold: float,
        text_column: str,
    ) -> tuple[DataFrame, dict[str, Column], Column]:
        probabilities: dict[str, Column] = {}
        for i, classifier in enumerate(self.links):
            probabilities[classifier.category] = classifier.probability(
                col("sums")[i], list(probabilities.values())
            )
        is_rejected = (
            array_max(array(*(probabilities[category] for category in reject_on)))
            > threshold
        )
        return (
            pack_row(docs, sums=term_sums(self.links, column(text_column), terms_of)),
            probabilities,
            is_rejected,
        )


def terms_of(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the term hashes of each text, including duplicates, one chunk of texts at a time."""
    for chunk in iter_text_chunks(texts):
        words = split_words(chunk, NON_ALPHANUMERIC_SEPARATORS)
        hashes = np.stack(
            [
                words.hashes(),
                words.gaps(GAP_BYTES),
                *(words.stems(size) for size in STEM_BYTES),
            ],
            axis=1,
        )
        yield RaggedArray(
            words.offsets * hashes.shape[1], hashes.ravel().view(np.int64)
        )


def term_sums(
    classifiers: Sequence[CategoryClassifier],
    source: Column,
    extract_terms: Callable[[pa.Array], Iterable[RaggedArray]],
) -> Column:
    """Sum each classifier's weights over the distinct terms that `extract_terms` returns for a row of `source`."""
    vocabulary = np.array(
        sorted({term for classifier in classifiers for term in classifier.terms}),
        np.int64,
    )
    weights = np.zeros((len(vocabulary), len(classifiers)))
    for i, classifier in enumerate(classifiers):
        weights[np.searchsorted(vocabulary, classifier.terms), i] = (
            classifier.term_weights
        )

    @arrow_udf("array<double>")
    def sum_term_weights(values: pa.Array) -> pa.Array:
        sums = []
        for terms in extract_terms(values):
            vocab_ids = (
                pc.index_in(pa.array(terms.values), pa.array(vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            match_indices = np.flatnonzero(vocab_ids >= 0)
            row_indices = np.searchsorted(terms.offsets, match_indices, "right") - 1
            rows, term_ids = np.divmod(
                distinct(row_indices * len(vocabulary) + vocab_ids[match_indices]),
                len(vocabulary),
            )
            chunk_sums = np.zeros((len(terms.offsets) - 1, weights.shape[1]))
            np.add.at(chunk_sums, rows, weights[term_ids])
            sums += chunk_sums.tolist()
        return pa.array(sums, pa.list_(pa.float64()))

    # Mark the UDF as nondeterministic so that a filter on the result does not score every text twice.
    return sum_term_weights.asNondeterministic()(source)
