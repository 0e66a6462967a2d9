"""Dense per-class features that summarize all terms in a text, for models that need low-dimensional input.

A term's evidence for a class is the log ratio of its smoothed share of that class's TF-IDF weight to its share of the
other classes' weight. Each text gets two features per class: the TF-IDF-weighted sum of its terms' evidence, and the
same sum with the evidence cubed, which distinguishes a few strong terms from many weak ones.

To avoid target leakage, training texts use out-of-fold evidence, and duplicate texts share a fold. All folds are
computed in one aggregation, since a fold's evidence can be derived from the totals minus its own weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType

from starsift.functions.expressions import constant, double
from starsift.ml.batches import matrix_to_arrays
from starsift.ml.term_blocks import Bags, Block, TermBlocks
from starsift.ml.text_models import TrainingSet, class_numbers
from starsift.operators.columns import elementwise_sums
from starsift.operators.sampling import FOLDS
from starsift.operators.tfidf import term_table
from starsift.runtime import checkpoint_with_metric

# Additive smoothing: the prior weight of every term in every class.
SMOOTHING = 0.1


def with_holdout_folds(bags_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add a `view` column to the output of `term_bags`: the fold held out when computing each text's evidence."""
    return bags_df.withColumn("view", expr(f"pmod(hash(_terms), {folds})"))


class ClassEvidence:
    """Learn per-class evidence for every training term and encode texts as an `evidence` array column.

    A training set that keeps the `view` column from `with_holdout_folds` is not tokenized again.
    """

    def __init__(
        self,
        training_set: TrainingSet,
        folds: int = FOLDS,
        smoothing: float = SMOOTHING,
    ):
        self._words = training_set
        self._folds = folds
        self._classes = len(training_set.classes)
        # View i holds out fold i, and the last view (index `folds`) holds out nothing. Each view has one slot per class.
        class_names = training_set.classes
        num_classes = self._classes
        num_slots = (folds + 1) * self._classes
        self._texts = training_set.blocks
        if "view" not in training_set.keys:
            self._texts = TermBlocks.of(
                with_holdout_folds(training_set.bags, folds),
                "text",
                [*training_set.keys, "view"],
                training_set.pairs,
            )

        def build_training_mask(keys: pa.RecordBatch) -> np.ndarray:
            views, labels = np.divmod(np.arange(num_slots)[:, None], num_classes)
            return (class_numbers(keys, class_names) == labels) & (
                keys["view"].to_numpy() != views
            )

        term_sums_df = self._texts.term_sums(
            [training_set.terms], build_training_mask, num_slots
        )
        smoothed_df = term_sums_df.withColumn(
            "mass", expr(f"transform(mass, one -> one + {double(smoothing)})")
        )
        term_sums_df, num_terms = checkpoint_with_metric(smoothed_df)
        totals = (
            elementwise_sums(term_sums_df, [], "mass[#]", num_slots, "totals")
            .head()
            .totals
            if num_terms
            else [1.0] * num_slots
        )
        with_totals_df = term_sums_df.withColumn(
            "totals", constant(totals, "array<double>")
        )
        ratios_sql = f"zip_with({self._log_odds('mass')}, {self._log_odds('totals')}, (own, base) -> own - base) AS ratios"
        self._terms = term_table(with_totals_df.selectExpr("term", "idf", ratios_sql))

    @property
    def width(self) -> int:
        return 2 * self._classes

    def out_of_fold(self) -> DataFrame:
        """Return the keys of each training text with its out-of-fold evidence."""
        return self._features(self._texts, out_of_fold=True).select(
            *self._words.keys, "evidence"
        )

    def transform(self, df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """Return `keys` (the first must be unique) with evidence from the full training set, ignoring unseen terms."""
        return self.transform_blocks(
            TermBlocks.of(df, text_col, keys, self._words.pairs)
        )

    def transform_blocks(self, blocks: TermBlocks) -> DataFrame:
        """Same as `transform`, for texts that are already tokenized."""
        return self._features(blocks, out_of_fold=False)

    def _log_odds(self, mass_col: str) -> str:
        """Build the SQL for the one-vs-rest log odds of each class within each view."""
        num_classes = self._classes
        views_sql = f"transform(sequence(0, {self._folds}), view -> slice({mass_col}, view * {num_classes} + 1, {num_classes}))"
        log_odds_sql = "aggregate(own, 0D, (sum, one) -> sum + one, sum -> transform(own, one -> ln(one / (sum - one))))"
        return f"flatten(transform({views_sql}, own -> {log_odds_sql}))"

    def _features(self, blocks: TermBlocks, out_of_fold: bool) -> DataFrame:
        num_classes = self._classes
        num_fold_slots = self._folds * self._classes

        def compute_evidence(block: Block) -> Iterator[pa.RecordBatch]:
            bag_sizes, term_indices = block.bags
            views = (
                block.keys["view"].to_numpy().astype(np.int64)
                if out_of_fold
                else np.zeros(len(bag_sizes), np.int64)
            )
            # Each view gets its own copy of the vocabulary, so term indices are offset by the text's view.
            ratios = np.hstack(np.split(block.values, len(block.values) // num_classes))
            offset_bags = Bags(
                bag_sizes, term_indices + (views * len(block.idf)).repeat(bag_sizes)
            )
            sums = offset_bags.text_sums(
                np.vstack([ratios, ratios**3]) * np.resize(block.idf, ratios.shape[1])
            )
            # Round away floating-point differences caused by summation order, so that trees are reproducible.
            evidence = (sums * block.bags.scales(block.idf)).round(6) + 0.0
            yield block.keys.append_column("evidence", matrix_to_arrays(evidence.T))

        offset, width = (
            (0, num_fold_slots) if out_of_fold else (num_fold_slots, num_classes)
        )
        schema = blocks.keys[:].add("evidence", ArrayType(DoubleType()))
        return blocks.map(
            [self._terms],
            F.slice("ratios", offset + 1, width),
            width,
            compute_evidence,
            schema,
        )
