"""Fit a classifier chain with out-of-fold predictions.

A later link must learn how far the earlier ones can be trusted on texts that they have not seen. So each earlier
category is also fitted once per fold, without that fold, and the later links train on these held-out probabilities.
Terms are chosen anew for each fit, so that no row's labels reach its own held-out probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.expressions import column, constant
from starsift.llm.arrays import RaggedArray, distinct, to_list_array, lengths_to_offsets
from starsift.llm.frames import coalesce_by_row_count, stored
from starsift.llm.toxicity import CategoryClassifier, ToxicityChain, term_sums, terms_of
from starsift.operators.sampling import sample_rows
from starsift.runtime import checkpoint

# A term must go with a category by a likelihood-ratio statistic of this size, which chance reaches once in 1,000.
MIN_CHI_SQUARED = 10.83

_NO_FOLD = -1
# A fit ends when a sweep over all weights lowers the objective by less than this share.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ChainSettings:
    """`training_rows` bounds the sample of labelled documents, and with it the terms that a link can weigh.

    `l1` penalises the weights of the terms and `l2` all weights, against the sum of all rows' losses.
    """

    training_rows: int = 25_000
    folds: int = 3
    l1: float = 0.5
    l2: float = 1.0
    seed: int = 42


@dataclass
class _FitSpec:
    """One regression: of the category at `position`, on the rows outside the fold `held_out`."""

    position: int
    held_out: int
    rows: int = 0
    positives: int = 0
    log_odds_ratios: dict[int, float] = field(default_factory=dict)

    @property
    def label(self) -> Column:
        """Null in the rows that this fit must not see."""
        return when(col("fold") != self.held_out, col("labels")[self.position])


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityChain:
    """Learn `categories`, in this order, from the 0/1 columns of these names in `labels`, joined to `docs` by id.

    A null label leaves a row out of that category only, and null ids match nothing. Where an id is labelled twice,
    1 wins; where it has several texts, the first in sort order is used. Copies with the same labels count once.
    A category with examples of only one class, or of none, gets a constant probability that leans to what was seen.
    """
    sample = checkpoint(
        _sample_training_rows(
            docs, labels, categories, settings, id_column, text_column
        )
    )
    fits = [_FitSpec(position, _NO_FOLD) for position in range(len(categories))]
    fits += [
        _FitSpec(position, fold)
        for position in range(len(categories) - 1)
        for fold in range(settings.folds)
    ]
    _count_labels(sample, fits)
    _select_terms(sample, fits)

    rows = sample.withColumn("terms", _filter_selected_terms(fits))
    links = []
    for position, category in enumerate(categories):
        rows = checkpoint(rows)
        link, *fold_links = _fit_classifiers(
            rows, [fit for fit in fits if fit.position == position], category, settings
        )
        links.append(link)
        if fold_links:
            rows = rows.withColumn(
                _prior_probability_columns(position + 1)[-1],
                _predict_out_of_fold(fold_links, position),
            )
    return ToxicityChain(links)


def _sample_training_rows(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """The `terms`, `labels` and `fold` of at most `training_rows` documents. Copies of a text share a fold."""

    @arrow_udf("array<long>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [distinct(row) for terms in terms_of(texts) for row in terms.rows()]
        )

    texts = docs.select(
        column(id_column).alias("id"),
        coalesce(column(text_column), lit("")).alias("text"),
    )
    flags = array(
        *(F.max((column(name).cast("double") > 0).cast("int")) for name in categories)
    )
    labelled = labels.groupBy(column(id_column).alias("id")).agg(flags.alias("labels"))
    present = stored(labelled.join(texts.select("id").distinct(), "id"))
    drawn = sample_rows(present, "id", settings.training_rows, settings.seed).select(
        "id", "labels"
    )
    examples = (
        texts.join(broadcast(drawn), "id")
        .groupBy("id", "labels")
        .agg(F.min("text").alias("text"))
    )
    fold = pmod(xxhash64("text", lit(settings.seed)), lit(settings.folds)).cast("int")
    unique = coalesce_by_row_count(
        coalesce_by_row_count(examples, settings.training_rows).drop("id").distinct(),
        settings.training_rows,
    )
    return unique.select(
        distinct_terms("text").alias("terms"), "labels", fold.alias("fold")
    )


def _label_counts_agg(fits: Sequence[_FitSpec]) -> Column:
    """An aggregate: for each fit, the `rows` that it sees and the `positives` among them."""
    return array(
        *(
            struct(
                count(fit.label).alias("rows"),
                count_if(fit.label == 1).alias("positives"),
            )
            for fit in fits
        )
    )


def _count_labels(sample: DataFrame, fits: Sequence[_FitSpec]) -> None:
    for fit, tally in zip(fits, sample.agg(_label_counts_agg(fits)).first()[0]):
        fit.rows, fit.positives = tally


def _select_terms(sample: DataFrame, fits: Sequence[_FitSpec]) -> None:
    """Give each fit every term that goes with its category, clearest first, and by how much it raises the log odds.

    Only the regression can tell which of them are needed: near copies of one long text give all its ordinary words
    more evidence than the words that really mark the category.
    """
    by_term = (
        sample.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(_label_counts_agg(fits).alias("tallies"))
    )
    tallied = by_term.select("term", posexplode("tallies").alias("fit", "tally"))
    totals = constant(
        [[fit.rows, fit.positives] for fit in fits], "array<array<long>>"
    )[col("fit")]
    rows = col("tally.rows")
    positives = col("tally.positives")
    all_rows = totals[0]
    all_positives = totals[1]

    def log_likelihood(hits: Column, trials: Column) -> Column:
        first, second, both = (
            n * log(greatest(n, lit(1))) for n in (hits, trials - hits, trials)
        )
        return first + second - both

    split = log_likelihood(positives, rows) + log_likelihood(
        all_positives - positives, all_rows - rows
    )
    evidence = 2 * (split - log_likelihood(all_positives, all_rows))
    # One imagined row at the base rate keeps the ratio finite for a term that only positives have.
    base_rate = all_positives / all_rows
    log_odds_ratio = log(
        (positives / base_rate + 1) / ((rows - positives) / (1 - base_rate) + 1)
    )
    telling = tallied.filter(
        (positives * all_rows > all_positives * rows) & (evidence >= MIN_CHI_SQUARED)
    )
    found = telling.select(
        "fit", "term", evidence.alias("evidence"), log_odds_ratio.alias("ratio")
    ).toArrow()
    found = found.sort_by([("evidence", "descending"), ("term", "ascending")])
    for number, fit in enumerate(fits):
        own = found.filter(pc.field("fit") == number)
        fit.log_odds_ratios = dict(
            zip(own["term"].to_pylist(), own["ratio"].to_pylist())
        )


def _filter_selected_terms(fits: Sequence[_FitSpec]) -> Column:
    """Those of a row's `terms` that any fit has chosen. `array_intersect` would hash all chosen ones for each row."""
    chosen = np.array(
        sorted({term for fit in fits for term in fit.log_odds_ratios}), np.int64
    )

    @arrow_udf("array<long>")
    def keep_chosen(lists: pa.Array) -> pa.Array:
        (terms,) = _load_stored_terms(lists)
        is_chosen = pc.is_in(pa.array(terms.values), pa.array(chosen)).to_numpy(
            zero_copy_only=False
        )
        kept = np.flatnonzero(is_chosen)
        return pa.ListArray.from_arrays(
            np.searchsorted(kept, terms.offsets).astype(np.int32), terms.values[kept]
        )

    return keep_chosen("terms")


def _fit_classifiers(
    rows: DataFrame, fits: Sequence[_FitSpec], category: str, settings: ChainSettings
) -> list[CategoryClassifier]:
    """The fits of one category side by side. The sample is bounded, so each is one task instead of a job per step."""
    earlier = _prior_probability_columns(fits[0].position)
    ratios = [fit.log_odds_ratios for fit in fits]

    def solve(examples: pa.Table) -> pa.Table:
        number = examples["fit"][0].as_py()
        weights = _fit_elastic_net(
            examples, ratios[number], earlier, settings.l1, settings.l2
        )
        return pa.table({"fit": [number], "weights": [weights]})

    labels = array(
        *(when(lit(0 < fit.positives < fit.rows), fit.label) for fit in fits)
    )
    examples = rows.select(
        "terms", *earlier, posexplode(labels).alias("fit", "label")
    ).dropna(subset="label")
    by_fit = examples.repartitionById(len(fits), "fit").groupBy("fit")
    solved = dict(
        by_fit.applyInArrow(solve, "fit long, weights array<double>").collect()
    )
    return [
        _build_classifier(category, fit, solved.get(number))
        for number, fit in enumerate(fits)
    ]


def _build_classifier(
    category: str, fit: _FitSpec, solution: list[float] | None
) -> CategoryClassifier:
    if solution is None:
        return CategoryClassifier(
            category,
            math.log((fit.positives + 0.5) / (fit.rows - fit.positives + 0.5)),
            [],
            [],
            [],
        )
    weights = {
        term: weight for term, weight in zip(fit.log_odds_ratios, solution) if weight
    }
    return CategoryClassifier(
        category,
        solution[-1],
        list(weights),
        list(weights.values()),
        solution[len(fit.log_odds_ratios) : -1],
    )


def _fit_elastic_net(
    examples: pa.Table,
    log_odds_ratios: dict[int, float],
    earlier: Sequence[str],
    l1: float,
    l2: float,
) -> np.ndarray:
    """Logistic regression by coordinate descent: the weights of the terms, of the `earlier` columns, and the intercept.

    A term's weight is penalised in units of its log odds ratio, so the penalty falls most on those that tell least.
    """
    labels = examples["label"].to_numpy()
    terms = examples["terms"].combine_chunks()
    codes = pc.index_in(terms.flatten(), pa.array(list(log_odds_ratios), pa.int64()))
    owners = pc.list_parent_indices(terms).filter(codes.is_valid()).to_numpy()
    codes = codes.drop_null().to_numpy()
    holders = RaggedArray(
        lengths_to_offsets(np.bincount(codes, minlength=len(log_odds_ratios))),
        owners[codes.argsort(stable=True)],
    )
    features = [(rows, 1.0) for rows in holders.rows()]
    features += [
        (slice(None), values)
        for values in (*(examples[name].to_numpy() for name in earlier), 1.0)
    ]
    units = np.array(list(log_odds_ratios.values()))
    lasso = np.array([*(l1 / units), *[0.0] * len(earlier), 0.0])
    ridge = np.array([*(l2 / units**2), *[l2] * len(earlier), 0.0])

    weights = np.zeros(len(features))
    weights[-1] = math.log(labels.mean() / (1 - labels.mean()))
    margins = np.full(len(labels), weights[-1])
    objective = math.inf
    places = range(len(features))
    while True:
        for place in places:
            rows, values = features[place]
            chance = 1 / (1 + np.exp(-margins[rows]))
            curvature = (chance * (1 - chance) * values**2).sum() + ridge[place] + 1e-12
            slope = ((chance - labels[rows]) * values).sum() + ridge[place] * weights[
                place
            ]
            aim = weights[place] - slope / curvature
            shrunk = math.copysign(max(abs(aim) - lasso[place] / curvature, 0.0), aim)
            # No margin moves by more than 1, which is enough to make every step lower the objective.
            step = min(max(shrunk - weights[place], -1.0), 1.0)
            weights[place] += step
            margins[rows] += step * values
        before = objective
        loss = (np.logaddexp(0, margins) - labels * margins).sum()
        objective = loss + lasso @ np.abs(weights) + ridge @ weights**2 / 2
        has_settled = before - objective < _TOLERANCE * objective
        if has_settled and len(places) == len(features):
            return weights
        places = range(len(features)) if has_settled else np.flatnonzero(weights)


def _predict_out_of_fold(
    fold_links: Sequence[CategoryClassifier], position: int
) -> Column:
    """Each row's probability by the link that was fitted without its fold."""
    sums = term_sums(fold_links, col("terms"), _load_stored_terms)
    earlier = [col(name) for name in _prior_probability_columns(position)]
    by_fold = transform(
        sums,
        lambda total, fold: array(*(k.probability(total, earlier) for k in fold_links))[
            fold
        ],
    )
    return by_fold[col("fold")]


def _load_stored_terms(lists: pa.ListArray) -> list[RaggedArray]:
    return [
        RaggedArray(
            lengths_to_offsets(lists.value_lengths().to_numpy()),
            lists.flatten().to_numpy(),
        )
    ]


def _prior_probability_columns(position: int) -> list[str]:
    """The columns with the held-out probabilities of the categories before `position`."""
    return [f"probability_{before}" for before in range(position)]
