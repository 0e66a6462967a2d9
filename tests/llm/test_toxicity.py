import math
import random

import pytest

from starsift.llm.queries import CATEGORIES, read_category_labels
from starsift.llm.toxicity import CategoryClassifier, ToxicityChain
from starsift.llm.toxicity_training import ChainSettings, fit_chain
from starsift.runtime import create_local_df
from starsift.sources.tables import load
from tests.llm.corpus import generate_text, make_texts_df, words
from tests.support import data_dir, get_physical_plan

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CHAIN_LABELS = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain on synthetic data where the stem "grobb" marks insults and "smitex" marks threats."""
    rng = random.Random(18)
    docs, labels = [], []
    for doc_id in range(900):
        insult = int(rng.random() < 0.15)
        threat = int(rng.random() < 0.1)
        tokens = (
            words(rng, rng.randint(5, 80))
            + [f"Grobb{generate_text(rng, 1)},"] * insult
            + ["«smitex»"] * threat
        )
        docs.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
        labels.append(
            (doc_id, insult, None if doc_id % 9 == 0 else threat, insult | threat)
        )
    docs += [docs[0], (1, "the same id"), (None, "no id"), (900, None)]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (900, 0, 0, 0),
        (901, 1, 1, 1),
        (2, None, None, None),
    ]
    return fit_chain(
        make_texts_df(spark, docs),
        create_local_df(spark, labels, LABEL_SCHEMA),
        CHAIN_LABELS,
    )


def test_classifies_unseen_texts_of_any_length(spark, chain):
    long_text = generate_text(random.Random(19), 100_000)
    expected = {
        "ka lo GROBBunseen mi": (True, False, True),
        "ka smitex!": (False, True, True),
        f"{long_text} grobbka smitex": (True, True, True),
        **dict.fromkeys([long_text, "ka lo mi", "", None], (False, False, False)),
    }
    docs_df = make_texts_df(spark, [(None, text) for text in expected] * 2).selectExpr(
        "*", "1 AS sums", "2 AS rejected"
    )
    scored_rows = (
        ToxicityChain.from_json(chain.to_json()).score(docs_df, ["toxic"]).collect()
    )
    assert len(scored_rows) == 2 * len(expected)
    for row in scored_rows:
        assert (
            row.insult_probability > 0.5,
            row.threat_probability > 0.5,
            row.rejected,
        ) == expected[row.text]

    filtered_df = chain.drop_rejected(docs_df, ["threat"])
    assert filtered_df.columns == docs_df.columns
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert {row.text for row in filtered_df.collect()} == {
        text for text, flags in expected.items() if not flags[1]
    }


def test_each_classifier_uses_upstream_probabilities_as_features(spark):
    model = ToxicityChain(
        [
            CategoryClassifier("first", math.log(3), [], [], []),
            CategoryClassifier("second", -3.0, [], [], [4.0]),
        ]
    )
    row = model.score(make_texts_df(spark, [(1, "any text")]), ["first"]).first()
    assert (row.first_probability, row.second_probability) == pytest.approx((0.75, 0.5))


def test_upstream_weights_reflect_out_of_fold_performance(spark):
    """The first category can only be overfitted, through a token unique to each text. The second has real signal."""
    rng = random.Random(20)
    flags = [(int(doc_id < 4), int(doc_id % 2)) for doc_id in range(2400)]
    docs = [
        (i, f"{i:04}own {generate_text(rng, 3)} " + f"{i % 60:02}sign" * signal)
        for i, (_, signal) in enumerate(flags)
    ]
    labels = [
        (i, noise, signal, noise | signal if i < 60 else None)
        for i, (noise, signal) in enumerate(flags)
    ]
    overfitted_clf, _, final_clf = fit_chain(
        make_texts_df(spark, docs),
        create_local_df(spark, labels, LABEL_SCHEMA),
        CHAIN_LABELS,
    ).links
    assert len(overfitted_clf.terms) >= 4
    assert abs(final_clf.earlier_weights[0]) < 0.01
    assert final_clf.earlier_weights[1] > 1


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_toxic_terms(spark):
    # The toxic terms are synthetic: "grobb" in the near-duplicates and "smitex" in a few short texts.
    rng = random.Random(21)
    long_text = " ".join(f"{i:04}th" for i in range(1500))
    toxic_texts = [f"{long_text} grobb copy{i}" for i in range(300)]
    toxic_texts += [f"{generate_text(rng, 30)} smitex" for _ in range(40)]
    docs_df = make_texts_df(
        spark, enumerate(toxic_texts + [generate_text(rng, 30) for _ in range(900)])
    )
    model = fit_chain(
        docs_df,
        docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"),
        ["toxic"],
    )

    expected = {
        "ka lo smitex": True,
        f"{long_text} grobb again": True,
        "ka lo mi": False,
        "ka 0007th lo": False,
    }
    scored_df = model.score(make_texts_df(spark, enumerate(expected)), ["toxic"])
    assert dict(scored_df.select("text", "rejected").collect()) == expected


def test_training_sample_is_capped_and_single_class_or_empty_data_gives_constant_model(
    spark,
):
    docs_df = make_texts_df(spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)])
    labels_df = docs_df.selectExpr("doc_id", "0 AS toxic")
    (classifier,) = fit_chain(
        docs_df, labels_df, ["toxic"], ChainSettings(training_rows=10)
    ).links
    assert classifier == CategoryClassifier("toxic", math.log(0.5 / 10.5), [], [], [])

    untrained_model = fit_chain(
        make_texts_df(spark, []),
        create_local_df(spark, [], LABEL_SCHEMA),
        ["insult", "toxic"],
    )
    assert untrained_model.drop_rejected(docs_df, ["toxic"]).count() == 50
    assert untrained_model.score(make_texts_df(spark, []), ["toxic"]).count() == 0


def test_high_recall_and_low_false_positive_rate_on_holdout_set(spark):
    docs_df = load(spark, data_dir("sf0.1"), "documents")
    labels_df = read_category_labels(spark, data_dir("sf0.1"))
    model = fit_chain(docs_df, labels_df.filter("doc_id % 5 != 0"), CATEGORIES)
    holdout_df = model.score(
        docs_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id"), ["toxic"]
    )
    rejection_rates = dict(
        holdout_df.selectExpr("toxic", "int(rejected)")
        .groupBy("toxic")
        .avg("rejected")
        .collect()
    )
    assert rejection_rates[1] > 0.8
    assert rejection_rates[0] < 0.01
