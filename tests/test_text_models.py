import random
import re

import numpy as np
import pandas as pd
import pytest
from starsift.jobs.monitoring import monitor_performance
from starsift.operators.words import clean_text
from starsift.sources.releases import publish
from starsift.sources.tables import load
from tests.brute_force import f1_score
from tests.support import assert_same_rows, settings


def predictions(spark, model, *texts):
    df = spark.createDataFrame(enumerate(texts), "id bigint, text string")
    return [
        tuple(row[2:])
        for row in model.predict(df, "text", ["id"]).orderBy("id").collect()
    ]


def macro_f1(y_true: pd.Series, y_pred: pd.Series) -> float:
    return np.mean(
        [f1_score(y_true == label, y_pred == label) for label in set(y_true)]
    )


def test_stop_word_join_matches_inline_filter(spark, odd_dir):
    reviews_df = load(spark, odd_dir, "reviews")
    stop_words_df = load(spark, odd_dir, "stop_words")
    assert_same_rows(
        clean_text(reviews_df, stop_words_df, inline_limit=1),
        clean_text(reviews_df, stop_words_df),
    )
