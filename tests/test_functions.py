from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array_join, col, lit

from starsift.functions import coercion, dates, grades, text
from starsift.functions.sentiment import helpfulness_pressure
from tests.support import settings


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_dates_are_parsed_and_truncated_to_month_in_utc(spark, zone):
    expected = {
        "2024-02-29": "2024-02",
        "2024-03-01": "2024-03",
        "2023-12-31T23:59:59": "2023-12",
        "2023-12-31T23:30:00-05:00": "2024-01",
        "2024-01-01T03:00:00.123456789+09:00": "2023-12",
    }
    out_of_range = ["2023-02-29", "0000-01-01", "2023-01-01T25:00:00"]
    malformed = [
        "2023-1-1",
        " 2023-01-01",
        "2023-01-01 10:00:00",
        "2023",
        "2023-01-01\n",
        "2023-01-01,2023-01-02",
    ]
    expected |= dict.fromkeys([*out_of_range, *malformed, "", None])
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            apply(
                spark,
                lambda value: dates.year_month(dates.iso_timestamp(value)),
                expected,
            )
            == expected
        )


def test_full_days_between_counts_24_hour_periods_not_calendar_days(spark):
    start = lit(datetime(2023, 3, 11, 23, tzinfo=UTC))
    expected = {
        "2023-03-12T02:00:00": 0,
        "2023-03-12T22:59:59.999999": 0,
        "2023-03-12T23:00:00": 1,
        None: None,
    }
    assert (
        apply(
            spark,
            lambda end: dates.full_days_between(start, dates.iso_timestamp(end)),
            expected,
        )
        == expected
    )


def test_word_count_splits_on_unicode_whitespace(spark):
    expected = {
        None: 0,
        "": 0,
        " \t\u3000": 0,
        " a  b ": 2,
        "a\u00a0b\u0085c": 3,
        "a\u200bb": 1,
        "w " * 50_000: 50_000,
    }
    assert apply(spark, text.word_count, expected) == expected


def test_text_normalization_preserves_accents_and_inner_spaces(spark):
    expected = {"\u3000 ÉCLAIR  Bar\u00a0\n": "éclair  bar", " ": "", None: None}
    assert apply(spark, text.folded, expected) == expected


def test_text_cleaning_is_idempotent(spark):
    def clean(value):
        return array_join(text.words(value), " ")

    texts = ["It's snake_case, İSTANBUL!", "cafe\u0301 \U0001f44d 東京 ΟΔΟΣ"]
    assert apply(spark, lambda value: clean(clean(value)), texts) == apply(
        spark, clean, texts
    )


def test_bigrams_skip_punctuation_and_single_characters(spark):
    expected = {
        "No, a BAD fit": ["no", "bad", "fit", "no bad", "bad fit"],
        "ok": ["ok"],
        "a": [],
        None: [],
    }
    assert (
        apply(spark, lambda value: text.append_bigrams(text.tokens(value)), expected)
        == expected
    )


def test_unparseable_values_become_null(spark):
    expected_doubles = {"3": 3.0, "-1.5": -1.5, "2e1": 20.0} | dict.fromkeys(
        ["3 votes", "NaN", "Infinity", "1d", "1e999", ""]
    )
    assert apply(spark, coercion.read_double, expected_doubles) == expected_doubles
    expected_booleans = {"TRUE": True, "False": False} | dict.fromkeys(
        ["yes", "1", "t", "maybe"]
    )
    assert apply(spark, coercion.read_boolean, expected_booleans) == expected_booleans


def test_helpfulness_pressure_is_finite_for_negative_votes(spark):
    actual = apply(
        spark,
        lambda votes: helpfulness_pressure(lit(0.5), votes),
        [-1.0, 1.0, None],
        "double",
    )
    assert actual == pytest.approx({-1.0: -5.756462732, 1.0: 0.346573590, None: 0.0})


@pytest.mark.parametrize(
    ("grade", "expected"),
    [
        (
            grades.skew_label,
            {1.0: "Sesgo positivo moderado", -1.01: "Sesgo negativo fuerte"},
        ),
        (grades.kurtosis_label, {1.0: "Curtosis cercana a una distribución normal"}),
        (
            grades.correlation_strength,
            {-0.8: "Muy fuerte", 0.2: "Débil", None: "Muy débil o nula"},
        ),
        (
            grades.vif_label,
            {5.0: "Multicolinealidad moderada", None: "Multicolinealidad alta"},
        ),
        (
            grades.imbalance_level,
            {2.0: "Desbalance moderado", 10.0: "Desbalance severo"},
        ),
    ],
)
def test_grade_labels_at_threshold_boundaries(spark, grade, expected):
    assert apply(spark, grade, expected, "double") == expected
