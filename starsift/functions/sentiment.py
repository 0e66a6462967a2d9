"""Sentiment labels and features derived from review ratings and helpfulness votes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, log1p, when

from starsift.functions.expressions import column

# Class labels shared by all tables and models.
NEGATIVE = "Negativo"
NEUTRAL = "Neutral"
POSITIVE = "Positivo"
NOT_POSITIVE = "No positivo"
UNCLASSIFIED = "Sin clasificar"
SENTIMENTS = (NEGATIVE, NEUTRAL, POSITIVE)

# Votes can be -1; this lower bound keeps log1p finite.
_MIN_HELPFULNESS = -0.99999


def _map_rating(
    rating: Column | str, negative: object, neutral: object, positive: object
) -> Column:
    rating = column(rating)
    return (
        when(rating.isin(1, 2), negative)
        .when(rating == 3, neutral)
        .when(rating.isin(4, 5), positive)
    )


def sentiment(rating: Column | str, default: str | None = None) -> Column:
    """Map ratings 1-2 to negative, 3 to neutral, 4-5 to positive, and anything else to `default`."""
    return _map_rating(rating, *SENTIMENTS).otherwise(default)


def sentiment_ordinal(rating: Column | str) -> Column:
    """Encode `sentiment` as 0, 1 or 2 for correlation analysis."""
    return _map_rating(rating, 0, 1, 2)


def binary_sentiment(rating: Column | str) -> Column:
    """Map ratings 4-5 to positive and 1-3 to not positive, giving a less imbalanced target."""
    return _map_rating(rating, NOT_POSITIVE, NOT_POSITIVE, POSITIVE)


def helpfulness_pressure(
    negative_rate: Column | str, helpfulness: Column | str
) -> Column:
    """Weight the negative review rate by log1p of the helpfulness votes. Nulls are treated as 0."""
    rate, votes = (
        coalesce(column(source), lit(0.0)) for source in (negative_rate, helpfulness)
    )
    return rate * log1p(greatest(votes, lit(_MIN_HELPFULNESS)))
