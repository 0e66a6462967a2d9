"""Review text cleaning and word frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, desc, expr, lit, size, sort_array

from starsift.functions.text import words
from starsift.operators.columns import filter_without_pushdown
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import top_k_per_group

# Stop word lists up to this size are inlined in the query plan as literals; larger ones are joined.
MAX_INLINE_STOP_WORDS = 10_000


def clean_text(
    reviews: DataFrame,
    stop_words: DataFrame,
    min_words: int = 2,
    inline_limit: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Normalize title and body to lowercase words, with and without stop words.

    Reviews whose body has fewer than `min_words` words are dropped.
    """
    tokenized = reviews.select(
        "row_no",
        words("review_title").alias("title"),
        words("review_text").alias("body"),
    )
    texts = filter_without_pushdown(tokenized, size("body") >= min_words).selectExpr(
        "row_no", "concat(title, body) AS words"
    )
    return _with_content_words(texts, stop_words, inline_limit).select(
        "row_no",
        array_join("words", " ").alias("clean_text"),
        array_join("content", " ").alias("content_text"),
        size("words").alias("word_count"),
        size("content").alias("content_word_count"),
    )


def top_words(
    df: DataFrame,
    text_col: str,
    group_cols: Sequence[str],
    stop_words: DataFrame,
    k: int = 20,
) -> DataFrame:
    """Return the `k` most frequent words per group with their document frequency, excluding stop words.

    Each text's words are sorted, so a word's first occurrence can be detected within the row and no
    document ID has to be shuffled.
    """
    tokens = df.select(
        *group_cols, sort_array(words(text_col)).alias("words")
    ).selectExpr("*", "posexplode_outer(words) AS (position, word)")
    counts = tokens.groupBy(*group_cols, "word").agg(
        expr("count(*) AS occurrences"),
        expr("count_if(NOT word <=> get(words, position - 1)) AS review_count"),
    )
    content_counts = counts.dropna(subset="word").join(
        stop_words.select("word"), "word", "left_anti"
    )
    ranked = top_k_per_group(
        content_counts, group_cols, [desc("occurrences"), "word"], k, "word_rank"
    )
    return ranked.select(
        *group_cols, "word_rank", "word", "occurrences", "review_count"
    )


def _with_content_words(
    texts: DataFrame, stop_words: DataFrame, inline_limit: int
) -> DataFrame:
    stop_words = stop_words.select("word").dropna()
    stop_word_list = [word for (word,) in stop_words.limit(inline_limit + 1).collect()]
    if len(stop_word_list) <= inline_limit:
        return texts.withColumn(
            "content", F.filter("words", lambda word: ~word.isin(stop_word_list))
        )

    tokens = texts.selectExpr("row_no", "posexplode_outer(words) AS (position, word)")
    flagged = join_lookup(
        tokens, stop_words.distinct().withColumn("is_stop", lit(True)), ["word"]
    )
    ordered_tokens = expr(
        "sort_array(collect_list(if(word IS NULL, NULL, struct(position, word, is_stop)))) AS uses"
    )
    return (
        flagged.groupBy("row_no")
        .agg(ordered_tokens)
        .selectExpr(
            "row_no",
            "uses.word AS words",
            "filter(uses, item -> item.is_stop IS NULL).word AS content",
        )
    )
