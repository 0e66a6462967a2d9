import random
from statistics import mean, pstdev

from pyspark.sql.functions import col, lit

from starsift.llm.sketches import BottomKSketcher, from_hex, to_hex
from starsift.runtime import create_local_df
from tests.llm.corpus import jaccard, generate_text, shingles, words

SKETCHES = BottomKSketcher()


def estimates(spark, pairs):
    pairs_df = create_local_df(spark, pairs, "one string, other string")
    left, right = col("one"), col("other")
    return pairs_df.withColumns(
        {"one": SKETCHES.sketch(left), "other": SKETCHES.sketch(right)}
    ).select(
        SKETCHES.resemblance(left, right).alias("resemblance"),
        SKETCHES.containment(left, right).alias("containment"),
        SKETCHES.distinct_shingles(left).alias("shingles"),
        (from_hex(to_hex(left)) == left).alias("survives_as_text"),
    )


def test_estimates_are_unbiased_and_low_variance_on_long_texts(spark):
    rng = random.Random(15)
    samples = [(words(rng, 2500), rng.randrange(1000)) for _ in range(60)]
    pairs = [
        (" ".join(tokens[:1000]), " ".join(tokens[offset:]))
        for tokens, offset in samples
    ]
    errors = {"resemblance": [], "containment": [], "shingles": []}
    for (left, right), row in zip(
        (map(shingles, pair) for pair in pairs), estimates(spark, pairs).collect()
    ):
        errors["resemblance"].append(row.resemblance - jaccard(left, right))
        errors["containment"].append(row.containment - len(left & right) / len(left))
        errors["shingles"].append(row.shingles / len(left) - 1)
        assert row.survives_as_text
    for metric_errors in errors.values():
        assert abs(mean(metric_errors)) < 0.03
        assert pstdev(metric_errors) < 1.1 * SKETCHES.size**-0.5


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    cases = {
        ("a b c d e f", "A b  c d\ne f g h"): (0.5, 1.0, 2),
        ("a b c d e " * 500, "a b c d e"): (0.2, 0.2, 5),
        ("a b", "a b"): (1.0, 1.0, 1),
        ("a b", None): (0.0, 0.0, 1),
        (None, " \n"): (1.0, 1.0, 0),
        ("", "a b"): (0.0, 1.0, 0),
    }
    assert [tuple(row) for row in estimates(spark, cases).collect()] == [
        (*row, True) for row in cases.values()
    ]
    assert estimates(spark, []).count() == 0


def test_very_long_text_is_not_truncated(spark):
    rng = random.Random(16)
    prefix = generate_text(rng, 100_000)
    pairs = [
        (prefix, f"{prefix} {generate_text(rng, 100_000)}"),
        ("too short to be sampled", prefix),
    ]
    half_overlap, short_text = estimates(spark, pairs).collect()
    assert 0.35 < half_overlap.resemblance < 0.65
    assert (half_overlap.containment, short_text.containment) == (1.0, None)


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    tokens = words(random.Random(17), 3000)
    chunks = [
        ("book", " ".join(tokens[start : start + 104])) for start in range(0, 3000, 100)
    ]
    rows = [*chunks, chunks[0], ("book", None), (None, " ".join(tokens)), ("blank", "")]
    sketches_df = create_local_df(spark, rows, "hash string, text string").withColumn(
        "sketch", SKETCHES.sketch("text")
    )
    merged = dict(SKETCHES.merge_by(sketches_df.repartition(4), ["hash"]).collect())
    assert merged["book"] == merged[None]
    assert (len(merged[None]), merged["blank"]) == (SKETCHES.size, [])

    first, second = (
        SKETCHES.sketch(lit(" ".join(half))) for half in (tokens[:1504], tokens[1500:])
    )
    assert (
        spark.range(1).select(SKETCHES.merge(first, second)).first()[0] == merged[None]
    )


def test_merge_by_returns_no_rows_for_empty_input(spark):
    assert (
        BottomKSketcher()
        .merge_by(spark.createDataFrame([], "book int, sketch array<long>"), ["book"])
        .collect()
        == []
    )


def test_sketch_pair_matches_individual_sketches_regardless_of_row_order(spark):
    rng = random.Random(9)
    sketcher = BottomKSketcher(16)
    texts = [
        *(generate_text(rng, 40) for _ in range(8)),
        None,
        "",
        None,
        "same",
        "same",
    ]
    rows = [*zip(texts[1:], texts), *zip(texts, reversed(texts))]
    df = spark.createDataFrame(rows, "text string, other string").coalesce(2)
    result_df = df.select(
        sketcher.sketch_pair("text", "other"),
        sketcher.sketch("text"),
        sketcher.sketch("other"),
    )
    assert [
        tuple(pair) == (left, right) for pair, left, right in result_df.collect()
    ] == [True] * len(rows)
