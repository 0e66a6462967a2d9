import random
from collections import Counter

import pytest

import corpus_pipeline
from starsift.runtime import create_local_df
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def write_tables(spark, corpus_dir, docs, labels):
    create_local_df(spark, docs, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_local_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input and per-stage rows for a synthetic corpus. Every tenth doc has the fake toxic word "grobb"."""
    rng = random.Random(22)
    texts = {
        doc_id: generate_text(rng, 120) + " grobb" * (doc_id % 10 == 0)
        for doc_id in range(400)
    }
    texts |= {
        401: texts[1],
        402: f"{texts[2]} and more",
        403: f"own line\n{texts[3]}",
        404: None,
        405: "",
    }
    texts[406] = generate_text(rng, 30_000)
    lines = [generate_text(rng, 60) for _ in range(9)]
    texts[407], texts[409] = "\n".join(lines), f"{generate_text(rng, 200)}\n{lines[0]}"
    texts[408] = "\n".join(
        line + " edited" * (line_num % 3 == 1) for line_num, line in enumerate(lines)
    )
    docs = [
        (i, text, None, ("a", "b", None)[i % 3], len(text or ""))
        for i, text in texts.items()
    ]
    docs += [docs[4], (None, generate_text(rng, 50), "en", "a", None)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_tables(
        spark,
        corpus_dir,
        docs,
        [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id in range(300)],
    )

    conflicting_cols = [
        f"'own' AS {name}"
        for name in ("row", "key", "rejected", "deleted_lines", "size", "ids")
    ]
    df = spark.read.parquet(f"{corpus_dir}/documents.parquet").selectExpr(
        "*", *conflicting_cols
    )
    rows_by_stage = {"input": df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, str(corpus_dir)).write.parquet(f"{corpus_dir}/{name}")
        df = spark.read.parquet(f"{corpus_dir}/{name}")
        rows_by_stage[name] = df.collect()
    return rows_by_stage


def count_dropped_ids(before, after):
    return Counter(row.doc_id for row in (Counter(before) - Counter(after)).elements())


def test_all_stages_but_the_last_preserve_input_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(results[name][0].asDict()) == list(results["input"][0].asDict())
        assert {value for row in results[name] for value in row[5:]} == {"own"}


def test_toxicity_filter_drops_exactly_the_toxic_documents(results):
    assert count_dropped_ids(results["input"], results["toxicity"]) == Counter(
        range(0, 400, 10)
    )


def test_line_dedup_removes_repeated_passages_and_drops_exact_duplicates(results):
    assert count_dropped_ids(results["toxicity"], results["line_dedup"]) == Counter(
        [401, 403, 408, 409]
    )
    changed_rows = set(results["line_dedup"]) - set(results["toxicity"])
    assert {row.doc_id: len(row.text.split()) for row in changed_rows} == {
        403: 2,
        408: 183,
        409: 200,
    }
    assert (403, "own line", 8) in [
        (row.doc_id, row.text, row.n_chars) for row in changed_rows
    ]


def test_keeps_one_document_per_near_duplicate_cluster_even_after_line_dedup(results):
    assert count_dropped_ids(
        results["line_dedup"], results["near_duplicates"]
    ) == Counter([4, 402, 403, 405, 408])


def test_mixing_upsamples_high_weight_source_and_downsamples_low_weight_source(results):
    assert set(results["mixing"]) <= set(results["near_duplicates"])
    total_tokens = sum(
        len((row.text or "").split()) for row in results["near_duplicates"]
    )
    for source, expected_share in (("a", 0.571), (None, 0.143)):
        sampled_tokens = sum(
            len(row.text.split()) for row in results["mixing"] if row.source == source
        )
        assert sampled_tokens / total_tokens == pytest.approx(expected_share, abs=0.03)


def test_every_mixed_row_is_packed(results):
    packed_counts = Counter(row.doc_id for row in results["packing"] if row.start == 0)
    assert packed_counts == Counter(row.doc_id for row in results["mixing"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
