import random
from itertools import pairwise

import pytest

from starsift.llm.line_dedup import MinRunLength, delete_repeated_runs
from starsift.llm.queries import deduplicated_lines
from tests.llm.corpus import generate_text, read_table_rows, make_texts_df
from tests.support import data_dir


def brute_force_line_dedup(rows, min_run_length):
    """Return the deduplicated text for each doc ID by tracking every run of lines of every length."""
    seen_runs, deduped_texts = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank_lines = [
            (line_num, line.strip())
            for line_num, line in enumerate(lines)
            if line.strip()
        ]
        deleted_line_nums = set()
        for start in range(len(non_blank_lines)):
            run, word_count = (), 0
            for line_num, line in non_blank_lines[start:]:
                run = (*run, line)
                word_count = word_count + len(line.split())
                if run in seen_runs and (
                    len(run) >= min_run_length.lines
                    or word_count >= min_run_length.words
                ):
                    deleted_line_nums.update(
                        range(non_blank_lines[start][0], line_num + 1)
                    )
                seen_runs.add(run)
        for (prev_line_num, _), (next_line_num, _) in pairwise(non_blank_lines):
            if {prev_line_num, next_line_num} <= deleted_line_nums:
                deleted_line_nums.update(range(prev_line_num, next_line_num))
        deduped_texts[doc_id] = "\n".join(
            line
            for line_num, line in enumerate(lines)
            if line_num not in deleted_line_nums
        )
    return deduped_texts


@pytest.mark.parametrize(
    "least", [MinRunLength(3, 12), MinRunLength(6, 1000), MinRunLength(1, 1)]
)
def test_deletes_exactly_the_lines_in_repeated_runs(spark, least):
    rng = random.Random(8)
    line_pool = [
        *(generate_text(rng, rng.choice([1, 2, 3, 7, 15])) for _ in range(25)),
        "",
        " \r",
    ]
    passages = [rng.choices(line_pool, k=12) for _ in range(5)]
    rows = []
    for doc_id in range(120):
        start = rng.randrange(8)
        lines = [
            *rng.choices(line_pool, k=4),
            *rng.choice(passages)[start : start + rng.randrange(10)],
        ]
        lines += [generate_text(rng, 4), *rng.choices(line_pool, k=rng.randrange(4))]
        rows.append(
            (doc_id, "\n".join(rng.choice(["", "  "]) + line for line in lines))
        )
    actual = (
        delete_repeated_runs(make_texts_df(spark, rows), least)
        .select("doc_id", "text")
        .collect()
    )
    assert dict(actual) == brute_force_line_dedup(rows, least)


def test_extends_match_in_both_directions_and_records_its_source(
    spark, assert_built_in
):
    passage = generate_text(random.Random(9), 51)
    rows = [
        (1, f"own\nbefore\n{passage}\nafter\nfooter"),
        (2, f"footer\nmine\nbefore\n\n{passage}\nafter\nend"),
    ]
    result_df = delete_repeated_runs(make_texts_df(spark, rows))
    first, second = result_df.orderBy("doc_id").collect()
    assert (first.text, first.deleted_lines, first.deleted_runs) == (rows[0][1], 0, [])
    assert (second.text, second.deleted_lines) == ("footer\nmine\nend", 4)
    assert [tuple(run) for run in second.deleted_runs] == [(2, 5, 1, 1)]
    assert_built_in(result_df)


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, run),
        (None, run + "\nd"),
        (5, f"{long_text}\n{long_text}\nend"),
    ]
    docs_df = make_texts_df(spark, rows).selectExpr(
        "*", "map(1, 2) AS key", "'x' AS runs", "'y' AS deleted_lines"
    )
    result_df = delete_repeated_runs(docs_df)
    assert result_df.columns == [*docs_df.columns, "deleted_runs"]
    actual = [
        (row.doc_id, row.text, row.deleted_lines)
        for row in result_df.orderBy("doc_id").collect()
    ]
    unchanged_rows = [(1, None, 0), (2, "", 0), (3, run, 0), (3, run, 0)]
    assert actual == [
        (None, "d", 3),
        *unchanged_rows,
        (4, "", 3),
        (5, f"{long_text}\nend", 30_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(make_texts_df(spark, [])).count() == 0


def test_deletes_repeated_runs_from_sample_documents(spark):
    sample_dir = data_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    actual = dict(
        deduplicated_lines(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert actual == brute_force_line_dedup(rows, MinRunLength()) != dict(rows)
