import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from starsift.operators.run_history import with_run_ranks
from starsift.runtime import create_local_df
from starsift.sources import files
from starsift.sources.run_log import RUN_COLUMNS, RunLog

FIRST_DAY = date(2024, 1, 1)


def make_runs_df(spark, rows):
    """Build a runs DataFrame from (experiment, run name, day offset, metrics) tuples."""
    runs = [
        (experiment, name, FIRST_DAY + timedelta(day), {}, metrics)
        for experiment, name, day, metrics in rows
    ]
    return create_local_df(spark, runs, ", ".join(map(" ".join, RUN_COLUMNS.items())))


def test_runs_are_deduplicated_and_never_overwritten(spark, output):
    log = RunLog(spark, output)
    assert log.read().count() == log.append(make_runs_df(spark, [])) == 0
    assert log.append_run("trial", "a", FIRST_DAY, {"c": 0.1}, {"f1_macro": 0.5})
    assert not log.append_run("trial", "a", FIRST_DAY, {"c": 9}, {"f1_macro": 0.9})
    (file,) = Path(output).glob("*/*.parquet")
    shutil.copy(file, file.with_name("left-by-a-stopped-writer.parquet"))

    assert (
        log.append(
            make_runs_df(
                spark,
                [
                    ("trial", "a", 0, {}),
                    ("other", "a", 0, {}),
                    *[("trial", "b", 1, {})] * 2,
                ],
            )
        )
        == 2
    )
    actual = sorted(row[:5] for row in log.read().collect())
    assert [row[:2] for row in actual] == [
        ("other", "a"),
        ("trial", "a"),
        ("trial", "b"),
    ]
    assert actual[1][3:] == ({"c": "0.1"}, {"f1_macro": 0.5})
    with pytest.raises(ValueError, match="run_date"):
        log.append_run("trial", "undated", None, {}, {})


def test_filesystem_call_count_is_constant_and_date_range_prunes_partitions(
    spark, output, monkeypatch
):
    log = RunLog(spark, output)
    calls = []
    original_locate = files._locate
    monkeypatch.setattr(
        files, "_locate", lambda *args: calls.append(args) or original_locate(*args)
    )

    def append_and_count_runs_and_calls(run_name: str) -> tuple[int, int]:
        calls.clear()
        log.append_run("trial", run_name, FIRST_DAY, {}, {})
        return log.read().count(), len(calls)

    assert append_and_count_runs_and_calls("first") == (1, 2)
    log.append(
        make_runs_df(spark, [("trial", f"run{i}", i % 25, {}) for i in range(1000)])
    )
    assert append_and_count_runs_and_calls("last") == (1002, 2)

    date_range_df = log.read(date(2024, 1, 10), date(2024, 1, 11))
    assert date_range_df.count() == 80
    assert {Path(file).parent.name for file in date_range_df.inputFiles()} == {
        "run_date=2024-01-10",
        "run_date=2024-01-11",
    }


def test_run_ranks_match_hand_computed_values(spark):
    def make_metrics(f1_macro, accuracy):
        return {"f1_macro": f1_macro, "accuracy": accuracy}

    rows = [
        ("x", "unmeasured", 0, {}),
        ("x", "early", 1, make_metrics(0.5, 0.7)),
        ("x", "tied", 2, make_metrics(0.5 + 1e-12, 0.7)),
        ("x", "worse", 3, make_metrics(0.4, 0.9)),
        ("x", "accurate", 3, make_metrics(0.5, 0.8)),
        ("x", "failed", 4, make_metrics(None, None)),
        ("y", "alone", 0, make_metrics(0.1, 0.1)),
    ]
    actual = {
        row.run_name: row[-2:]
        for row in with_run_ranks(make_runs_df(spark, rows)).collect()
    }
    assert [actual[name] for _, name, _, _ in rows] == [
        (None, None),
        (2, "early"),
        (3, "early"),
        (4, "accurate"),
        (1, "accurate"),
        (None, "accurate"),
        (1, "alone"),
    ]
