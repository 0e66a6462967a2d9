"""Check that each streaming job matches its batch result regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starsift.plans import load_reference_sql
from starsift.sources import files
from starsift.sources.releases import latest, releases
from starsift.streaming import jobs
from starsift.streaming.runner import TriggerSettings
from tests.support import assert_same_rows, run_sql

ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)


@pytest.fixture
def replay(spark, odd_dir, tmp_path, output, monkeypatch):
    """Return a function that streams a table as three files, failing once just before a commit and once just after."""
    write_text = files.write_text

    def make_failing_writer(fail_after_commit: bool):
        def write(session, path, text):
            if fail_after_commit or not path.endswith("_COMPLETE"):
                write_text(session, path, text)
            if path.endswith("_COMPLETE"):
                raise InterruptedError("stopped for the test")

        return write

    def run(table_name: str, start_query) -> None:
        table = pq.read_table(Path(odd_dir, f"{table_name}.parquet"))
        source_dir = tmp_path / "inbox"
        source_dir.mkdir()
        for batch_id, write in enumerate(
            [make_failing_writer(False), make_failing_writer(True), write_text]
        ):
            pq.write_table(
                table.take(list(range(batch_id, len(table), 3))),
                source_dir / f"{batch_id}.parquet",
            )
            monkeypatch.setattr(files, "write_text", write)
            if write is write_text:
                start_query(str(source_dir)).awaitTermination()
            else:
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    start_query(str(source_dir)).awaitTermination()
        start_query(str(source_dir)).awaitTermination()
        assert [release.label for release in releases(spark, output)] == [
            "batch2",
            "batch1",
            "batch0",
        ]

    return run


def test_product_months_stream_matches_batch(spark, odd_dir, output, replay):
    replay(
        "reviews",
        lambda source_dir: jobs.track_product_months(
            spark, source_dir, output, ONE_FILE_PER_BATCH
        ),
    )
    assert_same_rows(
        jobs.product_months(spark, output),
        run_sql(load_reference_sql("stream_product_months"), odd_dir),
    )


def test_performance_stream_matches_batch(spark, odd_dir, output, replay):
    reference_path = f"{odd_dir}/scored_reference.parquet"
    replay(
        "scored_current",
        lambda source_dir: jobs.watch_performance(
            spark, reference_path, source_dir, output, ONE_FILE_PER_BATCH
        ),
    )
    expected = run_sql(load_reference_sql("stream_performance_monitor"), odd_dir)
    assert_same_rows(latest(spark, output).table("months"), expected)


def test_category_drift_stream_matches_batch(spark, odd_dir, output, replay):
    reference_path = f"{odd_dir}/reviews.parquet"
    replay(
        "recent_reviews",
        lambda source_dir: jobs.watch_category_drift(
            spark, reference_path, source_dir, output, ONE_FILE_PER_BATCH
        ),
    )
    assert_same_rows(
        jobs.read_category_drift(spark, output),
        run_sql(load_reference_sql("stream_category_drift"), odd_dir),
    )
