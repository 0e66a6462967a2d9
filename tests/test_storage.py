from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.jobs.features import build_risk_dataset
from starsift.sources import files
from starsift.sources.keyed import KeyedTable
from starsift.sources.releases import (
    ReleaseHistory,
    read_append_only_table,
    latest,
    publish,
    releases,
)
from tests.support import assert_same_rows


def test_csv_round_trip_preserves_values(spark, output):
    strings = [
        'a,"b"',
        " padded ",
        "two\nlines",
        "crlf\r\nhere",
        "cr\r",
        "back\\",
        '\\"',
        "#hash",
        "",
        None,
        "東京",
    ]
    timestamp = datetime(2020, 1, 5, 1, 2, 3, 456789, UTC)
    df = spark.createDataFrame(
        [(text, timestamp, date(2020, 1, 1), 1 / 3, text) for text in strings],
        list("abcde"),
    )
    with publish(spark, output) as release:
        release.write({"table.csv": df})
    assert_same_rows(latest(spark, output).table("table.csv"), df, tolerance=0)


def test_interrupted_publish_is_not_visible_and_rerun_writes_complete_dataset(
    spark, odd_dir, output
):
    def interrupt_publish():
        with pytest.raises(KeyboardInterrupt), publish(spark, output) as release:
            release.write({"dataset": spark.range(3)})
            raise KeyboardInterrupt

    interrupt_publish()
    with pytest.raises(FileNotFoundError):
        latest(spark, output)
    first_release = build_risk_dataset(spark, f"{odd_dir}/reviews.parquet", output)
    interrupt_publish()
    assert latest(spark, output) == first_release

    second_release = build_risk_dataset(spark, f"{odd_dir}/reviews.parquet", output)
    assert list(releases(spark, output)) == [second_release, first_release]
    assert_same_rows(
        latest(spark, output).table("dataset"), first_release.table("dataset")
    )
    balance_pdf = second_release.table("label_balance").toPandas()
    assert balance_pdf.product_months.sum() == second_release.table("dataset").count()
    assert balance_pdf.share_pct.sum() == pytest.approx(100)


def test_append_only_table_unions_all_releases(spark, output):
    for start in (0, 2):
        with publish(spark, output) as release:
            release.write({"log": spark.range(start, start + 2)})
    assert_same_rows(read_append_only_table(spark, output, "log"), spark.range(4))


def test_reader_filesystem_calls_do_not_grow_with_history(spark, output, monkeypatch):
    history = ReleaseHistory(spark, output)
    original_locate = files._locate

    def publish_and_count_read_calls(total_releases: int, new_releases: int) -> int:
        for index in range(total_releases - new_releases, total_releases):
            with history.publish() as release:
                release.write_document("log.schema.json", spark.range(0).schema.json())
                pq.write_to_dataset(pa.table({"id": [index]}), release.path("log"))
        paths = []
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "_locate",
                lambda session, path: paths.append(path)
                or original_locate(session, path),
            )
            assert_same_rows(
                read_append_only_table(spark, output, "log"),
                spark.range(total_releases),
            )
        return len(paths)

    assert publish_and_count_read_calls(
        total_releases=1, new_releases=1
    ) == publish_and_count_read_calls(total_releases=100, new_releases=99)


def test_release_is_visible_if_writer_fails_after_completion_marker(spark, output):
    with pytest.raises(KeyboardInterrupt), publish(spark, output) as release:
        release.write({"log": spark.range(2)})
        Path(release.path("_COMPLETE")).touch()
        raise KeyboardInterrupt
    assert latest(spark, output) == release


def test_publish_rejects_path_traversal_in_label(spark, output):
    with pytest.raises(ValueError, match="label"), publish(
        spark, output, "../elsewhere"
    ):
        pass


def test_publish_rejects_glob_pattern_in_output_path(spark, output):
    with pytest.raises(ValueError, match="pattern"), publish(spark, f"{output}[1]"):
        pass


def test_upserts_replace_by_key_across_snapshots(spark, output):
    table = KeyedTable(ReleaseHistory(spark, output), ["key"], changes_per_snapshot=2)
    expected = {}
    for batch_id, keys in enumerate(
        [["a", "b", None], [None], ["a", "c"], ["c"], ["d", None]]
    ):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(
            spark.createDataFrame(changes.items(), "key string, value int"),
            f"batch-{batch_id}",
        )
        expected |= changes
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert [release.has_table("snapshot") for release in releases(spark, output)] == [
        False,
        True,
        False,
        False,
        True,
    ]
    assert table.has_batch("batch-1")
    assert not table.has_batch("1")


def test_writer_filesystem_calls_do_not_grow_with_history(spark, output, monkeypatch):
    history = ReleaseHistory(spark, output)
    call_counts = []
    original_locate = files._locate

    def spy_locate(session, path):
        call_counts[-1] += 1
        return original_locate(session, path)

    monkeypatch.setattr(files, "_locate", spy_locate)
    monkeypatch.delattr(files, "children")
    for batch_id in range(100):
        call_counts.append(0)
        assert not history.is_published(f"batch{batch_id}")
        with history.publish(f"batch{batch_id}") as release:
            release.write_document("note", "")
        assert next(history.releases()) == release
    assert len(set(call_counts)) == 1
