import json
import shutil

import numpy as np
import pandas as pd
import pytest

from starsift.jobs.monitoring import (
    bundle_performance_report,
    monitor_drift,
    monitor_performance,
    monitor_quality,
)
from starsift.operators.drift import (
    NumericComparison,
    truncated_category_counts,
    drift_report,
)
from starsift.operators.drift_history import (
    approx_ks_by_period,
    numeric_drift_by_period,
)
from starsift.plans import monitoring, load_reference_sql, streams
from starsift.plans.monitoring import approx_numeric_drift
from starsift.sources.releases import read_append_only_table
from starsift.sources.tables import load
from tests.support import assert_same_rows, data_dir, run_sql


@pytest.fixture
def write_csv(tmp_path):
    def write(name: str, text: str) -> str:
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    return write


def compute_exact_ks(reference: pd.Series, current: pd.Series) -> float:
    points = np.union1d(reference, current)
    cdfs = [
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (reference, current)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def test_identical_tables_have_no_drift(spark, odd_dir):
    reviews_df = load(spark, odd_dir, "reviews")
    for row in drift_report(reviews_df, reviews_df, reviews_df.columns).collect():
        assert (row.psi, row.secondary_value, row.drift_detected) == (
            0,
            row.feature_type == "numérica",
            False,
        )


def test_constant_and_all_null_columns_have_no_bins_and_zero_psi(spark):
    reference_df = spark.range(20).selectExpr(
        "3 AS flat", "id AS gone", "double(NULL) AS never"
    )
    current_df = spark.range(9).selectExpr(
        "3 AS flat", "int(NULL) AS gone", "id AS never"
    )
    comparison = NumericComparison(reference_df, current_df, reference_df.columns)
    assert comparison.bins().isEmpty()
    actual = {
        row.variable: (row.psi, row.ks_p_value, row.drift_detected)
        for row in comparison.drift().collect()
    }
    assert actual == {
        "flat": (0, 1, False),
        "gone": (0, 1, True),
        "never": (0, 1, True),
    }


def test_drift_by_period_matches_single_period_comparisons(spark):
    reference_df = spark.range(300).selectExpr(
        "sin(id) AS smooth",
        "int(id % 50 = 0) AS rare",
        "1 AS flat",
        "int(NULL) AS never",
    )
    current_df = spark.range(90).selectExpr(
        "nullif(id % 3, 0) AS period",
        "if(id % 3 = 1, NULL, sin(id) + id % 3) AS smooth",
        "id % 3 * (id % 7 - 2) AS rare",
        "1 + int(id = 5) AS flat",
        "id AS never",
    )
    history_df = numeric_drift_by_period(
        reference_df, current_df, reference_df.columns, "period"
    )
    columns = [
        "variable",
        "current_rows",
        "psi",
        "ks_statistic",
        "ks_p_value",
        "drift_detected",
    ]
    for period in ("NULL", 1, 2):
        expected_df = NumericComparison(
            reference_df, current_df.where(f"period <=> {period}"), reference_df.columns
        ).drift()
        assert_same_rows(
            history_df.where(f"period <=> {period}").select(*columns),
            expected_df.select(*columns),
        )


def test_approx_confidence_drift_matches_exact_ks(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.01")):
        reference, current = (
            pd.read_parquet(f"{input_dir}/scored_{side}.parquet").dropna(
                subset="confidence"
            )
            for side in ("reference", "current")
        )
        confidence_by_month = current.groupby(
            current.scored_at.dt.strftime("%Y-%m")
        ).confidence
        actual = {
            row[0]: row[1:] for row in approx_numeric_drift(spark, input_dir).collect()
        }
        assert actual == {
            month: (
                len(reference),
                len(values),
                pytest.approx(
                    compute_exact_ks(reference.confidence, values), abs=0.005
                ),
            )
            for month, values in confidence_by_month
        }


def test_approx_ks_handles_heavy_ties_and_empty_reference(spark):
    reference_df = spark.range(50_000).selectExpr(
        "if(id % 3 = 0, 0.5D, id / 50000) AS x"
    )
    current_df = spark.range(3_000).selectExpr(
        "id % 3 AS period", "array(0.4999999D, 0.5000001D, id / 1000 - 1)[id % 3] AS x"
    )
    reference_values = reference_df.toPandas().x
    current_pdf = current_df.toPandas()
    for row in approx_ks_by_period(reference_df, current_df, "x", "period").collect():
        assert row.ks_estimate == pytest.approx(
            compute_exact_ks(
                reference_values, current_pdf.x[current_pdf.period == row.period]
            ),
            abs=0.005,
        )
    no_reference_ks_df = approx_ks_by_period(
        reference_df.limit(0), current_df, "x", "period"
    )
    assert {row[1:] for row in no_reference_ks_df.collect()} == {(0, 1_000, 0)}


def test_drift_reports_are_timestamped_summarised_and_retained(
    spark, write_csv, tmp_path, output
):
    reference_path = write_csv(
        "reference.csv", " reviews.text ,shop,stars\n" + "a fine lamp,north,5\n" * 30
    )
    current_path = write_csv(
        "current.csv", "stars,reviews.text,shop,extra\n" + "5,,south,x\n" * 20
    )
    summary_dir = tmp_path / "summaries"
    releases = [
        monitor_drift(
            spark, reference_path, current_path, output, summary_output=str(summary_dir)
        )
        for _ in range(2)
    ]

    drift_by_column = {
        row.column_name: row for row in releases[0].table("drift").collect()
    }
    text_features = {
        "reviews_text_char_count",
        "reviews_text_word_count",
        "reviews_text_empty",
    }
    assert set(drift_by_column) == {"reviews.text", "shop", "stars", *text_features}
    shop = drift_by_column["shop"]
    word_count = drift_by_column["reviews_text_word_count"]
    assert (
        shop.reference_top,
        shop.current_top,
        shop.new_categories,
        shop.current_rows,
    ) == ("north", "south", 1, 20)
    assert (word_count.reference_mean, word_count.current_median) == (3, 0)
    summary = releases[0].document("summary.md")
    assert "5 of 6" in summary and "`shop`" in summary and "`stars`" not in summary
    assert (
        read_append_only_table(spark, output, "drift")
        .select("generated_at")
        .distinct()
        .count()
        == 2
    )
    assert len(list(summary_dir.glob("*.md"))) == 2


def test_monitors_fail_fast_on_invalid_inputs(spark, write_csv, output):
    left_path = write_csv("left.csv", "a,b\n1,\n")
    right_path = write_csv("right.csv", "a,c\n1,1\n")
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        monitor_drift(spark, left_path, f"{output}/absent.csv", output)
    with pytest.raises(ValueError, match="share no column"):
        monitor_drift(spark, left_path, write_csv("other.csv", "z\n1\n"), output)
    with pytest.raises(ValueError, match=r"c \(reference\), b \(current\)"):
        monitor_drift(spark, left_path, right_path, output, columns=["a", "b", "c"])
    with pytest.raises(ValueError, match=r"b \(current\)"):
        monitor_quality(spark, left_path, right_path, output, target_column="b")
    with pytest.raises(ValueError, match=r"c \(reference\), b \(current\)"):
        monitor_performance(spark, left_path, right_path, output, "b", "c")
    with pytest.raises(ValueError, match="current data has no row"):
        monitor_performance(
            spark, write_csv("full.csv", "a,b\n1,1\n"), left_path, output, "a", "b"
        )


def test_quality_report_includes_performance_metrics_when_label_columns_are_given(
    spark, odd_dir, output
):
    paths = (f"{odd_dir}/scored_{side}.parquet" for side in ("reference", "current"))
    release = monitor_quality(spark, *paths, output, "target_label", "predicted_label")
    assert [
        release.table(name).count() for name in ("quality", "drift", "metrics")
    ] == [12, 6, 7]


def test_metrics_json_includes_label_seen_only_in_dropped_row(spark, write_csv, output):
    reference_path = write_csv("reference.csv", "y,p\na,a\nb,b\nc,\n")
    current_path = write_csv("current.csv", "y,p\na,a\nb,a\n")
    release = bundle_performance_report(
        spark, reference_path, current_path, output, "y", "p"
    )
    audit = json.loads(release.document("metrics.json"))
    assert (audit["alert_detected"], audit["classes_with_f1_drop"]) == (
        True,
        ["a", "b"],
    )
    assert audit["deltas"] == pytest.approx(
        {"accuracy": -0.5, "macro_f1": 2 / 9 - 2 / 3, "weighted_f1": 1 / 3 - 1}
    )
    assert (
        audit["reference"]["dropped_rows"],
        audit["reference"]["metrics"]["macro_f1"],
    ) == (1, pytest.approx(2 / 3))
    matrix = audit["current"]["confusion_matrix"]
    class_metrics = audit["current"]["class_metrics"]
    assert matrix == {
        "labels": ["a", "b", "c"],
        "values": [[1, 0, 0], [1, 0, 0], [0, 0, 0]],
    }
    assert class_metrics[0] == {
        "label": "a",
        "support": 1,
        "precision": 0.5,
        "recall": 1,
        "f1_score": 2 / 3,
    }
    summary = release.document("summary.md")
    assert "ALERTA" in summary and release.path("metrics.json") in summary


def test_performance_metrics_support_over_1000_labels(spark, odd_dir, tmp_path):
    input_dir = str(shutil.copytree(odd_dir, tmp_path / "tables"))
    for side, error_interval in (("reference", 7), ("current", 3)):
        rows = [
            (
                f"label{n % 1001}",
                f"label{(n + (n % error_interval == 0)) % 1001}",
                1 + n % 2,
            )
            for n in range(4000)
        ]
        scored = pd.DataFrame(
            rows, columns=["target_label", "predicted_label", "month"]
        )
        scored["scored_at"] = pd.to_datetime(
            scored.pop("month").map("2024-0{}-15".format), utc=True
        )
        scored.to_parquet(f"{input_dir}/scored_{side}.parquet", coerce_timestamps="us")
    for query in (
        monitoring.performance_comparison,
        streams.stream_performance_monitor,
    ):
        assert_same_rows(
            query(spark, input_dir),
            run_sql(load_reference_sql(query.__name__), input_dir),
        )

    expected = pd.crosstab(scored.target_label, scored.predicted_label)
    confusion_counts = (
        monitoring.confusion_matrices(spark, input_dir)
        .where("side = 'current'")
        .toArrow()
        .to_pandas()
    )
    assert confusion_counts.pivot(
        index="target_label", columns="predicted_label", values="row_count"
    ).equals(expected)
    bundle = (
        monitoring.performance_report_bundle(spark, input_dir)
        .where("side = 'current'")
        .head()
    )
    assert (bundle.labels, bundle.confusion_values) == (
        expected.index.tolist(),
        expected.values.tolist(),
    )


def test_long_categories_are_compared_by_hash_and_top_category_is_reported_in_full(
    spark,
):
    prefix = "https://shop.example/" + "x" * 100
    suffixes_by_side = (["b", "b", "a", "c", "c"], ["z", "c", "y"])
    reference_df, current_df = (
        spark.createDataFrame([(prefix + suffix,) for suffix in suffixes], "url string")
        for suffixes in suffixes_by_side
    )
    assert (
        max(
            len(row.category)
            for row in truncated_category_counts(
                reference_df, current_df, ["url"]
            ).collect()
        )
        < 50
    )
    row = drift_report(reference_df, current_df, ["url"]).head()
    assert (row.reference_top, row.current_top, row.new_categories) == (
        prefix + "b",
        prefix + "c",
        2,
    )
    assert row.secondary_value == pytest.approx(2 / 3)
