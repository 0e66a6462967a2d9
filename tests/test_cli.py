import pytest

from starsift import cli
from starsift.sources.releases import latest
from starsift.streaming.jobs import product_months


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_batch_job_parses_options_and_prints_release_path(
    spark, odd_dir, output, capsys
):
    input_args = [
        "--reference",
        f"{odd_dir}/reviews.parquet",
        "--current",
        f"{odd_dir}/recent_reviews.parquet",
    ]
    cli.main(
        [
            "monitor-drift",
            *input_args,
            "--output",
            output,
            "--columns",
            "brand",
            "categories",
        ]
    )
    release = latest(spark, output)
    assert capsys.readouterr().out.strip() == release.path("")
    assert {row.column_name for row in release.table("drift").collect()} == {
        "brand",
        "categories",
    }


def test_streaming_job_without_trigger_interval_runs_to_completion(
    spark, odd_dir, output
):
    reviews_path = f"{odd_dir}/reviews.parquet"
    cli.main(
        [
            "track-product-months",
            "--reviews",
            reviews_path,
            "--output",
            output,
            "--files-per-batch",
            "1",
        ]
    )
    assert not product_months(spark, output).isEmpty()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["train-risk-model", "--output", "out"], "--reviews"),
        (
            [
                "tune-risk-model",
                "--reviews",
                "in",
                "--output",
                "out",
                "--searches",
                "best",
            ],
            "choose from base",
        ),
    ],
)
def test_invalid_options_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
