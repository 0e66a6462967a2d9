"""Walk-forward backtest of the risk model, refitted for each year on earlier years only."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from starsift.ml.logistic import fit_logistic, predict
from starsift.ml.risk import DesignMatrix, RiskSettings
from starsift.operators.columns import union_all
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN
from starsift.operators.scores import DEFAULT_THRESHOLD
from starsift.runtime import cached, checkpoint, run_concurrently, create_local_df


def backtest_by_year(
    dataset: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Return each dated product-month with its label, `test_year`, and out-of-time `probability` and `prediction`.

    For each year, the whole pipeline is refitted on all earlier years: `train_rows` rows, of which `train_positives`
    have label 1. The regressions for all years share their passes over the data. Scores are null for a year whose
    training data is missing a class or yields no features. Use a point-in-time dataset, since all-time product
    features would leak future data into every row.
    """
    dated_df = checkpoint(
        dataset.dropna(subset="year_month").withColumn(
            "fold", F.year("year_month_date")
        )
    )
    train_counts = _cumulative_counts_by_year(dated_df)
    years = [year for year, count, positives in train_counts if 0 < positives < count]
    tasks = (
        partial(
            DesignMatrix,
            dated_df.filter(f"fold <= {year}"),
            [settings],
            f"fold = {year}",
            [*PANEL_KEYS, "fold"],
            first_group=year,
        )
        for year in years
    )
    with cached(dated_df):
        designs = dict(zip(years, run_concurrently(dated_df.sparkSession, tasks)))
    designs = {
        year: design
        for year, design in designs.items()
        if design.fits[0].problem.columns
    }

    scored_df = dated_df.filter(~col("fold").isin(*designs)).selectExpr(
        *PANEL_KEYS, "fold", LABEL_COLUMN, "double(NULL) AS probability"
    )
    if designs:
        combined_df = union_all(design.rows for design in designs.values())
        fits = [(year, year, design.fits[0]) for year, design in designs.items()]
        fit_logistic(
            combined_df.filter("NOT held_out").select("group", "features", "outcome"),
            [fit for *_, fit in fits],
        )
        predictions_df = predict(
            combined_df.filter("held_out"), fits
        ).withColumnRenamed("outcome", LABEL_COLUMN)
        scored_df = scored_df.unionByName(predictions_df.select(*scored_df.columns))
    train_counts_df = create_local_df(
        dated_df.sparkSession,
        train_counts,
        "fold int, train_rows bigint, train_positives bigint",
    )
    return scored_df.join(broadcast(train_counts_df), "fold").selectExpr(
        *(
            *PANEL_KEYS,
            "fold AS test_year",
            LABEL_COLUMN,
            "train_rows",
            "train_positives",
            "probability",
        ),
        f"int(probability > {DEFAULT_THRESHOLD}D) AS prediction",
    )


def _cumulative_counts_by_year(df: DataFrame) -> list[tuple[int, int, int]]:
    """Return each year with the total and positive row counts of all earlier years."""
    cumulative_counts, count, positives = [], 0, 0
    for year, year_count, year_positives in sorted(
        df.groupBy("fold").agg(F.count("*"), F.sum(LABEL_COLUMN)).collect()
    ):
        cumulative_counts.append((year, count, positives))
        count = count + year_count
        positives = positives + year_positives
    return cumulative_counts
