"""Incrementally update stored product-month risk labels from new review batches.

The table stores mergeable monthly aggregates, so a batch can be applied without rereading historical reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starsift.operators import panel
from starsift.operators.panel import PANEL_KEYS, LABEL_COLUMN
from starsift.runtime import checkpoint
from starsift.sources.exports import read_reviews
from starsift.sources.keyed import KeyedTable
from starsift.sources.releases import ReleaseHistory

HISTORY_BATCH = "history"
_TOTAL_COLUMNS = ("ratings", "rating_sum", "negatives")
_METRIC_COLUMNS = ("monthly_reviews", "monthly_avg_rating", "monthly_negative_rate")


def store_risk_labels(spark: SparkSession, reviews: str, output: str) -> KeyedTable:
    """Backfill the label table from historical reviews, unless it has already been backfilled."""
    table = KeyedTable(ReleaseHistory(spark, output), PANEL_KEYS)
    if not table.has_batch(HISTORY_BATCH):
        table.replace(
            _label_monthly_totals(_compute_batch_totals(spark, reviews, HISTORY_BATCH)),
            HISTORY_BATCH,
        )
    return table


def merge_risk_labels(
    spark: SparkSession, batch: str, batch_name: str, output: str
) -> KeyedTable:
    """Merge a batch, including late-arriving reviews, into the label table. Idempotent per `batch_name`.

    Only products in the batch are recomputed, and only changed rows are upserted: the months in the batch
    and any later months whose labels change as a result. `first_batch` records the batch that inserted each row.
    """
    table = KeyedTable(ReleaseHistory(spark, output), PANEL_KEYS)
    if table.has_batch(batch_name):
        return table
    batch_df = checkpoint(_compute_batch_totals(spark, batch, batch_name))
    existing_df = table.read().join(batch_df, "product_name", "left_semi")
    combined_df = existing_df.unionByName(
        batch_df, allowMissingColumns=True
    ).repartition("product_name")
    # A null label identifies rows from the incoming batch.
    merged_df = combined_df.groupBy(*PANEL_KEYS, "year_month_date").agg(
        *panel.merge_totals_exprs(_TOTAL_COLUMNS),
        expr(f"min_by(first_batch, {LABEL_COLUMN} IS NULL) AS first_batch"),
        expr(
            f"if(count({LABEL_COLUMN}) = count(*), max({LABEL_COLUMN}), NULL) AS untouched_label"
        ),
    )
    changed_df = _label_monthly_totals(merged_df).filter(
        f"NOT {LABEL_COLUMN} <=> untouched_label"
    )
    table.upsert(changed_df.select(*existing_df.columns), batch_name)
    return table


def _compute_batch_totals(
    spark: SparkSession, reviews: str, batch_name: str
) -> DataFrame:
    return panel.monthly_totals(
        read_reviews(spark, reviews), _TOTAL_COLUMNS
    ).withColumn("first_batch", lit(batch_name))


def _label_monthly_totals(totals_df: DataFrame) -> DataFrame:
    monthly_df = totals_df.select("*", *panel.monthly_column_exprs(_METRIC_COLUMNS))
    return panel.with_risk_label(panel.with_trends(monthly_df)).select(
        *monthly_df.columns, LABEL_COLUMN
    )
