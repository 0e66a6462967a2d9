"""Preprocessing steps fitted on historical reviews and applied to those reviews or to a new batch."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, lit

from starsift.jobs import datasets
from starsift.ml.components import PrincipalComponents, principal_components
from starsift.ml.encoding import OneHot
from starsift.ml.steps import (
    HIGH_PRESSURE_COLUMN,
    PRESSURE_COLUMN,
    PRESSURE_INPUT_COLUMNS,
    DateParts,
    HybridImputer,
    PressureFlag,
    RobustScaler,
    StandardScaler,
    load_steps,
)
from starsift.operators.columns import unpivot_features, tagged_union
from starsift.operators.distributions import means_by_class
from starsift.operators.panel import (
    PANEL_KEYS,
    LABEL_COLUMN,
    numeric_features,
    product_month_panel,
    risk_dataset,
)
from starsift.operators.profiling import null_report
from starsift.operators.reviews import (
    NUMERIC_VARIABLES,
    PRODUCT_ATTRIBUTES,
    with_variables,
)
from starsift.plans.running import run_job
from starsift.runtime import checkpoint
from starsift.sources.tables import load

DATE_COLUMNS = ("date_added", "date_updated", "review_date", "review_date_seen")
IMPUTED_COLUMNS = (
    "review_rating",
    "num_helpful",
    "brand",
    "primary_category",
    "username",
)
EXPLAINED_VARIANCE_RATIO = 0.95


def date_part_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from each new review's date columns.

    Both are null for a column that was unparseable in the historical data.
    """
    history_df, batch_df = _load_history_and_batch(spark, data_dir)
    date_parts_df = DateParts().fit(history_df).transform(batch_df)
    part_columns = [
        f"{name}_{unit}" for name in DATE_COLUMNS for unit in ("year", "month")
    ]
    return date_parts_df.selectExpr(
        "row_no", *_int_or_null_exprs(date_parts_df, part_columns)
    )


def hybrid_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in new reviews with historical medians and modes, and flag the imputed values."""
    history_df, batch_df = _load_history_and_batch(spark, data_dir)
    imputed_df = HybridImputer(IMPUTED_COLUMNS).fit(history_df).transform(batch_df)
    imputed_df = imputed_df.withColumn(
        "review_rating", col("review_rating").cast("double")
    )
    null_flag_columns = [f"{name}_is_null" for name in IMPUTED_COLUMNS]
    return imputed_df.selectExpr(
        "row_no", *IMPUTED_COLUMNS, *_int_or_null_exprs(imputed_df, null_flag_columns)
    )


def imputation_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each common column's null counts before and after imputation, and its fill value.

    The imputer is fitted on the historical data only.
    """
    history_df, batch_df = _load_history_and_batch(spark, data_dir)
    common_columns = [
        name
        for name, dtype in history_df.drop("row_no").dtypes
        if (name, dtype) in batch_df.dtypes
    ]
    history_df, batch_df = history_df.select(*common_columns), batch_df.select(
        *common_columns
    )
    imputer = HybridImputer().fit(history_df)
    null_counts_df = null_report(
        train_nulls_before=history_df,
        train_nulls_after=imputer.transform(history_df),
        new_nulls_before=batch_df,
        new_nulls_after=imputer.transform(batch_df),
    )
    return null_counts_df.join(
        broadcast(imputer.fill_values(spark)), "column_name", "left"
    ).selectExpr(
        "column_name",
        "train_nulls_before",
        "train_nulls_before_pct AS train_null_pct",
        "train_nulls_after",
        "new_nulls_before",
        "new_nulls_after",
        "fill_number",
        "fill_text",
    )


def helpfulness_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute helpfulness pressure for historical and new product-months.

    The high-pressure flag uses the historical 75th percentile as its threshold.
    """
    train_df, new_df = map(
        product_month_panel, _load_history_and_batch(spark, data_dir)
    )
    train_df = checkpoint(train_df.select(*PANEL_KEYS, *PRESSURE_INPUT_COLUMNS))
    model = PressureFlag().fit(train_df)
    threshold = lit(model.threshold).cast("double").alias("threshold")
    flagged_df = model.transform(
        tagged_union("dataset", train=train_df, new=new_df.select(*train_df.columns))
    )
    return flagged_df.select(
        "dataset", *PANEL_KEYS, PRESSURE_COLUMN, threshold, HIGH_PRESSURE_COLUMN
    )


def pressure_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate helpfulness pressure by risk label to compare risky and safe product-months."""
    risk_df = risk_dataset(load(spark, data_dir, "reviews"))
    risk_df = checkpoint(risk_df.select(LABEL_COLUMN, *PRESSURE_INPUT_COLUMNS))
    return (
        PressureFlag()
        .fit(risk_df)
        .transform(risk_df)
        .groupBy(LABEL_COLUMN)
        .agg(
            count("*").alias("product_months"),
            avg(PRESSURE_COLUMN).alias("mean_pressure"),
            avg(HIGH_PRESSURE_COLUMN).alias("high_share"),
        )
    )


def risk_features_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric feature for risky and safe product-months."""
    risk_df = risk_dataset(load(spark, data_dir, "reviews"))
    return means_by_class(risk_df, numeric_features(risk_df), LABEL_COLUMN)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each new review's product, brand and category with an encoder fitted on historical data."""
    history_df, batch_df = _load_history_and_batch(spark, data_dir)
    encoder = OneHot(PRODUCT_ATTRIBUTES).fit(history_df)
    return encoder.transform(batch_df).selectExpr(
        "row_no",
        "CAST(active_indices AS array<int>) AS active_indices",
        "active_features",
        f"int({encoder.feature_count}) AS feature_count",
    )


def numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust and standard scaling, fitted on historical data, to each new review's numeric variables."""
    history_df, batch_df = map(with_variables, _load_history_and_batch(spark, data_dir))
    history_df = checkpoint(history_df.select(*NUMERIC_VARIABLES))
    robust_scaler = RobustScaler().fit(history_df)
    standard_scaler = StandardScaler().fit(history_df)
    return unpivot_features(
        batch_df,
        ["row_no"],
        NUMERIC_VARIABLES,
        raw_value="double({})".format,
        robust_value=robust_scaler.formula,
        standard_value=standard_scaler.formula,
    ).withColumnRenamed("feature", "variable")


def scaled_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product-month dataset and return each feature's imputed and scaled values in long format."""
    release = run_job(datasets.export_scaled_dataset, spark, data_dir, "reviews")
    imputed_df, (_, scaler) = release.table("imputed"), load_steps(release)
    value_exprs = {"imputed_value": "double({})".format, "scaled_value": scaler.formula}
    return unpivot_features(
        imputed_df, PANEL_KEYS, numeric_features(imputed_df), **value_exprs
    )


def scaling_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported feature's median, interquartile range, minimum and maximum before and after scaling."""
    return run_job(datasets.export_scaled_dataset, spark, data_dir, "reviews").table(
        "scaling"
    )


def encoded_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the encoded dataset and return each product-month's one-hot features and yearly review totals."""
    encoded_df = run_job(
        datasets.export_encoded_dataset, spark, data_dir, "reviews"
    ).table("encoded")
    total_columns = (
        "total_negative_reviews",
        "total_neutral_reviews",
        "total_positive_reviews",
    )
    return encoded_df.select(
        *PANEL_KEYS, "active_features", "feature_count", "review_year", *total_columns
    )


def leakage_safe_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train and test sets and return them in long format.

    Imputation and scaling use training statistics only, to avoid data leakage.
    """
    split_df = run_job(datasets.export_split_dataset, spark, data_dir, "reviews").table(
        "dataset.csv"
    )
    features = [
        name for name in numeric_features(split_df) if not name.endswith("_is_null")
    ]
    value_exprs = {
        "was_null": "{}_is_null".format,
        "feature_value": "double({})".format,
    }
    long_df = unpivot_features(
        split_df, [*PANEL_KEYS, "split", LABEL_COLUMN], features, **value_exprs
    )
    return long_df.select(
        *PANEL_KEYS, "feature", "split", LABEL_COLUMN, "was_null", "feature_value"
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric and one-hot feature's variance and whether it passes the variance threshold."""
    return run_job(datasets.filter_by_variance, spark, data_dir, "reviews").table(
        "decisions"
    )


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination and return the selected features and the elimination order of the rest."""
    return run_job(datasets.select_features, spark, data_dir, "reviews").table(
        "ranking"
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the principal components that explain 95% of the standardised risk features' variance."""
    _, components = _fit_standardised_pca(
        checkpoint(risk_dataset(load(spark, data_dir, "reviews")))
    )
    return components.explaining(EXPLAINED_VARIANCE_RATIO, strictly=False).loadings(
        spark
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project historical and new product-months onto the first two principal components of the historical data."""
    train_df, new_df = map(risk_dataset, _load_history_and_batch(spark, data_dir))
    train_df = checkpoint(train_df)
    preprocessor, components = _fit_standardised_pca(train_df)
    scaled_df = preprocessor.transform(
        tagged_union("dataset", train=train_df, new=new_df)
    )
    return (
        components.leading(2)
        .with_scores(scaled_df)
        .select("dataset", *PANEL_KEYS, LABEL_COLUMN, "pc1", "pc2")
    )


def _load_history_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "reviews"), load(spark, data_dir, "recent_reviews")


def _int_or_null_exprs(df: DataFrame, columns: list[str]) -> list[str]:
    """Build select expressions that substitute a null integer for missing columns, keeping the output schema stable."""
    return [name if name in df.columns else f"int(NULL) AS {name}" for name in columns]


def _fit_standardised_pca(df: DataFrame) -> tuple[PipelineModel, PrincipalComponents]:
    features = numeric_features(df)
    preprocessor = Pipeline(
        stages=[HybridImputer(features), StandardScaler(features)]
    ).fit(df)
    return preprocessor, principal_components(preprocessor.transform(df), features)
