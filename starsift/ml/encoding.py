"""One-hot encoding that stores its vocabulary in a lookup table, so it scales to any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat_ws,
    lit,
    when,
)

from starsift.functions.text import fill_text
from starsift.ml.steps import MISSING_PLACEHOLDER, Step
from starsift.operators.categories import category_counts
from starsift.operators.joins import LookupTable
from starsift.operators.ordering import with_row_index

LEVEL_COLUMNS = ["column_name", "category"]


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per level (column and category), treating nulls as `MISSING_PLACEHOLDER`."""
    return category_counts(
        df.select(
            *(fill_text(name, MISSING_PLACEHOLDER).alias(name) for name in columns)
        ),
        columns,
    )


@dataclass(eq=False)
class OneHot(Step):
    """Learn one feature per distinct value, indexed from 0 in column order and then code point order."""

    columns: Sequence[str]

    def _fit(self, train_df: DataFrame) -> OneHotModel:
        return OneHotModel(self.columns, count_levels(train_df, self.columns))


class OneHotModel(Model):
    """Add each row's non-zero features as `active_indices` and `active_features`. Unseen categories are ignored."""

    def __init__(self, columns: Sequence[str], levels_df: DataFrame):
        super().__init__()
        self.columns = list(columns)
        positions_df = levels_df.select(
            *LEVEL_COLUMNS,
            array_position(lit(self.columns), col("column_name")).alias("place"),
        )
        self._vocabulary = LookupTable(
            with_row_index(positions_df, ["place", "category"], "feature_index").drop(
                "place"
            ),
            LEVEL_COLUMNS,
        )
        self.feature_count = self._vocabulary.table.count()

    def feature_names(self) -> DataFrame:
        return self._vocabulary.table.select(
            "feature_index",
            concat_ws("_", *LEVEL_COLUMNS).alias("feature"),
            *LEVEL_COLUMNS,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        lookup_keys = {
            f"_level_{i}": [lit(name), fill_text(name, MISSING_PLACEHOLDER)]
            for i, name in enumerate(self.columns)
        }
        indices = [col(f"{alias}.feature_index") for alias in lookup_keys]
        names = [
            when(col(alias).isNotNull(), concat_ws("_", *key))
            for alias, key in lookup_keys.items()
        ]
        output_cols = {
            "active_indices": array_compact(array(*indices)),
            "active_features": array_compact(array(*names)),
        }
        return (
            self._vocabulary.attach_as(df, lookup_keys)
            .withColumns(output_cols)
            .drop(*lookup_keys)
        )
