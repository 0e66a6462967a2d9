import numpy as np

from starsift.ml.encoding import LEVEL_COLUMNS
from starsift.ml.feature_space import FeatureSpace, Level
from starsift.operators.joins import LookupTable
from starsift.runtime import create_local_df
from tests.support import get_physical_plan


def test_level_sums_aggregates_scores_without_expanding_rows(spark):
    df = create_local_df(
        spark,
        [(1.0, "a", "p"), (2.0, "b", "p"), (4.0, None, "q")],
        "x double, one string, two string",
    )
    directions = [("one", "b", [10.0]), ("two", "p", [100.0])]
    rare_levels_df = create_local_df(
        spark,
        directions,
        "column_name string, category string, direction array<double>",
    )
    space = FeatureSpace(
        ["x"],
        ["one", "two"],
        [Level("one", "a", 0.5, 1.0)],
        LookupTable(rare_levels_df, LEVEL_COLUMNS),
        rare_width=1,
    )
    sums_df = space.level_sums(df, np.eye(3), np.array([0.5, 0.0, 0.0]))
    assert {(row.column_name, row.category): row.sums for row in sums_df.collect()} == {
        ("one", "a"): [1.5, 100, 2],
        ("one", "b"): [2.5, 110, 0],
        ("one", "missing"): [4.5, 0, 0],
        ("two", "p"): [4, 210, 2],
        ("two", "q"): [4.5, 0, 0],
    }
    assert not any(
        plan_node in get_physical_plan(sums_df)
        for plan_node in ("Expand", "lambdafunction")
    )
