import re

import pytest

from tests.support import get_physical_plan


@pytest.fixture
def assert_built_in(stored_plans):
    """Assert that a result's plan and all captured plans have no Python UDFs, Cartesian products or nested loop joins."""

    def check_plans(result_df):
        plans = "".join([*stored_plans, get_physical_plan(result_df)])
        assert not re.findall("Python|Pandas|InArrow|Cartesian|NestedLoop", plans)

    return check_plans
