import pytest
from pyspark.sql import DataFrameWriter

from starsift.runtime import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Codegen compilation errors must fail the test instead of falling back to slower interpreted execution.
        "spark.sql.codegen.fallback": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory of small tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test checkpoints or writes."""
    plans = []

    def patch_method(cls: type, method_name: str, get_df) -> None:
        original = getattr(cls, method_name)

        def wrapper(instance, *args, **kwargs):
            plans.append(get_physical_plan(get_df(instance)))
            return original(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_method(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("parquet", "csv"):
        patch_method(DataFrameWriter, method_name, lambda writer: writer._df)
    return plans
