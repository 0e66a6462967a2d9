"""Log model runs to an append-only table partitioned by date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, struct, to_json

from starsift.operators.columns import require_columns
from starsift.operators.ordering import top_k_per_group
from starsift.runtime import create_local_df, checkpoint_with_metric
from starsift.sources import files
from starsift.sources.partitioned import PartitionedOutput

# The primary key and input schema of a run.
RUN_KEY = {"experiment": "string", "run_name": "string", "run_date": "date"}
RUN_COLUMNS = RUN_KEY | {
    "parameters": "map<string, string>",
    "metrics": "map<string, double>",
}

_RUN_SCHEMA = ", ".join(map(" ".join, RUN_COLUMNS.items()))


class RunLog:
    """The run log stored at `location`. Concurrent writers are not supported.

    Reads and appends list the date partitions once, regardless of the number of runs, and scan only the relevant ones.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def read(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        """Return the runs in an inclusive date range, with their `logged_at` timestamps."""
        # Deduplicate, because a writer that was interrupted mid-commit can leave a second copy of a run.
        return top_k_per_group(
            self._rows(start_date, end_date), list(RUN_KEY), ["logged_at"], 1
        ).drop("_rank")

    def append(self, runs_df: DataFrame) -> int:
        """Append the `RUN_COLUMNS` of runs that are not yet logged and return their count. Existing runs are never updated."""
        require_columns(RUN_COLUMNS, runs=runs_df)
        typed_df = runs_df.select(
            *(col(name).cast(dtype) for name, dtype in RUN_COLUMNS.items())
        )
        deduplicated_df = top_k_per_group(
            typed_df, list(RUN_KEY), [to_json(struct("parameters", "metrics"))], 1
        ).drop("_rank")
        null_key_condition = " OR ".join(f"{name} IS NULL" for name in RUN_KEY)
        batch_stats = expr(
            f"array(string(min(run_date)), string(max(run_date)), string(any({null_key_condition})))"
        )
        incoming_df, (min_date, max_date, has_null_key) = checkpoint_with_metric(
            deduplicated_df, batch_stats
        )
        if has_null_key == "true":
            raise ValueError(f"Every run needs its {', '.join(RUN_KEY)}.")
        if min_date is None:
            return 0
        existing_df = self._rows(
            date.fromisoformat(min_date), date.fromisoformat(max_date)
        )
        new_df, count = checkpoint_with_metric(
            incoming_df.join(existing_df, list(RUN_KEY), "left_anti")
        )
        if count:
            timestamped_df = new_df.withColumn("logged_at", current_timestamp())
            PartitionedOutput(timestamped_df, ["run_date"]).write(
                self.location, "append"
            )
        return count

    def append_run(
        self,
        experiment: str,
        run_name: str,
        run_date: date,
        parameters: dict,
        metrics: dict,
    ) -> bool:
        """Append a single run and return whether it was new."""
        row = (
            experiment,
            run_name,
            run_date,
            {name: str(value) for name, value in parameters.items()},
            metrics,
        )
        return self.append(create_local_df(self.spark, [row], _RUN_SCHEMA)) == 1

    def _rows(self, start_date: date, end_date: date) -> DataFrame:
        schema = f"{_RUN_SCHEMA}, logged_at timestamp"
        names = files.children(self.spark, self.location)
        partition_paths = [
            f"{self.location}/{name}"
            for name in names
            if f"run_date={start_date}" <= name <= f"run_date={end_date}"
        ]
        if not partition_paths:
            return create_local_df(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*partition_paths)
        )
        return df.select(*RUN_COLUMNS, "logged_at")
