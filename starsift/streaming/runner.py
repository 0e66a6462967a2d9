"""Stream incoming Parquet files and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.sources import files
from starsift.sources.releases import ReleaseHistory


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch trigger settings. Without an `interval`, the query processes the available files and then stops."""

    interval: str | None = None
    files_per_batch: int | None = None


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, settings: TriggerSettings
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    output_mode: str,
    history: ReleaseHistory,
    settings: TriggerSettings,
    write_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a streaming query in which `write_batch` publishes each micro-batch to `history` under the label passed to it.

    Offsets and state are checkpointed in the history's directory, so the same call resumes a stopped query. If Spark
    replays a batch that was published just before the stop, the replay only updates the state.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch{batch_id}"
        if history.is_published(batch_label):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_label)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{history.output.rstrip('/')}/_stream"
    )
    return writer.foreachBatch(write_batch_once).trigger(**trigger).start()
