"""Publish job outputs atomically as versioned releases.

Each job run writes its tables and documents to a new UTC-timestamped directory under the job's
output location, then marks it complete. Readers use the latest complete release, so a rerun replaces
all tables atomically, an interrupted run is never visible, and earlier reports are retained for audit.

A complete release also writes a publish marker next to its directory, so one listing of the output
location identifies the published releases. Only those without a marker need an individual check.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.functions.expressions import quoted
from starsift.runtime import run_concurrently
from starsift.sources import files
from starsift.sources.partitioned import PartitionedOutput
from starsift.sources.tables import CSV_OPTIONS, is_csv

TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%fZ"
_RELEASE_DIR_PATTERN = re.compile(r"(\d{8})-(\d{8}T\d{12}Z)-(.+)")
_COMPLETE = "_COMPLETE"
_PUBLISH_MARKER_PREFIX = "_published-"
_RELEASE_CSV_OPTIONS = CSV_OPTIONS | {
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# With a `nullValue` that matches no field, an unquoted empty field is read as null and "" as an empty string.
_NO_NULL_MARKER = "\0"


@dataclass(frozen=True)
class Release:
    """The outputs of one job run, stored in the directory `<output>/<number>-<stamp>-<label>`."""

    spark: SparkSession
    output: str
    number: int
    stamp: str
    label: str

    @classmethod
    def named(cls, spark: SparkSession, output: str, name: str) -> Release:
        """Build a release from its directory name without listing the output location."""
        number, timestamp, label = _RELEASE_DIR_PATTERN.fullmatch(name).groups()
        return cls(spark, output, int(number), timestamp, label)

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.stamp}-{self.label}"

    @property
    def time(self) -> datetime:
        return datetime.strptime(self.stamp, TIMESTAMP_FORMAT).replace(tzinfo=UTC)

    def path(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{self.name}/{name}"

    def is_complete(self) -> bool:
        return files.is_file(self.spark, self.path(_COMPLETE))

    def write(self, tables: Mapping[str, DataFrame | PartitionedOutput]) -> None:
        """Write tables concurrently, as CSV if the name ends in .csv and as Parquet otherwise."""
        run_concurrently(
            self.spark,
            [partial(self._write_table, name, table) for name, table in tables.items()],
        )

    def table(self, name: str) -> DataFrame:
        """Read a table using its saved schema, preserving the original data types and column order."""
        schema = StructType.fromJson(json.loads(self.document(f"{name}.schema.json")))
        reader = self.spark.read.schema(schema)
        if is_csv(name):
            return reader.options(**_RELEASE_CSV_OPTIONS).csv(
                self.path(name), nullValue=_NO_NULL_MARKER
            )
        return reader.parquet(self.path(name)).selectExpr(*map(quoted, schema.names))

    def has_table(self, name: str) -> bool:
        return files.is_file(self.spark, self.path(f"{name}.schema.json"))

    def write_document(self, name: str, text: str) -> None:
        files.write_text(self.spark, self.path(name), text)

    def document(self, name: str) -> str:
        return files.read_text(self.spark, self.path(name))

    def _write_table(self, name: str, table: DataFrame | PartitionedOutput) -> None:
        if isinstance(table, PartitionedOutput):
            table.write(self.path(name))
        elif is_csv(name):
            table.write.options(**_RELEASE_CSV_OPTIONS).csv(self.path(name))
        else:
            table.write.parquet(self.path(name))
        self.write_document(f"{name}.schema.json", table.schema.json())


class ReleaseHistory:
    """A cached listing of the releases under an output location, updated as this instance publishes new ones.

    A long-running writer reuses one instance so that its file system calls do not grow with the number of releases.
    """

    def __init__(self, spark: SparkSession, output: str):
        if set(output) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read this output location as a pattern: {output}"
            )
        self.spark, self.output = spark, output
        self._begun: list[Release] = []
        self._by_label: dict[str, list[Release]] = defaultdict(list)
        names = sorted(files.children(spark, output))
        self._receipts = {
            name.removeprefix(_PUBLISH_MARKER_PREFIX)
            for name in names
            if name.startswith(_PUBLISH_MARKER_PREFIX)
        }
        for match in filter(None, map(_RELEASE_DIR_PATTERN.fullmatch, names)):
            self._begin(int(match[1]), match[2], match[3])

    def releases(self) -> Iterator[Release]:
        """Iterate over complete releases, newest first. Those without a publish marker are checked lazily."""
        return filter(self._is_complete, reversed(self._begun))

    def is_published(self, label: str) -> bool:
        return any(map(self._is_complete, reversed(self._by_label[label])))

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[Release]:
        """Open a new release, which is committed only if the block exits without an exception."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A release label may hold letters, digits, '_', '.' and '-' only: {label!r}"
            )
        number = self._begun[-1].number + 1 if self._begun else 1
        release = self._begin(
            number, datetime.now(UTC).strftime(TIMESTAMP_FORMAT), label
        )
        yield release
        release.write_document(_COMPLETE, "")
        files.write_text(
            self.spark,
            f"{self.output.rstrip('/')}/{_PUBLISH_MARKER_PREFIX}{release.name}",
            "",
        )
        self._receipts.add(release.name)

    def _is_complete(self, release: Release) -> bool:
        return release.name in self._receipts or release.is_complete()

    def _begin(self, number: int, timestamp: str, label: str) -> Release:
        release = Release(self.spark, self.output, number, timestamp, label)
        self._begun.append(release)
        self._by_label[label].append(release)
        return release


def releases(spark: SparkSession, output: str) -> Iterator[Release]:
    """Iterate over the complete releases under an output location, newest first."""
    return ReleaseHistory(spark, output).releases()


def latest(spark: SparkSession, output: str) -> Release:
    """Return the latest complete release under an output location."""
    release = next(releases(spark, output), None)
    if release is None:
        raise FileNotFoundError(f"Nothing has been published under {output}")
    return release


def read_append_only_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from all complete releases as a single append-only table."""
    schema = latest(spark, output).table(name).schema
    return spark.read.schema(schema).parquet(
        *(release.path(name) for release in releases(spark, output))
    )


def publish(
    spark: SparkSession, output: str, label: str = "run"
) -> AbstractContextManager[Release]:
    """Open a new release under an output location; see `ReleaseHistory.publish`."""
    return ReleaseHistory(spark, output).publish(label)
