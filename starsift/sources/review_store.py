"""Store the review history as a single month-partitioned table that is loaded incrementally from exports.

Each export is written once, to `exports/load=<release>/year_month=<month>`, and a later export only causes a rewrite
if a column type has to be widened. Late-arriving reviews leave a small file in many partitions with every export, so
small loads can be compacted into one. The latest release lists the loads that make up the table, so commits are
atomic and interrupted writes are never visible. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)

from starsift.functions.dates import format_iso_timestamp, year_month
from starsift.functions.expressions import column, constant, quoted
from starsift.operators.columns import require_columns
from starsift.operators.joins import LookupTable, join_lookup
from starsift.operators.reviews import review_timestamp
from starsift.runtime import checkpoint, create_local_df
from starsift.sources import files
from starsift.sources.partitioned import PartitionedOutput
from starsift.sources.releases import Release, latest, publish

MONTH_COLUMN = "year_month"

# Columns that the store adds to each export.
_DERIVED_COLUMN_TYPES = {
    "export_name": "string",
    "review_ts": "timestamp",
    MONTH_COLUMN: "string",
}
_LOAD_COLUMN = "load"
_STORE_MARKER_FILE = "_REVIEW_STORE"
# Within a chain, each type widens losslessly to the later ones. Types with no common chain fall back to string.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
)


class ExportMetadata(NamedTuple):
    """The name, source columns and `row_no` range of a stored export."""

    name: str
    columns: list[str]
    first_row: int
    last_row: int


class _StoreManifest(NamedTuple):
    """The merged column `types`, the `exports` in ingestion order, and the `loads` that make up the table."""

    types: dict[str, str]
    exports: list[ExportMetadata]
    loads: list[str]


class _BatchSummary(NamedTuple):
    """A batch's distinct row hashes (`digests`), month partition filter (`is_touched`) and row count (`size`)."""

    digests: LookupTable
    is_touched: Column
    size: int


class ReviewStore:
    """The review table stored at `location`. Rows are keyed by `export_name` and `row_no`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def exists(self) -> bool:
        return files.is_file(self.spark, f"{self.location}/{_STORE_MARKER_FILE}")

    def read(self) -> DataFrame:
        """Read all reviews in one scan, with nulls for columns an export lacked. Filters on `year_month` prune partitions."""
        return self._rows(self._contents())

    def history(self) -> DataFrame:
        """Return the reviews in the schema that downstream jobs expect, with a global `row_no` in ingestion order."""
        manifest = self._contents()
        offsets = {}
        max_row_no = None
        for export in manifest.exports:
            offsets[export.name] = (
                0 if max_row_no is None else max_row_no + 1 - export.first_row
            )
            max_row_no = export.last_row + offsets[export.name]
        row_no = (
            col("row_no") + constant(offsets, "map<string, long>")[col("export_name")]
        )
        return (
            self._rows(manifest)
            .withColumn("row_no", row_no)
            .drop(*_DERIVED_COLUMN_TYPES)
        )

    def replace(self, reviews_df: DataFrame, export_name: str) -> Release:
        """Overwrite the table with a single export."""
        return self._add(_StoreManifest({}, [], []), reviews_df, export_name)

    def merge(self, batch_df: DataFrame, export_name: str) -> Release:
        """Append the rows of an export that are not already stored, partitioned by review month.

        A row is a duplicate if it exactly matches a stored row (null-safe) on all columns that their exports share,
        except `row_no`. Duplicates within the batch are kept. Merging the same batch again adds nothing.
        The release includes `column_changes` and `row_counts` reports.
        """
        return self._add(self._contents(), batch_df, export_name)

    def compact(self) -> Release:
        """Compact small loads into one without changing any rows. The `loads` report shows which were rewritten.

        Afterwards each load has more rows than all smaller ones combined, so the load count is logarithmic in the row count.
        Write amplification is also logarithmic, because a row's load at least doubles with each rewrite.
        """
        manifest = self._contents()
        load_sizes = dict.fromkeys(manifest.loads, 0) | dict(
            self._scan(manifest).groupBy(_LOAD_COLUMN).count().collect()
        )
        small_loads = select_loads_to_compact(load_sizes)
        with publish(self.spark, self.location, "compaction") as release:
            if small_loads:
                PartitionedOutput(
                    self._rows(manifest._replace(loads=small_loads)), [MONTH_COLUMN]
                ).write(self._folder(release.name))
            report = [
                (load, row_count, load in small_loads)
                for load, row_count in load_sizes.items()
            ]
            release.write(
                {
                    "loads": create_local_df(
                        self.spark,
                        report,
                        "load string, row_count long, rewritten boolean",
                    )
                }
            )
            loads = [load for load in manifest.loads if load not in small_loads] + [
                release.name
            ] * bool(small_loads)
            release.write_document(
                "contents.json", json.dumps(manifest._replace(loads=loads)._asdict())
            )
        return release

    def _add(
        self, manifest: _StoreManifest, batch_df: DataFrame, export_name: str
    ) -> Release:
        require_columns(["row_no", "review_date"], export=batch_df)
        if _LOAD_COLUMN in map(str.lower, batch_df.columns):
            raise ValueError(
                f"The store names its folders by {_LOAD_COLUMN!r}, which would hide the export's column."
            )
        batch_types = dict(batch_df.drop(*_DERIVED_COLUMN_TYPES).dtypes)
        types = manifest.types | {
            name: _resolve_common_type(manifest.types.get(name, dtype), dtype)
            for name, dtype in batch_types.items()
        }
        df = _cast_columns(batch_df.drop(*_DERIVED_COLUMN_TYPES), types).withColumn(
            "export_name", lit(export_name)
        )
        df = df.withColumn("review_ts", review_timestamp(df)).withColumn(
            MONTH_COLUMN, year_month("review_ts")
        )
        output_df, batch_size = (
            self._not_sent_before(manifest, df, types)
            if manifest.exports
            else (df, None)
        )
        is_widened = any(types[name] != dtype for name, dtype in manifest.types.items())
        if is_widened:
            output_df = output_df.unionByName(
                _cast_columns(self._rows(manifest), types), allowMissingColumns=True
            )

        with publish(self.spark, self.location) as release:
            is_current_export = col("export_name") == export_name
            export_row_no = when(is_current_export, col("row_no"))
            metrics = [
                count_if(is_current_export),
                F.min(export_row_no),
                F.max(export_row_no),
            ]
            added, first_row, last_row = PartitionedOutput(
                output_df, [MONTH_COLUMN]
            ).write(self._folder(release.name), measures=metrics)
            if added and any(export.name == export_name for export in manifest.exports):
                raise ValueError(
                    f"The store holds another export named {export_name!r}; give this one a name of its own."
                )
            exports = manifest.exports + [
                ExportMetadata(export_name, list(batch_types), first_row, last_row)
            ] * bool(added)
            is_full_load = is_widened or not manifest.loads
            loads = (
                [release.name]
                if is_full_load
                else manifest.loads + [release.name] * bool(added)
            )
            skipped = batch_size - added if manifest.exports else 0
            counts_df = create_local_df(
                self.spark,
                [(export_name, added, skipped)],
                "export_name string, added long, skipped long",
            )
            release.write(
                {
                    "row_counts": counts_df,
                    "column_changes": self._column_changes(manifest.types, batch_types),
                }
            )
            release.write_document(
                "contents.json",
                json.dumps(_StoreManifest(types, exports, loads)._asdict()),
            )
            if not self.exists():
                files.write_text(
                    self.spark, f"{self.location}/{_STORE_MARKER_FILE}", ""
                )
        return release

    def _not_sent_before(
        self, manifest: _StoreManifest, batch_df: DataFrame, types: dict[str, str]
    ) -> tuple[DataFrame, int]:
        """Deduplicate the batch against the stored rows, and return the new rows and the batch's total row count.

        Only the month partitions present in the batch are read, and rows are compared by hash.
        """
        new_df = batch_df
        stored_df = self._rows(manifest)
        exports_by_columns = defaultdict(list)
        for export in manifest.exports:
            exports_by_columns[
                tuple(sorted({*export.columns} & {*batch_df.columns} - {"row_no"}))
            ].append(export.name)
        for shared_columns, export_names in exports_by_columns.items():
            row_hash = _hash_row(shared_columns, types).alias("_digest")
            summary = _summarize_batch(batch_df, row_hash)
            hashes_df = _cast_columns(
                stored_df.filter(
                    summary.is_touched & col("export_name").isin(export_names)
                ),
                types,
            ).select(row_hash)
            # Checkpoint before a salted join, which reads its input twice (first to detect hot keys).
            matches_df = summary.digests.attach(
                hashes_df if summary.digests.is_small else checkpoint(hashes_df)
            )
            flagged_df = join_lookup(
                new_df.select("*", row_hash),
                matches_df.filter("_was_sent").distinct(),
                ["_digest"],
            )
            new_df = flagged_df.filter("_was_sent IS NULL").drop("_digest", "_was_sent")
        return new_df, summary.size

    def _column_changes(
        self, stored_types: dict[str, str], batch_types: dict[str, str]
    ) -> DataFrame:
        type_pairs = (
            (name, stored_types.get(name), batch_types.get(name))
            for name in stored_types | batch_types
        )
        changes = [
            (
                name,
                "new" if old is None else "absent" if new is None else "retyped",
                old,
                new,
            )
            for name, old, new in type_pairs
            if old != new
        ]
        schema = (
            "column_name string, change string, stored_type string, batch_type string"
        )
        return create_local_df(self.spark, changes, schema)

    def _contents(self) -> _StoreManifest:
        manifest = _StoreManifest(
            **json.loads(latest(self.spark, self.location).document("contents.json"))
        )
        return manifest._replace(
            exports=[ExportMetadata(*export) for export in manifest.exports]
        )

    def _rows(self, manifest: _StoreManifest) -> DataFrame:
        return self._scan(manifest).select(
            *map(column, manifest.types | _DERIVED_COLUMN_TYPES)
        )

    def _scan(self, manifest: _StoreManifest) -> DataFrame:
        fields = manifest.types | _DERIVED_COLUMN_TYPES | {_LOAD_COLUMN: "string"}
        reader = self.spark.read.schema(
            ", ".join(f"{quoted(name)} {dtype}" for name, dtype in fields.items())
        )
        return reader.option("basePath", f"{self.location}/exports").parquet(
            *map(self._folder, manifest.loads)
        )

    def _folder(self, load: str) -> str:
        return f"{self.location}/exports/{_LOAD_COLUMN}={load}"


def select_loads_to_compact(load_sizes: Mapping[str, int]) -> list[str]:
    """Return the smallest loads, up to the last one that is no larger than all preceding ones combined, or an empty list."""
    sorted_loads = sorted(load_sizes, key=load_sizes.get)
    preceding_totals = zip(
        sorted_loads[1:], accumulate(map(load_sizes.get, sorted_loads))
    )
    return sorted_loads[
        : max(
            (
                count
                for count, (load, total) in enumerate(preceding_totals, 2)
                if load_sizes[load] <= total
            ),
            default=0,
        )
    ]


def _resolve_common_type(stored_type: str, batch_type: str) -> str:
    chain = next(
        (
            chain
            for chain in (*_TYPE_WIDENING_CHAINS, (stored_type,))
            if {stored_type, batch_type} <= set(chain)
        ),
        None,
    )
    return max(stored_type, batch_type, key=chain.index) if chain else "string"


def _cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    mismatched = (
        (name, dtype) for name, dtype in df.dtypes if types.get(name, dtype) != dtype
    )
    return df.withColumns(
        {
            name: (
                format_iso_timestamp(name)
                if dtype == "timestamp"
                else column(name).cast(types[name])
            )
            for name, dtype in mismatched
        }
    )


def _summarize_batch(batch_df: DataFrame, row_hash: Column) -> _BatchSummary:
    """Compute the row hashes, partition filter and row count needed for deduplication in a single scan."""
    observation = Observation()
    metrics = collect_set(MONTH_COLUMN), count_if(isnull(MONTH_COLUMN)), F.sum("count")
    hash_counts_df = (
        batch_df.groupBy(row_hash, MONTH_COLUMN).count().observe(observation, *metrics)
    )
    # The hash includes the date, so each hash occurs in only one month.
    hash_lookup = LookupTable(
        hash_counts_df.select("_digest", lit(True).alias("_was_sent")), ["_digest"]
    )
    months, null_count, size = observation.get.values()
    return _BatchSummary(
        hash_lookup,
        col(MONTH_COLUMN).isin(sorted(months))
        | (isnull(MONTH_COLUMN) & lit(null_count > 0)),
        size or 0,
    )


def _hash_row(columns: Sequence[str], types: dict[str, str]) -> Column:
    def to_canonical_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; they are equal but would cast to different strings.
        value = column(name) + 0 if types[name] in ("float", "double") else column(name)
        return (
            format_iso_timestamp(value)
            if types[name] == "timestamp"
            else value.cast("string")
        )

    return unhex(sha2(to_json(array(*map(to_canonical_string, columns))), 256))
