"""Read CSV files of any size in parallel, with support for multiline quoted fields.

Spark splits text files at line boundaries, so a task cannot tell whether its split starts inside a quoted field. The
first pass therefore parses each split speculatively from both quote states and summarizes its end state, record count
and boundary records. Combining the summaries resolves each split's actual state and each record's number, and
reassembles records that span splits. The second pass emits the remaining records in place, without shuffling or copying
the text. Spark's CSV parser then parses the fields. See Ge et al., "Speculative Distributed CSV Data Parsing" (2019).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    from_csv,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.operators.ordering import running_totals
from starsift.runtime import checkpoint, create_local_df, checkpoint_with_metric

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With the wrong initial quote state a whole split can look like one record, so the first pass caps boundary records
# at this size. Splits whose actual boundary records exceed it are rescanned.
EDGE_BYTES = 256 * 1024

# Quotes are escaped by doubling; a backslash is a literal character.
_CSV_PARSE_OPTIONS = {"escape": '"'}
# Match a line that ends inside quotes. Only a leading quote opens a quoted field; others are literal, as in 7" wide.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]|"")*'
_CLOSING_QUOTE_PATTERN = r'"(?:[^",][^,]*)?'
_ENDS_IN_QUOTES_PATTERN = rf'(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}{_CLOSING_QUOTE_PATTERN}|[^",][^,]*)?,)*{_OPEN_QUOTED_FIELD_PATTERN}'
_STAYS_IN_QUOTES_PATTERN = (
    rf'(?:[^"]|"")*(?:{_CLOSING_QUOTE_PATTERN},{_ENDS_IN_QUOTES_PATTERN})?'
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        **{
            "file": pa.string(),
            "start": pa.int64(),
            "split": pa.int64(),
            "records": pa.int64(),
        },
        **dict.fromkeys(("starts_quoted", "ends_quoted", "is_cut"), pa.bool_()),
        "edges": pa.list_(pa.struct({"number": pa.int64(), "text": pa.string()})),
    }
)


class CsvRecords(NamedTuple):
    """The header and data records of each `file`. `record` is the raw text, and `number` increases in file order."""

    headers: DataFrame
    records: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read raw records from the UTF-8 files under a path. The result does not depend on split boundaries.

    Lines end in LF or CRLF. Blank lines outside quotes are skipped, and an unclosed quote runs to the end of its file.
    """
    scan = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    lines = with_fixed_splits(scan.toDF("file", "start", "line")).withColumn(
        "split", xxhash64("file", "start")
    )
    summaries = _resolve_split_summaries(lines)
    splits = running_totals(summaries, [], ["file", "start"], ["records"])
    splits = checkpoint(splits.withColumn("before", expr("records_upto - records")))

    split_offsets = splits.selectExpr(
        "*", "min(before) OVER (PARTITION BY file) AS before_file"
    )
    fragments = split_offsets.selectExpr(
        "file", "start", "before", "before_file", "inline(edges)"
    )
    merged_record = expr(
        "concat_ws('\n', sort_array(collect_list(struct(start, text))).text) AS record"
    )
    number = expr("before + number AS number")
    is_header = expr("before + number = before_file + 1 AS is_header")
    boundary_df = checkpoint(
        fragments.groupBy("file", number, is_header).agg(merged_record)
    )

    lines_with_state = _filter_lines_by_splits(
        lines, splits.select("split", "starts_quoted", "before")
    )
    inner_df = lines_with_state.mapInArrow(
        _assemble_inner_records, "file string, number long, record string"
    )
    outputs = boundary_df.where("is_header"), boundary_df.where(
        "NOT is_header"
    ).unionByName(inner_df, allowMissingColumns=True)
    record_without_cr = expr(
        "if(endswith(record, '\r'), left(record, length(record) - 1), record) AS record"
    )
    return CsvRecords(
        *(records.select("file", "number", record_without_cr) for records in outputs)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    numbered_as: str | None = None,
) -> DataFrame:
    """Read CSV files into a DataFrame. All files must have the same header, ignoring spaces around column names.

    Empty and missing fields are null, and extra fields are ignored. If `numbered_as` is given and the files lack that
    column, it is added as a row number that increases in file order and may have gaps.
    """
    headers, records = read_records(spark, path)
    distinct = (
        headers.groupBy(parse_header_names(col("record"))).agg(F.min("file")).head(2)
    )
    if len(distinct) != 1:
        raise ValueError(
            f"The CSV files at {path} must share one header, but have: {[tuple(row) for row in distinct]}"
        )
    names = distinct[0][0]
    inferred_types = _infer_field_types(records, len(names)) if infer_types else []
    data_types = [*inferred_types, *["string"] * len(names)][: len(names)]
    schema = ", ".join(
        f"field_{index} {data_type}" for index, data_type in enumerate(data_types)
    )
    parsed = records.select("number", _parse_record("record", schema).alias("fields"))
    names = [name or f"_c{index}" for index, name in enumerate(names)]
    if numbered_as is None or numbered_as in names:
        return parsed.select("fields.*").toDF(*names)
    return parsed.select("number", "fields.*").toDF(numbered_as, *names)


def parse_header_names(record: Column) -> Column:
    """Parse a header record into an array of unquoted, trimmed column names."""

    def parse_name(field: Column) -> Column:
        unquoted = replace(
            regexp_replace(field, r'(?s)\A"(.*)" *\z', "$1"), lit('""'), lit('"')
        )
        return trim(when(field.startswith('"'), unquoted).otherwise(field))

    return transform(_split_raw_fields(record), parse_name)


def parse_text_fields(record: str, num_fields: int) -> Column:
    """Parse the first `num_fields` fields of a record into an array of strings."""
    field_names = [f"field_{index}" for index in range(num_fields)]
    parsed = _parse_record(record, ", ".join(f"{name} string" for name in field_names))
    return transform(
        array(parsed), lambda fields: array(*(fields[name] for name in field_names))
    )[0]


def _parse_record(record: str, schema: str) -> Column:
    """Parse a record, quoting all its fields if it contains U+FFFF, which `from_csv` treats as EOL outside quotes."""

    def quote_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.startswith('"'), field).otherwise(quoted)

    text = col(record)
    fully_quoted = concat_ws(",", transform(_split_raw_fields(text), quote_field))
    return from_csv(
        when(text.contains("\uffff"), fully_quoted).otherwise(text),
        schema,
        _CSV_PARSE_OPTIONS,
    )


def _split_raw_fields(record: Column) -> Column:
    """Split a record into any number of fields, preserving quotes. Possessive quantifiers keep matching linear."""
    return regexp_extract_all(
        concat(lit(","), record), lit(r',((?:"(?:[^"]++|"")*+"?)?+[^,]*+)')
    )


def with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin a scan's input splits. Spark otherwise resizes them for each job based on the available executors."""
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def _filter_lines_by_splits(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Select the given splits' lines in order. The broadcast is smaller than the split metadata in Spark's own plan."""
    return lines.join(broadcast(splits), "split")


def _infer_field_types(records: DataFrame, num_fields: int) -> list[str]:
    """Infer field types with Spark's CSV reader. Only its JVM API accepts a Dataset of records."""
    spark = records.sparkSession
    # Prepend a dummy record because the reader takes the field count from the first record.
    padded_df = create_local_df(
        spark, [("," * (num_fields - 1),)], "record string"
    ).union(records.select("record"))
    jvm_dataset = getattr(padded_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_df = DataFrame(
        spark.read.options(**_CSV_PARSE_OPTIONS, inferSchema=True)._jreader.csv(
            jvm_dataset
        ),
        spark,
    )
    return [data_type for _, data_type in inferred_df.dtypes]


def _resolve_split_summaries(lines: DataFrame) -> DataFrame:
    """Return each split's summary for its actual initial quote state.

    Most splits end in the same state regardless of how they start; the rest preserve or toggle it. A split's initial
    state is therefore the end state of the last preceding split of the first kind, flipped once per toggle since.
    """
    candidates = checkpoint(
        lines.mapInArrow(
            partial(_summarize_splits, EDGE_BYTES),
            from_arrow_schema(_SPLIT_SUMMARY_SCHEMA),
        )
    )
    transitions = candidates.groupBy("file", "start").agg(
        expr("max(ends_quoted AND NOT starts_quoted) AS opens"),
        expr("max(ends_quoted AND starts_quoted) AS stays"),
    )
    preceding_window = "OVER (PARTITION BY file ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    toggle_counts = transitions.selectExpr(
        "*", f"count_if(opens AND NOT stays) {preceding_window} AS reversals"
    )
    base_state = f"coalesce(last(if(opens = stays, int(opens) - reversals, NULL), true) {preceding_window}, 0)"
    states = toggle_counts.selectExpr(
        "file", "start", f"({base_state} + reversals) % 2 = 1 AS starts_quoted"
    )
    summaries, truncated_count = checkpoint_with_metric(
        candidates.join(states, states.columns), count_if("is_cut")
    )
    if not truncated_count:
        return summaries
    rescan_df = _filter_lines_by_splits(
        lines, summaries.where("is_cut").select("split", "starts_quoted")
    )
    return summaries.where("NOT is_cut").unionByName(
        rescan_df.mapInArrow(partial(_summarize_splits, math.inf), candidates.schema)
    )


class _RecordAssembler:
    """Assembles a split's lines into records numbered from 1. Record 0 continues a record from an earlier split."""

    def __init__(self, starts_quoted: bool, edge_bytes: float = math.inf):
        self.is_quoted = starts_quoted
        self.records = 0
        self.is_cut = False
        self._edge_bytes = edge_bytes
        self._first = []
        self._open = []
        self._open_bytes = 0

    def add(
        self, lines: pa.Array, transitions: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, pa.Array]:
        """Consume a chunk of lines and return the numbers and text of inner records now known to be complete."""
        pending_number = self.records
        numbers, texts = self._pieces(lines, *transitions)
        if len(numbers) and numbers[0] == pending_number:
            self._extend(texts[0])
            numbers, texts = numbers[1:], texts[1:]
        if not len(numbers):
            return numbers, texts
        completed = pa.array([self._open_text()], texts.type)
        last_fragment = texts[-1]
        numbers = np.append(pending_number, numbers[:-1])
        texts = pa.concat_arrays([completed, texts[:-1]])
        self.is_cut |= pending_number <= 1 and self._open_bytes > self._edge_bytes
        self._open, self._open_bytes = [], 0
        self._extend(last_fragment)
        boundary_count = int(np.searchsorted(numbers, 2))
        for number, text in zip(numbers[:boundary_count].tolist(), texts):
            self.is_cut |= text.is_valid and text.as_buffer().size > self._edge_bytes
            self._first += [(number, text.as_py())] * (
                text.is_valid and not self.is_cut
            )
        return numbers[boundary_count:], texts[boundary_count:]

    def outline(self) -> dict:
        is_truncated = self.is_cut or self._open_bytes > self._edge_bytes
        edges = (
            []
            if is_truncated
            else self._first + [(self.records, self._open_text())] * bool(self._open)
        )
        return {
            "ends_quoted": self.is_quoted,
            "records": self.records,
            "is_cut": is_truncated,
            "edges": edges,
        }

    def _pieces(
        self,
        lines: pa.Array,
        opens_quote: np.ndarray,
        stays_quoted: np.ndarray,
        is_blank: np.ndarray,
    ) -> tuple[np.ndarray, pa.Array]:
        """Group lines by record and return record numbers and text fragments. Quote state propagates as for splits."""
        toggle_counts = np.cumsum(opens_quote & ~stays_quoted)
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_quoted, np.arange(len(lines)), -1)
        )
        ends_quoted = (
            np.where(
                last_reset < 0,
                self.is_quoted,
                (opens_quote - toggle_counts)[last_reset],
            )
            + toggle_counts
        ) % 2 == 1
        is_continuation = np.append(self.is_quoted, ends_quoted[:-1])
        numbers = self.records + np.cumsum(~is_continuation & ~is_blank)
        keep_mask = is_continuation | ~is_blank
        self.is_quoted, self.records = bool(ends_quoted[-1]), int(numbers[-1])
        numbers, offsets = np.unique(numbers[keep_mask], return_index=True)
        grouped = pa.ListArray.from_arrays(
            np.append(offsets, keep_mask.sum()).astype(np.int32),
            lines.filter(keep_mask),
        )
        return numbers, pc.binary_join(grouped, pa.scalar("\n", lines.type))

    def _extend(self, piece: pa.StringScalar) -> None:
        self._open_bytes += piece.as_buffer().size
        if self._open_bytes <= self._edge_bytes:
            self._open.append(piece.as_py())

    def _open_text(self) -> str | None:
        return "\n".join(self._open) if self._open else None


def _summarize_splits(
    edge_bytes: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarize each split for its initial quote state, or for both states if it is unknown."""
    for split, chunks in _group_by_split(batches):
        states = [split["starts_quoted"]] if "starts_quoted" in split else [False, True]
        assemblers = {state: _RecordAssembler(state, edge_bytes) for state in states}
        for lines in chunks:
            transitions = _compute_quote_transitions(lines)
            for assembler in assemblers.values():
                assembler.add(lines, transitions)
        rows = [
            split | {"starts_quoted": state} | assembler.outline()
            for state, assembler in assemblers.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _SPLIT_SUMMARY_SCHEMA)


def _assemble_inner_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _group_by_split(batches):
        assembler = _RecordAssembler(split["starts_quoted"])
        for lines in chunks:
            numbers, texts = assembler.add(lines, _compute_quote_transitions(lines))
            files = pa.repeat(split["file"], len(texts))
            yield pa.record_batch(
                {"file": files, "number": split["before"] + numbers, "record": texts}
            )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield the metadata of each split in a task, with an iterator over chunks of its lines."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    for split, chunks in groupby(
        iter_chunks(), lambda chunk: chunk[:1].drop_columns("line").to_pylist()[0]
    ):
        yield split, (chunk["line"] for chunk in chunks)


def _compute_quote_transitions(lines: pa.Array) -> tuple[np.ndarray, ...]:
    """Return three per-line masks: ends quoted if it starts unquoted, ends quoted if it starts quoted, and is blank."""
    patterns = (_ENDS_IN_QUOTES_PATTERN, _STAYS_IN_QUOTES_PATTERN, r"[ \t]*\r?")
    return tuple(
        pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
            zero_copy_only=False
        )
        for pattern in patterns
    )
