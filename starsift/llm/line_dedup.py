"""Delete runs of lines that repeat an earlier part of the corpus, found by winnowing. Built-in functions only.

1. Every line is hashed. A window is the shortest run, from a given line on, that is long enough to be deleted. The
   smallest hash of each window is a fingerprint, so two copies of a long enough run are certain to share one.
2. The positions of fingerprints that occur more than once are the matches.
3. Each match is extended to the left and to the right, and joined to the earliest position of its fingerprint that
   extends in the same way. Extensions are compared by their hashes, never pair by pair, so a line that a third of the
   documents share costs no more than its occurrences.
4. Overlapping extensions are chained into maximal runs, which are deleted everywhere but at their earliest position.

Winnowing is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starsift.functions.expressions import column
from starsift.llm.frames import (
    bind_once,
    pack_row,
    row_key,
    salted_join,
    stored,
    unpack_row,
)

_WHITESPACE_CHARS = " \t\r\f\v"


@dataclass(frozen=True)
class MinRunLength:
    """A run is long enough to be deleted if it has `lines` lines or `words` words. Blank lines do not count."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("A run needs at least one line and one word.")

    def reached(self, lines: Column, words: Column) -> Column:
        return (lines >= self.lines) | (words >= self.words)


def delete_repeated_runs(
    docs: DataFrame,
    least: MinRunLength = MinRunLength(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row of `docs`, with the lines deleted from its text that lie in a long enough run seen before.

    Before means in a document with a smaller id, or higher up in the same one. Lines are compared without their outer
    white space. Blank lines are skipped, and go only if they lie between deleted lines. The rest stays byte for byte.

    Two columns are added, or replace those of their names: `deleted_lines`, and `deleted_runs`, which gives each run's
    `first_line` and `last_line`, counted from 0, and the `source_id` and `source_line` where its start was first seen.

    Null and empty texts stay as they are, and a text that is repeated in full becomes empty. Null ids come last,
    rows with the same id are ordered by a hash of their texts, and rows equal in both are one document and get the
    same result. Work is linear in the length of a text. An empty table gives an empty result.
    """
    key = row_key(id_column, text_column)
    text = column(text_column)
    hashed = docs.select(
        key.alias("key"), _hash_lines(text, least).alias("lines")
    ).dropDuplicates(["key"])
    winnowed = stored(
        hashed.withColumn("selected", _window_minima(col("lines"), least))
    )
    runs = _merge_overlapping_runs(
        _find_duplicate_runs(
            stored(_extend_matches(_find_fingerprint_matches(winnowed), least))
        )
    )

    original = col("row").getField(text_column)
    deleted = coalesce("runs", array())
    return unpack_row(
        pack_row(docs, key=key).join(runs, "key", "left"),
        {
            text_column: when(col("runs").isNull(), original).otherwise(
                _remove_runs(original, col("runs"))
            ),
            "deleted_lines": aggregate(
                deleted, lit(0), lambda n, run: n + run.last_line - run.first_line + 1
            ),
            "deleted_runs": deleted,
        },
    )


def _hash_lines(text: Column, least: MinRunLength) -> Column:
    """The lines that are not blank: their numbers, their words (counted as far as needed) and two hashes each."""
    trimmed = transform(
        split(text, "\n"),
        lambda line, number: struct(
            number.alias("number"), btrim(line, lit(_WHITESPACE_CHARS)).alias("body")
        ),
    )
    return transform(
        F.filter(trimmed, lambda line: line.body != ""),
        lambda line: struct(
            line.number.alias("number"),
            F.size(split(line.body, r"\s+", least.words)).alias("words"),
            xxhash64(line.body).alias("hash"),
            xxhash64(lit(1), line.body).alias("check"),
        ),
    )


def _window_minima(lines: Column, least: MinRunLength) -> Column:
    """The distinct positions of the smallest hash of each window; the leftmost where it repeats."""

    def window(size: Column, words: Column, minimum: Column) -> Column:
        return struct(
            size.alias("size"), words.alias("words"), minimum.alias("minimum")
        )

    def grow(so_far: Column, position: Column) -> Column:
        minimum = when(
            lines[position].hash < lines[so_far.minimum].hash, position
        ).otherwise(so_far.minimum)
        grown = window(so_far.size + 1, so_far.words + lines[position].words, minimum)
        return when(least.reached(so_far.size, so_far.words), so_far).otherwise(grown)

    def minimum_from(_: Column, first: Column) -> Column:
        reach = sequence(first, F.least(first + least.lines, F.size(lines)) - 1)
        start = window(lit(0), lit(0), first)
        return aggregate(
            reach,
            start,
            grow,
            lambda end: when(least.reached(end.size, end.words), end.minimum),
        )

    return array_distinct(array_compact(transform(lines, minimum_from)))


def _find_fingerprint_matches(winnowed: DataFrame) -> DataFrame:
    """The documents that share a fingerprint: their `lines`, and the positions of such fingerprints as `matched`."""
    prints = winnowed.selectExpr(
        "key",
        "inline(transform(selected, place -> struct(place AS position, lines[place].hash AS fingerprint)))",
    )
    shared = stored(prints.groupBy("fingerprint").count().filter("count > 1"))
    positions = salted_join(prints, shared, "fingerprint", sizes=shared, salt="key")
    return winnowed.join(
        positions.groupBy("key").agg(collect_list("position").alias("matched")), "key"
    )


def _extend_matches(matches: DataFrame, least: MinRunLength) -> DataFrame:
    """The long enough runs around each match, of up to `least.lines` lines. Longer ones are chains of these."""
    lines = col("lines")

    def extension(position: Column, first: Column, last: Column) -> Column:
        span = sequence(first, last)
        words = aggregate(span, lit(0), lambda total, place: total + lines[place].words)
        surroundings = xxhash64(
            position - first, transform(span, lambda place: lines[place].check)
        )
        run = struct(
            struct(
                lines[position].hash.alias("fingerprint"),
                surroundings.alias("surroundings"),
            ).alias("content"),
            first.alias("first"),
            last.alias("last"),
            lines[first].number.alias("first_line"),
            lines[last].number.alias("last_line"),
        )
        return when(least.reached(last - first + 1, words), run)

    def both_ways(position: Column) -> Column:
        def rightwards(first: Column) -> Column:
            lasts = sequence(position, F.least(first + least.lines, F.size(lines)) - 1)
            return transform(lasts, lambda last: extension(position, first, last))

        firsts = sequence(greatest(position - least.lines + 1, lit(0)), position)
        return flatten(transform(firsts, rightwards))

    return matches.select(
        "key", inline(array_compact(flatten(transform("matched", both_ways))))
    )


def _find_duplicate_runs(extensions: DataFrame) -> DataFrame:
    """The extensions whose content occurs earlier, with the earliest place as `source`."""
    place = struct("key", "first_line")
    counted = extensions.groupBy("content").agg(
        count("*").alias("count"), F.min(place).alias("source")
    )
    repeated = stored(counted.filter("count > 1"))
    return salted_join(
        extensions, repeated, "content", sizes=repeated, salt="key"
    ).filter(place != col("source"))


def _merge_overlapping_runs(copies: DataFrame) -> DataFrame:
    """For each document, its copies that overlap or touch merged into `runs`, from top to bottom."""
    document = Window.partitionBy("key").orderBy("first", "last")
    reached = F.max("last").over(document.rowsBetween(Window.unboundedPreceding, -1))
    marked = copies.withColumn("after_gap", col("first") > reached + 1)
    numbered = marked.withColumn("run", count_if("after_gap").over(document))
    merged = numbered.groupBy("key", "run").agg(
        F.min(struct("first_line", "source")).alias("head"),
        F.max("last_line").alias("last_line"),
    )
    run = expr(
        "struct(head.first_line, last_line, head.source.key.id AS source_id, head.source.first_line AS source_line)"
    )
    return merged.groupBy("key").agg(sort_array(collect_list(run)).alias("runs"))


def _remove_runs(text: Column, runs: Column) -> Column:
    """`text` without the lines of the sorted, separate `runs`."""

    def rejoin(lines: Column) -> Column:
        firsts = array_prepend(transform(runs, lambda run: run.last_line + 1), 0)
        ends = array_append(runs.first_line, F.size(lines))
        gaps = zip_with(
            firsts, ends, lambda first, end: when(first < end, sequence(first, end - 1))
        )
        return concat_ws(
            "\n", transform(flatten(array_compact(gaps)), lambda number: lines[number])
        )

    return bind_once(split(text, "\n"), rejoin)
