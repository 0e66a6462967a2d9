"""Mix sources to target weights using a low-discrepancy schedule. Uses only built-in Spark functions.

Each source's documents are reshuffled every epoch and packed into fixed-size token blocks until its target is reached.
Each slot in the mix is assigned a point of the van der Corput sequence, which is mapped to a source by cumulative
weight. A source's n-th slot holds its n-th block. As a result, every contiguous range of the mix closely matches the
target proportions, not just the mix as a whole. Here a token is a word: a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starsift.functions.expressions import column, constant
from starsift.llm.frames import pack_row, row_key, stored, unpack_row, with_offsets
from starsift.operators.joins import LookupTable
from starsift.operators.ordering import with_row_index, running_totals
from starsift.runtime import get_parallelism


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. The token budget is `share` times the corpus size, with at most `max_epochs` epochs per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    seed: int = 42


class SourceMix:
    """A weighted mix of the sources in `docs`, where `weights` has the columns `source` and `weight`.

    The token budget is allocated by weight. Each source is capped at `max_epochs` epochs, and any excess is
    redistributed to the others by the same rule. Each source deterministically contributes its target, rounded to a
    whole token.

    Null is a valid source. Sources without a positive weight are excluded, and if a source has several weights, the
    largest is used. Null and empty texts have no tokens and are never sampled; long texts span multiple blocks. Rows
    with the same id, text and source are treated as one document, and ids may be null. Empty input gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._docs, self._settings = docs, settings
        self._key = row_key(id_column, text_column, source_column)
        size = coalesce(
            regexp_count(column(text_column), lit(r"[^\x20\x09-\x0D]+")), lit(0)
        ).cast("long")
        doc_sizes = stored(
            docs.select(self._key, column(source_column), size)
            .toDF("key", "source", "size")
            .distinct()
        )
        targets = LookupTable(
            _compute_token_targets(doc_sizes, weights, settings), ["source"]
        )
        self.targets = targets.table
        self._sized = targets.attach(doc_sizes)

    def schedule(self) -> DataFrame:
        """Return one row per zero-based `slot` in the mix, with the `source` and `block` assigned to it."""
        counts = self.targets.select(
            "source", ceil(col("tokens") / self._settings.block_tokens).alias("blocks")
        )
        cumulative = running_totals(
            counts.filter("blocks > 0"), [], ["source"], ["blocks"]
        )
        num_sources, num_slots = cumulative.agg(
            count("*"), coalesce(F.sum("blocks"), lit(0))
        ).first()
        # Scaled by 2 ** bits, the first 2 ** bits points are a permutation of the integers below 2 ** bits. Dropping
        # points >= `num_slots` leaves each source with exactly one point per block.
        bits = max(num_slots - 1, 1).bit_length()
        bit_reversal = " | ".join(
            f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})"
            for bit in range(bits)
        )
        spark = self._docs.sparkSession
        points = (
            spark.range(1 << bits)
            .selectExpr(f"{bit_reversal} AS point")
            .filter(col("point") < num_slots)
        )

        # Bin into equal-width cells to turn the range join on cumulative weights into an equi-join.
        width = num_slots // max(num_sources, 16 * get_parallelism(spark)) + 1
        ranges = cumulative.selectExpr(
            "source", "blocks_upto - blocks AS low", "blocks_upto - 1 AS high"
        )
        cells = ranges.withColumn(
            "cell", expr(f"explode(sequence(low DIV {width}, high DIV {width}))")
        )
        joined = points.withColumn("cell", expr(f"point DIV {width}")).join(
            cells, "cell"
        )
        return joined.filter("point BETWEEN low AND high").select(
            _rank(lit(0), lit(num_slots - 1), bits).alias("slot"),
            "source",
            _rank(col("low"), col("high"), bits).alias("block"),
        )

    def pieces(self) -> DataFrame:
        """Return the mix as spans: `length` tokens of `doc_id`, from token `start`, placed at `offset` in `slot`."""
        return self._pieces().selectExpr(
            "slot", "offset", "key.id AS doc_id", "source", "epoch", "start", "length"
        )

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and tokens `taken`, with its source's `source_size` and `target`."""
        doc_usage = (
            self._pieces()
            .groupBy("key")
            .agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
        )
        return self._sized.join(doc_usage, "key", "left").selectExpr(
            "key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the unmodified rows of `docs` in mix order, once for each epoch in which they are sampled.

        The document that reaches a source's target is included only if at least half of its tokens are needed.
        """
        grouped = self._pieces().repartition("key").groupBy("key", "epoch", "size")
        samples = grouped.agg(
            F.min(struct("slot", "offset")).alias("place"),
            F.sum("length").alias("taken"),
        )
        rows = pack_row(self._docs, key=self._key).dropDuplicates(["key"])
        return unpack_row(
            rows.join(samples.filter("2 * taken >= size"), "key").orderBy("place")
        )

    def _pieces(self) -> DataFrame:
        slots = self.schedule().select(
            struct("source", "block").alias("source_block"), "slot"
        )
        return (
            self._blocks()
            .withColumn("source_block", struct("source", "block"))
            .join(slots, "source_block")
        )

    def _blocks(self) -> DataFrame:
        """Split each source's shuffled token stream into blocks, returning one row per document span and `block`."""
        block_size = self._settings.block_tokens
        epochs = expr("explode(sequence(0L, (tokens - 1) DIV source_size))")
        doc_epochs = self._sized.filter("size > 0 AND tokens > 0").withColumn(
            "epoch", epochs
        )
        shuffle_key = shiftrightunsigned(
            xxhash64("key", "epoch", lit(self._settings.seed)), 1
        )
        shuffled = doc_epochs.withColumn("lot", shuffle_key)
        offsets = with_offsets(
            shuffled, "before", col("size"), ["source", "epoch"], ["lot", "key"], 63
        )
        sampled = offsets.withColumn(
            "first", expr("epoch * source_size + before")
        ).filter("first < tokens")

        spans = sampled.withColumn("end", expr("least(first + size, tokens)"))
        pieces = spans.withColumn(
            "block",
            expr(
                f"explode(sequence(first DIV {block_size}, (end - 1) DIV {block_size}))"
            ),
        )
        block_start = col("block") * block_size
        piece_start = greatest("first", block_start)
        return pieces.select(
            *("key", "size", "source", "epoch", "block"),
            (piece_start - block_start).alias("offset"),
            (piece_start - col("first")).alias("start"),
            (least("end", block_start + block_size) - piece_start).alias("length"),
        )


def build_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Build `SourceMix` weights by repeating `cycle` over the sources, sorted by code point with nulls last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    ranked = with_row_index(
        stored(sources).withColumn("is_null", isnull("source")),
        ["is_null", "source"],
        "place",
    )
    weight = get(
        constant(list(cycle), "array<double>"), (col("place") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def _rank(low: Column, high: Column, bits: int) -> Column:
    """Count the points in [`low`, `high`] that precede `point` in the van der Corput sequence, without sorting.

    A point comes earlier if it has a 0 at the lowest bit where the two differ. For each bit, such points are evenly spaced.
    """
    rank = lit(0)
    for bit in range(bits):
        lower_bits = col("point") % (1 << bit)
        num_earlier = shiftright(high - lower_bits, bit + 1) - shiftright(
            low - 1 - lower_bits, bit + 1
        )
        rank += getbit("point", lit(bit)) * num_earlier
    return rank


def _compute_token_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the `source_size`, `weight`, `target` and `tokens` (the rounded target) for each `source`."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights = weights.groupBy(col("source").alias("named")).agg(
        F.max("weight").cast("double").alias("given")
    )
    sources = stored(
        source_sizes.join(
            max_weights, col("source").eqNullSafe(col("named")), "left"
        ).select(
            "source",
            "source_size",
            greatest("given", lit(0.0)).alias("weight"),
            (col("source_size") * settings.max_epochs).alias("cap"),
        )
    )
    # Water-filling: sources hit their caps in order of cap / weight. Assuming all earlier sources are capped, tokens
    # per unit of weight rise while that assumption holds and fall afterwards, so the maximum is the final water level.
    weighted = sources.filter("weight > 0").withColumn(
        "fills_at", col("cap") / col("weight")
    )
    cumulative = running_totals(weighted, [], ["fills_at", "source"], ["cap", "weight"])
    budget = settings.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    tokens_per_weight = (budget - expr("cap_upto - cap")) / expr(
        "greatest(weight_total - weight_upto, 0) + weight"
    )
    water_level = cumulative.agg(F.max(tokens_per_weight)).first()[0] or 0.0
    target = least(col("cap").cast("double"), col("weight") * water_level)
    return sources.withColumns(
        {"target": target, "tokens": F.round(target).cast("long")}
    ).drop("cap")
