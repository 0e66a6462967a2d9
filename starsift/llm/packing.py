"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed-length windows.

The first pass tokenises each partition and writes every document with its offset within that partition. Prefix sums
over the partition totals then give the global offsets, which the second pass uses to slice documents into pieces.
Tokens are not shuffled, and only the final sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    struct,
    substring,
    transform,
    when,
)

from starsift.functions.expressions import column
from starsift.llm.arrays import lengths_to_offsets, iter_text_chunks
from starsift.llm.tokens import ID_TYPE, TokenEncoder
from starsift.operators.joins import join_lookup
from starsift.operators.ordering import running_totals
from starsift.runtime import make_scratch_path

SEQUENCE_TOKENS = 4096

_ID_BYTES = ID_TYPE.itemsize
_CHUNK_BYTES = 10 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one boundary record per piece, where a piece is the slice of a document that falls in one sequence.

    Columns: `doc_id`; `start`, the piece's token offset in the document; `length`; `ids`, little-endian unsigned 32-bit
    integers; `doc_tokens`; `sequence_id`; and `offset`, the piece's token offset in the sequence.

    Input order is preserved and `eos_id` is appended to each document, so a null or empty text yields only that token.
    A long text spans as many sequences as needed. Every row is packed, even if its id is null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    tokenised = _tokenize_documents(
        docs, tokenizer_path, eos_id, id_column, text_column
    )
    partition_totals = tokenised.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_offsets = running_totals(
        partition_totals, [], ["part"], ["tokens"]
    ).selectExpr("part", "tokens_upto - tokens AS part_start")
    with_offsets = join_lookup(tokenised, partition_offsets, ["part"]).withColumn(
        "first", col("part_start") + col("offset_in_part")
    )

    sequence_ids = expr(
        f"sequence(first DIV {sequence_tokens}, (first + doc_tokens - 1) DIV {sequence_tokens})"
    )
    window_start = col("sequence_id") * sequence_tokens - col("first")
    start = greatest(window_start, lit(0))
    length = least(window_start + sequence_tokens, col("doc_tokens")) - start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring(
            "ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - window_start).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assemble `pack_documents` output into `sequence_id`, `ids`, `tokens` (excluding padding) and `boundaries`.

    A short sequence is padded to `sequence_tokens`, unless its length is a power of two. Empty input returns no rows.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        array_sort(
            collect_list(struct("offset", "doc_id", "start", "length", "ids"))
        ).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(sequence_tokens)
        * _ID_BYTES
    )
    return grouped.select(
        "sequence_id",
        rpad(ids, padded_bytes.cast("int"), lit(_token_id_to_bytes(pad_id))).alias(
            "ids"
        ),
        "tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, id_column: str, text_column: str
) -> DataFrame:
    """Tokenise and materialise `docs`, so totals and slices see the same partitions even if tasks are retried."""
    spark = docs.sparkSession
    # Workers reuse a broadcast value across tasks, which also preserves the encoder and its word cache.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    eos_bytes, separator = (
        pa.scalar(value, pa.large_binary())
        for value in (_token_id_to_bytes(eos_id), b"")
    )

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TokenEncoder(broadcast.value["definition"])
        next_offset = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids = pc.binary_join_element_wise(
                    broadcast.value["encoder"].encode(texts), eos_bytes, separator
                )
                token_counts = pc.binary_length(ids).to_numpy() // _ID_BYTES
                offsets = next_offset + lengths_to_offsets(token_counts)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(texts)],
                        "ids": ids.cast(pa.binary()),
                        "doc_tokens": token_counts,
                        "part": np.full(len(texts), TaskContext.get().partitionId()),
                        "offset_in_part": offsets[:-1],
                    }
                )
                doc_ids = doc_ids[len(texts) :]
                next_offset = offsets[-1]

    texts = docs.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    schema = f"doc_id {texts.dtypes[0][1]}, ids binary, doc_tokens long, part long, offset_in_part long"
    path = make_scratch_path(spark, "tokens")
    texts.mapInArrow(tokenise, schema).write.parquet(path, compression="zstd")
    return spark.read.schema(schema).parquet(path)


def _token_id_to_bytes(token_id: int) -> bytes:
    return np.array(token_id, ID_TYPE).tobytes()
