"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`: the session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, including any extra columns regardless of their names. Any column may
contain nulls, texts of any length are processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starsift.llm import queries as production
from starsift.llm.frames import pack_row, unpack_row
from starsift.llm.jaccard import drop_near_duplicates
from starsift.llm.line_dedup import delete_repeated_runs
from starsift.llm.mixing import SourceMix, build_cyclic_weights
from starsift.llm.packing import pack_documents
from starsift.llm.toxicity_training import fit_chain
from starsift.runtime import make_scratch_path
from starsift.sources.tables import load


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a classifier chain fitted on the `labels` table in `sf_dir`.

    Null text is treated as empty, and duplicate rows get the same prediction. If there are no labels, all documents
    are kept.
    """
    chain = fit_chain(
        docs, production.read_category_labels(spark, sf_dir), production.CATEGORIES
    )
    return chain.drop_rejected(docs, production.REJECTING_CATEGORIES)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated runs of lines, update `n_chars`, and drop documents that become blank as a result.

    The occurrence with the smallest id is kept (nulls last). Texts that were already null or empty are kept, and
    duplicate rows are treated identically.
    """
    cleaned = delete_repeated_runs(
        pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_unchanged = col("deleted_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unpack_row(
        cleaned.filter(is_unchanged | col("text").rlike(r"\S")),
        {"text": col("text"), "n_chars": n_chars},
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Line deduplication has already removed the lines that near-duplicates share with their originals. To catch the
    leftover fragments, documents that lost lines are also compared using their original text from `documents`.
    Null ids sort last. Duplicate rows form one group, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, originals=load(spark, sf_dir, "documents"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and interleave documents to match each source's target weight.

    Upsampled copies keep their id. The null source sorts last, duplicate input rows count once, and documents with no
    words are dropped.
    """
    return SourceMix(
        docs, build_cyclic_weights(docs, production.SOURCE_WEIGHT_CYCLE)
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split its token ids into segments of 4,096-token sequences.

    Every row is packed, including duplicates. Null or empty text produces only the end-of-document token.
    """
    return pack_documents(
        docs, production.tokenizer_path(), production.END_OF_DOCUMENT_ID
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each output in the shared scratch directory."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
