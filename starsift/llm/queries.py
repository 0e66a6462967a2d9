"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents`, `labels`, `pages` and `embeddings`. Where a result can be expressed in SQL, a
constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starsift.llm.extraction import extract_main_text
from starsift.llm.jaccard import cluster_by_jaccard
from starsift.llm.line_dedup import delete_repeated_runs
from starsift.llm.mixing import SourceMix, build_cyclic_weights
from starsift.llm.packing import pack_documents
from starsift.llm.toxicity_training import fit_chain
from starsift.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from starsift.llm.va_file import VaIndex, quantize_vectors
from starsift.runtime import create_local_df
from starsift.sources.tables import load

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# Categories of unwanted text in classifier chain order, and the subset that causes a document to be rejected.
CATEGORIES = ("junk", "toxic")
REJECTING_CATEGORIES = ("toxic",)
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table with one column per entry in `CATEGORIES`, deriving `junk` as `1 - quality`."""
    return load(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4,096-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        load(spark, data_dir, "documents"), tokenizer_path(), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents, then score all documents and flag those rejected as toxic."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    chain = fit_chain(docs, read_category_labels(spark, data_dir), CATEGORIES)
    return chain.score(docs, REJECTING_CATEGORIES).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard similarity of at least 0.8 on five-word shingles."""
    return cluster_by_jaccard(load(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the most specific matching rule, and whether the page is allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        load(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located AS page
LEFT JOIN rules ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by integer inner product for each embedding whose id is divisible by 20."""
    vectors = quantize_vectors(load(spark, data_dir, "embeddings"), scale=64)
    return VaIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of 3 lines or 50 words from each document, and report what was removed."""
    return delete_repeated_runs(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix whose source weights cycle through 5, 2, 1."""
    docs = load(spark, data_dir, "documents")
    return SourceMix(docs, build_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)).usage()


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, the page it was compared with, and counts of removed lines."""
    extracted = extract_main_text(
        load(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_id",
        "shared_lines",
        "furniture_lines",
    )
