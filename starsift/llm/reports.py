"""Summarise operator output as counts and digests that can be used to compare two runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.text import null_to_empty
from starsift.llm.chat import ChatTemplate, extract_loss_texts
from starsift.llm.folds import sha256_by_group
from starsift.llm.frames import salted_join
from starsift.llm.neighbours import with_neighbours
from starsift.llm.sketches import BottomKSketcher, to_hex
from starsift.llm.trie import build_prefix_trie
from starsift.runtime import checkpoint


def build_capture_report(records: DataFrame, page_id: Column) -> DataFrame:
    """Return the page id, record type, payload size and payload digest of each capture from `read_warc`.

    A revisit record reports the size and digest of the response it `refers_to`.
    """
    captures = checkpoint(
        records.filter("record_type != 'warcinfo'").select(
            page_id.alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("response_id"),
        )
    )
    responses = captures.filter("record_type = 'response'").withColumnRenamed(
        "page_id", "response_page"
    )
    resolved = salted_join(
        captures.select("page_id", "record_type", "response_id"),
        responses.drop("record_type"),
        "response_id",
        "left",
    )
    refers_to = when(col("record_type") == "revisit", col("response_page"))
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


# DuckDB query for the expected output of `build_capture_report` on an archive of the `pages` table.
CAPTURE_REPORT_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""


def build_chat_report(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return digests of the re-parsed turns and the text under the loss mask for each `format_chats` conversation.

    Single-part conversations are hashed without a shuffle. The built-in `sha2` cannot hash incrementally across parts,
    so any multi-part conversations are streamed through `sha256_by_group`.
    """
    text = col("text")
    parsed = formatted.withColumns(
        {
            "turns": template.parse(text),
            "loss": concat_ws(
                "", extract_loss_texts(template, text, col("loss_bytes"))
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    hash_inputs = {"turns_sha256": concat_ws("", lines), "loss_sha256": col("loss")}
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length(text),
    }
    counts["escaped_turns"] = col("escaped_turns")

    unsplit_reports = parsed.filter("is_whole").withColumns(
        counts | {name: sha2(value, 256) for name, value in hash_inputs.items()}
    )
    parts = parsed.filter("NOT is_whole").withColumn("group", struct("conv_id"))
    split_reports = parts.groupBy("group", "conv_id").agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    for name, value in hash_inputs.items():
        split_reports = split_reports.join(
            sha256_by_group(parts.withColumn("piece", value), "part", "").toDF(
                "group", name
            ),
            "group",
        )
    columns = [
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "escaped_turns",
    ]
    return unsplit_reports.select(*columns).union(split_reports.select(*columns))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each `doc_id`, its `text`, and the text of the next smaller id as `next_text`. Texts are shuffled once.

    The smallest id wraps around to the largest. A null text is treated as empty, and a null id as the smallest.
    """
    key = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    keyed = docs.select(
        "doc_id",
        key.alias("key"),
        null_to_empty("text").alias("text"),
        xxhash64("text").alias("rank"),
    )
    return with_neighbours(keyed, col("text")).selectExpr(
        "doc_id", "own AS text", "previous AS next_text"
    )


def build_fingerprint_report(
    edited: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Compare the fingerprint of `text` with those of `edited_text` and `next_text` (from `with_next_text`).

    The input is already sorted, so each text is sketched once and no sketches are shuffled.
    """
    sketches = {
        "pair": sketcher.sketch_pair("text", "next_text"),
        "edited_sketch": sketcher.sketch("edited_text"),
    }
    text_sketch, edited_sketch, next_sketch = map(
        col, ("pair.own", "edited_sketch", "pair.neighbour")
    )
    return edited.withColumns(sketches).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        to_hex(text_sketch).alias("fingerprint"),
        to_hex(edited_sketch).alias("edited_fingerprint"),
        sketcher.resemblance(text_sketch, edited_sketch).alias("near_edited"),
        sketcher.resemblance(text_sketch, next_sketch).alias("near_next"),
        sketcher.containment(text_sketch, edited_sketch).alias("contained_in_edited"),
        sketcher.distinct_shingles(text_sketch).alias("distinct_shingles"),
    )


def build_trie_report(paths: DataFrame) -> DataFrame:
    """Return one row per node of the prefix trie over `build_conversation_paths` output.

    Each row has the node's conversation count, its subtree statistics and a digest of the conversations ending there.
    """
    return (
        build_prefix_trie(paths)
        .with_end_digests()
        .select(
            *(
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
                "n_leaves",
                "saved_tokens",
                "ends_sha256",
            ),
            *("enter", "exit"),
        )
    )
