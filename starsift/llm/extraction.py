"""Extract the main text of web pages by comparing each page with its nearest neighbour by URL.

1. Each page is parsed into text lines. Only these are shuffled, not the HTML, and only once.
2. The pages of a host are sorted by path. Of a page's two neighbours, the one that shares more leading path segments
   becomes its comparison partner, unless it shows the same article.
3. The lines of both pages are aligned by longest common subsequence. Aligned lines are site template and are removed.
4. Adverts, teasers and comments vary between pages, so comparison cannot detect them. They are removed where the markup
   identifies them, as is anything outside a marked-up article that contains most of the remaining text.

Two articles may quote the same sentence, so the paragraphs of a marked-up article are exempt from step 3.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    expr,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starsift.functions.expressions import column
from starsift.functions.text import null_to_empty
from starsift.llm.alignment import lcs_mask_column
from starsift.llm.frames import bind_once, unpack_row
from starsift.llm.html_lines import LineKind, parse_page
from starsift.llm.neighbours import with_neighbours

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = (r"utm_\w+", "fbclid", "gclid", "ref")


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return every row of `pages` with its HTML replaced by `text`: the retained lines in order, blank-line separated.

    Also adds `partner_id`, null if there is no comparison partner; `shared_lines`, the number of lines removed because
    the partner also has them; and `furniture_lines`, the number then removed as boilerplate based on their markup.
    Existing columns with these names are overwritten.

    Null HTML yields empty text, and long pages are never truncated. URL normalisation drops the scheme, fragment and
    tracking parameters. Pages with the same normalised URL, including duplicate rows, are not compared with each other;
    the one with the smallest id serves as their neighbours' partner. A page whose URL is null, has no host or is the
    only one for its host is cleaned using its markup alone. Empty input yields an empty result.
    """
    passthrough_row = struct(
        *(column(name) for name in pages.columns if name != html_column)
    )
    keyed_df = pages.select(
        passthrough_row,
        column(id_column),
        _normalize_url(url_column),
        null_to_empty(html_column),
    )
    line_hashes = transform("page.texts", lambda text: xxhash64(text))
    page_summary = struct("id", "key", "page.headline", line_hashes.alias("hashes"))
    neighbours_df = with_neighbours(
        keyed_df.toDF("row", "id", "key", "html"), page_summary, _parse_pages
    )

    is_next_nearer = _count_common_segments(col("next")) > _count_common_segments(
        col("previous")
    )
    nearest_first = when(is_next_nearer, array("next", "previous")).otherwise(
        array("previous", "next")
    )
    lines = expr(
        "zip_with(page.texts, page.kinds, (text, kind) -> struct(kind, octet_length(text) AS size))"
    )
    candidates_df = neighbours_df.withColumns(
        {"offers": F.filter(nearest_first, _is_same_host_page), "lines": lines}
    )
    candidates = (get("offers", index) for index in range(2))
    aligned_candidates = array(
        *(
            candidate.withField(
                "shared", lcs_mask_column(col("own.hashes"), candidate.hashes)
            )
            for candidate in candidates
        )
    )
    paired_df = candidates_df.withColumn(
        "partner", get(F.filter(aligned_candidates, _is_different_article), 0)
    )

    def is_template(line: Column, index: Column) -> Column:
        return coalesce(col("partner.shared")[index], lit(False)) & (
            line.kind != LineKind.ARTICLE_PROSE.value
        )

    indexed_lines = transform(
        "lines", lambda line, index: line.withField("number", index)
    )
    stripped_df = paired_df.withColumn(
        "left", F.filter(indexed_lines, lambda line, index: ~is_template(line, index))
    )
    article_bytes = _size(
        col("left"), lambda line, _: line.kind >= LineKind.IN_ARTICLE.value
    )
    undeclared_bytes = _size(
        col("left"), lambda line, _: line.kind == LineKind.UNDECLARED.value
    )
    min_kind = when(
        article_bytes > undeclared_bytes, LineKind.HEADLINE.value
    ).otherwise(LineKind.UNDECLARED.value)
    content_lines = bind_once(
        min_kind,
        lambda threshold: F.filter("left", lambda line: line.kind >= threshold),
    )
    return unpack_row(
        stripped_df.withColumn("kept", content_lines),
        {
            "text": concat_ws(
                "\n\n", transform("kept", lambda line: col("page.texts")[line.number])
            ),
            "partner_id": col("partner.id"),
            "shared_lines": size("lines") - size("left"),
            "furniture_lines": size("left") - size("kept"),
        },
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace `html` with the `page` struct from `parse_page`, and add `rank` to order pages with the same URL."""
    page_type = pa.struct(
        {
            "texts": pa.list_(pa.string()),
            "kinds": pa.list_(pa.int8()),
            "headline": pa.string(),
        }
    )

    @arrow_udf("struct<texts: array<string>, kinds: array<tinyint>, headline: string>")
    def parse_html_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [tuple(parse_page(html.as_py())) for html in html_batch], page_type
        )

    parsed_df = pages.withColumn("page", parse_html_udf(make_valid_utf8("html"))).drop(
        "html"
    )
    return parsed_df.withColumn("rank", expr("struct(isnull(id), id, xxhash64(page))"))


def _normalize_url(url_column: str) -> Column:
    """Return the URL as `host/path?query`, with the host lower-cased and tracking parameters removed."""
    url = make_valid_utf8(null_to_empty(url_column))
    host, path_and_query = (
        regexp_extract(url, r"://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    without_tracking = regexp_replace(
        path_and_query, rf"(?<=[?&])(?:{'|'.join(TRACKING_PARAMETERS)})=[^&]*&?", ""
    )
    return concat(lower(host), lit("/"), rtrim(without_tracking, lit("/?&")))


def _count_common_segments(neighbour: Column) -> Column:
    """Return one plus the number of leading URL segments, including the host, shared by the page and `neighbour`."""
    return array_position(
        zip_with(split("key", "/"), split(neighbour.key, "/"), equal_null), False
    )


def _is_same_host_page(neighbour: Column) -> Column:
    return (_count_common_segments(neighbour) > 1) & ~col("key").startswith("/")


def _is_different_article(offer: Column) -> Column:
    """Return false if the candidate `offer` has all the page's text, or the same headline and mostly the same text."""
    total_bytes = _size(
        col("lines"), lambda line, _: line.kind != LineKind.FURNITURE.value
    )
    unique_bytes = _size(
        col("lines"),
        lambda line, index: (line.kind != LineKind.FURNITURE.value)
        & ~offer.shared[index],
    )
    has_same_headline = (offer.headline == col("page.headline")) & (
        offer.headline != ""
    )
    return offer.isNotNull() & (
        2 * unique_bytes > when(has_same_headline, total_bytes).otherwise(0)
    )


def _size(lines: Column, predicate: Callable[[Column, Column], Column]) -> Column:
    return aggregate(
        F.filter(lines, predicate),
        lit(0).cast("long"),
        lambda acc, line: acc + line["size"],
    )
