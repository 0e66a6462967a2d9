"""Tests for main text extraction. Pages built here are synthetic, and some are deliberately malformed."""

import html
import random
import re
import time

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starsift.llm.alignment import compute_lcs_mask
from starsift.llm.extraction import extract_main_text
from starsift.llm.html_lines import LineKind, parse_page
from starsift.llm.neighbours import with_neighbours
from starsift.llm.queries import main_texts
from starsift.runtime import create_local_df
from tests.llm.corpus import read_table_rows
from tests.support import data_dir, get_physical_plan, settings


def run_extraction(spark, rows) -> list:
    pages_df = create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    conflicting_cols_df = pages_df.selectExpr(
        "*", *(f"'own' AS {name}" for name in ("key", "row", "page", "text"))
    )
    return extract_main_text(conflicting_cols_df).orderBy("page_id").collect()


def plain(*lines: str, title: str = "") -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"<title>{title}</title>" + "".join(f"<div>{line}</div>" for line in lines)


def get_non_boilerplate_texts(page: str) -> list[str]:
    return [
        text for text, kind in zip(*parse_page(page)[:2]) if kind != LineKind.FURNITURE
    ]


def test_page_comparison_alone_removes_template_per_host_and_section(spark):
    rows, expected = [], []
    for site in ("a.example/blog", "a.example/shop", "b.example/blog"):
        for page_num in range(12):
            content = [
                f"Story {page_num} of {site}",
                f"More about {page_num}, {len(rows)}.",
            ]
            page = plain(
                f"Menu of {site}",
                content[0],
                f"Advert of {site}",
                content[1],
                "Legal",
                title=content[0],
            )
            rows.append((len(rows), f"https://{site}/{page_num}", page))
            expected.append("\n\n".join(content))
    actual = run_extraction(spark, rows)
    assert [row.text for row in actual] == expected
    assert all(
        row.partner_id // 12 == row.page_id // 12 and row.partner_id != row.page_id
        for row in actual
    )
    assert {
        (row.shared_lines, row.furniture_lines, row.key, row.page) for row in actual
    } == {(3, 0, "own", "own")}


def test_does_not_pair_duplicate_pages_and_keeps_shared_quotes_in_article_tags(spark):
    story = [
        "A long first paragraph of the story.",
        "A long second paragraph of the story.",
    ]
    article_template = (
        "<article><p>Own {}.</p><p>Quoted.</p><div>Print this</div></article>"
    )
    rows = [
        (1, "http://a.example/x/1", plain("Menu", *story, title="Story")),
        (
            2,
            "https://A.example/x/1/?utm_source=feed#top",
            plain("Menu", *story, title="Story"),
        ),
        (
            3,
            "http://a.example/x/1/print",
            plain("Menu", *story, "Updated.", title="Story"),
        ),
        (4, "http://a.example/y", plain("Menu", "Something else.", title="Else")),
        (5, "http://b.example/?id=5", article_template.format(5)),
        (6, "http://b.example/?id=6", article_template.format(6)),
        (7, "http://a.example/w", plain("Menu", "An earlier story.", title="Earlier")),
    ]
    actual = run_extraction(spark, rows)
    assert [row.text.split("\n\n") for row in actual[:4]] == [
        story,
        story,
        [*story, "Updated."],
        ["Something else."],
    ]
    assert [row.text for row in actual[4:6]] == [
        "Own 5.\n\nQuoted.",
        "Own 6.\n\nQuoted.",
    ]
    assert [row.partner_id for row in actual] == [7, 7, 4, 3, 6, 5, 1]


def test_removes_page_specific_boilerplate_by_markup(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p {}</style><script>"</p>" < 1</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div>
        <ul><li><a href="/">Home</a><li><a href=/about/>About</a></ul><div>Today's teaser</div>
        <main><article><header><h1>Fish &amp; chips</h1></header>
        <p>One<br>line,   <b>bo</b>ld&nbsp;&#233; <span class="comment">and</span> <a href="#">linked</a> &amp;lt;.
        <div class="ad-slot">Buy</div><h2 id="market-share">Share</h2><p hidden>Unseen</p><!-- <p>note</p> -->
        <p title="a > b">1 < 2<button>Like</button><br> <br>Next<footer>Tags</footer></article>
        <section id="comments"><article><p>First!</p></article></section><form><p>Your name</p></form></main>
        <aside><p>Elsewhere</p></aside><div role="contentinfo">Legal</div>"""
    (row,) = run_extraction(spark, [(1, "http://a.example/", page)])
    assert row.text.split("\n\n") == [
        "Fish & chips",
        "One line, bold é and linked &lt;.",
        "Share",
        "1 < 2",
        "Next",
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<form><div class='with-sidebar'><h1>Head</h1><p>Body</p><div class=sidebar>Side</div></div></form>",
        "<nav><a href=/>Unclosed<main><h1>Head</h1><p>Body",
        "<ul><li class=ad>Buy<li>Head</ul><p class=notice>Note<p>Body</b></div>",
        "<h1>Head</h1><p>Body</p><div id=comments><article><p>A comment that is longer than the text.</article></div>",
        "<svg><title/><text>Icon</text></svg><SCRIPT>x</SCRIPT >Head<hr>Body<![foo[ x ]]><a href='",
    ],
)
def test_keeps_content_despite_wrappers_and_unclosed_tags(page):
    assert get_non_boilerplate_texts(page) == ["Head", "Body"]


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<!--", "</", "<div>", "<b x='", "<script ", "<form><h1>", "</i>", "9"],
)
def test_parses_adversarial_markup_in_linear_time(piece):
    start_time = time.process_time()
    assert parse_page("<p>Text</p>&#" + piece * 50_000).texts[0] == "Text"
    assert time.process_time() - start_time < 5


def test_handles_nulls_duplicates_unpaired_pages_long_pages_and_empty_input(spark):
    lines = [f"Line {i}" for i in range(30_000)]
    rows = [
        (1, None, plain("Same", "One")),
        (2, "no url", plain("Same", "Two")),
        (3, "http://a.example/3", None),
    ]
    rows += [(4, "http://b.example/4", plain("Menu", *lines))] * 2
    rows += [(None, "http://b.example/5", plain("Menu", "Five"))]
    rows += [
        (6, "http://c.example/", plain("Menu", "Six")),
        (7, "http://a.example/7", ""),
    ]
    long_text = "\n\n".join(lines)
    expected = [
        "Five",
        "Same\n\nOne",
        "Same\n\nTwo",
        "",
        long_text,
        long_text,
        "Menu\n\nSix",
        "",
    ]
    assert [row.text for row in run_extraction(spark, rows)] == expected
    assert run_extraction(spark, []) == []


@pytest.mark.parametrize(
    ("pairs_per_item", "strip_items"), [(100, 8192), (8, 8192), (1, 8192), (1, 3)]
)
def test_lcs_mask_selects_a_longest_common_subsequence(
    monkeypatch, pairs_per_item, strip_items
):
    monkeypatch.setattr("starsift.llm.alignment._PAIRS_PER_ITEM", pairs_per_item)
    monkeypatch.setattr("starsift.llm.alignment._STRIP_ITEMS", strip_items)
    rng = random.Random(2)
    for _ in range(400):
        left, right = (
            rng.choices(range(rng.randint(1, 8)), k=rng.randrange(25)) for _ in range(2)
        )
        lengths = [0] * (len(right) + 1)
        for item in left:
            prev_lengths = lengths[:]
            for j, right_item in enumerate(right):
                lengths[j + 1] = (
                    prev_lengths[j] + 1
                    if item == right_item
                    else max(lengths[j], prev_lengths[j + 1])
                )
        subsequence, right_iter = [
            item for item, in_lcs in zip(left, compute_lcs_mask(left, right)) if in_lcs
        ], iter(right)
        assert len(subsequence) == lengths[-1]
        assert all(item in right_iter for item in subsequence)


def test_lcs_mask_is_fast_on_long_pages_with_moved_or_repeated_lines():
    lines = list(range(200_000))
    start_time = time.process_time()
    assert (
        compute_lcs_mask(lines, lines[50_000:] + lines[:50_000])
        == [False] * 50_000 + [True] * 150_000
    )
    assert sum(compute_lcs_mask(lines, lines[::-1])) == 1
    assert (
        sum(compute_lcs_mask([0, 1, 2] * 10_000, [2, 1, 0] * 10_000)) == 2 * 10_000 - 1
    )
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("tasks", [8, 41])
def test_with_neighbours_is_independent_of_partitioning_and_spreads_skewed_keys(
    spark, tasks
):
    keys = [*range(0, 3000, 3), *[0] * 300, *[1500] * 900, *[2997] * 300]
    distinct_keys = sorted(set(keys))
    df = create_local_df(
        spark, list(zip(keys, range(len(keys)))), "key long, rank long"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        actual = (
            with_neighbours(df, col("rank"))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.rank for row in actual) == list(range(len(keys)))
    assert all(
        (row.previous, row.next)
        == ((row.key // 3 - 1) % 1000, (row.key // 3 + 1) % 1000)
        for row in actual
    )
    assert (
        len({row.task for row in actual if row.key == distinct_keys[500]}) >= tasks // 4
    )


def test_extracts_exact_articles_from_sample_pages_with_one_shuffle_of_lines(spark):
    expected = {}
    for page in read_table_rows(data_dir("sf0.1"), "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in article.split("<p>")
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    result_df = main_texts(spark, data_dir("sf0.1"))
    assert len(re.findall(r"Exchange \w+\(.*_range", get_physical_plan(result_df))) == 1
    assert {row.page_id: row[1:4] for row in result_df.collect()} == expected
