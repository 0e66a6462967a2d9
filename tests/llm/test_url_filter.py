import random
import re
from collections import Counter

import pytest

from starsift.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from starsift.llm.url_filter import apply_url_rules
from starsift.runtime import create_local_df
from tests.llm.corpus import run_duckdb_query
from tests.support import LARGE_SCALE_CONF, assert_same_rows, data_dir, settings

RULE_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules=URL_RULES, **options):
    """Apply `rules` to a DataFrame built from `urls`. All URLs and rules used here are synthetic."""
    pages_df = create_local_df(
        spark, [(url,) for url in urls], "url string"
    ).selectExpr("*", "1 AS verdict", "2 AS address")
    return apply_url_rules(
        pages_df, create_local_df(spark, rules, RULE_SCHEMA), **options
    )


def brute_force_match_rule(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (best_rule[0] + best_rule[1], best_rule[2]) if best_rule else (None, "allow")


def test_parses_and_matches_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/fr/" + "x/" * 50_000
    expected = {
        "HTTP://WWW.Example.COM/en/x?q=/#f": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://shop.example.com/en/": (
            "shop.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "x?y=://net/es/\nz://com/": ("net", "/es/\nz://com/", "net/es/", "block"),
        f"ftp://{long_host}{long_path}": (long_host, long_path, "net/fr/", "block"),
        **dict.fromkeys(["example.net/es/", "", None], ("", "", None, "allow")),
    }
    result_df = run_url_filter(spark, [*expected] * 2)
    assert result_df.columns == ["url", "verdict", "address", "host", "path", "rule"]
    actual = Counter(
        (row.url, (row.host, row.path, row.rule, row.verdict))
        for row in result_df.collect()
    )
    assert actual == Counter([*expected.items()] * 2)


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_CONF])
def test_hash_prefix_collisions_do_not_affect_verdicts(spark, limits):
    rng = random.Random(12)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(["/", *rng.choices(["x", "y", "/", "é"], k=rng.randrange(6))])[
            : rng.randrange(7)
        ]

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(1000)] + [
        "http://a.b/x/"
    ] * 500
    with settings(spark, limits):
        actual = (
            run_url_filter(spark, urls, rules, prefix_bytes=1)
            .select("url", "rule", "verdict")
            .collect()
        )
    assert Counter(map(tuple, actual)) == Counter(
        (url, *brute_force_match_rule(url, rules)) for url in urls
    )


def test_handles_empty_inputs_and_malformed_rules(spark):
    assert run_url_filter(spark, []).count() == 0
    assert (
        run_url_filter(spark, ["http://a/"], [], default="block").first().verdict
        == "block"
    )
    rules = [(None, "/", "allow"), ("a", "/", None), ("A", None, "block")]
    assert run_url_filter(spark, ["http://a/"], rules).select(
        "rule", "verdict"
    ).first() == ("a", "block")
    with pytest.raises(Exception, match="not maybe"):
        run_url_filter(spark, ["http://a/"], [("a", "/", "maybe")])


def test_url_verdicts_match_reference_sql_on_sample_data(spark):
    data_path = data_dir("sf0.01")
    assert_same_rows(
        url_verdicts(spark, data_path),
        run_duckdb_query(URL_VERDICTS_SQL, data_path, "pages"),
    )
