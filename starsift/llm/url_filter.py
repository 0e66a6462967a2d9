"""Allow or block URLs using an arbitrarily large list of host and path rules.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. Expressions are
equi-joined to rules on a prefix of their SHA-256 digests, candidates are verified against the full digest, and the
longest matching rule determines the verdict.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    left,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from starsift.functions.expressions import column, constant
from starsift.llm.frames import pack_row, salted_join, stored, unpack_row
from starsift.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    url_column: str = "url",
) -> DataFrame:
    """Add the URL's `host` and `path`, the matching `rule` (if any) and the `verdict` to every row of `pages`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to block.
    URLs that match no rule, including null, empty and malformed ones, get the `default` verdict.

    URLs are matched without truncation. Duplicate rows get the same verdict, the four output columns overwrite existing
    columns with the same names, and either input may be empty. A rule with a null path matches every path. Rules
    without a host or a verdict are ignored, and any other verdict value raises an error.
    """
    rules = stored(_prepare_rules(rules))
    rules_by_prefix = rules.groupBy(
        substring("digest", 1, prefix_bytes).alias("prefix")
    ).agg(collect_list(struct("digest", "precedence")).alias("listed"))
    url = column(url_column)
    parsed_df = pack_row(pages, host=url_host(url), path=url_path(url)).withColumn(
        "address", _digest("host", "path")
    )
    url_counts = stored(parsed_df.groupBy("address", "host", "path").count())

    expressions = _hash_url_expressions(url_counts, rules).withColumn(
        "prefix", substring("digest", 1, prefix_bytes)
    )
    candidates = join_lookup(expressions, rules_by_prefix, ["prefix"]).withColumn(
        "rule", explode("listed")
    )
    matches = candidates.filter(col("digest") == col("rule.digest"))
    best_matches = matches.groupBy("address").agg(
        F.max("rule.precedence").alias("winner")
    )
    return unpack_row(
        salted_join(parsed_df, best_matches, "address", "left", sizes=url_counts),
        {
            "host": col("host"),
            "path": col("path"),
            "rule": col("winner.rule"),
            "verdict": coalesce("winner.verdict", lit(default)),
        },
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate rules, adding a `digest` and a sortable `precedence` struct (highest wins)."""
    error_message = concat(
        lit(f"A rule's verdict must be {ALLOW} or {BLOCK}, not "), "verdict"
    )
    normalized_df = rules.filter(
        (col("host") != "") & col("verdict").isNotNull()
    ).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
        .otherwise(raise_error(error_message))
        .alias("said"),
    )
    rule = concat("host", "path")
    # "block" sorts after "allow", so it wins ties.
    precedence = struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    deduped_df = normalized_df.groupBy("host", "path").agg(
        F.max("said").alias("verdict")
    )
    return deduped_df.select(
        "host",
        "path",
        _digest("host", "path").alias("digest"),
        precedence.alias("precedence"),
    )


def _hash_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the digests of each URL's host-suffix and path-prefix combinations.

    Only host label counts and path lengths that occur in the rules are generated. This misses no matches and bounds
    the expansion of a URL by the longest rule.
    """
    is_directory = col("path").endswith("/")
    rule_lengths = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(when(is_directory, F.length("path"))),
        collect_set(when(~is_directory, F.length("path"))),
    ).first()
    label_counts, directory_lengths, other_lengths = (
        constant(sorted(lengths), "array<int>") for lengths in rule_lengths
    )
    suffixes = transform(
        label_counts, lambda n: call_function("substring_index", "host", lit("."), -n)
    )
    prefix_lengths = array_union(
        F.filter(directory_lengths, lambda length: substring("path", length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length("path")),
    )
    exploded_df = urls.withColumn("cut", explode(prefix_lengths)).withColumn(
        "suffix", explode(array_distinct(suffixes))
    )
    return exploded_df.select(
        "address", _digest("suffix", left("path", "cut")).alias("digest")
    )


def _digest(host: Column | str, path: Column | str) -> Column:
    # "?" is a safe delimiter because neither the host nor the path of a URL can contain it.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
