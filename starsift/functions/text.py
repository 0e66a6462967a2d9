"""Text length, normalization and tokenization. Null is treated as an empty string unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    is_valid_utf8,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

from starsift.functions.expressions import column

# Unicode whitespace as a regex and as a character set. The set excludes four separator control characters that
# Python's `str.isspace` also matches.
_WHITESPACE_PATTERN = r"(?U)\s"
_WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
_ASCII_OR_WORD_PATTERN = r"[\x00-\x7F\p{L}\p{N}]+"
# Long enough to hold any number, date or boolean cast to a string.
_KEY_PREFIX_LENGTH = 42


def null_to_empty(text: Column | str) -> Column:
    return coalesce(column(text), lit(""))


def fill_text(value: Column | str, placeholder: str) -> Column:
    """Cast a value to a string, replacing null with `placeholder`."""
    return coalesce(column(value).cast("string"), lit(placeholder))


def concat_title_body(title: Column | str, body: Column | str) -> Column:
    return concat(null_to_empty(title), lit(" "), null_to_empty(body))


def char_count(text: Column | str) -> Column:
    return length(null_to_empty(text))


def word_count(text: Column | str) -> Column:
    """Count words delimited by Unicode whitespace."""
    return size(array_remove(split(null_to_empty(text), _WHITESPACE_PATTERN), ""))


def folded(text: Column | str) -> Column:
    """Trim and lowercase text so that spelling variants of a name compare equal. Nulls are preserved."""
    return lower(btrim(column(text), lit(_WHITESPACE_CHARS)))


def words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric words, in order."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(_WORD_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores, in order."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(_TOKEN_PATTERN), 0)


def normalize_separators(text: Column | str) -> Column:
    """Lowercase text and replace non-ASCII characters other than letters and digits with a space.

    This allows `tokens` to be identified from the raw bytes of the result.
    """
    value = null_to_empty(text)
    normalized = array_join(
        regexp_extract_all(lower(value), lit(_ASCII_OR_WORD_PATTERN), 0), " "
    )
    return when(
        (octet_length(value) == length(value)) & is_valid_utf8(value), lower(value)
    ).otherwise(normalized)


def append_bigrams(unigrams: Column) -> Column:
    """Append space-joined bigrams to an array of tokens."""
    next_tokens = F.slice(unigrams, 2, size(unigrams))
    return concat(
        unigrams,
        transform(next_tokens, lambda token, i: concat(unigrams[i], lit(" "), token)),
    )


def short_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest. Nulls are preserved."""
    return substring(unhex(sha2(column(text), 256)), 1, 16)


def compact_group_key(text: Column | str) -> tuple[Column, Column]:
    """Build a compact grouping key from the text's prefix and, only if truncated, 16 bytes of its SHA-256 digest.

    Keys preserve the sort order of texts whose prefixes differ. Nulls are preserved.
    """
    value = column(text)
    prefix = left(value, lit(_KEY_PREFIX_LENGTH))
    return prefix, when(octet_length(value) > octet_length(prefix), short_digest(value))
