"""URL parsing and index key extraction for rule matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    concat,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
)

# Fallback index key for rules with no complete token or alphanumeric trigram. Every address has this key.
MATCH_ALL_KEY = ""

# Captures host, path and query. The host includes any port or username.
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`. Never null."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and the next `?` or `#`, without normalizing it. Never null."""
    return _extract_url_part(url, 2)


def extract_address(url: Column) -> Column:
    """Concatenate host, path and query, dropping the scheme and fragment as neither identifies a page."""
    return concat(extract_host(url), extract_path(url), _extract_url_part(url, 3))


def address_keys(address: Column, include_trigrams: bool) -> Column:
    """Return the distinct index keys: alphanumeric tokens, `MATCH_ALL_KEY` and, optionally, trigrams."""
    normalized = lower(regexp_replace(address, "[^A-Za-z0-9]++", " "))
    tokens = array_append(split(normalized, " "), MATCH_ALL_KEY)
    return array_distinct(
        concat(tokens, trigram_keys(normalized)) if include_trigrams else tokens
    )


def trigram_keys(lowercase_text: Column) -> Column:
    """Extract alphanumeric trigrams, prefixed with `*` to distinguish them from three-character tokens."""
    trigrams = regexp_extract_all(lowercase_text, lit("(?=([a-z0-9]{3}))"))
    return transform(trigrams, lambda trigram: concat(lit("*"), trigram))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return nvl(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))
