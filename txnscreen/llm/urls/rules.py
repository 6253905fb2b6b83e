"""URL rules and their compilation to regular expressions and index keys.

A rules table has the columns `kind`, `rule` and `verdict` (allow or block). There are two kinds of rule:

- A `site` rule, such as `example.org/es/`, matches its host and all subdomains, with a case-sensitive prefix
  match on the path. Without a slash, it matches every path.
- A `pattern` matches anywhere in the host, path and query, ignoring case. As in ad-blocking lists, `*` matches
  any text and `^` matches a separator or the end. `||` anchors the pattern to the start of a host label, and
  `|` to the start or end of the address.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    when,
)

from txnscreen.llm.urls.addresses import MATCH_ALL_KEY, ascii_lower, trigram_keys

SITE, PATTERN = "site", "pattern"
ALLOW, BLOCK = "allow", "block"

# Patterns for pages that rarely contain useful training text, with allowlisted exceptions.
STANDARD_PATTERNS = {
    # Login, shopping and admin pages.
    "/login^": BLOCK,
    "/signup^": BLOCK,
    "/wp-admin^": BLOCK,
    "/wp-login.php^": BLOCK,
    "/cart^": BLOCK,
    "/checkout^": BLOCK,
    "^add-to-cart=": BLOCK,
    "/docs/*/login^": ALLOW,
    "/help/*/checkout^": ALLOW,
    # Dynamically generated pages that produce unbounded duplicate content.
    "/search?": BLOCK,
    "/tag/*/page/": BLOCK,
    "/calendar/*^month=": BLOCK,
    "^replytocom=": BLOCK,
    "^action=edit^": BLOCK,
    "^jsessionid=": BLOCK,
    "^phpsessid=": BLOCK,
    "/sitemap*.xml^": BLOCK,
    # Downloads and static assets.
    "/*.exe|": BLOCK,
    "/*.zip|": BLOCK,
    "/*.torrent|": BLOCK,
    "/*.min.js^": BLOCK,
    "/*.css^": BLOCK,
    # Advertising, gambling and adult content.
    "||ads.": BLOCK,
    "||adserver.": BLOCK,
    "casino": BLOCK,
    "porn": BLOCK,
    ".xxx^": BLOCK,
}

_SEPARATOR = r"(?:[^\w.%-]|\z)"
_SUBDOMAINS = r"(?:[^/?]*?\.)??"


def create_rules_df(
    spark: SparkSession, sites: Mapping[str, str], patterns: Mapping[str, str]
) -> DataFrame:
    """Create a rules DataFrame from small rule-to-verdict mappings."""
    records = [(SITE, *rule) for rule in sites.items()] + [
        (PATTERN, *rule) for rule in patterns.items()
    ]
    fields = from_json(lit(json.dumps(records)), "array<array<string>>")
    df = spark.range(1, numPartitions=1).select(explode(fields).alias("fields"))
    return df.selectExpr(
        "fields[0] AS kind", "fields[1] AS rule", "fields[2] AS verdict"
    )


def compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules and add each rule's `regex` and the `keys` that a matching address must have.

    The keys are the rule's complete tokens: those not adjacent to a `*` or an unanchored end. A rule with none
    falls back to its trigrams, then to `MATCH_ALL_KEY`. Rows with a null field or an empty rule are dropped.
    An unknown kind or verdict raises an error, since ignoring it could allow URLs that should be blocked.
    """
    distinct_rules = (
        rules.select("kind", "rule", "verdict").dropna().filter("rule != ''").distinct()
    )
    is_valid = col("kind").isin(SITE, PATTERN) & col("verdict").isin(ALLOW, BLOCK)
    error = raise_error(
        concat_ws(
            " ", lit("Unknown kind or verdict of a rule:"), *distinct_rules.columns
        )
    )
    rule = col("rule")
    compiled = (
        when(~is_valid, error)
        .when(col("kind") == SITE, _compile_site_rule(rule))
        .otherwise(_compile_pattern_rule(rule))
    )

    outline = ascii_lower(col("translated.outline"))
    tokens = regexp_extract_all(outline, lit(r"(?<![a-z0-9*])([a-z0-9]++)(?!\*)"))
    key_candidates = [
        when(size(keys) > 0, keys) for keys in (tokens, trigram_keys(outline))
    ]
    keys = array_distinct(coalesce(*key_candidates, lit([MATCH_ALL_KEY])))
    return distinct_rules.withColumn("translated", compiled).select(
        *distinct_rules.columns, "translated.regex", keys.alias("keys")
    )


def _compile_site_rule(rule: Column) -> Column:
    """Compile a site rule to a `regex` and an `outline`: the rule text, with a `*` after any path prefix."""
    host = ascii_lower(substring_index(rule, "/", 1))
    path = regexp_extract(rule, "(?s)/.*", 0)
    path_regex = when(path == "", "(?![^/?])").otherwise(_escape_regex(path))
    regex = concat(lit(rf"\A{_SUBDOMAINS}"), _escape_regex(host), path_regex)
    outline = when(path == "", rule).otherwise(concat(rule, lit("*")))
    return struct(regex.alias("regex"), outline.alias("outline"))


def _compile_pattern_rule(rule: Column) -> Column:
    """Compile a pattern to a `regex` and an `outline`: the pattern body, with a `*` at each unanchored end.

    Each segment between wildcards is an atomic group that commits to its first occurrence. This loses no
    matches and avoids catastrophic backtracking when a pattern with many wildcards scans a long address.
    """
    prefix = when(rule.startswith("|"), "").otherwise("*")
    body = concat(prefix, regexp_replace(rule, r"\A\|\|?|\|\z", ""))
    has_end_anchor = rule.rlike(r"[^|]\|+\z")

    segments = replace(_escape_regex(body), lit(r"\*"), lit(")(?>.*?"))
    regex = concat(
        lit(r"(?is)\A(?>"),
        when(rule.startswith("||"), _SUBDOMAINS).otherwise(""),
        replace(segments, lit(r"\^"), lit(_SEPARATOR)),
        when(has_end_anchor, r"\z)").otherwise(")"),
    )
    outline = when(has_end_anchor, body).otherwise(concat(body, lit("*")))
    return struct(regex.alias("regex"), outline.alias("outline"))


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
