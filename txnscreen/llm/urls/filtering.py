"""URL filtering with an inverted index that keys each rule by its rarest literal token.

An address can only match a rule if it contains all of the rule's tokens. Each rule is therefore indexed by
the token with the lowest document frequency. Joining on address tokens yields candidate rules, and only their
regexes are evaluated. Cost scales with the number of pages and candidates, not the size of the rule list.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    min_by,
    nvl,
    regexp_like,
    struct,
    when,
)

from txnscreen.llm.frames import temp_column_name
from txnscreen.llm.urls.addresses import (
    address_keys,
    extract_address,
    extract_host,
    extract_path,
)
from txnscreen.llm.urls.rules import ALLOW, BLOCK, SITE, compile_rules
from txnscreen.operators.partitioning import (
    explode_buckets,
    materialize_lookup_table,
    hash_bucket,
)
from txnscreen.scratch import materialize_with_metrics

# Salting thresholds for hot keys, i.e. those shared by many pages. Neither value affects the result.
PAGES_PER_PART = 2_000_000
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class UrlIndex:
    """An inverted index of compiled URL rules.

    Attributes:
        rules: `key`, `part`, `kind`, `rule`, `verdict` and `regex`, replicated per salt bucket for hot keys.
        busy_keys: The number of salt buckets (`parts`) for each hot `key`; 0 if no rule uses the key.
        has_trigrams: Whether any rule is indexed by a trigram, so address lookups must include trigrams.
    """

    rules: DataFrame
    busy_keys: DataFrame
    has_trigrams: bool


def build_url_index(rules: DataFrame, pages: DataFrame) -> UrlIndex:
    """Compute token document frequencies over all `pages` and index each rule by its rarest token.

    Ties go to the longest token. The index also produces correct verdicts for any other pages.
    """
    compiled_rules, has_trigrams = materialize_with_metrics(
        compile_rules(rules), count_if(col("keys")[0].startswith("*")) > 0
    )
    key_counts, total = materialize_with_metrics(
        _keys(pages, has_trigrams).groupBy("key").count(), F.sum("count")
    )
    key_order = struct(nvl("count", lit(0)), -length("key"), "key")
    indexed_rules = materialize_lookup_table(
        compiled_rules.withColumn("key", explode("keys"))
        .join(key_counts, "key", "left")
        .groupBy("kind", "rule", "verdict", "regex")
        .agg(min_by("key", key_order).alias("key"))
    )

    bucket_size = max(PAGES_PER_PART, (total or 0) / MAX_HOT_KEYS)
    used_keys = indexed_rules.select("key", lit(1).alias("used")).distinct()
    hot_keys = materialize_lookup_table(
        key_counts.filter(col("count") > bucket_size)
        .join(used_keys, "key", "left")
        .select(
            "key",
            (nvl("used", lit(0)) * ceil(col("count") / bucket_size)).alias("parts"),
        )
    )
    salted = indexed_rules.join(hot_keys, "key", "left").withColumn(
        "part", explode_buckets(nvl("parts", lit(1)))
    )
    return UrlIndex(
        materialize_lookup_table(salted.drop("parts")), hot_keys, has_trigrams
    )


def find_candidate_rules(pages: DataFrame, index: UrlIndex) -> DataFrame:
    """Join each page's `address` to its candidate rules by index key, without evaluating their regexes."""
    return (
        _keys(pages, index.has_trigrams)
        .join(index.busy_keys, "key", "left")
        .fillna({"parts": 1})
        .filter("parts > 0")
        .withColumn("part", hash_bucket(greatest("parts", lit(1)), "address"))
        .join(index.rules, ["key", "part"])
        .select("address", "kind", "rule", "verdict", "regex")
    )


def classify_urls(pages: DataFrame, index: UrlIndex, default: str = ALLOW) -> DataFrame:
    """Add the `host`, `path` and `verdict` of each `url`, along with the applied `rule` and `rule_kind`.

    Among matching rules, site rules take precedence over patterns, then the longest rule wins. Ties go to
    block rules, then to the last alphabetically. If no rule matches, `rule` and `rule_kind` are null and the
    verdict is `default`.

    A URL that is null, empty or missing `://` has an empty host and path. A page without a host cannot be
    traced, so it matches no rule and is blocked. URLs are never truncated. Duplicate rows are preserved,
    empty input produces empty output, and existing columns with the same names as the outputs are overwritten.
    """
    precedence = struct(col("kind") == SITE, length("rule"), "verdict", "rule", "kind")
    best_matches = (
        find_candidate_rules(pages, index)
        .filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence))
    )
    address_col = temp_column_name("address")
    match_col = temp_column_name("winner")
    url = col("url")
    fallback_verdict = when(extract_host(url) == "", BLOCK).otherwise(default)
    output_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": col(match_col)["rule"],
        "rule_kind": col(match_col)["kind"],
        "verdict": nvl(col(match_col)["verdict"], fallback_verdict),
    }
    return (
        pages.join(
            materialize_lookup_table(best_matches.toDF(address_col, match_col)),
            extract_address(url) == col(address_col),
            "left",
        )
        .withColumns(output_columns)
        .drop(address_col, match_col)
    )


def _keys(pages: DataFrame, include_trigrams: bool) -> DataFrame:
    """Return one (`address`, `key`) row per index key for each page that has a host."""
    addresses = pages.select(extract_address(col("url")).alias("address"))
    with_host = addresses.filter(col("address").rlike(r"\A[^/?]"))
    return with_host.withColumn(
        "key", explode(address_keys(col("address"), include_trigrams))
    )
