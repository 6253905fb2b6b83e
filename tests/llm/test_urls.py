"""Tests for URL rules and the rule index. All URLs and rules are synthetic."""

import random
import string

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.llm.corpus import PAGES_SCHEMA, run_duckdb_query, write_corpus
from tests.support.effort import recorded_writes
from tests.support.rows import assert_same_rows, frame, get_query_plan, values
from txnscreen.llm import queries
from txnscreen.llm.urls import filtering
from txnscreen.llm.urls.filtering import (
    build_url_index,
    find_candidate_rules,
    classify_urls,
)
from txnscreen.llm.urls.rules import create_rules_df
from txnscreen.operators import partitioning
from txnscreen.session import configured

RULES_SCHEMA = "kind string, rule string, verdict string"
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_page_rows(urls) -> list[dict]:
    return [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]


def split_url(url) -> tuple[str, str, str]:
    rest = (url or "").partition("://")[2].partition("#")[0]
    before_query, separator, query = rest.partition("?")
    host, slash, path = before_query.partition("/")
    return host.translate(TO_LOWER), slash + path, separator + query


def site_fits(rule: str, host: str, rest: str) -> bool:
    domain, slash, path_prefix = rule.partition("/")
    return f".{host}".endswith(f".{domain.translate(TO_LOWER)}") and rest.startswith(
        slash + path_prefix
    )


def pattern_fits(rule: str, host: str, rest: str) -> bool:
    """Match a pattern one character at a time, tracking every reachable position in the address."""
    address = (host + rest).translate(TO_LOWER)
    pattern = rule.translate(TO_LOWER)
    positions = set(range(len(address) + 1))
    if pattern.startswith("||"):
        positions, pattern = {0} | {
            pos + 1 for pos, char in enumerate(host) if char == "."
        }, pattern[2:]
    elif pattern.startswith("|"):
        positions, pattern = {0}, pattern[1:]
    for char in pattern.removesuffix("|"):
        if char == "*":
            positions = set(
                range(min(positions, default=len(address) + 1), len(address) + 1)
            )
        elif char == "^":
            word_chars = string.ascii_letters + string.digits + "_.%-"
            end_positions = positions & {len(address)}
            positions = {
                pos + 1
                for pos in positions - end_positions
                if address[pos] not in word_chars
            } | end_positions
        else:
            positions = {pos + 1 for pos in positions if address[pos : pos + 1] == char}
    return len(address) in positions if pattern.endswith("|") else bool(positions)


RULE_MATCHERS = {"site": site_fits, "pattern": pattern_fits}


def classify_urls_reference(urls, rules) -> list[dict]:
    """Classify URLs by brute force, checking every rule against every URL."""
    results = []
    for page in make_page_rows(urls):
        host, path, query = split_url(page["url"])
        matches = [
            (kind == "site", len(rule), verdict, rule, kind)
            for kind, rule, verdict in rules
            if host and RULE_MATCHERS[kind](rule, host, path + query)
        ]
        *_, verdict, rule, kind = max(
            matches, default=("allow" if host else "block", None, None)
        )
        decision = {"rule": rule, "rule_kind": kind, "verdict": verdict}
        results.append(page | {"host": host, "path": path} | decision)
    return results


def make_rules_df(spark, rules):
    return frame(
        spark,
        RULES_SCHEMA,
        [dict(zip(("kind", "rule", "verdict"), rule)) for rule in rules],
    )


def run_url_rules(spark, urls, rules):
    pages_df = frame(spark, PAGES_SCHEMA, make_page_rows(urls)).drop("html")
    return classify_urls(
        pages_df, build_url_index(make_rules_df(spark, rules), pages_df)
    )


def make_random_case(seed: int) -> tuple[list[str], list[tuple]]:
    """Generate URLs and rules from a few short, overlapping tokens so matches and near misses are common."""
    rng = random.Random(seed)
    tokens = [
        "a",
        "ab",
        "abc",
        "Abcd",
        "bc",
        "c1",
        "x-y",
        "é",
        "K",
        "k",
        "(",
        "\\",
        "$",
    ]

    def random_text(separators, min_tokens, max_tokens):
        parts = [
            rng.choice(separators) + rng.choice(tokens)
            for _ in range(rng.randint(min_tokens, max_tokens))
        ]
        return "".join(parts)[1:]

    def random_pattern():
        prefix = rng.choice(["", "", "|", "||", "/", "^"])
        suffix = rng.choice(["", "", "|", "^", "/", "*"])
        return prefix + random_text("../*^=", 2, 3) + suffix

    def random_site():
        return (
            random_text(".", 2, 3)
            if rng.random() < 0.2
            else f"{random_text('.', 1, 2)}/{random_text('/', 1, 2)}"
        )

    urls = [
        f"http://{random_text('.', 1, 3)}{rng.choice('//?#')}{random_text('///.?=&#', 0, 4)}"
        for _ in range(700)
    ]
    rules = [("site", random_site()) for _ in range(400)] + [
        ("pattern", random_pattern()) for _ in range(200)
    ]
    return urls, [(kind, rule, rng.choice(["allow", "block"])) for kind, rule in rules]


def test_indexed_classification_matches_brute_force(spark):
    urls, rules = make_random_case(1)
    expected = classify_urls_reference(urls, rules)
    assert all(
        values(expected, "rule_kind").count(kind) > 50
        for kind in ("site", "pattern", None)
    )
    assert_same_rows(run_url_rules(spark, urls, rules), expected)


def test_candidates_include_lower_priority_matches(spark):
    urls, rules = make_random_case(3)
    pages_df = frame(spark, PAGES_SCHEMA, make_page_rows(urls))
    candidates_df = find_candidate_rules(
        pages_df, build_url_index(make_rules_df(spark, rules), pages_df)
    )
    assert set(
        values(candidates_df.filter("address RLIKE regex"), "address", "kind", "rule")
    ) == {
        (host + path + query, kind, rule)
        for host, path, query in map(split_url, urls)
        for kind, rule, _ in rules
        if RULE_MATCHERS[kind](rule, host, path + query)
    }


def test_salted_joins_without_broadcast_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(filtering, "PAGES_PER_PART", 40)
    urls, rules = make_random_case(2)
    urls += urls[:1] * 400
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_writes() as writes:
        assert_same_rows(
            run_url_rules(spark, urls, rules), classify_urls_reference(urls, rules)
        )
    assert not any("Broadcast" in write.plan for write in writes)


def test_candidates_are_limited_to_rules_sharing_rare_tokens(spark):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        make_page_rows(f"https://www.site{n}.example.com/en/{n}" for n in range(300)),
    )
    site_rules = {f"site{n}.example.com/en/": "block" for n in range(0, 6000, 3)}
    index = build_url_index(
        create_rules_df(spark, site_rules, {"||example.com/*/cart^": "block"}), pages_df
    )
    assert find_candidate_rules(pages_df, index).count() == 100
    assert classify_urls(pages_df, index).filter("verdict = 'block'").count() == 100


EXPECTED_VERDICTS = {
    "https://A.Example.ORG/en/17?x#y": ("example.org/en/1", "block", None),
    "https://example.org/en/27": ("org/", "allow", None),
    "https://example.org/ES/1": ("org/", "allow", None),
    "https://badexample.org/es/": ("org/", "allow", None),
    "https://example.org": (None, "allow", None),
    "https://example.org?/es/": (None, "allow", None),
    "https://example.org:80/es/": (None, "allow", None),
    "https://example.net/example.org/es/": (None, "allow", None),
    "x?y=://com/de/ ://org/": ("com/de/", "block", None),
    "https://a\n.com/de/\n": ("com/de/", "block", None),
    "https://example.com/fr/login": ("com/fr/", "allow", None),
    "https://example.net/Login?next=1": (None, "block", "/login^"),
    "https://example.net/docs/v2/login": (None, "allow", "/docs/*/login^"),
    "https://example.net/logins#/login": (None, "allow", None),
    "https://bestCasinos.example/": (None, "block", "casino"),
    "https://example.net/" + "tag/" * 50_000 + "setup.exe": (None, "block", "/*.exe|"),
    "file:///de/": (None, "block", None),
    "example.org/es/": (None, "block", None),
    "": (None, "block", None),
    None: (None, "block", None),
}


def test_url_filter_classifies_edge_cases_without_python_workers(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=make_page_rows(EXPECTED_VERDICTS))
    with recorded_writes() as writes:
        result_df = queries.url_filter(spark, data_dir)

    verdicts = [
        row[1:] for row in values(result_df, "page_id", "rule", "verdict", "pattern")
    ]
    assert verdicts == [*EXPECTED_VERDICTS.values()]
    assert_same_rows(run_duckdb_query(queries.SITE_RULES_SQL, data_dir), result_df)
    plans = get_query_plan(result_df) + "".join(write.plan for write in writes)
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "ExistingRDD", "NestedLoop", "Cartesian")
    )


def test_preserves_duplicate_rows_and_overwrites_only_output_columns(spark):
    extra_columns = dict.fromkeys(
        ("address", "key", "part", "parts", "kind", "regex", "host", "verdict"),
        lit("x"),
    )
    pages_df = frame(spark, PAGES_SCHEMA, [{"url": "http://a.org/"}] * 2).withColumns(
        extra_columns
    )
    result_df = classify_urls(
        pages_df,
        build_url_index(create_rules_df(spark, {"org": "block"}, {}), pages_df),
    )
    assert values(result_df, *extra_columns) == [("x",) * 6 + ("a.org", "block")] * 2


def test_ignores_null_or_empty_rules_and_blocks_on_tie(spark):
    rules = [
        ("site", None, "block"),
        (None, "org", "block"),
        ("pattern", "", "block"),
        ("site", "org", None),
    ]
    rules += (
        ("site", "a.com", "allow"),
        ("site", "a.com", "block"),
        ("site", "a.com", "allow"),
    )
    result_df = run_url_rules(spark, ["http://a.org", "http://a.com"], rules)
    assert values(result_df, "page_id", "verdict") == [(0, "allow"), (1, "block")]


def test_uses_default_verdict_without_rules(spark):
    pages_df = frame(spark, PAGES_SCHEMA, make_page_rows(["http://a.org"]))
    index = build_url_index(create_rules_df(spark, {}, {}), pages_df)
    assert values(
        classify_urls(pages_df, index, default="block"), "rule", "verdict"
    ) == [(None, "block")]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="site org deny"):
        run_url_rules(spark, [], [("site", "org", "deny")])
