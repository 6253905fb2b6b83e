"""Tests for PII detection with validated formats and learned patterns. All identifiers are synthetic."""

import hashlib
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    run_duckdb_query,
    collect_column_by_id,
    prose,
    write_corpus,
)
from tests.support.rows import as_dicts, assert_same_rows, get_query_plan
from txnscreen.llm import frames, queries
from txnscreen.llm.scans import personal_data
from txnscreen.llm.scans.identifiers import (
    find_validated_identifiers,
    find_candidate_mentions,
)
from txnscreen.llm.scans.personal_data import (
    IDENTIFIER_COUNTS_SQL,
    BootstrapSettings,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)


def extract_identifiers(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end]) for kind, start, end in find_validated_identifiers(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é a.b@x.example.", [("email", "a.b@x.example")]),
        ("a@b.c_d@e.f a@b", [("email", "a@b.c"), ("email", "_d@e.f")]),
        (
            "10.0.0.255.7 256.1.1.1.1 0001.2.3.4",
            [("ip", "10.0.0.255"), ("ip", "0001.2.3.4")],
        ),
        ("4111 1111-1111 1111, 4111111111111112", [("card", "4111 1111-1111 1111")]),
        ("9999 4111111111111111", []),
        (
            "+1 (202) 555-0100. +12345678, +1234567890123456",
            [("phone", "+1 (202) 555-0100")],
        ),
    ],
)
def test_extracts_validated_identifiers(text, expected):
    assert extract_identifiers(text) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*"a1._-@ +é", "@b.c", "1.2", ".300"]), max_size=14).map(
        "".join
    )
)
def test_optimized_search_matches_reference_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip_candidates = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    ip_addresses = (
        match for match in ip_candidates if max(map(int, match[0].split("."))) <= 255
    )
    expected = [("email", *m.span()) for m in emails] + [
        ("ip", *m.span()) for m in ip_addresses
    ]
    assert [
        mention
        for mention in find_validated_identifiers(text)
        if mention.kind in ("email", "ip")
    ] == expected


@pytest.mark.parametrize("unit", ["a", "7", "7.", "7 ", "+7", "a@", "a-"])
def test_scans_long_inputs_in_linear_time(unit):
    text = unit * 300_000 + " me@x.example"
    identifiers = find_validated_identifiers(text)
    assert (
        identifiers[0].end == len(text)
        and len(list(find_candidate_mentions(text, identifiers))) <= 300_000
    )


@pytest.fixture(scope="module")
def phone_book(spark):
    """Build a corpus with seed numbers after "call", national numbers after "call" and "ring", and order numbers."""
    texts = [f"please call +49 30 5550{n:03d} {prose(n, 5)}" for n in range(150)]
    texts += [
        f"{verb} 030/555{n:03d}"
        for n in range(40)
        for verb in ("please call", "just ring")
    ]
    texts += [f"order 7700{n:03d} {prose(n, 5)}" for n in range(40)]
    return make_docs_df(spark, texts)


def test_more_bootstrap_iterations_increase_recall(spark, phone_book):
    texts = (
        "please call X-55501",
        "just ring X-55502",
        "order 7700999",
        "please call later",
    )
    unseen_df = make_docs_df(spark, texts)

    def learn_and_redact(iterations):
        patterns = learn_patterns(phone_book, BootstrapSettings(iterations=iterations))
        return collect_column_by_id(redact_personal_data(unseen_df, patterns), "text")

    assert learn_and_redact(1) == [
        "please call <PHONE>",
        "just ring X-55502",
        "order 7700999",
        "please call later",
    ]
    assert learn_and_redact(3) == [
        "please call <PHONE>",
        "just ring <PHONE>",
        "order 7700999",
        "please call later",
    ]


def test_learns_no_patterns_from_duplicates_of_one_text(spark):
    assert (
        learn_patterns(
            make_docs_df(spark, ["please call +49 30 5550123"] * 50)
        ).collect()
        == []
    )


def test_learns_pattern_from_six_seeds_despite_many_unrelated_numbers(spark):
    seeds = [f"please call +49 30 555000{n}" for n in range(6)]
    seeds += [f"kindly dial +49 40 555000{n}" for n in range(5)]
    # 640,000 order numbers with five patterns each.
    lines_expr = "transform(sequence(0, 999), n -> concat('our order X', 1000000 + id * 1000 + n, ' left'))"
    orders_df = spark.range(640).selectExpr(f"array_join({lines_expr}, ' ') AS text")
    patterns = learn_patterns(
        make_docs_df(spark, seeds).select("text").union(orders_df)
    )
    unseen_df = make_docs_df(spark, ["please call X-55501", "kindly dial X-55502"])
    redacted_df = redact_personal_data(unseen_df, patterns)
    assert collect_column_by_id(redacted_df, "text") == [
        "please call <PHONE>",
        "kindly dial X-55502",
    ]


def test_join_fallback_matches_broadcast_results(spark, phone_book, monkeypatch):
    mixed_text = "🙂 just ring X-55502, +49 30 5550123, a@b.example, please call 030/555001 or 10.0.0.1"
    docs = make_docs_df(
        spark,
        [
            mixed_text,
            mixed_text,
            "please call X-55501",
            "order 7700999",
            "a@b.example",
            "",
            None,
        ],
    )

    def scan_and_redact():
        patterns = learn_patterns(phone_book)
        return find_personal_data(docs, patterns), redact_personal_data(docs, patterns)

    expected_dfs = scan_and_redact()
    with monkeypatch.context() as patch:
        patch.setattr(frames, "MAX_BROADCAST_KEYS", -1)
        patch.setattr(personal_data, "MAX_BROADCAST_PATTERNS", -1)
        patch.setattr(
            type(docs), "collect", lambda df: pytest.fail("The patterns were collected")
        )
        joined_dfs = scan_and_redact()
    for column, actual, expected in zip(("spans", "text"), joined_dfs, expected_dfs):
        assert actual.dtypes == expected.dtypes and collect_column_by_id(
            actual, column
        ) == collect_column_by_id(expected, column)
    assert collect_column_by_id(joined_dfs[1], "text")[2] == "please call <PHONE>"
    assert "BatchEvalPython" not in get_query_plan(joined_dfs[1])


def test_long_identifiers_and_context_words_are_not_truncated(spark):
    word = "w" * 60
    patterns = {"id _": ("card", 0.7), f"{'w' * 60} _ {'w' * 60}": ("phone", 0.7)}
    texts = [
        f"id {'A1' * 50}B",
        f"id {'A1' * 50_000}",
        f"{word} X-55501 {word}",
        f"a{word} X-55501 {word}",
    ]
    redacted = collect_column_by_id(
        redact_personal_data(make_docs_df(spark, texts), patterns), "text"
    )
    assert redacted == ["id <CARD>", "id <CARD>", f"{word} <PHONE> {word}", texts[3]]


def bootstrap_patterns_reference(
    mentions: list[tuple[str, str, str]], iterations: int
) -> dict[str, float]:
    """Return each reliable pattern's confidence, given (word, word, number) mentions. Seeds start with "+"."""
    numbers_by_pattern = {}
    for first_word, second_word, number in mentions:
        shape = f"[{re.sub('[0-9]', '9', number)}]"
        for pattern in (
            shape,
            f"{second_word} {shape}",
            f"{second_word} _",
            f"{first_word} {second_word} _",
        ):
            numbers_by_pattern.setdefault(pattern, set()).add(number)

    def score_number(number: str, reliable_patterns: dict[str, float]) -> float:
        error_prob = math.prod(
            1 - score
            for pattern, score in reliable_patterns.items()
            if number in numbers_by_pattern[pattern]
        )
        return 1 if number.startswith("+") else 0.9 * (1 - error_prob)

    reliable_patterns = {}
    for _ in range(iterations):
        scores = {}
        for pattern, numbers in numbers_by_pattern.items():
            hits = sum(score_number(number, reliable_patterns) for number in numbers)
            trials = len(numbers)
            scores[pattern] = (
                hits + 2 - 2 * math.sqrt(hits * (trials - hits) / trials + 1)
            ) / (trials + 4)
        reliable_patterns = {
            pattern: score for pattern, score in scores.items() if score >= 0.6
        }
    return reliable_patterns


def test_pattern_confidences_match_reference(spark):
    mentions = [("please", "call", f"+49 30 5550{n:03d}") for n in range(120)]
    for words in (("please", "call"), ("do", "ring")):
        mentions += [(*words, f"030/{n:0120d}") for n in range(30)]
    mentions += [("do", "ring", f"77{n:04d}") for n in range(3)] + [
        ("my", "order", "770001")
    ] * 20
    expected = bootstrap_patterns_reference(mentions, iterations=2)

    patterns = learn_patterns(
        make_docs_df(spark, map(" ".join, mentions)), BootstrapSettings(iterations=2)
    )

    assert {
        row["pattern"]: row["confidence"] for row in as_dicts(patterns)
    } == pytest.approx(expected)
    assert len(expected) > len(bootstrap_patterns_reference(mentions, iterations=1))


def test_spans_report_detection_method_and_overlaps_are_redacted_once(spark):
    docs = make_docs_df(spark, ["id AB-12345 or x@10.0.0.1 end", "", None])
    patterns = {"id _": ("card", 0.7)}
    rows = collect_column_by_id(find_personal_data(docs, patterns), "spans")
    spans = [[tuple(span.values()) for span in row] for row in rows]
    assert spans[0] == [
        ("email", 15, 25, True, 1),
        ("ip", 17, 25, True, 1),
        ("card", 3, 11, False, 0.7),
    ]
    assert spans[1:] == [[], []]
    assert collect_column_by_id(redact_personal_data(docs, patterns), "text") == [
        "id <CARD> or <EMAIL> end",
        "",
        None,
    ]


def test_query_lists_spans_by_kind_with_code_point_offsets(spark, tmp_path):
    text = "🙂 1.2.3.4 a@b.example 4111111111111111, +49 30 5550123"
    corpus_dir = write_corpus(tmp_path, [make_doc(0, text), make_doc(1, None)])
    rows = sorted(
        as_dicts(queries.personal_data_scan(spark, corpus_dir)),
        key=lambda row: row["doc_id"],
    )
    expected_spans = ["email:10:21,ip:2:9,card:22:38,phone:40:54", ""]
    assert [row["spans"] for row in rows] == expected_spans
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans]
    assert [row["base_sha256"] for row in rows] == digests
    assert_same_rows(run_duckdb_query(IDENTIFIER_COUNTS_SQL, corpus_dir), rows)
