"""Tests for license scanning: license family mentions and index-based notice detection."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    run_duckdb_query,
    prose,
    write_corpus,
)
from tests.support.rows import assert_same_rows, values
from txnscreen.llm import queries
from txnscreen.llm.scans import licenses
from txnscreen.llm.scans.license_templates import LicenseTemplate, standard_templates

NOTICES = {template.label: template.text for template in reversed(standard_templates())}


@pytest.fixture(scope="module")
def index(spark):
    background_texts = ["the work is free to use, and so is the rest of it"] * 50
    return licenses.build_license_index(make_docs_df(spark, background_texts))


def labels(index, *texts) -> list[list[str]]:
    return [
        [notice[0] for notice in notices]
        for notices in index.scan(pa.array(texts))["notices"]
    ]


def test_each_template_matches_only_its_own_label(index):
    templates = standard_templates()
    texts = [f"{prose(1)} {template.text} {prose(2)}" for template in templates]
    assert labels(index, *texts) == [[template.label] for template in templates]


def test_matching_tolerates_comment_markers_case_and_holder_names(index):
    commented = "\n".join(f" * {line.upper()}" for line in NOTICES["mit"].splitlines())
    with_holder = NOTICES["bsd-3-clause"].replace(
        "the copyright holder", "Example Widgets and Gadgets Limited"
    )
    assert labels(
        index, commented, with_holder, f"{with_holder} {prose(3, 50_000)} {commented}"
    ) == [
        ["mit"],
        ["bsd-3-clause"],
        ["bsd-3-clause", "mit"],
    ]


def test_detects_all_rights_reserved_with_or_without_a_license(index):
    reserved_notice = "Copyright Example Widgets. All Rights Reserved."
    texts = (
        reserved_notice,
        f"{reserved_notice}\n{NOTICES['bsd-2-clause']}",
        "all rights of way are reserved",
    )
    assert labels(index, *texts) == [
        ["all-rights-reserved"],
        ["all-rights-reserved", "bsd-2-clause"],
        [],
    ]


def test_ignores_shuffled_or_partial_notices_and_missing_key_phrases(index):
    words = NOTICES["mit"].split()
    shuffled = (
        " ".join(random.Random(1).sample(words, len(words)))
        + " free of charge without restriction"
    )
    without_key_phrase = NOTICES["mit"].replace("free of charge", "for a charge")
    fragments = " ".join(words[:20]), " ".join(words[20:])
    assert (
        labels(
            index, shuffled, without_key_phrase, *fragments, "license " * 100_000, ""
        )
        == [[]] * 6
    )


def test_index_scan_matches_brute_force():
    rng = random.Random(2)
    words = [f"w{n}" for n in range(30)]
    frequencies = np.array([1000, *(rng.randint(1, 900) for _ in words)])
    index = licenses.LicenseIndex(
        [LicenseTemplate("own", " ".join(words), ("w0",))], {}, frequencies
    )
    weights = np.log1p(1000 / frequencies[1:])
    keep_masks = [[n == 0 or rng.random() < 0.8 for n in range(30)] for _ in range(300)]
    texts = [
        " ".join(word if keep else "other" for word, keep in zip(words, mask))
        for mask in keep_masks
    ]
    expected = [
        ["own"] if weights[mask].sum() >= 0.8 * weights.sum() else []
        for mask in keep_masks
    ]
    assert labels(index, *texts) == expected
    assert 50 < sum(map(len, expected)) < 250


def test_holder_name_length_does_not_affect_detected_license(index):
    texts = [
        NOTICES["bsd-3-clause"].replace("the copyright holder", prose(n, n))
        for n in (12, 40, 5_000)
    ]
    nested_notice = NOTICES["bsd-3-clause"].replace(
        "the copyright holder", f"{prose(1, 30)} All rights reserved"
    )
    assert labels(index, *texts, nested_notice) == [["bsd-3-clause"]] * 3 + [
        ["bsd-3-clause", "all-rights-reserved"]
    ]


def test_adjacent_notices_are_not_merged(index):
    expected_labels = [
        "gpl-3.0",
        "gpl-2.0",
        "bsd-2-clause",
        "bsd-3-clause",
        "bsd-2-clause",
        "mit",
        "mit",
    ]
    texts = [
        separator.join(NOTICES[label] for label in expected_labels)
        for separator in (" ", f" {prose(1, 300)} ")
    ]
    assert labels(index, *texts) == [expected_labels, expected_labels]


def test_reports_each_license_in_spdx_expression(index):
    expressions = (
        "MIT OR Apache-2.0",
        "(GPL-2.0-or-later AND BSD-3-Clause) OR ISC",
        "MIT, then or ISC",
    )
    assert labels(
        index, *(f"SPDX-License-Identifier: {expression}" for expression in expressions)
    ) == [
        ["mit", "apache-2.0"],
        ["gpl-2.0", "bsd-3-clause", "isc"],
        ["mit"],
    ]


def test_coverage_equals_matched_word_weight_regardless_of_insertions():
    rng = random.Random(3)
    words = [f"w{n}" for n in range(120)]
    frequencies = np.array([1000, *(rng.randint(1, 900) for _ in words)])
    index = licenses.LicenseIndex(
        [LicenseTemplate("own", " ".join(words), ())], {}, frequencies
    )
    normalized_weights = (
        np.log1p(1000 / frequencies[1:]) / np.log1p(1000 / frequencies[1:]).sum()
    )
    for _ in range(200):
        keep_mask = [rng.random() < 0.82 for _ in words]
        insertions = {
            position: " other" * rng.choice([1, 9, 500]) for position in (30, 60, 90)
        }
        text = " ".join(
            word * keep_mask[n] + insertions.get(n, "") for n, word in enumerate(words)
        )
        (notices,), coverage = (
            index.scan(pa.array([text]))["notices"],
            normalized_weights[keep_mask].sum(),
        )
        assert [notice[3] for notice in notices] == pytest.approx(
            [coverage] * int(coverage >= 0.8), abs=1e-6
        )


def test_query_matches_expected_values_and_reference_sql(spark, tmp_path):
    texts = [
        "x MIT-License; CC BY-NC 4.0, é_cc by",
        "mit",
        "license émit license",
        "under CC BY-NC 4.0",
    ]
    texts += "", None
    corpus_dir = write_corpus(tmp_path, [make_doc(*row) for row in enumerate(texts)])
    result_df = queries.license_scan(spark, corpus_dir)
    assert values(
        result_df,
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
    )[:3] == [
        (0, 11, 3, 1, 9, "cc-by,mit"),
        (1, 1, 0, None, None, ""),
        (2, 3, 0, None, None, ""),
    ]
    assert values(result_df, "doc_id", "labels", "score")[3:] == [
        (3, "cc-by,cc-by-nc-4.0", 1),
        (4, "", 0),
        (5, "", 0),
    ]
    assert_same_rows(
        run_duckdb_query(licenses.FAMILY_MENTIONS_SQL, corpus_dir), result_df
    )
