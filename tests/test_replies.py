"""Test model reply parsing and the learning eligibility checks. All replies are synthetic."""

import pytest
import regex

from tests.support.rows import make_model_call, frame, reply
from txnscreen.functions.strings import WHITE_SPACE
from txnscreen.operators.call_log import parse_calls


def parse_single_reply(spark, text, **overrides):
    return parse_calls(
        frame(spark, "model_calls", [make_model_call(1, 1, text, **overrides)])
    ).first()


@pytest.mark.parametrize(
    ("text", "fields"),
    [
        ("", ("UNKNOWN", "Medium", "")),
        ("No idea.", ("UNKNOWN", "Medium", "")),
        (
            "TYPOLOGY: Stack\r\nRISK_LEVEL:\tLow\t\r\nREASONING:\xa0So.\r\n",
            ("Stack", "Low", "So."),
        ),
        ("TYPOLOGY: Stack\nTYPOLOGY: Cycle", ("Cycle", "Medium", "")),
        ("  TYPOLOGY: Stack\n RISK_LEVEL: Low", ("Stack", "Medium", "")),
        ("TYPOLOGY: a TYPOLOGY: b", ("a  b", "Medium", "")),
        ("typology: Stack\n**RISK_LEVEL:** Low", ("UNKNOWN", "Medium", "")),
        ("TYPOLOGY:\nRISK_LEVEL: \nREASONING: one\ntwo", ("", "", "one")),
        (
            "REASONING: see\rTYPOLOGY: Stack",
            ("UNKNOWN", "Medium", "see\rTYPOLOGY: Stack"),
        ),
    ],
)
def test_parses_each_field_from_last_line_with_matching_prefix(spark, text, fields):
    parsed = parse_single_reply(spark, text)
    assert parsed.detection_status == "LLM_ANALYZED"
    assert (parsed.typology, parsed.risk_level, parsed.llm_reasoning) == fields


def test_failed_call_preserves_error_message(spark):
    parsed = parse_single_reply(spark, None, error_text="timed out")
    assert (parsed.detection_status, parsed.llm_reasoning) == (
        "LLM_ERROR",
        "LLM call failed: timed out",
    )


@pytest.mark.parametrize(
    ("text", "outcome"),
    [
        (None, "failed"),
        (reply("unKnown", reasoning=""), "unknown"),
        (reply("", reasoning=""), "no_typology"),
        (reply(reasoning=" "), "no_reasoning"),
        (reply("Unknown pattern", risk_level=""), "usable"),
    ],
)
def test_outcome_reports_first_failed_eligibility_check(spark, text, outcome):
    assert parse_single_reply(spark, text).outcome == outcome


def test_white_space_matches_unicode_definition():
    assert WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x110000))))
    )
