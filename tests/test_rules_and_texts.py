"""Tests for per-transfer rules, descriptions and prompts."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.duck import query_duckdb_rows
from tests.support.rows import (
    as_dicts,
    frame,
    get_query_plan,
    stored_rows,
    transfer,
    values,
)
from txnscreen.functions.descriptions import transaction_text
from txnscreen.functions.numbers import format_shortest_decimal
from txnscreen.operators.matching import apply_rules
from txnscreen.queries import stages

RECEIVED_IN_YEN = {"receiving_currency": "Yen"}


@pytest.mark.parametrize(
    ("fields", "rule_no"),
    [
        ({"amount": 8999.99}, None),
        ({"amount": 9000.0}, 2),
        ({"amount": 9999.0}, 2),
        ({"amount": 9999.01}, None),
        ({"amount": 9500.0, "receiver": "1/B"}, None),
        ({"amount": 9500.0, **RECEIVED_IN_YEN}, 2),
        ({"amount": 9999.99, **RECEIVED_IN_YEN}, 4),
        ({"amount": 10000.0, **RECEIVED_IN_YEN}, 3),
        ({"amount": math.inf, **RECEIVED_IN_YEN}, 3),
        ({"amount": math.nan, **RECEIVED_IN_YEN}, 4),
        ({"amount": None, **RECEIVED_IN_YEN}, 4),
        ({"receiver": "1/A", "amount": 20000.0, **RECEIVED_IN_YEN}, 1),
        ({"receiver": "2/A"}, None),
        ({"receiver": "1/a"}, None),
        ({"from_bank": None, "to_bank": None, "to_account": "A"}, 1),
        ({"payment_currency": None, "receiving_currency": None}, None),
        ({"payment_currency": None}, 4),
    ],
)
def test_first_matching_rule_takes_precedence(spark, fields, rule_no):
    (decision,) = apply_rules(
        frame(spark, "transfers", [transfer(1, **fields)])
    ).collect()
    assert decision.rule_no == rule_no
    assert (decision.detection_status is None) == (rule_no is None)


def test_rules_run_without_shuffle_or_python_udfs(spark, awkward_dir):
    plan = get_query_plan(stages.rule_cascade(spark, awkward_dir))
    assert "Python" not in plan
    assert "Exchange" not in plan
    assert "payment_format" not in plan


def test_description_treats_nulls_as_unequal(spark):
    null_fields = dict.fromkeys(
        ["from_bank", "to_bank", "payment_currency", "receiving_currency"]
    )
    df = frame(
        spark, "transfers", [transfer(1, receiver="2/A", amount=9000.0, **null_fields)]
    )
    assert df.select(transaction_text()).first()[0] == (
        "Transaction from bank nan to bank nan. Payment format: Wire. Amount paid: 9000.0 nan. "
        "Cross-currency transaction from nan to nan. "
        "Source and destination account are identical, possible self-transfer or reinvestment. "
        "Transaction across different banks. "
        "Amount is just below reporting threshold, possible structuring behavior. "
    )


def test_formats_amounts_as_shortest_decimal(spark):
    rng = np.random.default_rng(1)
    amounts = [
        *(
            0.0,
            -0.0,
            1e-4,
            9.9e-5,
            1e-3,
            1e7,
            9999999.99,
            1e16,
            2e23,
            5e-324,
            math.inf,
            -math.inf,
            math.nan,
        ),
        *(2.0**power for power in range(-1074, 1024)),
        *rng.integers(-(2**63), 2**63, 5000).view(np.float64).tolist(),
        *(10 ** rng.uniform(-6, 20, 10000)).tolist(),
        *rng.uniform(-1e9, 1e9, 3000).round(2).tolist(),
    ]
    df = frame(
        spark, "amount double", [{"amount": amount} for amount in amounts]
    ).repartition(3)
    formatted_rows = as_dicts(
        df.withColumn("text", format_shortest_decimal(col("amount")))
    )
    assert [row for row in formatted_rows if row["text"] != repr(row["amount"])] == []


def test_prompts_include_transfer_typologies_and_response_format(spark, data_dir):
    requests = as_dicts(stages.build_prompts(spark, data_dir))

    expected_calls = [
        row
        for row in query_duckdb_rows("escalation_cap", data_dir)
        if row["llm_called"]
    ]
    assert values(requests, "txn_id") == values(expected_calls, "txn_id")
    typologies = values(stored_rows(data_dir, "typologies"), "typology")
    static_parts = [
        *typologies,
        "UNKNOWN",
        "\nTYPOLOGY:",
        "\nRISK_LEVEL:",
        "\nREASONING:",
        "Low, Medium, High, Critical",
    ]
    for request in requests:
        assert all(
            part in request["prompt"]
            for part in (
                *static_parts,
                request["transaction_text"],
                str(request["similarity"]),
            )
        )
    assert len(set(values(requests, "prompt"))) == len(
        set(values(requests, "transaction_text", "similarity"))
    )
