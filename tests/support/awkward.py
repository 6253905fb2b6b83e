"""A small edge-case dataset with ties, boundary values, skewed keys, nulls and malformed records.

All data is synthetic, including the model replies and the corrupted lines.
"""

import math
import random
from datetime import timedelta

from tests.support.rows import (
    START_TIME,
    timestamp_at,
    make_model_call,
    reply,
    transfer,
    typology,
)

EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -5.0,
    8999.99,
    9999.01,
    1e4,
    1e7,
    1e16,
    1.2e-5,
    2e23,
]
COMMON_AMOUNTS = [900.0, 900.0, 999.99, 1000.0, 950.0, 810.0, 9000.0, 9999.0]
PAYMENT_FORMATS = ["Wire", "Cheque", "ACH", "", None, "振込", "Złoty-Zahlung"]
TYPOLOGY_NAMES = [
    "Stack",
    "Cycle",
    "cycle",
    "UNKNOWN",
    "unknown",
    "",
    "Ünder",
    "\U0001f4b8",
    "ﬁn",
]
RISK_LEVEL_VARIANTS = ["Low", "Medium", "High", "Critical", "HIGH", " High", ""]
STATUSES = [
    "CLEAN",
    "clean",
    " CLEAN",
    "RAG_MATCH",
    "rag_match",
    "LLM_ANALYZED",
    "LLM_ERROR",
    "llm_error",
    "LLM_ESCALATION",
]
EDGE_CASE_REPLIES = [
    None,
    "",
    "\xa0\tTYPOLOGY: Stack\r\nREASONING:\u3000padded\xa0\r\n",
    "TYPOLOGY: Cycle\nTYPOLOGY: TYPOLOGY: Stack\n RISK_LEVEL: Low\nreasoning: no\nREASONING: a\rREASONING: b",
    "**TYPOLOGY:** Stack\nRISK_LEVEL:\nREASONING:",
    "TYPOLOGY:TYPOTYPOLOGY:LOGY:\nREASONING: \x1f",
]
HEADERS = [
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid,"
    "Payment Currency,Payment Format,Is Laundering",
    '\xa0TIMESTAMP\t,"From Bank", ACCOUNT ,To Bank,Account.1,Amount Received,"A, ""b""",Amount Paid,'
    "Payment Currency,Account,Account",
    "Memo,To Bank,,,x  y,Amount Paid,Payment Currency,Amount Paid,Receiving Currency,"
    'Payment Format,"Open, end',
]
EDGE_CASE_FIELDS = [
    *["", " ", '""', '"a,b"', '"say ""hi"""', 'mid"dle', '"open', '"shut"x', ' "late"'],
    *["NaN", "Infinity", "1d", "0x10"],
    *[
        " 12.5 ",
        "+.5",
        "5.",
        ".",
        "1.5e4",
        "1e",
        "1e999",
        "١٢",
        "000",
        "0A",
        "1\t",
        "01",
        "2",
        '"1"',
        "9500",
    ],
    *[
        "2026/02/30 10:00",
        "2026/03/01 24:00",
        "2026/3/1 10:00",
        "2026/03/01 10:00 ",
        "0000/01/01 00:00",
    ],
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    transfers = _generate_transfers(rng)
    lines = _generate_feed_lines(rng)
    txn_ids = [row["txn_id"] for row in transfers]
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    return {
        "transfers": transfers,
        "feed_lines": lines,
        "typologies": [
            typology(
                "b",
                "Stack",
                "A large amount passes bank after bank.",
                "transaction above reporting threshold",
            ),
            typology(
                "a",
                "Fan-In",
                "Paid within the same bank.",
                "transaction, payment format cheque",
            ),
            typology(
                "C",
                "In-Fan",
                "Paid within the same bank.",
                "transaction, payment format cheque",
            ),
            typology("d", "Cycle"),
        ],
        "kb_entries": _generate_kb_entries(rng, centres[:8]),
        "transfer_vectors": _generate_vector_rows(rng, centres, txn_ids),
        "model_calls": _generate_model_calls(
            rng, txn_ids + [row["line_id"] for row in lines]
        ),
        "transaction_results": _generate_results(rng, transfers),
        "batch_runs": _generate_batch_runs(rng),
        "explorer_filters": _generate_filters(rng),
    }


def _generate_transfers(rng) -> list[dict]:
    accounts = ["1/HUB"] * 12 + [
        f"{bank}/{account_id}"
        for bank in ("1", "2", "12")
        for account_id in "3 23 A B C D E F".split()
    ]
    rows = []
    for txn_id in [-(2**62), 2**62, *rng.sample(range(-300, 3000), 700)]:
        amount = rng.choice(
            EDGE_CASE_AMOUNTS if rng.random() < 0.15 else COMMON_AMOUNTS
        )
        row = transfer(
            txn_id,
            rng.choice(accounts),
            rng.choice(accounts),
            amount,
            hours=2 + 6 * rng.randrange(70),
        )
        row["ts"] += timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 500_000]))
        novel_format = " ".join(f"kind{rng.randrange(12)}".split() * 9)
        row |= {
            "payment_format": rng.choice(
                [*PAYMENT_FORMATS, novel_format, novel_format, novel_format]
            ),
            "is_laundering": rng.choice([0, 0, 1, 2, None]),
        }
        if rng.random() < 0.08:
            row["receiving_currency"] = rng.choice(["euro", "Yen"])
        if rng.random() < 0.1:
            null_column_groups = [
                "ts",
                "from_bank",
                "from_bank to_bank",
                "from_account to_account",
                "payment_currency receiving_currency",
            ]
            row |= dict.fromkeys(rng.choice(null_column_groups).split())
        rows.append(
            {**rows[-1], "txn_id": txn_id} if rows and rng.random() < 0.05 else row
        )
    return rows


def _generate_feed_lines(rng) -> list[dict]:
    lines_by_file = {
        f"desk {i}/ü.csv": ["", "  ", header] for i, header in enumerate(HEADERS)
    }
    for lines in lines_by_file.values():
        for _ in range(130):
            bank = rng.randrange(3)
            amount = rng.randrange(12000)
            fields = f"2026/03/08 02:30,001,00A,0{bank},00B,5,Euro,{amount},Euro,Wire,1".split(
                ","
            )
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
            lines.append(",".join(fields))
        lines += [
            lines[2],
            " ",
            "\t",
            "a,b",
            lines[-1] + ",",
            "," * 10,
            ',,"' + 'long ""text"", ' * 3000 + '"' + "," * 8,
        ]
    lines_by_file |= {"only header": HEADERS[:1], "only blank": [" "]}
    file_order = [name for name, lines in lines_by_file.items() for _ in lines]
    rng.shuffle(file_order)
    return [
        {
            "line_id": 10_000 + 3 * i,
            "file_name": name,
            "line_text": lines_by_file[name].pop(0),
        }
        for i, name in enumerate(file_order)
    ]


def _generate_vector(rng, centres) -> list[float] | None:
    point = [value + rng.gauss(0, 0.8) for value in rng.choice(centres)]
    vector = [round(256 * value / math.hypot(*point)) / 256 for value in point]
    invalid_vectors = [
        [],
        vector[:10],
        vector + [0.0],
        *(
            [invalid_value, *vector[1:]]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    return rng.choice(invalid_vectors) if rng.random() < 0.1 else vector


def _generate_kb_entries(rng, centres) -> list[dict]:
    vectors = [_generate_vector(rng, centres) for _ in range(16)]
    return [
        {
            "entry_id": f"{rng.choice('aZé')}{i}",
            "document": rng.choice(
                [
                    "",
                    "…",
                    "Large amount, bank to bank",
                    "Transaction within the same bank",
                    "Cheque",
                ]
            ),
            "typology": rng.choice(TYPOLOGY_NAMES),
            "risk_level": rng.choice(RISK_LEVEL_VARIANTS),
            "entry_source": rng.choice([None, "llm_discovered", "LLM_DISCOVERED"]),
            "learned_at": rng.choice(
                [
                    None,
                    timestamp_at(1),
                    timestamp_at(2),
                    timestamp_at(3),
                    timestamp_at(50.5),
                ]
            ),
            "embedding": rng.choice(vectors),
        }
        for i in range(30)
    ]


def _generate_vector_rows(rng, centres, txn_ids) -> list[dict]:
    shared_vector = [0.125] * 64
    rows = [
        {
            "txn_id": txn_id,
            "encoded_at": rng.choice(
                [None, timestamp_at(0), timestamp_at(2), timestamp_at(51)]
            ),
            "embedding": rng.choices(
                [_generate_vector(rng, centres), shared_vector, None], [20, 10, 1]
            )[0],
        }
        for txn_id in txn_ids[:500]
    ]
    return rows + rows[:40]


def _generate_model_calls(rng, txn_ids) -> list[dict]:
    rows = []
    for call_id in rng.sample(range(5000), 900):
        reply_text = reply(
            rng.choice(TYPOLOGY_NAMES),
            rng.choice(RISK_LEVEL_VARIANTS),
            rng.choice(["", "Odd.", "Seen before, and often."]),
        )
        token_usage = {
            "prompt_tokens": rng.choice([None, 0, 5000]),
            "completion_tokens": rng.choice([None, 1000]),
        }
        called_at = START_TIME + timedelta(
            days=rng.randrange(3),
            seconds=20 * rng.randrange(-12, 12),
            microseconds=rng.randrange(2),
        )
        overrides = {
            "called_at": called_at,
            "model_name": rng.choice("mmmn"),
            "error_text": rng.choice([None, "timed out"]),
            "token_usage": rng.choice([None, token_usage, token_usage, token_usage]),
        }
        rows.append(
            make_model_call(
                call_id,
                rng.choice(txn_ids),
                rng.choice([reply_text, rng.choice(EDGE_CASE_REPLIES)]),
                **overrides,
            )
        )
    return rows + rows[:50]


def _generate_results(rng, transfers) -> list[dict]:
    rule_texts = [
        "Cross-currency large, Cross-currency",
        "self-transfer",
        "A Structuring case",
        "",
    ]
    return [
        rng.choice(transfers[400:600])
        | {
            "result_id": result_id,
            "run_id": rng.randrange(1, 5),
            "batch_number": rng.randrange(1, 40),
            "detection_status": rng.choice([*STATUSES, None]),
            "risk_level": rng.choice([*RISK_LEVEL_VARIANTS, "Unknown", None]),
            "typology": rng.choice([*TYPOLOGY_NAMES, None]),
            "similarity": rng.choice(
                [None, math.nan, math.inf, rng.random(), rng.random(), 0.45]
            ),
            "rule_triggered": rng.choice([None, None, rng.choice(rule_texts)]),
            "escalated_to_llm": rng.choice([None, 0, 1, 1, 2]),
            "llm_reasoning": rng.choice([None, "", " ", "Because."]),
        }
        for result_id in rng.sample(range(1000), 400)
    ]


def _generate_batch_runs(rng) -> list[dict]:
    return [
        {
            "log_id": log_id,
            "run_id": rng.randrange(1, 30),
            "batch_number": rng.randrange(1, 3),
            "total_transactions": rng.choice([0, 1, 2, 3, 2**31 - 1]),
            "rag_resolved": rng.choice([0, 2, 2**31 - 1]),
            "llm_escalated": rng.randrange(30),
            "llm_unknown": rng.choice([None, 0, 3]),
            "knowledge_base_size": rng.randrange(8, 50),
            "run_timestamp": timestamp_at(rng.randrange(4)),
        }
        for log_id in rng.sample(range(200), 60)
    ]


def _generate_filters(rng) -> list[dict]:
    def sample_filter_values(options):
        return rng.choice(
            [
                None,
                [],
                [None],
                rng.choices([*options, None], k=5),
                rng.choices(options, k=5),
            ]
        )

    return [
        {
            "filter_id": filter_id,
            "risk_levels": sample_filter_values(RISK_LEVEL_VARIANTS),
            "statuses": sample_filter_values(STATUSES),
            "typology_names": sample_filter_values(TYPOLOGY_NAMES),
            "llm_only": rng.choice([None, False, True]),
        }
        for filter_id in range(40)
    ]
