"""Tests for secret scanning. All credentials are synthetic."""

import base64
import hashlib
import math
import random

import pytest

from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    run_duckdb_query,
    collect_column_by_id,
    write_corpus,
)
from tests.support.rows import assert_same_rows, values
from txnscreen.llm import queries
from txnscreen.llm.scans.assignments import parse_assignments
from txnscreen.llm.scans.secrets import SECRET_COUNTS_SQL, find_secrets

SUSPECT_LITERALS = {
    'dbPassword = "t0p!Secret"': ["t0p!Secret"],
    "db:\n  pwd: k3Jx9#Lq\n  host: db01.internal": ["k3Jx9#Lq"],
    '{"user": "ann9876", "client_secret": "Zx81-kkP0"}': ["Zx81-kkP0"],
    "export API_KEY=Qw7uu81z": ["Qw7uu81z"],
    "config['auth_token'] => 'r4nd0m-Val'": ["r4nd0m-Val"],
    'private_key: str = """Ab1\nCd2Ef3"""': ["Ab1\nCd2Ef3"],
    '#define WIFI_PASSWORD "h0me-Net77"': ["h0me-Net77"],
    'var dbPwd string = "k3Jx9#Lq77"': ["k3Jx9#Lq77"],
    "tls:\n  secret: |-\n    Ab1\n\n    Cd2Ef3\n  host: db01.internal": [
        "Ab1\n\n    Cd2Ef3"
    ],
    "run: |\n  export TOKEN=Qw7uu81z\nsecret: |\nnext: Ab1Cd2Ef3": ["Qw7uu81z"],
    'title = "unclosed\npwd = "k3Jx9#Lq"': ["k3Jx9#Lq"],
    "<password>Xm1-pass9</password>": ["Xm1-pass9"],
    'url = "Server=db1;Password=Ln8!zzQ4;Port=5"': ["Ln8!zzQ4"],
    "don't forget: passphrase := `Go1ang-r4w`": ["Go1ang-r4w"],
    'a = "Ab1"\nb = a + "Cd2"\nc = b\nunused = "Zz9Yy8Xx7"\npassword = c + "Ef3"': [
        "Ab1",
        "Cd2",
        "Ef3",
    ],
    'HEAD=Pq7\nTOKEN="${HEAD}-Rs8t"': ["Pq7", "-Rs8t"],
    'x = "Old1-value"\nx = "New2-value"\nsecret = x': ["New2-value"],
    'x = "Old1-value"\nx = load(2)\nsecret = x': [],
    'password = os.environ["DB_PASS1"]\ntoken = get_token2()\nsecret = other_name': [],
    'password = "changeme1"\ntoken = "${FROM_VAULT1}"\nsecret = ""\npwd = "x1"': [],
    'password_file = "/etc/app1/pw"\ntokenizer = "gpt2-Large"\nbypass = "Route66-x"': [],
    'if password == "Guess1ng": the secret: patience': [],
}


def test_flags_literals_that_flow_into_sensitive_variables(spark):
    spans_per_doc = collect_column_by_id(
        find_secrets(make_docs_df(spark, SUSPECT_LITERALS)), "spans"
    )
    literals = {
        text: [text[span["start"] : span["end"]] for span in spans if not span["base"]]
        for text, spans in zip(SUSPECT_LITERALS, spans_per_doc)
    }
    assert literals == SUSPECT_LITERALS


def test_detects_full_span_of_keys_passphrases_and_long_literals(spark):
    # The key is random bytes and the passphrases are synthetic.
    body = base64.encodebytes(random.Random(0).randbytes(1200)).decode()
    key = f"-----BEGIN PRIVATE KEY-----\n{body}-----END PRIVATE KEY-----"
    secrets = [
        ('private_key = "{}"', key.replace("\n", "\\n")),
        ("signing_key = '''{}'''", key),
        ("private_key = '''{}'''", f"{key[:900]}xXxx{key[900:]}"),
        ('pem = "{}"\nprivate_key = pem', key.replace("\n", "\\n")),
        ('passphrase = "{}"', "purple otter climbs slowly"),
        ('token = "{}"', "q7Zp 9xKw 3Lm8 Tt2v"),
        ('token = "{}"', "A" * 600 + "q7Zp9xKw3Lm8"),
        ('a = "{}"\ntoken = a', "A" * 60_000 + "q7Zp9xKw3Lm8"),
        ('a = "{}"\n' + "a = a + a\n" * 5_000 + "token = a", "q7Z"),
        ('PRIVATE_KEY="{}"\nPORT=1', key),
        ("private_key: |\n  {}\nport: 1", key.replace("\n", "\n  ")),
    ]
    non_secrets = [
        'auth = "Sign in again, it\'s been 30 days."',
        f'token = "sk1{"x" * 80}"',
    ]
    texts = [template.format(value) for template, value in secrets] + non_secrets
    spans_per_doc = collect_column_by_id(
        find_secrets(make_docs_df(spark, texts)), "spans"
    )
    literals = [
        [text[span["start"] : span["end"]] for span in spans if not span["base"]]
        for text, spans in zip(texts, spans_per_doc)
    ]
    assert literals == [[value] for _, value in secrets] + [[], []]


def test_scores_match_reference_on_fully_expanded_values(spark):
    rng, programs, expected = random.Random(1), [], []
    for _ in range(300):
        text, constants = "", {}
        for name in [*rng.choices("abc", k=5), "token"]:
            text, value, spans = f"{text}\n{name} =", "", set()
            for separator in [" ", " + ", " + "][: rng.randint(1, 3)]:
                if constants and rng.random() < 0.6:
                    source_name = rng.choice(sorted(constants))
                    term, (part, part_spans) = source_name, constants[source_name]
                else:
                    part = rng.choice(["q", "qq", "q" * 700, "q" * 700, "qz", "7", "Z"])
                    term = f'"{part}"'
                    start = len(text + separator) + 1
                    part_spans = {(start, start + len(part))}
                text, value, spans = (
                    text + separator + term,
                    value + part,
                    spans | part_spans,
                )
            constants[name] = value, spans
        entropy_bits = sum(
            value.count(char) * math.log2(len(value) / value.count(char))
            for char in set(value)
        )
        n_char_classes = sum(
            any(map(predicate, value))
            for predicate in (str.islower, str.isupper, str.isdigit)
        )
        score = (
            0.9
            * (0.5 * min(entropy_bits / 40, 1) + 0.25 * min(n_char_classes, 2))
            * (len(value) >= 6)
        )
        programs.append(text)
        expected.append(
            [(*span, pytest.approx(score)) for span in sorted(spans) if score >= 0.5]
        )

    spans_per_doc = collect_column_by_id(
        find_secrets(make_docs_df(spark, programs)), "spans"
    )

    literals = [
        [(s["start"], s["end"], s["score"]) for s in spans if not s["base"]]
        for spans in spans_per_doc
    ]
    assert literals == expected
    assert 10 < expected.count([]) < 200


def spelled_out(part) -> str:
    return part if isinstance(part, str) else "".join(map(spelled_out, part.parts))


def test_constants_are_folded():
    assignments = parse_assignments('a = "x" "y"\nb = f"<{a}>" + a\nc = $b')
    assert {assignment.name: spelled_out(assignment) for assignment in assignments} == {
        "a": "xy",
        "b": "<xy>xy",
        "c": "<xy>xy",
    }


@pytest.mark.parametrize(
    "unit",
    [
        "a = a + a\n",
        '"',
        '\\"',
        "a",
        "a=",
        "a:",
        " ",
        "<a",
        "${",
        "a=(\n",
        " a: |\n",
        'a="\n',
    ],
)
def test_parses_long_inputs_in_linear_time(unit):
    assert (
        parse_assignments(f'last = "x"\na = "b"\n{unit * 100_000}(')[0].name == "last"
    )


def test_query_matches_expected_values_and_reference_sql(spark, tmp_path):
    texts = [
        f'🙂 TOKEN = "{"ab" * 16}"',
        f"AKIA{'Z' * 12} AKIA{'Z' * 11} {'f' * 31} apikey:abcdefg ſecret=abcdefgh",
        "",
        None,
    ]
    corpus_dir = write_corpus(tmp_path, [make_doc(*row) for row in enumerate(texts)])
    result_df = queries.secret_scan(spark, corpus_dir)
    base_spans = ["assign:2:43,hex:11:43", "access:0:16", "", ""]
    assert collect_column_by_id(result_df, "spans") == [
        f"{base_spans[0]},literal:11:43",
        *base_spans[1:],
    ]
    assert collect_column_by_id(result_df, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
    assert values(result_df, "doc_id", "n_assign", "n_access", "n_hex")[:2] == [
        (0, 1, 0, 1),
        (1, 0, 1, 0),
    ]
    assert_same_rows(run_duckdb_query(SECRET_COUNTS_SQL, corpus_dir), result_df)
