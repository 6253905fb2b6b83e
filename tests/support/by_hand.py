"""Row-by-row Python reference implementations of transfer screening and feed parsing."""

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime

import numpy as np

from txnscreen.functions.descriptions import DOCUMENT_TEMPLATE, SENTENCE_TEMPLATES
from txnscreen.functions.rules import RULE_COLUMNS, RULES
from txnscreen.functions.strings import WHITE_SPACE
from txnscreen.settings import DEFAULT_SETTINGS, LearningMode, ScreeningSettings

AMOUNT_FIELDS = ("amount_paid", "amount_received")
TEXT_FIELDS = (
    "from_account",
    "to_account",
    "receiving_currency",
    "payment_currency",
    "payment_format",
)


def _amount_paid_or_nan(row) -> float:
    return math.nan if row["amount_paid"] is None else row["amount_paid"]


def rule_decision(row) -> dict | None:
    is_same_bank = row["from_bank"] == row["to_bank"]
    is_cross_currency = row["payment_currency"] != row["receiving_currency"]
    matches = [
        is_same_bank and row["from_account"] == row["to_account"],
        not is_same_bank and 9000 <= _amount_paid_or_nan(row) <= 9999,
        is_cross_currency and _amount_paid_or_nan(row) >= 10000,
        is_cross_currency,
    ]
    return (
        {name: getattr(RULES[matches.index(True)], name) for name in RULE_COLUMNS}
        if any(matches)
        else None
    )


def description(row) -> str:
    def non_null_equal(left, right):
        return row[left] is not None and row[left] == row[right]

    conditions = {
        "converted": not non_null_equal("payment_currency", "receiving_currency"),
        "one_account": non_null_equal("from_account", "to_account"),
        "one_bank": non_null_equal("from_bank", "to_bank"),
        "two_banks": not non_null_equal("from_bank", "to_bank"),
        "structured": 9000 <= _amount_paid_or_nan(row) <= 9999,
        "large": _amount_paid_or_nan(row) >= 10000,
    }
    format_args = {
        name: "nan" if value is None else value for name, value in row.items()
    }
    return "".join(
        template.format(**format_args)
        for key, template in SENTENCE_TEMPLATES.items()
        if conditions.get(key, True)
    )


def word_counts(text: str) -> Counter:
    return Counter(word.lower() for word in re.findall("[A-Za-z0-9]+", text))


def cosine(left: Counter, right: Counter) -> float:
    dot = sum(count * right[word] for word, count in left.items() if word in right)
    return (
        dot / (math.hypot(*left.values()) * math.hypot(*right.values())) if dot else 0.0
    )


def parse_logged_call(model_call: dict) -> dict:
    """Parse the reply of a logged model call. Pass an empty dict for a transfer with no logged call."""
    text = model_call.get("reply")
    lines = (text or "").strip(WHITE_SPACE).split("\n")

    def extract_tag_value(tag, default):
        matches = [line for line in lines if line.startswith(tag)]
        return matches[-1].replace(tag, "").strip(WHITE_SPACE) if matches else default

    error_message = f"LLM call failed: {model_call.get('error_text') or ''}"
    return {
        "detection_status": "LLM_ERROR" if text is None else "LLM_ANALYZED",
        "typology": extract_tag_value("TYPOLOGY:", "UNKNOWN"),
        "risk_level": extract_tag_value("RISK_LEVEL:", "Medium"),
        "llm_reasoning": extract_tag_value(
            "REASONING:", error_message if text is None else ""
        ),
    }


def is_usable(reply: dict) -> bool:
    has_typology = reply["typology"].upper() not in ("", "UNKNOWN")
    return (
        reply["detection_status"] == "LLM_ANALYZED"
        and has_typology
        and reply["llm_reasoning"] != ""
    )


def build_catalogue_entries(typologies) -> list[dict]:
    return [
        {**row, "document": DOCUMENT_TEMPLATE.format(**row), "entry_source": None}
        for row in typologies
    ]


def usable_vectors(rows, key="txn_id") -> list[dict]:
    def is_valid(vector):
        return len(vector or ()) == 64 and all(
            value is not None and math.isfinite(value) for value in vector
        )

    return sorted(
        {row[key]: row for row in rows if is_valid(row["embedding"])}.values(),
        key=lambda row: row[key],
    )


def closeness(left, right):
    return 1 - ((np.asarray(left) - np.asarray(right)) ** 2).sum(axis=-1) / 2


@dataclass
class ScreeningOutcome:
    entries: list[dict]
    decisions: list[dict] = field(default_factory=list)
    log: list[dict] = field(default_factory=list)


class WordScreening:
    """Screen transfer descriptions by bag-of-words similarity. Knowledge base entries persist across runs."""

    def __init__(self, entries, calls, settings: ScreeningSettings = DEFAULT_SETTINGS):
        sorted_entries = sorted(entries, key=lambda entry: entry["entry_id"])
        self.entries = [
            {
                **entry,
                "learned_from": None,
                "point": self.embed(entry["document"], entry),
            }
            for entry in sorted_entries
        ]
        self.first_calls = {
            row["txn_id"]: row for row in sorted(calls, key=lambda row: -row["call_id"])
        }
        self.settings = settings

    describe = staticmethod(description)
    by_rule = staticmethod(rule_decision)
    similarity = staticmethod(cosine)
    decimals = 4

    def embed(self, text, row):
        return word_counts(text)

    def run(self, transfers, batch_numbers=None) -> ScreeningOutcome:
        outcome = ScreeningOutcome(self.entries)
        batch_size = self.settings.batch_size
        sorted_transfers = sorted(transfers, key=lambda row: row["txn_id"])
        for batch_number, offset in enumerate(
            range(0, len(sorted_transfers), batch_size), start=1
        ):
            if batch_numbers is None or batch_number in batch_numbers:
                self._batch(
                    batch_number,
                    sorted_transfers[offset : offset + batch_size],
                    outcome,
                )
        return outcome

    def _batch(self, batch_number, rows, outcome):
        visible_entries = (
            self.entries
            if self.settings.learning is LearningMode.PER_TRANSFER
            else list(self.entries)
        )
        replies = []
        for row in rows:
            decision = {
                **row,
                "batch_number": batch_number,
                "llm_reasoning": None,
                "learned": False,
                **self._match(row, visible_entries),
            }
            if decision["escalated_to_llm"] and len(replies) < self.settings.call_limit:
                replies.append(
                    parse_logged_call(self.first_calls.get(row["txn_id"], {}))
                )
                decision |= replies[-1]
                if (
                    is_usable(decision)
                    and self.settings.learning is not LearningMode.OFF
                ):
                    decision["learned"] = True
                    self._learn(row, replies[-1])
            outcome.decisions.append(decision)
        typologies = [
            reply["typology"].upper()
            for reply in replies
            if reply["detection_status"] == "LLM_ANALYZED"
        ]
        outcome.log.append(
            {
                "batch_number": batch_number,
                "total_transactions": len(rows),
                "rag_resolved": len(rows) - len(replies),
                "llm_escalated": len(replies),
                "llm_unknown": typologies.count("UNKNOWN"),
                "knowledge_base_size": len(self.entries),
            }
        )

    def _match(self, row, entries) -> dict:
        if rule_match := self.by_rule(row):
            return {**rule_match, "similarity": 1.0, "escalated_to_llm": 0}
        embedding = self.embed(self.describe(row), row)
        scores = [self.similarity(embedding, entry["point"]) for entry in entries]
        best_score = max(scores, default=-math.inf)
        is_match = best_score >= self.settings.threshold - 1e-12
        nearest_entry = next(
            (
                entry
                for entry, score in zip(entries, scores)
                if score >= best_score - 1e-12
            ),
            {},
        )
        matched_entry = nearest_entry if is_match else {}
        return {
            "detection_status": "RAG_MATCH" if is_match else "LLM_ESCALATION",
            "nearest": nearest_entry,
            "decided_by": matched_entry.get("entry_id"),
            "typology": matched_entry.get("typology"),
            "risk_level": matched_entry.get("risk_level"),
            "similarity": round(float(best_score), self.decimals) if scores else None,
            "rule_triggered": None,
            "escalated_to_llm": int(not is_match),
        }

    def _learn(self, row, reply):
        entry_number = 1 + sum(
            entry["entry_source"] == "llm_discovered" for entry in self.entries
        )
        document = DOCUMENT_TEMPLATE.format(
            typology=reply["typology"],
            description=reply["llm_reasoning"],
            indicators=self.describe(row),
        )
        provenance = {
            "entry_id": f"llm_discovered_{entry_number:03d}",
            "entry_source": "llm_discovered",
            "learned_from": row["txn_id"],
        }
        self.entries.append(
            {
                **reply,
                **provenance,
                "document": document,
                "point": self.embed(document, row),
            }
        )


class VectorScreening(WordScreening):
    """Screen transfers by their precomputed embeddings, without applying rules."""

    describe = staticmethod(lambda row: "")
    by_rule = staticmethod(lambda row: None)
    similarity = staticmethod(closeness)
    decimals = 15

    def embed(self, text, row):
        return np.array(row["embedding"])


def split_line(line: str) -> tuple[list[str], bool]:
    """Return the fields of a CSV line and whether all quoted fields are properly terminated."""
    fields = [""]
    state = "start"
    is_well_formed = True
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char == '"' and state in ("start", "closed"):
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif state in ("closed", "trailing"):
            state, is_well_formed = "trailing", False
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return fields, is_well_formed and state != "quoted"


@dataclass
class ParsedFeed:
    headers: list[dict] = field(default_factory=list)
    rejects: list[dict] = field(default_factory=list)
    transfers: list[dict] = field(default_factory=list)
    names: dict[str, list[str]] = field(default_factory=dict)


def read_feed(lines) -> ParsedFeed:
    feed = ParsedFeed()
    for line in sorted(lines, key=lambda row: row["line_id"]):
        file_name = line["file_name"]
        fields, is_well_formed = split_line(line["line_text"])
        if not line["line_text"].strip(" "):
            continue
        if file_name not in feed.names:
            feed.names[file_name] = _normalize_column_names(fields)
            feed.headers += [
                {
                    "file_name": file_name,
                    "field_no": field_no,
                    "raw_name": raw_name,
                    "column_name": name,
                }
                for field_no, (raw_name, name) in enumerate(
                    zip(fields, feed.names[file_name]), start=1
                )
            ]
            continue
        raw_row = {
            name: text or None
            for name, text in reversed(list(zip(feed.names[file_name], fields)))
        }
        if not is_well_formed or len(fields) != len(feed.names[file_name]):
            feed.rejects.append({**line, "reason": "bad_fields"})
        elif not all(
            _is_number(raw_row[name]) for name in AMOUNT_FIELDS if raw_row.get(name)
        ):
            feed.rejects.append({**line, "reason": "bad_amount"})
        else:
            metadata = {
                "txn_id": line["line_id"],
                "file_name": file_name,
                "batch_number": len(feed.transfers) // 200 + 1,
            }
            feed.transfers.append(metadata | _cast_fields(raw_row))
    return feed


def _normalize_column_names(raw_names) -> list[str]:
    normalized = [
        name.strip(WHITE_SPACE).lower().replace(" ", "_") for name in raw_names
    ]
    names = [
        f"{name}.{normalized[:i].count(name)}" if name in normalized[:i] else name
        for i, name in enumerate(normalized)
    ]
    return [
        {"account": "from_account", "account.1": "to_account"}.get(name, name)
        for name in names
    ]


def _is_number(text: str) -> bool:
    return bool(
        re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
        )
    )


def _cast_fields(raw_row: dict) -> dict:
    row = {name: raw_row.get(name) for name in TEXT_FIELDS}
    row |= {
        name: float(raw_row[name]) if raw_row.get(name) else None
        for name in AMOUNT_FIELDS
    }
    for name in ("from_bank", "to_bank"):
        code = raw_row.get(name)
        row[name] = (
            str(int(code)) if code and code.isascii() and code.isdigit() else code
        )
    timestamp_match = re.fullmatch(
        "([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})",
        raw_row.get("timestamp") or "",
    )
    try:
        row["ts"] = (
            datetime(*map(int, timestamp_match.groups())) if timestamp_match else None
        )
    except ValueError:
        row["ts"] = None
    return row | {"is_laundering": {"0": 0, "1": 1}.get(raw_row.get("is_laundering"))}
