"""Detect secrets by their format and by the variable names they are assigned to.

A literal is flagged if its value flows into a sensitive name, directly or through other constants, and the
value looks like a secret rather than a placeholder or an ordinary word.
"""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from txnscreen.llm.scans.assignments import Assignment, parse_assignments
from txnscreen.llm.text.batches import prepare_for_python_udf, with_computed_columns
from txnscreen.llm.text.spans import scan_if

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
MIN_SCORE = 0.5

_PLAIN_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_PLAIN_VALUE_CHARS = 8
_SECRET_REGEXES = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

# Confidence that a name holds a secret, keyed by a word in the name or two adjacent words concatenated.
_SENSITIVE_WORDS = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "secret", "apikey", "privatekey"), 1.0
    ),
    **dict.fromkeys(
        ("pwd", "token", "accesskey", "signingkey", "encryptionkey", "masterkey"), 0.9
    ),
    **dict.fromkeys(("credential", "credentials", "bearer"), 0.8),
    **dict.fromkeys(("pass", "auth", "authorization"), 0.7),
}
# Names ending in one of these words hold metadata about a secret, not the secret itself.
_METADATA_WORDS = frozenset(
    "count dir endpoint expiry field file format header hint id label length message name path policy "
    "prompt size timeout type uri url user username".split()
)
_PLACEHOLDER = re.compile(
    r"change.?me|example|placeholder|redacted|your[_ -]|xxxx|\*\*\*|^<.*>$|\{\{|\$\{|^\$\w+$|^\{\w+\}$",
    re.IGNORECASE,
)
_VARIABLE_OR_WORD = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*\W*")
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")
_ENCODED_LINE = re.compile("[A-Za-z0-9+/]{64,}")
_PROSE_WORD = re.compile(
    r"\W*+(?:[^\W\d_]{1,20}+(?:['’-][^\W\d_]{1,20}+)*+|\d{1,4}+)\W*+"
)
# Character counts of longer values are scaled down proportionally, which does not affect scores.
_MAX_COUNT = 2.0**60
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PREFILTER_PATTERN = "|".join(
    ["AKIA", "[0-9a-f]{32}", f"(?i:key|{'|'.join(_SENSITIVE_WORDS)})"]
)

_SPANS_SCHEMA = """
    spans array<struct<kind: string, start: long, end: long, base: boolean, score: double, name: string>>
"""

# DuckDB reference query that counts fixed-format secrets per document.
SECRET_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '?', 'g') AS text FROM documents
)
SELECT doc_id,
    len([v FOR v IN regexp_extract_all(
             text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2)
         IF len(v) >= 8]) AS n_assign,
    len([m FOR m IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF len(m) >= 16]) AS n_access,
    len([m FOR m IN regexp_extract_all(text, '[0-9a-f]+') IF len(m) >= 32]) AS n_hex
FROM texts
"""


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Scan each full `text` for secrets and add its `spans`, sorted by start offset and kind.

    `base` spans match a fixed format and have a score of 1. `literal` spans include the sensitive `name` they
    flow into; if there are several, the highest-scoring one is used, with ties going to the alphabetically
    last. Spans of different kinds may overlap, and never include the secret values. Null or empty text has
    no spans. Duplicate rows are preserved, and an existing `spans` column is replaced.
    """

    def scan(text: str) -> list[tuple]:
        spans = _find_regex_secrets(text) + _find_suspicious_literals(text, min_score)
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

    return with_computed_columns(
        prepare_for_python_udf(docs),
        _SPANS_SCHEMA,
        lambda texts: {"spans": scan_if(texts, _PREFILTER_PATTERN, scan, [])},
    )


def _find_regex_secrets(text: str) -> list[tuple]:
    matches = [
        ("assign", m)
        for m in _PLAIN_ASSIGNMENT.finditer(text)
        if len(m[2]) >= _MIN_PLAIN_VALUE_CHARS
    ]
    matches += [
        (kind, match)
        for kind, regex in _SECRET_REGEXES.items()
        for match in regex.finditer(text)
    ]
    return [(kind, *match.span(), True, 1.0, None) for kind, match in matches]


def _find_suspicious_literals(text: str, min_score: float) -> list[tuple]:
    """Find likely secrets by propagating scores from assignments to their sources in one reverse pass."""
    sensitivities = {
        assignment: _score_name_sensitivity(assignment.name)
        for assignment in parse_assignments(text)
    }
    spans = []
    inherited_scores = defaultdict(lambda: (0.0, ""))
    value_stats = _propagate_constants(sensitivities)
    for assignment, sensitivity in reversed(sensitivities.items()):
        score = sensitivity and sensitivity * value_stats[assignment].plausibility(
            assignment.quoted, sensitivity
        )
        best_match = max(inherited_scores[assignment], (score, assignment.name))
        for source in assignment.sources:
            inherited_scores[source] = max(inherited_scores[source], best_match)
        if best_match[0] >= min_score:
            spans += [
                ("literal", start, end, False, *best_match)
                for start, end in assignment.literals
            ]
    return spans


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS:
        return 0.0
    return max(
        _SENSITIVE_WORDS.get(word, 0.0)
        for word in (*words, *map("".join, pairwise(words)))
    )


class _ValueStats(NamedTuple):
    """Mergeable statistics for scoring a value of any length from its parts."""

    characters: Counter
    prose_chars: float
    is_word: bool
    is_placeholder: bool

    @classmethod
    def of(cls, text: str) -> Self:
        prose_chars = sum(
            len(word) for word in text.split() if _PROSE_WORD.fullmatch(word)
        )
        return cls(
            Counter(text),
            prose_chars,
            bool(_VARIABLE_OR_WORD.fullmatch(text)),
            _is_placeholder(text),
        )

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        if len(parts) == 1:
            return parts[0]
        counts, prose_chars, word_flags, placeholder_flags = zip(*parts)
        characters = Counter()
        scale = min(_MAX_COUNT / sum(map(Counter.total, counts)), 1)
        for part_counts in counts:
            characters.update(
                {character: scale * count for character, count in part_counts.items()}
            )
        return cls(
            +characters,
            scale * sum(prose_chars),
            all(word_flags),
            any(placeholder_flags),
        )

    def plausibility(self, quoted: bool, sensitivity: float) -> float:
        """Return a score from 0 to 1 that weights total entropy and character class diversity equally.

        Sentences (several spaces, mostly plain words and numbers) are penalized unless the name has maximum
        sensitivity, in which case the value may be a passphrase.
        """
        counts = self.characters
        length = self.characters.total()
        if length < 6 or self.is_placeholder or (self.is_word and not quoted):
            return 0.0
        entropy_bits = sum(
            count * math.log2(length / count) for count in counts.values()
        )
        num_classes = sum(
            bool(re.search(char_class, "".join(counts)))
            for char_class in _CHARACTER_CLASSES
        )
        non_space_chars = sum(
            count for character, count in counts.items() if not character.isspace()
        )
        is_sentence = (
            sensitivity < 1
            and counts[" "] > 1
            and 2 * self.prose_chars > non_space_chars
        )
        return (0.5 * min(entropy_bits / 40, 1) + 0.25 * min(num_classes, 2)) * (
            0.45 if is_sentence else 1
        )


def _propagate_constants(
    sensitivities: dict[Assignment, float],
) -> dict[Assignment, _ValueStats]:
    """Compute value statistics for assignments to sensitive names and their transitive sources."""
    required = {
        assignment for assignment, sensitivity in sensitivities.items() if sensitivity
    }
    value_stats = {}
    for assignment in reversed(sensitivities):
        required.update(assignment.sources if assignment in required else ())
    for assignment in filter(required.__contains__, sensitivities):
        parts = []
        for part_type, group in groupby(assignment.parts, type):
            parts += (
                [_ValueStats.of("".join(group))]
                if part_type is str
                else map(value_stats.get, group)
            )
        value_stats[assignment] = _ValueStats.joined(parts)
    return value_stats


def _is_placeholder(value: str) -> bool:
    """Check for placeholder markers, ignoring long random runs (e.g. key lines) that may match by chance."""
    cleaned_value = _ENCODED_LINE.sub(
        lambda match: "?" if len(set(match[0])) > 24 else match[0], value
    )
    return bool(_PLACEHOLDER.search(cleaned_value))
