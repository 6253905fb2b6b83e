"""PII detection within a single text: validated identifiers, candidate mentions and context patterns."""

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")
# Every identifier and candidate contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# The lookbehinds are only an optimization: they avoid retrying inside a run that just failed to match.
_IDENTIFIER_REGEXES = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_CANDIDATE_REGEX = re.compile(
    r"""(?<![A-Za-z0-9])\+?\(?[0-9]{1,6}(?:[ ().-]{1,2}[0-9]{1,8}){1,5}(?![A-Za-z0-9])  # groups of digits
      | [A-Za-z0-9]++(?:[._%+@:/-]{1,2}[A-Za-z0-9]++)*+  # one compound word""",
    re.VERBOSE,
)
# Shorter matches are treated as ordinary numbers.
_MIN_CANDIDATE_CHARS = 6
# Context window on each side of a mention. Words that overlap it are included in full.
_CONTEXT_CHARS = 40
# Longer patterns are replaced by their SHA-256 digest.
_MAX_UNHASHED_PATTERN_LENGTH = 200
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)
_NOT_DIGIT = re.compile(r"[^0-9]")
_WORD = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A text span. `kind` is None for a candidate, which only a learned pattern can classify."""

    kind: str | None
    start: int
    end: int


def find_validated_identifiers(text: str) -> list[Mention]:
    """Find the leftmost non-overlapping matches of each kind and return those that pass validation."""
    return [
        Mention(kind, *match.span())
        for kind in (KINDS if "@" in text else KINDS[1:])
        for match in _IDENTIFIER_REGEXES[kind].finditer(text)
        if _is_valid_identifier(kind, match[0])
    ]


def find_candidate_mentions(
    text: str, known_mentions: list[Mention]
) -> Iterator[Mention]:
    """Yield digit groups and longer words containing a digit or `@`, skipping `known_mentions`."""
    pos = 0
    for start, end in sorted(
        [(start, end) for _, start, end in known_mentions] + [(len(text), len(text))]
    ):
        prefilter_match = _PREFILTER_REGEX.search(text, pos, start)
        for match in (
            _CANDIDATE_REGEX.finditer(text, pos, start) if prefilter_match else ()
        ):
            if len(match[0]) >= _MIN_CANDIDATE_CHARS and _PREFILTER_REGEX.search(
                match[0]
            ):
                yield Mention(None, *match.span())
        pos = max(pos, end)


def extract_patterns(text: str, mention: Mention) -> list[str]:
    """Return a mention's lexical patterns. `_` is a wildcard for any candidate and `[...]` is a word shape."""
    context_start = max(mention.start - _CONTEXT_CHARS, 0)
    context_end = mention.end + _CONTEXT_CHARS
    while context_start and _WORD.fullmatch(text, context_start - 1, context_start + 1):
        context_start -= 1
    if boundary_word := _WORD.match(text, context_end - 1):
        context_end = boundary_word.end()
    left_words = _WORD.findall(text[context_start : mention.start].lower())
    right_words = _WORD.findall(text[mention.end : context_end].lower())
    shape = f"[{_word_shape(text[mention.start : mention.end])}]"
    patterns = [shape]
    if left_words:
        patterns += f"{left_words[-1]} {shape}", f"{left_words[-1]} _"
        patterns += [f"{word} {left_words[-1]} _" for word in left_words[-2:-1]]
        patterns += [f"{left_words[-1]} _ {word}" for word in right_words[:1]]
    return [*map(_hash_pattern, patterns)]


def _hash_pattern(pattern: str) -> str:
    if len(pattern) <= _MAX_UNHASHED_PATTERN_LENGTH:
        return pattern
    return f"#{hashlib.sha256(pattern.encode()).hexdigest()}"


def _word_shape(identifier: str) -> str:
    """Map digits to `9`. If there are letters, collapse letter runs to `a` and digit runs to a single `9`."""
    shape = re.sub("[0-9]", "9", identifier)
    return re.sub("9+", "9", _WORD.sub("a", shape)) if _WORD.search(shape) else shape


def _is_valid_identifier(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = _NOT_DIGIT.sub("", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
