"""Detect license notices using a positional index of their rarest words.

Words are weighted by inverse document frequency (IDF) in the corpus. A template matches when the text covers
enough of its weight in order and contains all its key phrases. The index stores positions only for the rarest
words that make up half of each template's weight, plus the rarest of every few words as anchors. A text with
at least 80% coverage must contain most of these, so no other words are looked up. Hits that align with the
template are chained, allowing insertions of any length, and only those chains are verified word by word.
"""

from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txnscreen.llm.scans.license_templates import (
    FAMILY_PHRASES,
    SPDX_TAG,
    LicenseTemplate,
    standard_templates,
)
from txnscreen.llm.text.batches import (
    prepare_for_python_udf,
    iter_text_slices,
    sanitized_text,
    with_computed_columns,
)
from txnscreen.llm.text.words import TokenizedTexts, split_words

MIN_COVERAGE = 0.8
_EXTRA_INDEXED_FRACTION = 0.3
_WORDS_PER_ANCHOR = 4
# A gap is counted when the distance between two hits differs from the template's by more than this many words.
_MAX_DRIFT_WITHOUT_GAP = 8
# Penalty per gap, in hits, regardless of gap length. Keeps isolated words from joining a chain.
_GAP_PENALTY_HITS = 2.5
# Weight multiplier applied once per gap when ranking overlapping notices.
_GAP_DISCOUNT_FACTOR = 0.9

_SCAN_RESULT_SCHEMA = """
    n_words long,
    mentions array<struct<label: string, start: long>>,
    notices array<struct<label: string, start: long, end: long, coverage: double>>
"""

# DuckDB reference query for the license family mentions in each document.
FAMILY_MENTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), ahead AS (
    SELECT doc_id, place,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, '')
        AS following
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), mentions AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM ahead JOIN (VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
                            ('cc by ', 'cc-by'), ('mit license ', 'mit')) AS phrases(phrase, label)
        ON starts_with(following, phrase)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id)
"""


class LicenseVocabulary:
    """Maps template and phrase words to ids starting at 1. Out-of-vocabulary words map to 0."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], families: Mapping[str, str]
    ) -> None:
        texts = [
            *families,
            *(
                " ".join([template.text, *template.key_phrases])
                for template in templates
            ),
        ]
        self._known = _tokenize(
            pa.array([*texts, *_further_terms(templates)], pa.string())
        ).distinct
        self.count = len(self._known) + 1

    def number(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        words = _tokenize(texts)
        return (
            words,
            (pc.index_in(words.distinct, self._known).fill_null(-1).to_numpy() + 1)[
                words.codes
            ],
        )

    def number_each(self, texts: Sequence[str]) -> list[np.ndarray]:
        words, word_ids = self.number(pa.array(texts, pa.string()))
        return [word_ids[start:end] for start, end in pairwise(words.offsets)]

    def frequencies(self, texts: pa.Array) -> np.ndarray:
        """Return the document frequency of each word id. Entry 0 is the total number of texts."""
        words, word_ids = self.number(texts)
        has_word = np.zeros((len(texts), self.count), bool)
        has_word[words.owners, word_ids] = has_word[:, 0] = True
        return has_word.sum(axis=0)


class _HitChain(NamedTuple):
    """Ordered hits. `start` and `last_start` are the template starts implied by the first and last hit."""

    score: float
    start: int
    last_start: int
    share: float
    gaps: int


class LicenseIndex:
    """Positional index of each template's rarest words. Its size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        families: Mapping[str, str],
        frequencies: np.ndarray,
        min_coverage: float = MIN_COVERAGE,
    ) -> None:
        self._words = LicenseVocabulary(templates, families)
        self._min_coverage = min_coverage
        self._families = list(
            zip(self._words.number_each(list(families)), families.values())
        )
        self._labels = [template.label for template in templates]
        self._texts = self._words.number_each([template.text for template in templates])
        self._key_phrases = [
            [*map(_word_ids_to_string, self._words.number_each(template.key_phrases))]
            for template in templates
        ]
        self._idf = np.log1p(frequencies[0] / np.maximum(frequencies, 1))

        terms = _further_terms(templates)
        self._further_terms = dict(
            zip(
                map(_word_ids_to_string, self._words.number_each(list(terms))),
                terms.values(),
            )
        )
        self._is_tag = [template.text.startswith(SPDX_TAG) for template in templates]

        # Per template: (position, normalized weight) postings and the total weight of each indexed word.
        self._postings = [{} for _ in templates]
        self._shares = np.zeros((self._words.count, len(templates)))
        for template_id, word_ids in enumerate(self._texts):
            weights = self._idf[word_ids] / self._idf[word_ids].sum()
            by_rarity = np.argsort(-weights, kind="stable")
            prefix_weights = np.cumsum(weights[by_rarity]) - weights[by_rarity]
            anchors = by_rarity[
                np.unique(by_rarity // _WORDS_PER_ANCHOR, return_index=True)[1]
            ]
            indexed = np.union1d(
                by_rarity[prefix_weights < 1 - min_coverage + _EXTRA_INDEXED_FRACTION],
                anchors,
            )
            np.add.at(self._shares[:, template_id], word_ids[indexed], weights[indexed])
            for pos in indexed[::-1].tolist():
                self._postings[template_id].setdefault(word_ids[pos], []).append(
                    (pos, weights[pos])
                )
        self._least_share = self._shares.sum(axis=0) - (1 - min_coverage) - 1e-6

    def scan(self, texts: pa.Array) -> dict:
        """Compute the `scan_licenses` output columns for a batch of texts."""
        words, word_ids = self._words.number(texts)
        row_indices = words.owners
        offsets = words.offsets.tolist()
        mentions = [[] for _ in offsets[1:]]
        notices = [[] for _ in offsets[1:]]
        for phrase, label in self._families:
            starts = _find_phrase_starts(phrase, word_ids)
            for start in starts[
                row_indices[starts] == row_indices[starts + len(phrase) - 1]
            ].tolist():
                mentions[row_indices[start]].append(
                    (label, start - offsets[row_indices[start]])
                )

        for row_mentions in mentions:
            row_mentions.sort(key=lambda mention: mention[1])

        hits = np.flatnonzero(self._shares.any(axis=1)[word_ids])
        candidate_rows, inverse = np.unique(row_indices[hits], return_inverse=True)
        has_word = np.zeros((len(candidate_rows), self._words.count), bool)
        has_word[inverse, word_ids[hits]] = True
        for row, word_mask in zip(candidate_rows.tolist(), has_word):
            if len(
                template_ids := np.flatnonzero(
                    self._shares[word_mask].sum(axis=0) >= self._least_share
                )
            ):
                notices[row] = self._notices(
                    word_ids[offsets[row] : offsets[row + 1]], template_ids
                )
        return {"n_words": words.counts, "mentions": mentions, "notices": notices}

    def _notices(self, word_ids: np.ndarray, template_ids: np.ndarray) -> list[tuple]:
        """Find the notices in one text, given the templates that passed the indexed-word prefilter."""
        encoded = _word_ids_to_string(word_ids)
        verified = []
        for template_id in (
            i for i in template_ids if self._has_key_phrases(i, encoded)
        ):
            for chain in self._chains(template_id, word_ids):
                start = max(chain.start - _MAX_DRIFT_WITHOUT_GAP, 0)
                window = encoded[
                    start : chain.last_start
                    + len(self._texts[template_id])
                    + _MAX_DRIFT_WITHOUT_GAP
                ]
                if match := self._verify(template_id, window):
                    weight, coverage, positions = match
                    sort_key = (
                        -weight * _GAP_DISCOUNT_FACTOR**chain.gaps,
                        -coverage,
                        self._labels[template_id],
                    )
                    verified.append(
                        (*sort_key, [start + pos for pos in positions], template_id)
                    )

        notices = []
        is_covered = np.zeros(len(word_ids), bool)
        for _, coverage, label, positions, template_id in sorted(verified):
            if is_covered[positions].mean() <= 0.5:
                is_covered[positions] = True
                notices.append((label, positions[0], positions[-1] + 1, -coverage))
                notices += (
                    self._rest_of_expression(encoded, positions[-1] + 1)
                    if self._is_tag[template_id]
                    else ()
                )
        return sorted(notices, key=lambda notice: notice[1])

    def _chains(self, template_id: int, word_ids: np.ndarray) -> list[_HitChain]:
        """Return the best chain per start position that covers enough of the template's indexed weight."""
        latest_by_pos, best_by_start = {}, {}
        for text_pos in np.flatnonzero(self._shares[word_ids, template_id]).tolist():
            for template_pos, weight in self._postings[template_id][word_ids[text_pos]]:
                start = text_pos - template_pos
                chain = _HitChain(1, start, start, weight, 0)
                for prev in (
                    prev
                    for prev_pos, prev in latest_by_pos.items()
                    if prev_pos < template_pos
                ):
                    has_gap = abs(start - prev.last_start) > _MAX_DRIFT_WITHOUT_GAP
                    if (
                        score := prev.score + 1 - has_gap * _GAP_PENALTY_HITS
                    ) > chain.score:
                        chain = _HitChain(
                            score,
                            prev.start,
                            start,
                            prev.share + weight,
                            prev.gaps + has_gap,
                        )
                latest_by_pos[template_pos] = chain
                if chain.share >= self._least_share[template_id]:
                    best_by_start[chain.start] = max(
                        chain, best_by_start.get(chain.start, chain)
                    )
        return list(best_by_start.values())

    def _has_key_phrases(self, template_id: int, encoded: str) -> bool:
        return all(phrase in encoded for phrase in self._key_phrases[template_id])

    def _verify(
        self, template_id: int, window: str
    ) -> tuple[float, float, list[int]] | None:
        """Return the matched weight, coverage and word positions, or None if the template does not match."""
        if not self._has_key_phrases(template_id, window):
            return None
        word_ids = self._texts[template_id]
        blocks = SequenceMatcher(
            None, _word_ids_to_string(word_ids), window, autojunk=False
        ).get_matching_blocks()
        weight = round(
            sum(
                self._idf[word_ids[start : start + size]].sum()
                for start, _, size in blocks
            ),
            9,
        )
        coverage = round(weight / self._idf[word_ids].sum(), 6)
        if coverage < self._min_coverage:
            return None
        return (
            weight,
            coverage,
            [pos for _, start, size in blocks for pos in range(start, start + size)],
        )

    def _rest_of_expression(self, encoded: str, pos: int) -> Iterator[tuple]:
        """Yield the remaining licenses of an SPDX expression whose first license ends at `pos`."""
        while terms := [
            term for term in self._further_terms if encoded.startswith(term, pos)
        ]:
            term = max(terms, key=len)
            if label := self._further_terms[term]:
                yield label, pos + 1, pos + len(term), 1.0
            pos += len(term)


def build_license_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    families: Mapping[str, str] = FAMILY_PHRASES,
    min_coverage: float = MIN_COVERAGE,
) -> LicenseIndex:
    """Compute document frequencies over the corpus and templates, and index the rarest license words."""
    templates = standard_templates() if templates is None else templates
    vocab = LicenseVocabulary(templates, families)

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab.count, np.int64)
        for chunk in iter_text_slices(batches):
            totals += vocab.frequencies(chunk["text"])
        yield pa.record_batch({"word": np.arange(vocab.count), "texts": totals}).filter(
            totals > 0
        )

    partial_counts = prepare_for_python_udf(docs.select(sanitized_text())).mapInArrow(
        count_docs, "word long, texts long"
    )
    total_counts = partial_counts.groupBy("word").sum("texts")
    frequencies = vocab.frequencies(
        pa.array([template.text for template in templates], pa.string())
    )
    for word_id, doc_count in total_counts.collect():
        frequencies[word_id] += doc_count
    return LicenseIndex(templates, families, frequencies, min_coverage)


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Scan each `text` in full and add `n_words`, license family `mentions` and verified `notices`.

    Words are runs of digits, letters and non-ASCII characters, with only A-Z lowercased. Positions are
    zero-based word offsets. When notices mostly overlap, the one with the highest matched weight is kept,
    with ties broken by higher coverage and then label order. A null or empty text has no words or findings.
    Duplicate rows are preserved, and input columns named like the output columns are overwritten.
    """
    return with_computed_columns(
        prepare_for_python_udf(docs), _SCAN_RESULT_SCHEMA, index.scan
    )


def _further_terms(templates: Sequence[LicenseTemplate]) -> dict[str, str]:
    """Map terms that can continue an SPDX expression to labels. Identifier suffixes get an empty label."""
    tags = [template for template in templates if template.text.startswith(SPDX_TAG)]
    terms = {
        tag.text.replace(SPDX_TAG, operator): tag.label
        for tag in tags
        for operator in ("OR", "AND")
    }
    return terms and terms | {"-only": "", "-or-later": ""}


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(
        pc.ascii_lower(texts), lambda char: char.isalnum() or not char.isascii()
    )


def _word_ids_to_string(numbers: np.ndarray) -> str:
    """Encode each word id as one character so that phrases can be found by substring search."""
    return numbers.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _find_phrase_starts(phrase: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        numbers[: max(len(numbers) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset, word_id in enumerate(phrase):
        starts = starts[numbers[starts + offset] == word_id]
    return starts
