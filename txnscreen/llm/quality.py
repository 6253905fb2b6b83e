"""Document quality rules based on repetition counts and compression ratio bands.

The zstandard compression ratio of prose depends on its length, since short texts give the compressor little
to reuse. A ratio far below the expected one indicates repetition, and one far above it indicates noise or
encoded data. Chunks are checked as well as the full text, because repetitive and random sections average out.

The default bands are wide enough for any alphabetic prose, so they only catch extreme cases. `fit_bands` raises
the lower bounds to match a corpus, which detects text padded with separators or symbols. The upper bounds are
left unchanged, because text that compresses slightly worse than usual is dense rather than noisy.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, xxhash64

from txnscreen.llm.dedup.shingles import build_shingle_bags
from txnscreen.llm.text.batches import prepare_for_python_udf, with_computed_columns
from txnscreen.llm.text.words import TokenizedTexts, split_on_whitespace

_SYMBOLS = b"#*$%&|<>"
_LENGTH_BUCKETS_PER_DOUBLING = 2
_FAMILY_SHINGLE_WORDS = 5
_NORMAL_IQR = 1.349

# (length in bytes, min ratio, max ratio) for prose of that length, where ratio is compressed size / raw size.
Bands = tuple[tuple[float, float, float], ...]

PROSE_BANDS = (
    (64, 0.50, 1.20),
    (256, 0.36, 0.86),
    (1_024, 0.29, 0.72),
    (4_096, 0.24, 0.62),
    (16_384, 0.20, 0.58),
    (65_536, 0.16, 0.56),
    (1_048_576, 0.12, 0.54),
)

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, repetitive_share double, incompressible_share double, band_verdict string
"""

# DuckDB reference query for the repetition counts.
REPETITION_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, lead(word, 1) OVER w AS second, lead(word, 2) OVER w AS third
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
) LEFT JOIN covered USING (doc_id)
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        bands: Compression ratio bounds by text length, interpolated over log length.
        bands_by_width: Overrides for `bands`, keyed by rounded bytes per character. Scripts with different
            character widths compress differently, so each width has its own bounds.
        chunk_bytes: Chunk size in bytes. The last chunk also includes the remainder.
        max_outlying_share: Maximum fraction of bytes in chunks that fall outside their band.
        level: The zstandard compression level that the bands are calibrated for.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = PROSE_BANDS
    bands_by_width: Mapping[int, Bands] = field(default_factory=dict)
    chunk_bytes: int = 1_024
    max_outlying_share: float = 0.35
    level: int = 3


@dataclass(frozen=True)
class OutlierTolerance:
    """How far a compression ratio may fall below the median for its length bucket.

    Attributes:
        deviations: Margin in standard deviations, estimated from the IQR for robustness to outliers.
        least_share: Minimum margin as a fraction of the median, regardless of how low the variance is.
        stated_weight: Prior weight of the configured bands, in texts, so they dominate in sparse buckets.
    """

    deviations: float = 4.0
    least_share: float = 0.08
    stated_weight: float = 5.0


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tolerance: OutlierTolerance = OutlierTolerance(),
) -> QualityRules:
    """Return `rules` with lower bounds fitted to the full-text ratios that fall within the configured bands.

    Texts are deduplicated by length bucket and minimum shingle, so exact or near duplicates cannot skew the
    fit. Null and empty texts are ignored, and empty input leaves the rules unchanged. Only a histogram is
    collected to the driver, and its size does not depend on the number of texts.
    """
    compute_samples = partial(_compute_ratio_samples, replace(rules, bands_by_width={}))
    texts = prepare_for_python_udf(docs.select("text"))
    histogram = (
        with_computed_columns(
            texts, "width int, step int, family long, ratio double", compute_samples
        )
        .dropna(subset="ratio")
        .groupBy("width", "step", "family")
        .agg(F.round(min_by("ratio", xxhash64("ratio")), 3).alias("ratio"))
        .groupBy("width", "step", "ratio")
        .count()
    )
    by_width = histogram.toArrow().to_pandas().groupby("width")
    fitted_bands = {
        int(width): _narrow_bands(rules.bands, counts, tolerance)
        for width, counts in by_width
    }
    return replace(rules, bands_by_width={**rules.bands_by_width, **fitted_bands})


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each full `text`, and a `kept` flag for documents that pass.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`. `base_failed`
    flags texts that are too short or have too many repeated words. `band_verdict` is `repetitive`,
    `incompressible` or `ok`, based on `compression_ratio` and the fractions of bytes in outlier chunks.

    Null text is treated as empty: all counts are 0, the ratio is 1, and it fails the minimum length check.
    Thresholds are inclusive. Duplicate rows are preserved, and input columns with the same name as an output
    column are overwritten.
    """
    metrics = with_computed_columns(
        prepare_for_python_udf(docs), _METRICS_SCHEMA, partial(_compute_metrics, rules)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    failed = (col("n_words") < rules.min_words) | is_repetitive
    return metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("band_verdict") == "ok")}
    )


def _compute_ratio_samples(rules: QualityRules, texts: pa.Array) -> dict:
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    widths = _bytes_per_char(texts)
    sizes, ratios, too_low, too_high = _check_compression_bands(
        text_bytes, widths, rules
    )
    bags = build_shingle_bags(texts, _FAMILY_SHINGLE_WORDS)
    return {
        "width": widths,
        "step": np.rint(_LENGTH_BUCKETS_PER_DOUBLING * np.log2(sizes)).astype(np.int32),
        "family": bags.shingles[bags.offsets[:-1]],
        "ratio": np.ma.array(
            ratios, mask=too_low | too_high | (sizes < rules.bands[0][0])
        ),
    }


def _narrow_bands(
    prior_bands: Bands, histogram: pd.DataFrame, tolerance: OutlierTolerance
) -> Bands:
    """Fit a band for each length bucket spanned by `prior_bands`, using that bucket's `ratio` histogram."""
    first, last = (
        round(_LENGTH_BUCKETS_PER_DOUBLING * np.log2(band[0]))
        for band in (prior_bands[0], prior_bands[-1])
    )
    bands = []
    for bucket in range(first, last + 1):
        length = 2 ** (bucket / _LENGTH_BUCKETS_PER_DOUBLING)
        bucket_counts = histogram[histogram["step"] == bucket]
        min_ratio, max_ratio = _interpolate_limits(prior_bands, length)
        if len(bucket_counts):
            cumulative = bucket_counts.set_index("ratio")["count"].sort_index().cumsum()
            num_texts = cumulative.iloc[-1]
            q1, median, q3 = cumulative.index[
                cumulative.searchsorted(num_texts * np.array([0.25, 0.5, 0.75]))
            ]
            stddev = (q3 - q1) / _NORMAL_IQR
            margin = max(tolerance.deviations * stddev, tolerance.least_share * median)
            min_ratio += (
                max(median - margin - min_ratio, 0)
                * num_texts
                / (num_texts + tolerance.stated_weight)
            )
        bands.append((length, float(min_ratio), float(max_ratio)))
    return tuple(bands)


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> dict:
    words = split_on_whitespace(texts)
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(
            words.owners, word_lengths[words.codes], len(texts)
        ).astype(np.int64),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in text_bytes
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in text_bytes],
        "n_repeat_words": _count_repeated_trigram_words(words),
        **_compute_compression_metrics(text_bytes, _bytes_per_char(texts), rules),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    text_indices = words.owners
    codes = words.codes.astype(np.int64)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Factorize each half of the trigram key so the combined key fits in 64 bits without collisions.
    prefix_ids, _ = pd.factorize(
        text_indices[starts] * len(words.distinct) + codes[starts]
    )
    suffix_ids, _ = pd.factorize(
        codes[starts + 1] * len(words.distinct) + codes[starts + 2]
    )
    repeat_starts = starts[
        pd.Index(prefix_ids * len(starts) + suffix_ids).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.counts))


def _bytes_per_char(texts: pa.Array) -> np.ndarray:
    char_counts = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    return np.rint(pc.binary_length(texts).to_numpy() / char_counts).astype(np.int32)


def _interpolate_limits(bands: Bands, sizes: np.ndarray | float) -> np.ndarray:
    lengths, *bounds = np.array(bands).T
    return np.array(
        [np.interp(np.log(sizes), np.log(lengths), bound) for bound in bounds]
    )


def _check_compression_bands(
    payloads: list[bytes], widths: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return each payload's size and compression ratio, plus masks for ratios below and above the band."""
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    sizes = np.array([max(len(payload), 1) for payload in payloads])
    ratios = (
        np.array([len(compress(payload)) if payload else 1 for payload in payloads])
        / sizes
    )
    limits = _interpolate_limits(rules.bands, sizes)
    for width, bands in rules.bands_by_width.items():
        limits[:, widths == width] = _interpolate_limits(bands, sizes[widths == width])
    # Skip the upper bound for very short texts, where zstd frame overhead would always exceed it.
    return (
        sizes,
        ratios,
        ratios < limits[0],
        (ratios > limits[1]) & (sizes >= rules.bands[0][0]),
    )


def _compute_compression_metrics(
    texts: list[bytes], widths: np.ndarray, rules: QualityRules
) -> dict:
    chunks_by_text = [_split_into_chunks(text, rules.chunk_bytes) for text in texts]
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, chunks_by_text)))
    sizes, ratios, too_low, too_high = _check_compression_bands(texts, widths, rules)
    all_chunks = [chunk for chunks in chunks_by_text for chunk in chunks]
    chunk_sizes, _, *outlier_masks = _check_compression_bands(
        all_chunks, widths[text_indices], rules
    )
    low_share, high_share = (
        np.bincount(text_indices, chunk_sizes * mask, len(texts)) / sizes
        for mask in outlier_masks
    )

    fails_chunk_check = low_share + high_share > rules.max_outlying_share
    conditions = (
        too_low,
        too_high,
        fails_chunk_check & (low_share >= high_share),
        fails_chunk_check,
    )
    return {
        "compression_ratio": ratios,
        "repetitive_share": low_share,
        "incompressible_share": high_share,
        "band_verdict": np.select(
            conditions, ["repetitive", "incompressible"] * 2, "ok"
        ),
    }


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    last_start = max(len(text) // size - 1, 0) * size
    return [text[start : start + size] for start in range(0, last_start, size)] + [
        text[last_start:]
    ]
