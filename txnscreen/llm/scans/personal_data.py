"""Finding personal data by bootstrapping patterns from seeds (Agichtein and Gravano, 2000).

Identifiers of a checked form are the seeds. Each mention of a seed or a look-alike ties its string, the
instance, to the patterns that it fits. On this graph, a pattern is as reliable as the share of its instances
that are known to be of one kind, and an instance as reliable as its patterns together. Reliable patterns
then find what no form describes, such as a national phone number after "call us on".
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    nvl,
    product,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from txnscreen.llm.frames import fingerprint, prepare_lookup_table, temp_column_name
from txnscreen.llm.scans.identifiers import (
    KINDS,
    PREFILTER_PATTERN,
    find_validated_identifiers,
    find_candidate_mentions,
    extract_patterns,
)
from txnscreen.llm.text.batches import (
    prepare_for_python_udf,
    iter_text_slices,
    sanitized_text,
    with_computed_columns,
)
from txnscreen.llm.text.spans import mask_spans, scan_if
from txnscreen.scratch import materialize, scratch_scope, create_session_folder

# Maps each learned pattern to its (kind, confidence).
Patterns = Mapping[str, tuple[str, float]]

# Pattern tables up to this size are sent to every task; larger ones are joined. Does not affect results.
MAX_BROADCAST_PATTERNS = 100_000

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean, confidence: double>>"

# DuckDB reference query that counts validated identifiers per document.
IDENTIFIER_COUNTS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
    len(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')) AS n_email,
    len([m FOR m IN regexp_extract_all(text, '[0-9]+(\.[0-9]+){3}')
         IF list_max(string_split(m, '.')::DOUBLE[]) <= 255]) AS n_ip,
    len([d FOR d IN [reverse(regexp_replace(m, '[^0-9]', '', 'g'))
                     FOR m IN regexp_extract_all(text, '[0-9]([ -]?[0-9])+')]
         IF len(d) BETWEEN 13 AND 19
         AND list_sum([v // 10 + v % 10
                       FOR v IN [d[i]::INT * (2 - i % 2) FOR i IN range(1, len(d) + 1)]]) % 10 = 0
        ]) AS n_card,
    len([m FOR m IN regexp_extract_all(text, '\+[0-9][ ().0-9-]+[0-9]')
         IF len(regexp_replace(m, '[^0-9]', '', 'g')) BETWEEN 9 AND 15]) AS n_phone
FROM texts
"""


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern bootstrapping.

    Attributes:
        iterations: Maximum number of scoring iterations. Stops early once the pattern set converges.
        min_confidence: Minimum Wilson lower bound on a pattern's precision.
        trust: Weight of a discovered instance relative to a seed. Values below 1 dampen semantic drift.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    trust: float = 0.9


def learn_patterns(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return a materialized table of each high-confidence `pattern` with its `kind` and `confidence`.

    Each instance counts once per pattern, so duplicates have no effect.
    """
    spark = docs.sparkSession
    path = f"{create_session_folder(spark).path}/patterns"
    with scratch_scope(spark):
        edges = materialize(
            prepare_for_python_udf(docs.select(sanitized_text()))
            .mapInArrow(
                _extract_edges, "pattern string, instance string, seed_kind string"
            )
            .groupBy("pattern", xxhash64("instance").alias("instance"))
            .agg(F.max("seed_kind").alias("seed_kind"))
        )
        # Prune patterns that could not reach the minimum confidence even if every instance were a seed.
        max_confidence = _wilson_lower_bound(col("count"), col("count"))
        pattern_support = prepare_lookup_table(
            edges.groupBy("pattern")
            .count()
            .filter(max_confidence >= settings.min_confidence)
        )
        seeds = edges.dropna().selectExpr(
            "instance", "seed_kind AS kind", "1D AS belief"
        )

        beliefs = seeds
        patterns = edges.selectExpr(
            "pattern", "seed_kind AS kind", "0D AS confidence"
        ).limit(0)
        for _ in range(settings.iterations):
            previous_patterns = patterns
            patterns = prepare_lookup_table(
                _score_patterns(
                    edges, pattern_support, beliefs, settings.min_confidence
                )
            )
            if (
                patterns.union(previous_patterns)
                .groupBy("pattern")
                .count()
                .filter("count = 1")
                .isEmpty()
            ):
                break
            beliefs = seeds.union(_score_instances(edges, patterns, settings.trust))
        patterns.write.parquet(path)
    return spark.read.schema(patterns.schema).parquet(path)


def find_personal_data(docs: DataFrame, patterns: DataFrame | Patterns) -> DataFrame:
    """Scan each full `text` for personal data and add its `spans`, sorted by kind and start offset.

    `base` spans are validated identifiers with confidence 1; those of different kinds may overlap. Other
    spans are candidates that match `patterns`, with the kind taken from the highest-confidence match.
    Null or empty text has no spans. Duplicate rows are preserved, and an existing `spans` column is replaced.
    """
    return _with_spans(docs, _collect_if_small(patterns), "spans")


def redact_personal_data(docs: DataFrame, patterns: DataFrame | Patterns) -> DataFrame:
    """Mask each span in `text` with its kind, e.g. `<EMAIL>`. Nulls and texts without spans are unchanged."""
    patterns, redacted_col = _collect_if_small(patterns), temp_column_name("redacted")

    def redact(text: str) -> str | None:
        return _mask_text(text, _find_spans(patterns, text))

    if isinstance(patterns, DataFrame):
        masked = arrow_udf(_mask_texts, "string")(
            when(size(redacted_col) > 0, sanitized_text()), redacted_col
        )
        redacted_docs = _with_spans(docs, patterns, redacted_col).withColumn(
            redacted_col, masked
        )
    else:
        scan = partial(scan_if, trigger=PREFILTER_PATTERN, scan=redact, otherwise=None)
        redacted_docs = with_computed_columns(
            prepare_for_python_udf(docs),
            f"{redacted_col} string",
            lambda texts: {redacted_col: scan(texts)},
        )
    return redacted_docs.withColumn("text", nvl(redacted_col, "text")).drop(
        redacted_col
    )


def _collect_if_small(patterns: DataFrame | Patterns) -> DataFrame | Patterns:
    if isinstance(patterns, DataFrame) and patterns.count() <= MAX_BROADCAST_PATTERNS:
        return {row.pattern: (row.kind, row.confidence) for row in patterns.collect()}
    return patterns


def _with_spans(
    docs: DataFrame, patterns: DataFrame | Patterns, name: str
) -> DataFrame:
    """Add spans as column `name`, using a map-side lookup for a mapping or a join for a DataFrame."""
    if not isinstance(patterns, DataFrame):
        scan = partial(
            scan_if,
            trigger=PREFILTER_PATTERN,
            scan=partial(_find_spans, patterns),
            otherwise=[],
        )
        return with_computed_columns(
            prepare_for_python_udf(docs),
            f"{name} {_SPANS_TYPE}",
            lambda texts: {name: scan(texts)},
        )

    def with_sort_key(span: Column) -> Column:
        return struct(
            array_position(lit(list(KINDS)), span["kind"]),
            span["start"],
            span.alias("span"),
        )

    fingerprint_col = temp_column_name("node")
    learned_col = temp_column_name("learned")
    learned_spans = materialize(_find_learned_spans(docs, patterns)).toDF(
        fingerprint_col, learned_col
    )
    merged = sort_array(transform(concat(name, learned_col), with_sort_key))["span"]
    return (
        _with_spans(docs, {}, name)
        .join(
            learned_spans, fingerprint(sanitized_text()) == col(fingerprint_col), "left"
        )
        .withColumn(name, coalesce(merged, name))
        .drop(fingerprint_col, learned_col)
    )


def _find_learned_spans(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the `spans` of candidate mentions that match `patterns`, keyed by text fingerprint (`node`)."""

    def extract_candidates(text: str) -> list[tuple]:
        mentions = find_candidate_mentions(text, find_validated_identifiers(text))
        return [
            (mention.start, mention.end, extract_patterns(text, mention))
            for mention in mentions
        ]

    texts = prepare_for_python_udf(docs.select(sanitized_text())).withColumn(
        "node", fingerprint("text")
    )
    schema = "mentions array<struct<start: long, end: long, patterns: array<string>>>"
    span = struct(
        "best.kind", "start", "end", lit(False).alias("base"), "best.confidence"
    )
    return (
        with_computed_columns(
            texts,
            schema,
            lambda text_slice: {
                "mentions": scan_if(
                    text_slice, PREFILTER_PATTERN, extract_candidates, []
                )
            },
        )
        .select("node", inline("mentions"))
        .select("node", "start", "end", explode("patterns").alias("pattern"))
        .join(patterns, "pattern")
        .groupBy("node", "start", "end")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .groupBy("node")
        .agg(collect_list(span).alias("spans"))
    )


def _mask_text(text: str, spans: list[tuple]) -> str | None:
    return mask_spans(text, spans) if spans else None


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_tuples = (
        [tuple(span.values()) for span in row_spans] for row_spans in spans.to_pylist()
    )
    return pa.array(map(_mask_text, texts.to_pylist(), span_tuples), pa.string())


def _find_spans(patterns: Patterns, text: str) -> list[tuple]:
    validated = find_validated_identifiers(text)
    spans = [(*mention, True, 1.0) for mention in validated]
    for mention in find_candidate_mentions(text, validated) if patterns else ():
        if matches := [
            patterns[pattern]
            for pattern in extract_patterns(text, mention)
            if pattern in patterns
        ]:
            kind, confidence = max(matches, key=lambda match: match[::-1])
            spans.append((kind, mention.start, mention.end, False, confidence))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield pattern-instance edges, deduplicated within each slice. Runs on executors."""

    def extract_text_edges(text: str) -> list[tuple]:
        validated = find_validated_identifiers(text)
        return [
            (pattern, text[mention.start : mention.end], mention.kind)
            for mention in (*validated, *find_candidate_mentions(text, validated))
            for pattern in extract_patterns(text, mention)
        ]

    edge_type = pa.struct(
        [(name, pa.string()) for name in ("pattern", "instance", "seed_kind")]
    )
    for batch in iter_text_slices(batches):
        distinct_edges = {
            edge
            for edges in scan_if(
                batch["text"], PREFILTER_PATTERN, extract_text_edges, []
            )
            for edge in edges
        }
        yield pa.RecordBatch.from_struct_array(pa.array(distinct_edges, edge_type))


def _score_patterns(
    edges: DataFrame,
    pattern_support: DataFrame,
    beliefs: DataFrame,
    min_confidence: float,
) -> DataFrame:
    """Score patterns and keep those reaching `min_confidence`. Instances count for their most likely kind."""
    labeled_instances = beliefs.groupBy("instance").agg(
        F.max(struct("belief", "kind")).alias("best")
    )
    evidence_by_kind = [
        struct(_sum_evidence(kind), lit(kind).alias("kind")) for kind in KINDS
    ]
    confidence = _wilson_lower_bound(col("best.evidence"), col("count"))
    return (
        edges.join(pattern_support, "pattern")
        .join(materialize(labeled_instances.select("instance", "best.*")), "instance")
        .groupBy("pattern", "count")
        .agg(greatest(*evidence_by_kind).alias("best"))
        .select("pattern", "best.kind", confidence.alias("confidence"))
        .filter(col("confidence") >= min_confidence)
    )


def _sum_evidence(kind: str) -> Column:
    return F.sum(when(col("kind") == kind, col("belief")).otherwise(0.0)).alias(
        "evidence"
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    margin = z * sqrt(successes * (trials - successes) / trials + z * z / 4)
    return F.round((successes + z * z / 2 - margin) / (trials + z * z), 9)


def _score_instances(edges: DataFrame, patterns: DataFrame, trust: float) -> DataFrame:
    """Compute `belief` per `instance` and `kind` as the noisy-OR of pattern confidences, times `trust`."""
    return (
        edges.join(patterns, "pattern")
        .groupBy("instance", "kind")
        .agg((trust * (1 - product(1 - col("confidence")))).alias("belief"))
    )
