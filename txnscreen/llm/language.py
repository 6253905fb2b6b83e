"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the longest character n-grams with at least one match. Known words and n-grams that are missing
from a language get a fixed, very low frequency. The prediction is the language with the highest total score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    dense_rank,
    element_at,
    exp,
    expr,
    get,
    greatest,
    lit,
    ln,
    map_from_entries,
    nvl,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from txnscreen.llm.frames import fingerprint, temp_column_name
from txnscreen.llm.text.batches import (
    prepare_for_python_udf,
    iter_text_slices,
    sanitized_text,
    with_computed_columns,
)
from txnscreen.llm.text.words import (
    expand_ranges,
    hash_ngrams,
    hash_words,
    counts_to_offsets,
    counts_to_group_ids,
    split_words,
)
from txnscreen.scratch import materialize, scratch_scope, create_session_folder

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000
MAX_LANGUAGES = 500
# Models with up to this many rows are shipped to every task; larger ones are joined. Does not affect results.
MAX_ROWS_IN_TASK = 3_000_000

# Feature levels in backoff order: whole words, then n-grams by decreasing length.
_WORD_LEVEL = 0
_FEATURE_LEVELS = (_WORD_LEVEL, 5, 4, 3, 2, 1)
_UNSEEN_FREQUENCY = 1e-7
_COUNTS_SCHEMA = "language int, level int, key long, count long"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights for every word and n-gram in the training examples.

    Attributes:
        languages: Language names in ascending order.
        features: Materialized DataFrame with `level`, `key`, `language` (an index into `languages`) and `gain`
            (the log frequency relative to an unseen feature).
    """

    languages: list[str]
    features: DataFrame


class _InMemoryModel:
    """A language model stored as per-level arrays for lookups on executors."""

    def __init__(self, languages: list[str], features: pd.DataFrame) -> None:
        self.languages = languages
        self._levels = {}
        for level in _FEATURE_LEVELS:
            rows = features[features["level"] == level].sort_values(["key", "language"])
            keys, counts = np.unique(rows["key"].to_numpy(np.int64), return_counts=True)
            gains = rows["gain"].to_numpy(np.float64)
            self._levels[level] = (
                pd.Index(keys),
                counts_to_offsets(counts),
                rows["language"].to_numpy(int),
                gains,
            )

    def predict(self, texts: pa.Array) -> dict:
        """Return `lang_pred` and `score` for a slice of texts."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = split_words(texts, str.isalpha)
        text_ids, word_counts = words.owners, words.counts
        gains_by_language = self._word_gains(pc.utf8_lower(words.distinct)).T
        scores = np.column_stack(
            [
                np.bincount(text_ids, gains[words.codes], len(texts))
                for gains in gains_by_language
            ]
        )
        # Words in a text are not independent, so evidence grows only with the square root of the word count.
        logits = (scores - scores.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(word_counts, 1)
        )[:, None]
        predicted_ids = np.where(
            word_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            "score": (word_counts > 0) / np.exp(logits).sum(axis=1),
        }

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's log frequency in each language, relative to an unseen feature."""
        num_languages = len(self.languages)
        result = np.zeros((len(words), num_languages), np.float32)
        unmatched = np.arange(len(words))
        for level, (vocabulary, offsets, language_ids, gains) in self._levels.items():
            word_ids, keys = _extract_features(words.take(unmatched), level)
            feature_ids = vocabulary.get_indexer(keys)
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            entry_counts = offsets[feature_ids + 1] - offsets[feature_ids]
            entries = expand_ranges(offsets[feature_ids], entry_counts)
            match_counts = np.bincount(word_ids, minlength=len(unmatched))
            word_ids = np.repeat(word_ids, entry_counts)
            normalized_gains = (gains[entries] / match_counts[word_ids]).astype(
                np.float32
            )
            np.add.at(
                result.ravel(),
                unmatched[word_ids] * num_languages + language_ids[entries],
                normalized_gains,
            )
            unmatched = unmatched[match_counts == 0]
        return result


def train_language_model(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train on word and n-gram counts per `lang`, without pruning. Rows with a null `lang` or `text` add no features.

    Args:
        labelled_df: DataFrame with `doc_id`, `text` and `lang`. The id is used only for sampling.
        max_examples: Languages with more rows are downsampled by hash to approximately this many.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.filter(col("lang").isNotNull()).withColumn(
        "lang", col("lang").cast("string")
    )
    doc_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot name languages"
        )
    languages = [name for name, _ in doc_counts]
    language_id = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    doc_count = get(
        lit([doc_count for _, doc_count in doc_counts]).cast("array<long>"), language_id
    )
    sample = labelled_df.filter(
        pmod(xxhash64("doc_id", "text"), doc_count) < max_examples
    )

    path = f"{create_session_folder(spark).path}/features"
    with scratch_scope(spark):
        counts = materialize(
            prepare_for_python_udf(
                sample.select(language_id.alias("language"), sanitized_text())
            )
            .mapInArrow(_count_features, _COUNTS_SCHEMA)
            .groupBy("language", "level", "key")
            .agg(F.sum("count").alias("count"))
        )
        # Safe to broadcast: one row per level for at most MAX_LANGUAGES languages.
        totals = broadcast(
            counts.groupBy("language", "level").agg(F.sum("count").alias("total"))
        )
        gain = ln(
            greatest(col("count") / col("total") / _UNSEEN_FREQUENCY, lit(1))
        ).alias("gain")
        features = counts.join(totals, ["language", "level"]).select(
            "level", "key", "language", gain
        )
        features.write.parquet(path)
    return LanguageModel(languages, spark.read.schema(features.schema).parquet(path))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` between 0 and 1, both based solely on the full `text`.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no languages.
    Ties, such as for an unseen script, resolve to the first language by name and get a low score.
    Duplicate rows are preserved, and existing `lang_pred` and `score` columns are overwritten.
    """
    if model.features.count() <= MAX_ROWS_IN_TASK:
        local_model = _InMemoryModel(
            model.languages, model.features.toArrow().to_pandas()
        )
        return with_computed_columns(
            prepare_for_python_udf(docs),
            "lang_pred string, score double",
            local_model.predict,
        )

    key_col = temp_column_name("node")
    prediction_col = temp_column_name("found")
    predictions = materialize(_predict_by_join(docs, model)).toDF(
        key_col, prediction_col
    )
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0}
    return (
        docs.join(predictions, fingerprint(sanitized_text()) == col(key_col), "left")
        .withColumns(
            {
                name: nvl(col(prediction_col)[name], lit(default))
                for name, default in defaults.items()
            }
        )
        .drop(key_col, prediction_col)
    )


def _predict_by_join(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Reproduce `_InMemoryModel.predict` using joins, keyed by text fingerprint. Omits texts with no words."""
    texts = (
        docs.select(sanitized_text())
        .withColumn("node", fingerprint("text"))
        .dropDuplicates(["node"])
    )
    words = prepare_for_python_udf(materialize(texts)).mapInArrow(
        _count_words, "node binary, text string, count long"
    )
    words = materialize(words.withColumn("word", fingerprint("text")))
    vocabulary = words.select("word", "text").distinct()
    matches = vocabulary.mapInArrow(
        _explode_features, "word binary, level int, key long, place long"
    )
    matches = matches.join(model.features, ["level", "key"])

    word_window = Window.partitionBy("word")
    backoff_rank = array_position(lit(list(_FEATURE_LEVELS)), col("level"))
    gains = materialize(
        matches.withColumn(
            "is_first_level", backoff_rank == F.min(backoff_rank).over(word_window)
        )
        .filter("is_first_level")
        .withColumn("hit", dense_rank().over(word_window.orderBy("place")))
        .withColumn("gain", col("gain") / F.max("hit").over(word_window))
        .groupBy("word", "language")
        .agg(F.sum("gain").alias("gain"))
    )
    text_scores = (
        words.join(gains, "word")
        .groupBy("node", "language")
        .agg(expr("sum(count * gain) AS sum"))
    )
    score_map = map_from_entries(collect_list(struct("language", "sum"))).alias("sums")
    language_ids = sequence(lit(0), lit(len(model.languages) - 1))
    scores, max_score = col("sums"), col("best")
    normalizer = aggregate(
        scores, lit(0.0), lambda acc, x: acc + exp((x - max_score) / sqrt("count"))
    )
    predicted_language = element_at(
        lit(model.languages), array_position(scores, max_score).cast("int")
    )
    return (
        words.groupBy("node")
        .agg(F.sum("count").alias("count"))
        .join(text_scores.groupBy("node").agg(score_map), "node", "left")
        .withColumn(
            "sums",
            transform(language_ids, lambda x: nvl(try_element_at(scores, x), lit(0.0))),
        )
        .withColumn("best", array_max(scores))
        .select(
            "node",
            struct(
                predicted_language.alias("lang_pred"), (1 / normalizer).alias("score")
            ),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_slices(batches):
        words = split_words(chunk["text"], str.isalpha)
        pair_keys, counts = np.unique(
            words.codes.astype(np.int64) * len(chunk) + words.owners, return_counts=True
        )
        codes, text_ids = np.divmod(pair_keys, len(chunk))
        lowercase_words = pc.utf8_lower(words.distinct).cast(pa.string())
        columns = [chunk["node"].take(text_ids), lowercase_words.take(codes), counts]
        yield pa.record_batch(columns, ["node", "text", "count"])


def _explode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, level in (
        (chunk, level)
        for chunk in iter_text_slices(batches)
        for level in _FEATURE_LEVELS
    ):
        word_ids, keys = _extract_features(chunk["text"], level)
        columns = [
            chunk["word"].take(word_ids),
            np.full(len(keys), level, np.int32),
            keys,
            np.arange(len(keys)),
        ]
        yield pa.record_batch(columns, ["word", "level", "key", "place"])


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's index into `words` and its hash. Words are space-padded for n-grams with n > 1."""
    if level == _WORD_LEVEL:
        return np.arange(len(words)), hash_words(words).view(np.int64)
    padding = " " if level > 1 else ""
    padded_text = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    word_ids = counts_to_group_ids(pc.utf8_length(words).to_numpy() + 2 * len(padding))
    keys = hash_ngrams(
        np.frombuffer(padded_text.encode("utf-32-le"), "<u4")[: len(word_ids)], level
    )
    is_within_word = word_ids[: len(keys)] == word_ids[level - 1 :]
    return word_ids[: len(keys)][is_within_word], keys[is_within_word].view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the features in each slice by language and level. Runs on executors."""
    for chunk in iter_text_slices(batches):
        for language_id in pc.unique(chunk["language"]).to_pylist():
            words = split_words(
                chunk["text"].filter(pc.equal(chunk["language"], language_id)),
                str.isalpha,
            )
            lowercase_words = pc.utf8_lower(words.distinct)
            word_counts = np.bincount(words.codes)
            for level in _FEATURE_LEVELS:
                word_ids, keys = _extract_features(lowercase_words, level)
                codes, unique_keys = pd.factorize(keys)
                yield pa.record_batch(
                    {
                        "language": np.full(len(unique_keys), language_id, np.int32),
                        "level": np.full(len(unique_keys), level, np.int32),
                        "key": unique_keys,
                        "count": np.bincount(codes, word_counts[word_ids]).astype(
                            np.int64
                        ),
                    }
                )
