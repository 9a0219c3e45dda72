"""Quality filtering based on tokenizer fertility.

Public vocabularies are trained on prose, so prose has few tokens per character, few byte fallbacks
and high token diversity. Encoded data, mojibake, tables and boilerplate fall outside the expected
ranges for prose in their language or script. Runs in a single pass with no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm import text_measures
from ledgerpulse.llm.arrays import as_structs
from ledgerpulse.llm.runtime import apply_text_udf, unused_column_name
from ledgerpulse.llm.vocabularies import Vocabulary
from ledgerpulse.llm.words import Words


class QualityThresholds(NamedTuple):
    """Inclusive thresholds for classifying a text as prose."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float


# The thresholds below are calibrated for these vocabularies.
VOCABULARY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Thresholds keyed by "language-Script", falling back to script. Scripts with poor vocabulary
# coverage are split into a small set of frequently repeated tokens.
LANGUAGE_THRESHOLDS = {
    "en-Latin": QualityThresholds(1.6, 7.0, 0.05, 0.78),
    "de-Latin": QualityThresholds(1.5, 7.0, 0.08, 0.78),
    "es-Latin": QualityThresholds(1.5, 7.0, 0.08, 0.78),
    "fr-Latin": QualityThresholds(1.5, 7.0, 0.08, 0.78),
    "vi-Latin": QualityThresholds(1.0, 5.0, 0.30, 0.75),
    "Latin": QualityThresholds(1.4, 7.0, 0.15, 0.77),
    "Cyrillic": QualityThresholds(1.2, 6.0, 0.15, 0.75),
    "Greek": QualityThresholds(0.7, 5.0, 0.25, 0.65),
    "Armenian": QualityThresholds(0.6, 5.0, 0.58, 0.55),
    "Hebrew": QualityThresholds(0.7, 5.0, 0.25, 0.60),
    "Arabic": QualityThresholds(0.6, 5.0, 0.30, 0.65),
    "Devanagari": QualityThresholds(0.55, 5.0, 0.42, 0.55),
    "Bengali": QualityThresholds(0.46, 5.0, 0.55, 0.48),
    "Tamil": QualityThresholds(0.65, 5.0, 0.32, 0.52),
    "Thai": QualityThresholds(0.75, 5.0, 0.18, 0.60),
    "Han": QualityThresholds(0.5, 4.0, 0.50, 0.70),
    "Kana": QualityThresholds(0.68, 4.0, 0.33, 0.70),
    "Hangul": QualityThresholds(0.5, 4.0, 0.50, 0.65),
    "Common": QualityThresholds(1.4, 7.0, 0.15, 0.77),
}
# Used for any script not listed above.
FALLBACK_THRESHOLDS = QualityThresholds(0.25, 7.0, 1.0, 0.40)

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, tokens double, fallbacks double, bits double, most_bits double
"""
_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _compute_metrics(vocabularies: Sequence[Vocabulary], texts: pa.Array) -> pa.Array:
    words = Words(texts)
    return as_structs(
        n_words=words.counts,
        word_chars=text_measures.word_chars(words),
        n_symbols=text_measures.count_symbols(words),
        n_dup_lines=text_measures.count_duplicate_lines(texts),
        n_repeat_words=text_measures.count_repeated_words(words),
        script=text_measures.detect_dominant_script(words),
        **text_measures.compute_token_totals(texts, vocabularies),
    )


def _lookup_thresholds(
    bands: Mapping[str, QualityThresholds], language: Column, script: Column
) -> Column:
    def to_struct(thresholds: QualityThresholds) -> Column:
        limits = thresholds._asdict().items()
        return F.struct(*(F.lit(float(limit)).alias(name) for name, limit in limits))

    if not bands:
        return to_struct(FALLBACK_THRESHOLDS)
    threshold_map = F.map_from_arrays(
        F.lit(list(bands)), F.array(*map(to_struct, bands.values()))
    )
    lookup_keys = (F.concat(language, F.lit("-"), script), script)
    return F.coalesce(
        *(F.try_element_at(threshold_map, key) for key in lookup_keys),
        to_struct(FALLBACK_THRESHOLDS),
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary] = (),
    bands: Mapping[str, QualityThresholds] = LANGUAGE_THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and a pass/fail result for each row's full `text`.

    Counts: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`. `base_failed`
    flags texts with too few words or too many repeated words. Words are split on whitespace, so
    lower `min_words` for Chinese, Japanese and Thai.

    Fertility metrics, pooled across vocabularies (by default `VOCABULARY_FILES` in TOKENIZER_DIR):
    `chars_per_token` counts only characters in words; `fallback_share` is the fraction of
    byte-fallback tokens; and `token_entropy` ranges from 0 (a single repeated token) to 1 (all
    tokens in a block are distinct).

    `kept` is true unless the row is `base_failed` or violates the thresholds for its `lang` and
    dominant `script`. `rejected_for` names the first failed rule.

    Null text is treated as empty: counts are 0, ratios are null, and the row is rejected. If `lang`
    is missing, thresholds are selected by script. Rows are evaluated independently, regardless of
    ID or duplicates. Existing columns with the same names are overwritten, and empty input produces
    empty output.
    """
    vocabularies = list(vocabularies or map(Vocabulary.named, VOCABULARY_FILES))
    metrics_col = unused_column_name(docs)
    metrics = F.col(metrics_col)
    ratios = {
        "chars_per_token": F.try_divide(
            metrics.word_chars * len(vocabularies), metrics.tokens
        ),
        "fallback_share": F.try_divide(metrics.fallbacks, metrics.tokens),
        "token_entropy": F.try_divide(metrics.bits, metrics.most_bits),
    }
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    thresholds = _lookup_thresholds(bands, language.cast("string"), metrics.script)
    too_short = metrics.n_words < min_words
    too_repetitive = 100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    fertility_ok = ratios["chars_per_token"].between(
        thresholds.min_chars_per_token, thresholds.max_chars_per_token
    )
    rejection_reason = (
        F.when(too_short, "n_words")
        .when(too_repetitive, "n_repeat_words")
        .when(~F.coalesce(fertility_ok, F.lit(False)), "chars_per_token")
        .when(
            ratios["fallback_share"] > thresholds.max_fallback_share, "fallback_share"
        )
        .when(ratios["token_entropy"] < thresholds.min_token_entropy, "token_entropy")
    )
    return (
        docs.withColumn(
            metrics_col,
            apply_text_udf(
                partial(_compute_metrics, vocabularies), _METRICS_SCHEMA, "text"
            ),
        )
        .withColumns(
            {
                **{name: metrics[name] for name in _REPORTED_METRICS},
                "base_failed": too_short | too_repetitive,
                "kept": rejection_reason.isNull(),
                "rejected_for": rejection_reason,
                "script": metrics.script,
                **ratios,
            }
        )
        .drop(metrics_col)
    )


def drop_low_quality(docs: DataFrame, **quality_options) -> DataFrame:
    """Return the rows that pass `evaluate_quality` with these options, in their original schema."""
    input_cols = [name for name in ("text", "lang") if name in docs.columns]
    evaluated_df = evaluate_quality(
        docs.select(*input_cols, F.struct("*").alias("row")), **quality_options
    )
    return evaluated_df.where("kept").select("row.*")
