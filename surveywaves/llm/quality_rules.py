"""Flag low-quality documents using two fixed rules and outlier detection per language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.llm.arrays import to_list_array
from surveywaves.llm.frames import map_texts, stored, sanitized_text
from surveywaves.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from surveywaves.llm.text_statistics import count_statistics, compute_ratios
from surveywaves.llm.words import TokenizedTexts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Outlier detection features, each mapped to its scale: a difference small enough to be negligible. Ratios are
# square-root transformed before scaling to stabilise the variance of small proportions.
FEATURE_RESOLUTIONS = {
    "word_length": 0.08,
    "symbol_share": 0.04,
    "punctuation_share": 0.04,
    "capital_share": 0.05,
    "digit_share": 0.10,
    "duplicate_line_share": 0.15,
    "word_variety": 0.02,
}

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _compute_batch_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    counts = count_statistics(words, words.hashes())
    ratios = compute_ratios(counts)
    features = np.column_stack(
        [
            np.sqrt(ratios[name]) / resolution
            for name, resolution in FEATURE_RESOLUTIONS.items()
        ]
    )
    columns = {name: batch[name] for name in ("doc_id", "peers")} | {
        name: counts[name] for name in _COUNT_COLUMNS
    }
    return pa.record_batch(
        {
            **columns,
            "point": to_list_array(
                np.arange(len(batch) + 1) * len(FEATURE_RESOLUTIONS), features.ravel()
            ),
        }
    )


def apply_quality_rules(
    docs: DataFrame, confidence: float = 0.9999, min_group_size: int = 50
) -> DataFrame:
    """Return `doc_id`, text counts (see `count_statistics`), `base_failed`, `kept` and `distance` for each input row.

    A document fails the base rules if it has fewer than 10 words or over 20% of its words are in repeated n-grams. The
    rest are kept unless their Mahalanobis `distance` from a robust estimate for their `lang` and `source` strictly
    exceeds the `confidence` quantile for normally distributed data. If fewer than `min_group_size` documents in a group
    pass the base rules, the estimate falls back to the language, then to the whole corpus. If that is also too small,
    the distance is null and only the base rules apply.

    Null texts have no words and fail, and long texts are not truncated. A null language or source is treated as a
    distinct value. Duplicate rows are all counted and get identical results. Other columns are ignored, and empty
    input returns no rows.
    """
    grouping_levels = [["lang", "source"], ["lang"], []]
    group_ids = F.array(
        *(
            F.xxhash64(F.to_json(F.struct(F.lit(len(keys)), *keys)))
            for keys in grouping_levels
        )
    )
    schema = f"doc_id long, peers array<long>, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, point array<double>"
    texts = docs.select(
        F.col("doc_id").cast("long"),
        group_ids.alias("peers"),
        sanitized_text().alias("text"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    doc_stats = stored(
        map_texts(texts, _compute_batch_statistics, schema), "text-statistics"
    )
    doc_stats = doc_stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )

    dimensions = len(FEATURE_RESOLUTIONS)
    points = doc_stats.filter(~F.col("base_failed")).select(
        F.explode("peers").alias("group"), "point"
    )
    estimates = fit_robust_covariance(points, dimensions).filter(
        F.col("n_points") >= min_group_size
    )
    scored = doc_stats.withColumn("squared", F.lit(None).cast("double"))
    for level in range(len(grouping_levels)):
        with_estimates = scored.withColumn("group", F.col("peers")[level]).join(
            estimates, "group", "left"
        )
        resolved_sq_distance = F.coalesce("squared", squared_distance(dimensions))
        scored = with_estimates.withColumn("squared", resolved_sq_distance).select(
            scored.columns
        )

    is_outlier = F.coalesce(
        F.col("squared") > chi_square_quantile(confidence, dimensions), F.lit(False)
    )
    is_kept = (~F.col("base_failed") & ~is_outlier).alias("kept")
    return scored.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        is_kept,
        F.sqrt(F.abs("squared")).alias("distance"),
    )
