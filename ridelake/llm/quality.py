"""Quality filtering: two fixed rules, plus outlier detection on text statistics within each peer group.

Uses only built-in Spark functions, and the estimates are never collected from the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.frames import wrap_in_struct
from ridelake.llm.robust_covariance import RobustCovariance, chi_square_quantile
from ridelake.llm.text_statistics import STATISTICS, text_statistics
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import with_columns_evaluated_once
from ridelake.session import scratch_table

# Maps each feature (a statistic transformed to be roughly normal) to its minimum standard deviation.
_FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.08,
}
_ESTIMATOR = RobustCovariance(list(_FEATURES.values()))
_OUTPUT_COLUMNS = (*STATISTICS, "base_failed", "distance", "kept")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: at least `min_words` words, with at most `max_repeat_percent` of them in repeated trigrams.

    A text is an outlier if its distance exceeds the `coverage` quantile expected for normally distributed data. Peer
    groups are keyed by language and source. If fewer than `min_peers` texts in a group pass the fixed rules, the
    comparison falls back to the language, then to the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.9999
    min_peers: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `text_statistics`, `base_failed`, the squared Mahalanobis `distance` from the peer group, and `kept`.

    Each group's mean and covariance are minimum covariance determinant estimates over all rows that pass the fixed
    rules, which tolerates up to 25% outliers. `distance` is null if a text fails those rules, or if even the whole
    corpus has too few peers; in those cases only the fixed rules apply.

    Null or blank texts have no words and fail. A null language or source forms its own group. Duplicate rows
    each count as a peer and get the same result. Texts are never truncated.
    """
    rows = wrap_in_struct(docs, *_OUTPUT_COLUMNS).withColumn(
        "content", F.xxhash64(_peer_group_keys("row.lang", "row.source"), "row.text")
    )
    keyed_texts = rows.select(
        "content",
        _peer_group_keys("row.lang", "row.source").alias("groups"),
        "row.text",
    )
    stats = with_columns_evaluated_once(
        keyed_texts, {"counts": text_statistics("text")}
    ).select("content", "groups", "counts.*")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(1, rules.min_words)) | too_repetitive
    features = {
        f"x{i}": F.when(~base_failed, F.expr(feature))
        for i, feature in enumerate(_FEATURES)
    }
    points = scratch_table(stats.withColumns({"base_failed": base_failed, **features}))

    peers = points.where("NOT base_failed").select(
        F.explode("groups").alias("group"), *features
    )
    estimates = _ESTIMATOR.fit(peers, rules.min_peers)
    estimates = Lookup.of(
        estimates.select("group", F.struct(*_ESTIMATOR.columns).alias("estimate"))
    )
    estimate_cols = ["of_source", "of_language", "of_all"]
    for level, estimate_col in enumerate(estimate_cols):
        level_estimates = estimates.renamed(
            {"group": "group", "estimate": estimate_col}
        )
        keyed_points = points.withColumn("group", F.col("groups")[level])
        points = level_estimates.join_to(
            keyed_points, ["group"], "left", spread_by=["content"]
        )
    scored = _ESTIMATOR.with_distance(
        points.withColumn("estimate", F.coalesce(*estimate_cols)).select(
            "*", "estimate.*"
        )
    )
    is_outlier = F.zeroifnull("distance") > chi_square_quantile(
        rules.coverage, len(_FEATURES)
    )
    results = (
        scored.withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .select("content", *_OUTPUT_COLUMNS)
        .distinct()
    )
    return (
        Lookup.of(results)
        .join_to(rows, ["content"], spread_by=["row.doc_id"])
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def _peer_group_keys(language_col: str, source_col: str) -> Column:
    """Return a document's peer group keys, from most to least specific."""
    language_key = F.xxhash64(F.isnull(language_col), language_col)
    return F.array(
        F.xxhash64(language_key, F.isnull(source_col), source_col),
        language_key,
        F.lit(0).cast("long"),
    )
