"""Test text statistics against a pure Python reference, and robust estimates against a known distribution."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import queries
from ridelake.llm.quality import evaluate_quality
from ridelake.llm.robust_covariance import RobustCovariance, chi_square_quantile
from ridelake.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def compute_reference_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    chars = "".join(tokens)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_uppercase = sum(char in "#*$%&|<>" for char in chars), sum(
        map(str.isupper, chars)
    )
    return (
        len(tokens),
        len(chars),
        n_symbols,
        n_uppercase,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b\nc",
        "x\n\nx\nx\r\n \n \n<#>",
        "ab c d a bc d",
        "b " * 50_000,
    ]
    texts += [
        generate_text(0, 200_000),
        *[generate_text(seed, 80, 5) for seed in range(20)],
    ]
    rows = documents(spark, enumerate(texts)).select(text_statistics("text")).collect()
    assert [tuple(counts) for (counts,) in rows] == [
        compute_reference_statistics(text) for text in texts
    ]


def test_chi_square_quantiles_match_reference_values():
    quantiles = (
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.5, 5),
        chi_square_quantile(0.999, 6),
    )
    assert quantiles == pytest.approx((7.378, 4.351, 22.458), abs=1e-3)


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    cholesky_factor = np.array([[2, 0], [1.5, 0.5]])
    rows = [(9, 0.0, 0.0)]
    for group in (0, 1):
        inliers, outliers = rng.normal(size=(2000, 2)) @ cholesky_factor.T, rng.normal(
            (3, -4), 0.5, (500, 2)
        )
        rows += [
            (group, *point)
            for point in (np.vstack([inliers, outliers]) + 100 * group).tolist()
        ]
    estimates_df = RobustCovariance([0.01, 0.01]).fit(
        spark.createDataFrame(rows, ["group", "x0", "x1"]), min_points=5
    )
    expected = [(group, 100 * group, 100 * group, 2, 1.5, 0.5) for group in (0, 1)]
    assert np.allclose(sorted(estimates_df.collect()), expected, atol=0.15)


def test_quality_is_evaluated_within_peer_groups(spark):
    def generate_prose(seed: int) -> str:
        return generate_text(seed, random.Random(seed).randint(80, 400))

    def generate_table(seed: int) -> str:
        return generate_prose(seed).replace(" ", " | ")

    inliers = [(n, generate_prose(n), "en", "news") for n in range(200)] + [
        (n, generate_table(n), "en", None) for n in range(200, 260)
    ]
    inliers += [(None, generate_prose(900), None, None), inliers[0]]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_texts = [
        generate_table(901),
        generate_prose(902).upper(),
        generate_prose(903).replace(" ", "###  "),
        "spam " * 90,
        "short",
        "",
        None,
    ]
    outliers = [
        (300 + n, text, "en", "news") for n, text in enumerate(corrupted_texts)
    ] + [(400, generate_prose(904).upper(), "xx", "new")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(inliers + outliers, SCHEMA), "kept", "content"
    )
    results = evaluate_quality(docs_df).collect()
    assert Counter(row.doc_id for row in results if row.kept) == Counter(
        row[0] for row in inliers
    )
    assert {row.doc_id for row in results if row.base_failed} == {303, 304, 305, 306}
    assert len(results) == len(inliers + outliers) and {
        row.content for row in results
    } == {"extra"}


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1, 50), "en", "a"), (2, generate_text(2, 49), "en", "a")]],
)
def test_falls_back_to_fixed_rules_without_peer_group(spark, as_if_large, rows):
    result_df = evaluate_quality(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", "distance", "kept"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (row[0], None, row[0] == 1) for row in rows
    ]


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).where("n_words >= 50")
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.9 and retention_rates[0] < 0.35
