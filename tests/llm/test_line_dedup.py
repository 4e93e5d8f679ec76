"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from ridelake.llm import line_dedup
from ridelake.llm.line_dedup import remove_similar_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Document,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_line_dedup(rows: list[Document], threshold: Fraction) -> Counter:
    seen_token_sets, result = [], Counter()
    for doc_id, text in rows:
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            tokens = set(words(line))
            if not tokens or not any(
                len(tokens & other) >= threshold * len(tokens | other)
                for other in seen_token_sets
                if tokens & other
            ):
                kept_lines.append(line)
            seen_token_sets.append(tokens)
        result[
            doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)
        ] += 1
    return result


def corpus() -> list[Document]:
    chain_words = generate_text(1, 60).split()
    long_line = generate_text(2, 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        "one\n\none\n one\r\nOne\n\n",
        "a b c d e\nd c b a a\na b c\nb c d e f",
        f"{long_line}\n{mutate_text(long_line, 1, 300)}\n{long_line[:12_000]}",
        *[
            " ".join(chain_words[start : start + 20])
            for start in (8, 0, 2, 4, 6, 20, 10)
        ],
        *[
            "\n".join(
                generate_text(100 * doc + line, 1 + line, 9) for line in range(10)
            )
            for doc in range(8)
        ],
        *[
            "\n".join(
                mutate_text(generate_text(n, n), seed, 1 + seed % n // 2)
                for n in (30, 66)
            )
            for seed in range(90, 0, -1)
        ],
    ]
    return list(enumerate(texts))


def collect_results(result_df) -> Counter:
    return Counter(
        (row.doc_id, row.text, row.n_lines_removed) for row in result_df.collect()
    )


def test_line_dedup_matches_brute_force(spark):
    docs_df = with_conflicting_columns(
        documents(spark, corpus()[::-1]), "removed", "n_lines_removed", "levels"
    )
    result_df = remove_similar_lines(docs_df).cache()
    assert collect_results(result_df) == brute_force_line_dedup(
        corpus(), Fraction(4, 5)
    )
    assert {(row.line, row.removed) for row in result_df.collect()} == {
        ("extra", "extra")
    }


def test_hot_tokens_and_few_counters_do_not_affect_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("ridelake.llm.line_dedup._MIN_CROWD", 1)
    monkeypatch.setattr("ridelake.llm.line_dedup._FULL_BUCKET", 40)
    result_df = remove_similar_lines(
        documents(spark, corpus()), threshold=0.9, counter_bits=8
    )
    assert collect_results(result_df) == brute_force_line_dedup(
        corpus(), Fraction(9, 10)
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5)])
def test_matches_are_found_across_size_bands(spark, threshold):
    """Pair each line, in both orders, with a prefix that just meets or just misses the similarity threshold."""
    texts = []
    for size, shortfall, step in product(range(1, 70), (0, 1), (1, -1)):
        tokens = [f"{len(texts)}-{n}" for n in range(size)]
        texts += [
            " ".join(tokens),
            " ".join(tokens[: math.ceil(threshold * size) - shortfall]),
        ][::step]
    rows = list(enumerate(texts))
    assert collect_results(
        remove_similar_lines(documents(spark, rows), float(threshold))
    ) == brute_force_line_dedup(rows, threshold)


def test_large_cluster_sharing_buckets_with_earlier_lines_avoids_pair_explosion(
    spark, monkeypatch
):
    """Both clusters share the same rare tokens. The long lines exist only to make their other tokens frequent."""
    shared, early, late = (
        " ".join(f"{prefix}{n}" for n in range(10))
        for prefix in ("shared", "early", "late")
    )
    texts = [f"{shared} {early if n < 40 else late} own{n}" for n in range(1540)]
    rows = list(enumerate([*texts, f"{early} " * 8000, f"{late} " * 8000]))
    pair_counts = []
    original_verified = line_dedup._verified

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    unchanged_df = remove_similar_lines(documents(spark, rows)).where(
        "n_lines_removed = 0"
    )
    assert sorted(row.doc_id for row in unchanged_df.collect()) == [0, 40, 1540, 1541]
    assert sum(pair_counts) < 40 * len(rows)


def test_candidate_filter_keeps_all_hot_token_entries(spark):
    rows = [(60 << 56, position, 24, 7, 0, position) for position in range(5)]
    schema = (
        "token long, line long, size long, parity long, half_parity long, position int"
    )
    filtered_df = line_dedup._filter_entries_with_candidates(
        spark.createDataFrame(rows, schema), Fraction(4, 5), 50_000
    )
    assert sorted(map(tuple, filtered_df.collect())) == rows


def test_distinct_lines_are_reused_without_reshuffling(
    spark, as_if_large, monkeypatch, capsys
):
    def explain_input(lines_df, *args):
        lines_df.explain()
        return lines_df.limit(0)

    monkeypatch.setattr(line_dedup, "_lines_with_earlier_match", explain_input)
    result_df = remove_similar_lines(
        documents(spark, [(1, "a\nb"), (2, "b\nc")]), counter_bits=8
    )
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Exchange" not in plan
    assert collect_results(result_df) == Counter([(1, "a\nb", 0), (2, "c", 1)])


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [(None, "a b\nown"), (4, "a b\nc"), (4, "a b\nc"), (1, "c")]
    assert collect_results(
        remove_similar_lines(documents(spark, rows), counter_bits=8)
    ) == Counter([(None, "own", 1), (4, "a b", 1), (4, "a b", 1), (1, "c", 0)])


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_similar_lines(documents(spark, []), counter_bits=8).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(documents(spark, []), threshold=0)
