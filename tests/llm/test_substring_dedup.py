"""Test substring deduplication against a brute-force count of every byte window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from ridelake.llm import queries
from ridelake.llm.anchors import find_anchors
from ridelake.llm.substring_dedup import (
    remove_spans,
    remove_duplicate_substrings,
    find_duplicate_spans,
)
from ridelake.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Document,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows: list[Document], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    result = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        n_spans = sum(1 for is_duplicate, _ in groupby(duplicate_mask) if is_duplicate)
        result[
            doc_id, n_spans, np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        ] += 1
    return result


def collect_results(result_df) -> Counter:
    return Counter(
        (row.doc_id, len(row.spans), row.kept_bytes) for row in result_df.collect()
    )


def test_every_window_within_text_has_exactly_one_anchor():
    data = np.random.default_rng(0).integers(97, 100, 200_000).astype(np.uint8)
    data[100_000:140_000] = 97
    offsets = np.array([0, 0, 39, 79, 70_000, 200_000])
    anchored_windows = [
        (row, start)
        for anchors in find_anchors(data, offsets, 40)
        for row, begin, end in zip(anchors.rows, anchors.begins, anchors.ends)
        for start in range(begin, end - 39)
    ]
    assert anchored_windows == [
        (row, start)
        for row in range(5)
        for start in range(offsets[row], offsets[row + 1] - 39)
    ]


def test_substring_dedup_matches_brute_force(spark):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"<{passage[:199]}>",
            f"[{passage[:199]}]",
            f"<{other_passage[:200]}>",
            f"[{other_passage[:200]}]",
        ],
        *[other_passage[300:450], other_passage[450:600], other_passage[300:600]],
        *["a" * 200, "b" * 201, "cd" * 40_000, "é語" * 100],
        f"{passage[500:800]} twice in one text {passage[500:800]}",
        f"{generate_text(3, 40_000)} {passage[700:]} {generate_text(4, 100)}",
        passage[600:],
    ]
    rows = [
        *enumerate(texts),
        *[(50, generate_text(5, 90))] * 2,
        (50, generate_text(6, 90)),
        (None, other_passage[700:]),
        (None, other_passage[650:]),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "spans", "begin")
    ).cache()
    assert collect_results(result_df) == brute_force_substring_dedup(rows, 200)
    assert {(row.doc, row.begin, row["a.b"]) for row in result_df.collect()} == {
        ("extra",) * 3
    }


def test_index_levels_merge_in_powers_of_two_without_missing_duplicates(
    spark, tmp_path
):
    rng, rows, level_sizes = random.Random(0), [], []
    for batch in range(5):
        batch_rows = [
            (10 * batch + n, "".join(rng.choices("ab", k=rng.randrange(150))))
            for n in range(8)
        ]
        index = SuffixIndex(spark, str(tmp_path), length=16)
        index.add(documents(spark, batch_rows))
        rows += batch_rows
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("suffix_level")
    ]

    docs_df = documents(spark, rows)
    for group_limit in (3, 10_000):
        spans_df = find_duplicate_spans(
            docs_df, index.suspect_ranges(), 16, group_limit
        )
        assert collect_results(
            remove_spans(docs_df, spans_df)
        ) == brute_force_substring_dedup(rows, 16)
    with pytest.raises(ValueError, match="cannot find"):
        SuffixIndex(spark, str(tmp_path), length=17)


def test_whole_characters_preserves_utf8_boundaries(spark, as_if_large):
    rows = [(1, "é0123456789é"), (2, "©0123456789è")]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length=10, batches=1, whole_characters=True
    )
    assert sorted(row.kept_bytes.decode() for row in result_df.collect()) == [
        "©è",
        "éé",
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, []), batches=2).collect() == []


def test_query_returns_sha256_of_remaining_bytes(spark, tmp_path):
    passage = generate_text(1, 100)[:250]
    rows = [(1, f"<{passage}>"), (2, passage), (3, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    brackets_hash, empty_hash = (
        hashlib.sha256(remaining).hexdigest() for remaining in (b"<>", b"")
    )
    assert sorted(
        map(tuple, queries.removed_repeats(spark, str(tmp_path)).collect())
    ) == [
        (1, 252, 250, 1, brackets_hash),
        (2, 250, 250, 1, empty_hash),
        (3, 0, 0, 0, empty_hash),
    ]
