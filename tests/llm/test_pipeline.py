"""Test the corpus pipeline stage by stage and end to end."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ridelake.session import scratch_table
from tests.llm.corpora import mutate_text, generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_content(spark, tmp_path):
    def rewrap_lines(text: str) -> str:
        return "\n".join(
            " ".join(text.split()[start : start + 10]) for start in range(0, 310, 10)
        )

    clean = generate_text(1, 20_000)
    original = generate_text(2, 300)
    passage = generate_text(3, 60)
    footer = generate_text(4, 12)
    texts = {
        1: clean,
        2: None,
        3: "1234 5678",
        4: f"{generate_text(5, 40)}\n{footer}",
        5: f"{generate_text(6, 40)}\n{footer} more",
        6: original,
        7: original,
        8: rewrap_lines(mutate_text(original, 0, 3)),
        9: f"{generate_text(7, 50)}({passage})",
        None: f"[{passage}]{generate_text(8, 50)}",
    }
    rows = [
        (doc_id, text, None if doc_id == 4 else "en", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df, doc_ids_by_stage = (
        with_conflicting_columns(
            spark.createDataFrame([*rows, rows[0]], SCHEMA), "kept", "spans"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch_table(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 4, 5, 6, 7, 8, 9],
        [None, 1, 1, 4, 5, 6, 8, 9],
        [None, 1, 4, 5, 6, 9],
        [None, 1, 4, 5, 6, 9],
    ]
    expected = {
        1: clean,
        4: texts[4],
        5: generate_text(6, 40),
        6: original,
        9: f"{generate_text(7, 50)}()",
        None: f"[]{generate_text(8, 50)}",
    }
    assert set(map(tuple, docs_df.collect())) == {
        (doc_id, text, "en", None, len(text)) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("count", [0, 5])
def test_pipeline_outputs_packed_pieces(spark, tmp_path, count):
    rows = [
        (doc_id, generate_text(doc_id % 4, 100), "en", "web", 0)
        for doc_id in range(count)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((piece.doc_id, piece.sequence_id) for piece in pieces) == [
        (n, 0) for n in range(min(count, 4))
    ]
