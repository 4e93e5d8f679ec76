"""Test BPE-dropout against SentencePiece and the heap-based encoder, and check encode/decode round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ridelake.llm.merge_dropout import decode_pieces, encode_pieces
from ridelake.llm.piece_model import piece_model
from ridelake.llm.tokenization import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SENTENCE = (
    "Internationalization considerations notwithstanding, the understanding prevailed. "
)
TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    SENTENCE * 20,
    "a" * 300,
    " " * 150 + "x",
    "thethatation" * 40,
    "\x00<s>",
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


def encoded(
    model_file: str, texts: list[str], dropout: float, rng_key: int = 7
) -> list[list[int]]:
    text_array = pa.array([text.encode() for text in texts], pa.binary())
    return (
        piece_model(model_file)
        .encode(text_array, np.full(len(texts), rng_key), dropout)
        .to_pylist()
    )


def test_ids_match_sentencepiece_without_dropout(model_file):
    assert encoded(model_file, TEXTS, 0) == SentencePieceProcessor(
        model_file=model_file
    ).encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_sentencepiece_decodes_every_segmentation(model_file, dropout):
    assert (
        SentencePieceProcessor(model_file=model_file).decode(
            encoded(model_file, TEXTS, dropout)
        )
        == TEXTS
    )


@pytest.mark.parametrize("dropout", [0.1, 0.6])
def test_vectorized_and_heap_encoders_skip_same_merges(
    model_file, dropout, monkeypatch
):
    vectorized_ids = encoded(model_file, TEXTS, dropout)
    monkeypatch.setattr("ridelake.llm.piece_model._WIDTHS", (1,))
    assert encoded(model_file, TEXTS, dropout) == vectorized_ids


def test_merges_are_skipped_at_dropout_rate(model_file):
    (ids,) = encoded(model_file, ["a " * 19_999 + "a"], 0.3)
    assert len(ids) / 20_000 - 1 == pytest.approx(0.3, abs=0.015)
    assert len(encoded(model_file, [SENTENCE], 1.0)[0]) == len(SENTENCE) + 1


def test_edge_case_rows_round_trip(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, "the mark ▁ itself", generate_text(1, 300_000)]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "no id"), (3, "one")]),
        "ids",
        "encoded",
    )
    encoded_df = encode_pieces(docs_df, model_file, dropout=0.2)
    decoded_rows = (
        decode_pieces(encoded_df.withColumnRenamed("text", "original"), model_file)
        .drop("ids")
        .collect()
    )
    assert len(decoded_rows) == len(texts) + 2
    assert all(
        row.text == (row.original or "") and row.lossless and row.encoded == "extra"
        for row in decoded_rows
    )


def test_ids_depend_on_seed_and_doc_id_but_not_partitioning(spark, model_file):
    docs_df = documents(spark, [(doc_id, SENTENCE * 3) for doc_id in range(6)])

    def collect_ids(df, seed):
        return [
            tuple(row.ids)
            for row in encode_pieces(df, model_file, seed=seed)
            .orderBy("doc_id")
            .collect()
        ]

    baseline_ids = collect_ids(docs_df, 1)
    assert collect_ids(docs_df.repartition(5), 1) == baseline_ids
    assert len({*baseline_ids, *collect_ids(docs_df, 2)}) == 12


def test_decoding_skips_null_special_and_out_of_range_ids(spark, model_file):
    (hello_ids,) = encoded(model_file, ["hello"], 0)
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, *hello_ids, -5, 10**6, 2],)], "ids array<int>"
    )
    assert [row.text for row in decode_pieces(ids_df, model_file).collect()] == [
        "",
        "",
        "hello",
    ]


def test_handles_empty_input_and_rejects_invalid_dropout(spark, model_file):
    assert encode_pieces(documents(spark, []), model_file).collect() == []
    with pytest.raises(ValueError, match="probability"):
        encode_pieces(documents(spark, []), model_file, dropout=2)
