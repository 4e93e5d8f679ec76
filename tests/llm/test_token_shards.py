"""Test token IDs against the reference tokenizer, and check grammar compression and shard round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ridelake.llm import queries
from ridelake.llm.grammar import _most_frequent, compress
from ridelake.llm.token_shards import (
    read_documents,
    read_range,
    read_shard_table,
    write_token_shards,
)
from ridelake.llm.tokenization import TextEncoder, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t.,'sa1é\u00a0\u0301\u2003\x85\x1c語Σ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), 1
    )
    return [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]


def encode_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(tokenizer)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            encode_reference(tokenizer, text) for text in texts
        ]

    assert_matches_reference()


def test_trailing_whitespace_encoding_is_independent_of_next_text():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = ["one\n\n", "two \n", "\n\n", "."]
    assert encode_texts(TextEncoder(tokenizer), texts) == [
        encode_reference(tokenizer, text) for text in texts
    ]


def test_encoding_matches_reference_with_full_cache_and_custom_pre_tokenizer(
    monkeypatch,
):
    monkeypatch.setattr("ridelake.llm.tokenization._REMEMBERED_BYTES", 500)
    default_tokenizer, custom_tokenizer = (
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")) for _ in range(2)
    )
    custom_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    for tokenizer in (default_tokenizer, custom_tokenizer):
        encoder = TextEncoder(tokenizer)
        for text in (
            generate_text(seed, 200, 300) + " end.\nMore" for seed in range(5)
        ):
            assert encode_texts(encoder, [text, ""]) == [
                encode_reference(tokenizer, text),
                [1],
            ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 30),
    st.sampled_from([4, 61_000, 200_000]),
    st.integers(-5, 1300),
    st.integers(-5, 1300),
)
def test_grammar_decodes_any_range(pattern, n_repeats, vocabulary_size, start, stop):
    ids = vocabulary_size - 1 - np.array(pattern * n_repeats, np.int64)
    grammar = compress(ids, vocabulary_size)
    assert grammar.decode().tolist() == ids.tolist()
    assert (
        grammar.decode(start, stop).tolist()
        == ids[max(start, 0) : max(stop, 0)].tolist()
    )


@pytest.mark.parametrize("pattern", [[7], [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]])
def test_nested_rules_compress_repeated_patterns(pattern):
    grammar = compress(np.array(pattern * 10_000), 10)
    assert len(grammar.symbols) + 2 * len(grammar.rules) < 100
    assert grammar.lengths.max() >= 1000


@pytest.mark.parametrize(
    "passage", [np.random.default_rng(0).integers(0, 61_000, 20_000), np.arange(20_000)]
)
def test_compression_continues_past_16_bit_symbol_limit(passage):
    ids = np.tile(passage, 6)
    grammar = compress(ids, 61_000)
    assert 61_000 + len(grammar.rules) > 2**16
    assert len(grammar.symbols) < 50 and grammar.lengths.max() >= len(passage)
    assert np.array_equal(grammar.decode(), ids)


def test_later_passes_count_only_remaining_candidate_pairs(monkeypatch):
    rng, pair_counts = np.random.default_rng(0), []
    passage = rng.integers(0, 60_000, 500)
    ids = np.concatenate(
        [
            chunk
            for _ in range(6)
            for chunk in (rng.integers(0, 60_000, 20_000), passage)
        ]
    )

    def spy_most_frequent(pairs, limit):
        pair_counts.append(len(pairs))
        return _most_frequent(pairs, limit)

    monkeypatch.setattr("ridelake.llm.grammar._most_frequent", spy_most_frequent)
    grammar = compress(ids, 60_000)
    assert np.array_equal(grammar.decode(), ids) and grammar.lengths.max() == len(
        passage
    )
    assert len(pair_counts) > 9 and sum(pair_counts) < 2 * len(ids)


@pytest.mark.parametrize("vocabulary_size", [2, 30, 1000])
def test_compression_replaces_all_frequent_pairs(vocabulary_size):
    ids = np.random.default_rng(1).zipf(1.3, 100_000) % vocabulary_size
    grammar = compress(ids, vocabulary_size)
    _, counts = np.unique(
        np.column_stack([grammar.symbols[:-1], grammar.symbols[1:]]),
        axis=0,
        return_counts=True,
    )
    assert counts.max() < 5 and np.array_equal(grammar.decode(), ids)


def test_shard_with_17_bit_symbols_round_trips(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    # Generate synthetic text from random token IDs.
    text = tokenizer.decode(
        np.random.default_rng(0).integers(1000, 49_000, 30_000).tolist()
    )
    write_token_shards(
        documents(spark, [(1, text * 6)]), str(tmp_path), tokenizer_path, 1
    )
    shard = read_shard_table(spark, str(tmp_path)).first()
    assert shard.first_rule + len(shard.rule_lengths) // 4 > 2**16
    assert len(shard.rules) < 1.1 * len(
        shard.rule_lengths
    ), "a symbol takes 17 bits, not 32"
    stored_ids = read_documents(spark, str(tmp_path)).first().ids
    assert np.frombuffer(stored_ids, "<u4").tolist() == encode_reference(
        tokenizer, text * 6
    )


def test_shards_store_all_rows_in_doc_id_order(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    shard_dir = str(tmp_path / "ids")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000, 50),
        *[generate_text(seed, 150, 40) for seed in range(40)],
    ]
    rows = [
        (None, "no id"),
        *[(3 * i - 9, text) for i, text in enumerate(texts)],
        *[(900, "twice")] * 2,
    ]
    write_token_shards(
        with_conflicting_columns(documents(spark, rows[::-1])),
        shard_dir,
        tokenizer_path,
        1,
        shard_text_bytes=2000,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    stream, expected = [], []
    for doc_id, text in rows:
        ids = encode_reference(tokenizer, text)
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert [
        tuple(row)
        for row in read_documents(spark, shard_dir).orderBy("start").collect()
    ] == expected

    for start, stop in (
        (0, 1),
        (500, 520),
        (len(stream) - 5000, len(stream) + 9),
        (7, 7),
    ):
        chunks = read_range(spark, shard_dir, start, stop).orderBy("start").collect()
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
            == stream[start:stop]
        )
    n_shards, stored_bytes = (
        read_shard_table(spark, shard_dir)
        .selectExpr("count(*)", "sum(length(symbols) + length(rules))")
        .first()
    )
    assert n_shards > 8 and stored_bytes < len(stream)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path), get_tokenizer_path("word_bpe_49k.json"), 1
    )
    assert read_documents(spark, str(tmp_path)).collect() == []


def test_query_returns_token_checksum_per_document(spark, tmp_path):
    documents(spark, [(2, "Hello there"), (1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ids = encode_reference(
        Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json")), "Hello there"
    )
    assert sorted(
        map(tuple, queries.compressed_token_stream(spark, str(tmp_path)).collect())
    ) == [
        (1, 0, 1, zlib.crc32(b"\1\0\0\0")),
        (2, 1, 3, zlib.crc32(np.array(ids, "<u4"))),
    ]
