"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

The folder contains two Parquet tables. `shards` has one row per shard, with its grammar and documents stored as
little-endian binary arrays. `parts` holds the stream offset of each partition's first shard. It is written last,
so a folder without it is an incomplete write.

Symbols are stored as their low `symbol_bytes`, followed by one bitmap for each of the shard's `extra_bits`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridelake.llm.arrays import lengths_to_offsets, pack_bytes, iter_row_chunks
from ridelake.llm.frames import prepare_workers, text_bytes
from ridelake.llm.grammar import Grammar, compress
from ridelake.llm.tokenization import text_encoder
from ridelake.operators.lookup import Lookup

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.binary(),
        "symbol_bytes": pa.int32(),
        "extra_bits": pa.int32(),
        "first_rule": pa.int64(),
        "rules": pa.binary(),
        "rule_lengths": pa.binary(),
        "symbols": pa.binary(),
    }
)
# Write one row group per shard so that readers fetch only the shards they need.
_ONE_SHARD_PER_ROW_GROUP = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = 4 * 1024**2,
) -> None:
    """Tokenize the documents, append `end_id` to each, and write the token ids in ascending `doc_id` order.

    Each shard covers about `shard_text_bytes` of text. Documents are never split, so a longer document produces a
    larger shard. Null or empty text encodes to just `end_id`. Every row is written: null ids sort first, and ties
    on id are broken by a hash of the text. Other columns are ignored, and empty input produces no shards.
    The folder must not already contain shards, and `tokenizer_file` must be readable on every executor.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes("text").alias("text"))
    sorted_docs = (
        texts.withColumn("digest", F.xxhash64("text"))
        .repartitionByRange("doc_id", "digest")
        .sortWithinPartitions("doc_id", "digest")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    build_shards = partial(
        _build_shards,
        tokenizer_file=tokenizer_file,
        end_id=end_id,
        text_size=shard_text_bytes,
    )
    shards = sorted_docs.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
    shards.write.options(**_ONE_SHARD_PER_ROW_GROUP).parquet(
        f"{folder}/shards", compression="none"
    )

    part_totals = (
        _read_stored_shards(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
    )
    part_start = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    part_totals.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_shard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards and add `start`, each shard's offset in the token stream."""
    parts = Lookup.of_stored(spark.read.parquet(f"{folder}/parts"))
    shards = parts.join_to(_read_stored_shards(spark, folder), ["part"])
    return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start` offset, `n_tokens`, and `ids` as little-endian 32-bit integers."""
    prepare_workers(spark)
    return read_shard_table(spark, folder).mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in `[start, stop)`, returning one row of `start` and `ids` per overlapping shard."""
    prepare_workers(spark)
    overlapping = read_shard_table(spark, folder).where(
        F.greatest("start", F.lit(start))
        < F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
    )
    return overlapping.mapInArrow(
        partial(_decode_range, start=start, stop=stop), "start long, ids binary"
    )


def _read_stored_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        f"{folder}/shards"
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, text_size: int
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for docs in iter_row_chunks(batches, text_size):
        encoder = text_encoder(tokenizer_file)
        ids, offsets = encoder.encode(docs["text"], end_id)
        grammar = compress(ids, encoder.vocabulary_size)
        extra_bits = max(
            0, (grammar.first_rule + len(grammar.rules) - 1).bit_length() - 16
        )
        shard = {
            "part": docs["part"][0].as_py(),
            "start_in_part": token_offset,
            "n_tokens": len(ids),
            "doc_ids": docs["doc_id"].to_pylist(),
            "doc_lengths": np.diff(offsets).astype("<u4").tobytes(),
            "symbol_bytes": 2,
            "extra_bits": extra_bits,
            "first_rule": grammar.first_rule,
            "rules": _pack_symbols(grammar.rules.ravel(), extra_bits),
            "rule_lengths": grammar.lengths.tobytes(),
            "symbols": _pack_symbols(grammar.symbols, extra_bits),
        }
        token_offset += len(ids)
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)


def _pack_symbols(symbols: np.ndarray, extra_bits: int) -> bytes:
    bitmaps = [
        np.packbits((symbols & (1 << (16 + bit))) != 0) for bit in range(extra_bits)
    ]
    return b"".join(part.tobytes() for part in (symbols.astype("<u2"), *bitmaps))


def _unpack_symbols(data: bytes, symbol_bytes: int, extra_bits: int) -> np.ndarray:
    if not extra_bits:
        return np.frombuffer(data, f"<u{symbol_bytes}")
    bitmap_bytes = math.ceil(len(data) / (16 + extra_bits))
    low_bytes = len(data) - extra_bits * bitmap_bytes
    symbols = np.frombuffer(data[:low_bytes], "<u2").astype("<u4")
    for bit, bitmap in enumerate(
        np.frombuffer(data[low_bytes:], np.uint8).reshape(extra_bits, bitmap_bytes)
    ):
        symbols |= np.unpackbits(bitmap, count=len(symbols)).astype("<u4") << (16 + bit)
    return symbols


def _load_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, Any], Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            symbol_width = shard["symbol_bytes"], shard["extra_bits"] or 0
            rules, symbols = (
                _unpack_symbols(shard[name], *symbol_width)
                for name in ("rules", "symbols")
            )
            lengths = np.frombuffer(shard["rule_lengths"], "<u4")
            yield shard, Grammar(
                shard["first_rule"], rules.reshape(-1, 2), lengths, symbols
            )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _load_grammars(batches):
        offsets = lengths_to_offsets(np.frombuffer(shard["doc_lengths"], "<u4"))
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_bytes(grammar.decode().astype("<u4"), 4 * offsets),
            }
        )


def _decode_range(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _load_grammars(batches):
        ids = grammar.decode(start - shard["start"], stop - shard["start"])
        yield pa.record_batch(
            {
                "start": [max(start, shard["start"])],
                "ids": [ids.astype("<u4").tobytes()],
            }
        )
