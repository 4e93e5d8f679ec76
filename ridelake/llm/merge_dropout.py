"""SentencePiece encoding with seeded merge-dropout, and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import iter_chunk_slices, unpack_bytes, unpack_lists
from ridelake.llm.frames import wrap_in_struct, prepare_workers, text_bytes
from ridelake.llm.piece_model import piece_model

_CHUNK_SIZE = 1024**2


def encode_pieces(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each text as piece `ids` and add a `lossless` flag for whether decoding them reproduces the text.

    Each candidate merge is skipped with probability `dropout`. Sampling depends only on `seed`, `doc_id` and the
    text, so results are deterministic across task retries and repartitioning. Changing the seed or the id changes
    the segmentation. Duplicate rows, including those with a null id, are segmented identically.

    Null or empty text produces no ids. Texts are never truncated. `lossless` can be false only for invalid UTF-8.
    `model_file` must be readable on every executor.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"a dropout of {dropout} is no probability")
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, row_seeds in batches:
            model = piece_model(model_file)
            for chunk in iter_chunk_slices(unpack_bytes(texts)[1], _CHUNK_SIZE):
                ids = model.encode(texts[chunk], row_seeds[chunk].to_numpy(), dropout)
                lossless = pc.equal(model.decode(ids).cast(texts.type), texts[chunk])
                yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    row_seed = F.xxhash64(
        F.lit(seed).cast("long"), F.col("row.doc_id").cast("long"), "row.text"
    )
    rows = wrap_in_struct(docs, "ids", "lossless").withColumn(
        "encoded", encode_udf(text_bytes("row.text"), row_seed)
    )
    return rows.select("row.*", "encoded.*")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the `ids` column into a `text` column, regardless of segmentation.

    A null array decodes to an empty string. Null elements, control ids and out-of-vocabulary ids are skipped. Byte
    pieces that do not form valid UTF-8 decode to U+FFFD.
    """
    prepare_workers(encoded.sparkSession)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in iter_chunk_slices(unpack_lists(ids)[1], _CHUNK_SIZE):
                yield piece_model(model_file).decode(ids[chunk])

    ids = F.coalesce(F.array_compact("row.ids"), F.array()).cast("array<bigint>")
    return wrap_in_struct(encoded, "text").select(
        "row.*", decode_udf(ids).alias("text")
    )
