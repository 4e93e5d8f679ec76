"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus (Lee et al., 2022).

A `SuffixIndex` narrows the corpus to candidate ranges around suffixes that share a prefix. Those suffixes are then
shuffled by prefix with their surrounding bytes and compared window by window to confirm the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.anchors import find_anchors, hash_windows
from ridelake.llm.arrays import (
    merge_ranges,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    iter_row_chunks,
    mark_run_starts,
    extract_substrings,
    unpack_bytes,
    rebatch_by_key,
)
from ridelake.llm.frames import (
    wrap_in_struct,
    let,
    prepare_workers,
    text_bytes,
    with_document_key,
)
from ridelake.llm.suffix_index import RANGE_SCHEMA, RANGE_COLUMNS, SuffixIndex
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import with_columns_evaluated_once
from ridelake.session import scratch_table, get_shared_folder
from ridelake.sources.filesystem import HadoopPath

_CHUNK_BYTES = 1024**2
_KEY = ("doc", "digest")


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, batches: int = 4, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs at another position in any document.

    All occurrences are removed, including the first. They may overlap but never span documents. Documents are added
    to a new index in `batches` batches; the count does not affect the result. See `remove_spans` for the added columns.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Each row is a separate document
    regardless of its id, so duplicate rows match each other. Texts are never truncated.
    """
    spark = docs.sparkSession
    with HadoopPath(spark, get_shared_folder(spark)).working_folder(
        "suffix-index"
    ) as folder:
        index = SuffixIndex(spark, folder.path, length)
        for batch in range(batches):
            index.add(
                docs.where(
                    F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(batches))
                    == batch
                )
            )
        candidates = scratch_table(_merge_spans_by_document(index.suspect_ranges()))
    return remove_spans(
        docs, _find_duplicates_in_candidates(docs, candidates, length), whole_characters
    )


def find_duplicate_spans(
    docs: DataFrame, candidates: DataFrame, length: int = 200, group_limit: int = 8192
) -> DataFrame:
    """Return the duplicate `spans` within an index's `candidates`, for each of the indexed `docs` that has any.

    Two windows are considered equal if their anchor bytes and 64-bit hashes both match. Prefixes shared by more than
    `group_limit` suffixes are salted: windows are compared within each subgroup, then distinct windows across them.
    """
    return _find_duplicates_in_candidates(
        docs, _merge_spans_by_document(candidates), length, group_limit
    )


def remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Add each text's maximal `spans` (`begin`, `end`) as UTF-8 byte offsets, and the remaining bytes as `kept_bytes`.

    With `whole_characters`, partially covered characters are kept so that the output is still valid UTF-8.
    """
    prepare_workers(docs.sparkSession)
    rows = with_document_key(wrap_in_struct(docs, "spans", "kept_bytes"))
    rows = Lookup.of_stored(scratch_table(spans)).join_to(rows, _KEY, "left")
    rows = rows.withColumn("spans", F.coalesce("spans", F.array()))

    @F.arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, all_spans in batches:
            for chunk in iter_chunk_slices(unpack_bytes(texts)[1], _CHUNK_BYTES):
                pairs = zip(texts[chunk].to_pylist(), all_spans[chunk].to_pylist())
                yield pa.array(
                    [
                        _remove_byte_spans(text, ranges, whole_characters)
                        for text, ranges in pairs
                    ],
                    pa.binary(),
                )

    result = with_columns_evaluated_once(
        rows, {"kept_bytes": remove_spans_udf(text_bytes("row.text"), F.col("spans"))}
    )
    return result.select("row.*", "spans", "kept_bytes")


def _find_duplicates_in_candidates(
    docs: DataFrame, candidates: DataFrame, length: int, group_limit: int = 8192
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = with_document_key(wrap_in_struct(docs)).select(
        *_KEY, text_bytes("row.text").alias("text")
    )
    contexts = texts.join(candidates.hint("shuffle_hash"), list(_KEY)).mapInArrow(
        partial(_extract_anchor_contexts, length=length),
        f"{RANGE_SCHEMA}, prefix binary, text binary",
    )
    contexts = scratch_table(contexts.withColumn("prefix", F.xxhash64("prefix")))
    unconfirmed = contexts.where("text IS NOT NULL")

    skewed_keys = (
        unconfirmed.groupBy("prefix")
        .agg(F.ceil(F.count("*") / group_limit).alias("parts"))
        .where("parts > 1")
    )
    joined = Lookup.of(skewed_keys).join_to(
        unconfirmed, ["prefix"], "left", spread_by=RANGE_COLUMNS
    )
    salted_key = F.xxhash64("prefix", F.pmod(F.xxhash64(*RANGE_COLUMNS), "parts"))
    compared = scratch_table(
        joined.select(
            *RANGE_COLUMNS,
            "prefix",
            "text",
            F.isnotnull("parts").alias("partial"),
            salted_key.alias("group"),
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_compare_windows, length=length),
            f"{RANGE_SCHEMA}, prefix long, window long",
        )
    )
    across_groups = (
        compared.where("window IS NOT NULL")
        .withColumn("parts", F.count("*").over(Window.partitionBy("prefix", "window")))
        .where("parts > 1")
    )
    within_task = contexts.where("text IS NULL")
    within_group = compared.where("window IS NULL")
    task_ranges, group_ranges, cross_group_ranges = (
        df.select(*RANGE_COLUMNS) for df in (within_task, within_group, across_groups)
    )
    return _merge_spans_by_document(
        task_ranges.union(group_ranges).union(cross_group_ranges)
    )


def _merge_spans_by_document(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges. Sorting begins and ends separately preserves the gaps."""

    def merge_intervals(bounds: Column) -> Column:
        begins, ends = bounds["begins"], bounds["ends"]
        return F.zip_with(
            F.filter(begins, lambda begin, i: (i == 0) | (begin > F.get(ends, i - 1))),
            F.filter(
                ends, lambda end, i: F.coalesce(F.get(begins, i + 1) > end, F.lit(True))
            ),
            lambda begin, end: F.struct(begin.alias("begin"), end.alias("end")),
        )

    doc_ranges = ranges.groupBy(*_KEY).agg(
        F.collect_set(F.shiftleft("begin", 32) + F.col("end")).alias("packed")
    )
    bounds = F.struct(
        F.sort_array(
            F.transform("packed", lambda packed: F.shiftright(packed, 32))
        ).alias("begins"),
        F.sort_array(
            F.transform("packed", lambda packed: packed.bitwiseAND(2**32 - 1))
        ).alias("ends"),
    )
    return doc_ranges.select(*_KEY, let(bounds, merge_intervals).alias("spans"))


def _extract_anchor_contexts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes covered by each candidate anchor's windows.

    Locally duplicated contexts are emitted once, and all their occurrences are also emitted as ranges without text.
    """
    for docs in batches:
        data, offsets = unpack_bytes(docs["text"])
        spans, doc_rows = (
            docs["spans"].flatten(),
            pc.list_parent_indices(docs["spans"]).to_numpy(),
        )
        starts, stops = (spans.field(name).to_numpy() for name in ("begin", "end"))
        segments = [
            data[start:stop]
            for start, stop in zip(
                offsets[doc_rows] + starts, offsets[doc_rows] + stops
            )
        ]
        candidate_bytes = np.concatenate([data[:0], *segments])
        candidate_offsets = lengths_to_offsets(stops - starts)
        for rows, prefixes, begins, ends in find_anchors(
            candidate_bytes, candidate_offsets, length
        ):
            contexts = extract_substrings(candidate_bytes, begins, ends - begins)
            shift = starts[rows] - candidate_offsets[rows]
            ranges = doc_rows[rows], begins + shift, ends + shift
            context_ids = pc.dictionary_encode(contexts).indices.to_numpy()
            _, first_indices, counts = np.unique(
                context_ids, return_index=True, return_counts=True
            )
            distinct = _build_range_batch(
                docs, *ranges, prefix=prefixes, text=contexts
            ).take(first_indices)
            yield distinct
            duplicate_ranges = merge_ranges(
                *(column[counts[context_ids] > 1] for column in ranges)
            )
            nulls = pa.nulls(len(duplicate_ranges[0]), pa.binary())
            yield _build_range_batch(docs, *duplicate_ranges, prefix=nulls, text=nulls)


def _compare_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows duplicated within a group, plus the distinct windows of each `partial` group."""
    for contexts in rebatch_by_key(iter_row_chunks(batches, _CHUNK_BYTES), "group"):
        data, offsets = unpack_bytes(contexts["text"])
        counts = np.diff(offsets) - length + 1
        prefixes = contexts["prefix"].to_numpy()
        rows = np.repeat(np.arange(len(contexts)), counts)
        begins = concat_ranges(contexts["begin"].to_numpy(), counts)
        hashes = hash_windows(data, length).view(np.int64).take(
            concat_ranges(offsets[:-1], counts)
        ) ^ prefixes.take(rows)
        order = np.argsort(hashes)
        is_first = mark_run_starts(hashes.take(order))
        is_duplicate = np.empty(len(hashes), bool)
        is_duplicate[order] = ~(is_first & np.roll(is_first, -1))

        is_run_start = mark_run_starts(rows, is_duplicate)
        is_span_start = is_run_start & is_duplicate
        is_span_end = np.roll(is_run_start, -1) & is_duplicate
        nulls = pa.nulls(np.count_nonzero(is_span_start), pa.int64())
        duplicate_ranges = (
            rows[is_span_start],
            begins[is_span_start],
            begins[is_span_end] + length,
        )
        yield _build_range_batch(
            contexts, *duplicate_ranges, prefix=nulls, window=nulls
        )

        distinct = order[is_first]
        distinct = distinct[
            contexts["partial"].to_numpy(zero_copy_only=False)[rows[distinct]]
        ]
        rows, begins = rows[distinct], begins[distinct]
        yield _build_range_batch(
            contexts,
            rows,
            begins,
            begins + length,
            prefix=prefixes[rows],
            window=hashes[distinct],
        )


def _build_range_batch(
    source: pa.RecordBatch,
    rows: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
    **extra_cols: pa.Array | np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: source[name].take(rows) for name in _KEY}
        | {"begin": begins, "end": ends}
        | extra_cols
    )


def _remove_byte_spans(
    text: bytes, spans: list[dict[str, int]], whole_characters: bool
) -> bytes:
    def splits_character(position: int) -> bool:
        return (
            whole_characters and position < len(text) and text[position] & 0xC0 == 0x80
        )

    segments, position = [], 0
    for span in spans:
        begin, end = span["begin"], span["end"]
        while begin < end and splits_character(begin):
            begin += 1
        while begin < end and splits_character(end):
            end -= 1
        segments.append(text[position:begin])
        position = end
    return b"".join([*segments, text[position:]])
