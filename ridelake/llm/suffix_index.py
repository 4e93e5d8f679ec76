"""An incremental corpus index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each level is a table of anchored suffixes, sorted and bucketed by prefix so that Spark can sort-merge join two levels
without a shuffle. After n batches there is one level per set bit of n, so a batch is joined against
at most log n levels, and a suffix is rewritten at most log n times.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.anchors import find_anchors
from ridelake.llm.arrays import merge_ranges, mix64, pack_bytes, unpack_bytes
from ridelake.llm.frames import (
    wrap_in_struct,
    prepare_workers,
    get_shuffle_partitions,
    text_bytes,
    with_document_key,
)
from ridelake.sources.filesystem import HadoopPath

RANGE_SCHEMA = "doc long, digest long, begin long, end long"
RANGE_COLUMNS = ("doc", "digest", "begin", "end")

# `listed` marks the one representative suffix for each prefix. `repeated` marks suffixes whose prefix is not unique.
_LEVEL_SCHEMA = f"prefix binary, {RANGE_SCHEMA}, listed boolean, repeated boolean"


@dataclass(frozen=True)
class _IndexState:
    """Committed index state: each level's folder and batch count, largest first, and one matches folder per batch."""

    length: int
    buckets: int
    levels: Sequence[tuple[str, int]] = ()
    matches: Sequence[str] = ()


class SuffixIndex:
    """Incrementally finds candidate byte ranges in a corpus that may contain a duplicate `length`-byte substring.

    Reopening a folder resumes from the last committed `add`. Storage is append-only: merged levels
    stay on disk and can be expired separately. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str, length: int = 200):
        self._spark = spark
        self._folder = HadoopPath(spark, folder)
        commits = (self._folder / "commits").file_sizes()
        if commits:
            self._state = _IndexState(
                **json.loads((self._folder / "commits" / max(commits)).read_text())
            )
        else:
            self._state = _IndexState(length, get_shuffle_partitions(spark))
        if length < 1 or length != self._state.length:
            raise ValueError(
                f"the index in {folder} cannot find repeats of {length} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level."""
        return [size for _, size in self._state.levels]

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its candidate ranges, along with the matching ranges from earlier batches."""
        levels = list(self._state.levels)
        matches_dir = f"matches/{uuid.uuid4().hex}"
        with ExitStack() as stack:
            level, size = self._write_level(self._suffix_array(docs), stack), 1
            older_levels = [self._read_level(name, stack) for name, _ in levels]
            _find_candidate_ranges(
                self._read_level(level, stack), older_levels
            ).write.parquet((self._folder / matches_dir).path)
            while levels and levels[-1][1] == size:
                merged = _merged(
                    self._read_level(levels.pop()[0], stack),
                    self._read_level(level, stack),
                )
                level, size = self._write_level(merged, stack), 2 * size
        state = replace(
            self._state,
            levels=[*levels, (level, size)],
            matches=[*self._state.matches, matches_dir],
        )
        commits_dir = self._folder / "commits"
        temp_path = commits_dir / f"_draft-{uuid.uuid4().hex}"
        (commits_dir / f"{len(state.matches):010}.json").publish_text(
            json.dumps(asdict(state)), temp_path
        )
        self._state = state
        return self._read_matches([matches_dir])

    def suspect_ranges(self) -> DataFrame:
        """Return the candidate ranges of all indexed batches. Every duplicate window is contained in one of them."""
        return self._read_matches(self._state.matches)

    def _read_matches(self, names: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(RANGE_SCHEMA).parquet(
            *[(self._folder / name).path for name in names]
        )

    def _suffix_array(self, docs: DataFrame) -> DataFrame:
        prepare_workers(self._spark)
        texts = with_document_key(wrap_in_struct(docs)).select(
            "doc", "digest", text_bytes("row.text").alias("text")
        )
        suffixes = texts.mapInArrow(
            partial(_extract_anchored_suffixes, length=self._state.length),
            f"prefix binary, {RANGE_SCHEMA}, settled boolean",
        )
        prefix_window = Window.partitionBy("prefix").orderBy("doc")
        is_first = F.lag("doc").over(prefix_window).isNull()
        is_last = F.lead("doc").over(prefix_window).isNull()
        return suffixes.repartition(self._state.buckets, "prefix").select(
            "prefix",
            *RANGE_COLUMNS,
            is_first & ~F.col("settled"),
            F.col("settled") | ~(is_first & is_last),
        )

    def _write_level(self, suffixes: DataFrame, stack: ExitStack) -> str:
        name = f"levels/{uuid.uuid4().hex}"
        suffixes.write.insertInto(self._attach(name, stack))
        return name

    def _read_level(self, name: str, stack: ExitStack) -> DataFrame:
        return self._spark.table(self._attach(name, stack))

    def _attach(self, name: str, stack: ExitStack) -> str:
        """Register a level as an external table while in use, as Spark only reads bucket metadata from the catalog."""
        table = f"suffix_level_{uuid.uuid4().hex}"
        location = (
            (self._folder / name).qualified().replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet "
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self._state.buckets} BUCKETS LOCATION '{location}'"
        )
        stack.callback(self._spark.sql, f"DROP TABLE {table}")
        return table


def _find_candidate_ranges(batch: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    match_cols = [f"twin_{i}" for i in range(len(levels))]
    is_candidate = F.col("repeated")
    for match_col, level in zip(match_cols, levels):
        batch = batch.join(_select_listed_ranges(level, match_col), "prefix", "left")
        is_candidate |= F.col(match_col).isNotNull()
    ranges = F.array(
        F.struct(*RANGE_COLUMNS),
        *[F.when(F.col("listed"), F.col(match_col)) for match_col in match_cols],
    )
    return batch.where(is_candidate).select(F.inline(ranges)).where("doc IS NOT NULL")


def _merged(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two levels, keeping one suffix per prefix.

    The other suffixes have already been reported as candidates, and later ones will match the representative.
    """
    joined = _select_listed_ranges(older, "older").join(
        _select_listed_ranges(newer, "newer"), "prefix", "full"
    )
    return joined.withColumn("kept", F.coalesce("older", "newer")).select(
        "prefix", "kept.*", F.lit(True), F.lit(False)
    )


def _select_listed_ranges(level: DataFrame, alias: str) -> DataFrame:
    return (
        level.where("listed")
        .select("prefix", F.struct(*RANGE_COLUMNS).alias(alias))
        .hint("merge")
    )


def _extract_anchored_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchored suffixes, deduplicated map-side by prefix so that frequent prefixes do not skew a bucket.

    The duplicates' ranges are already known candidates, so they are marked `settled` and emitted with a random prefix.
    """
    for docs in batches:
        data, offsets = unpack_bytes(docs["text"])
        doc_ids = docs["doc"].to_numpy()
        digests = docs["digest"].to_numpy()
        for rows, prefixes, begins, ends in find_anchors(data, offsets, length):
            begins, ends = begins - offsets[rows], ends - offsets[rows]
            prefix_ids = pc.dictionary_encode(prefixes).indices.to_numpy()
            _, first_indices, counts = np.unique(
                prefix_ids, return_index=True, return_counts=True
            )
            is_duplicate = counts[prefix_ids] > 1
            candidates = merge_ranges(
                rows[is_duplicate], begins[is_duplicate], ends[is_duplicate]
            )
            salts = mix64(
                (digests[candidates[0]] + candidates[0] + candidates[1]).view(np.uint64)
            )
            random_prefixes = pack_bytes(
                salts, salts.itemsize * np.arange(len(salts) + 1)
            )
            rows, begins, ends = (
                np.append(column[first_indices], extra)
                for column, extra in zip((rows, begins, ends), candidates)
            )
            yield pa.record_batch(
                {
                    "prefix": pa.concat_arrays(
                        [prefixes.take(first_indices), random_prefixes]
                    ),
                    "doc": doc_ids[rows],
                    "digest": digests[rows],
                    "begin": begins,
                    "end": ends,
                    "settled": np.arange(len(rows)) >= len(first_indices),
                }
            )
