"""Exact Jaccard similarity join on documents' word shingles, using PartEnum signatures.

1. Compute signatures for each distinct text and drop those that occur in only one text.
2. Each text with enough shared signatures probes with its rarest ones. Group the matches into connected components.
3. Partition each component into blocks of bounded size. Each pair of blocks with candidate matches (a tile) is
   verified in one task, which reports link counts and local clusters.

Texts and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.arrays import iter_row_chunks, mark_run_starts, unpack_lists
from ridelake.llm.frames import (
    MAX_ID,
    wrap_in_struct,
    prepare_workers,
    text_bytes,
    with_document_key,
)
from ridelake.llm.link_classes import (
    TILE_SUMMARY_SCHEMA,
    cluster_linked_nodes,
    summarize_tile,
)
from ridelake.llm.part_enum import (
    InvertedIndex,
    PartEnum,
    diff_from_consensus,
    build_shingle_sets,
)
from ridelake.operators.graph.components import connected_components
from ridelake.operators.lookup import Lookup
from ridelake.session import scratch_table

_CHUNK_BYTES = 1024**2
_TEXTS_PER_BLOCK = 1024
_SHINGLES_PER_BLOCK = 500_000
# Sentinel band that stores each text's shingle count, avoiding a second pass over the corpus.
_SIZE_BAND = -1


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    texts_per_block: int = _TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents, linking pairs whose shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per document: `doc_id`, `n_shingles`, `n_links` (links to other rows) and `component_id` (the
    minimum id in its connected component). Other columns are dropped. Each task holds two blocks of about
    `texts_per_block` texts.

    A text shorter than `shingle_words` words forms one shingle. Null or blank texts have no shingles and no links.
    Duplicate rows link to each other, but rows that share only an id do not. Null ids sort last, so `component_id` is
    null only if every id in the component is null. Texts are never truncated.
    """
    rows, sizes, clusters = _similarity_join(
        docs, shingle_words, threshold, texts_per_block
    )
    rows = Lookup.of_stored(sizes).join_to(rows, ["node"], spread_by=["doc"])
    return clusters.join_to(rows, ["node"], "left", spread_by=["doc"]).select(
        F.nullif("doc", F.lit(MAX_ID)).alias("doc_id"),
        "n_shingles",
        F.zeroifnull("n_links").alias("n_links"),
        F.nullif(F.coalesce("component_id", "doc"), F.lit(MAX_ID)).alias(
            "component_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster, choosing the minimum id, then text hash."""
    _, _, clusters = _similarity_join(docs, shingle_words, threshold)
    rows = with_document_key(wrap_in_struct(docs)).withColumnRenamed("digest", "node")
    rows = clusters.select("node", "component_id", "keeper").join_to(
        rows, ["node"], "left", spread_by=["doc"]
    )
    representatives = rows.where("doc = component_id AND node = keeper").dropDuplicates(
        ["node"]
    )
    return rows.where("keeper IS NULL").union(representatives).select("row.*")


def _similarity_join(
    docs: DataFrame,
    width: int,
    threshold: float,
    texts_per_block: int = _TEXTS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame, Lookup]:
    """Return the row-to-node mapping, the shingle count per node, and the cluster assignments of linked nodes."""
    prepare_workers(docs.sparkSession)
    scheme = PartEnum(threshold)
    keyed = with_document_key(wrap_in_struct(docs)).withColumnRenamed("digest", "node")
    texts = keyed.select("node", text_bytes("row.text").alias("text"))
    rows = scratch_table(keyed.select("doc", "node"))

    signatures = scratch_table(_find_shared_signatures(texts, width, scheme))
    sizes = signatures.where(F.col("band") == _SIZE_BAND).select(
        "node", F.col("needed").cast("long").alias("n_shingles")
    )
    nodes = rows.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc").alias("first_id")
    )
    nodes = scratch_table(nodes.join(sizes.where("n_shingles > 0"), "node"))

    postings = scratch_table(
        _build_probe_postings(signatures.where(F.col("band") != _SIZE_BAND))
    )
    components = connected_components(
        postings.selectExpr("node AS src", "hub AS dst").distinct()
    )
    members = scratch_table(
        _assign_blocks(scratch_table(components.join(nodes, "node")), texts_per_block)
    )
    member_texts = Lookup.of_stored(
        members.select("node", F.col("first_id").alias("doc"))
    ).join_to(
        keyed.select("node", "doc", text_bytes("row.text").alias("text")),
        ["node", "doc"],
        "left_semi",
    )
    tiles = _build_candidate_tiles(
        members, postings, member_texts.dropDuplicates(["node"])
    ).groupBy("component", "low", "high")
    summaries = tiles.applyInArrow(
        lambda tile: _verify_candidates(tile, width, scheme), TILE_SUMMARY_SCHEMA
    )
    return rows, sizes, cluster_linked_nodes(nodes, summaries)


def _find_shared_signatures(
    texts: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Return the signatures shared by distinct texts with an approximate `frequency`, plus the `_SIZE_BAND` rows.

    Counts are pre-aggregated map-side: when several texts in a chunk share a signature, one row holds their count. The
    other rows are already known to share it and are salted by node, so very common signatures do not cause skew.
    """
    signatures = texts.mapInArrow(
        partial(_compute_signatures, width=width, scheme=scheme),
        "signature long, node long, band int, needed int, carries int",
    )
    salted_window = Window.partitionBy(
        "signature", F.when(F.col("carries") == 0, F.col("node"))
    )
    has_multiple_nodes = F.min("node").over(salted_window) != F.max("node").over(
        salted_window
    )
    return (
        signatures.withColumns(
            {
                "frequency": F.sum("carries").over(salted_window),
                "others": has_multiple_nodes,
            }
        )
        .where(
            F.col("others") | (F.col("carries") != 1) | (F.col("band") == _SIZE_BAND)
        )
        .groupBy("node", "band", "needed", "signature")
        .agg(F.max(F.nullifzero("frequency")).alias("frequency"))
    )


def _build_probe_postings(shared_signatures: DataFrame) -> DataFrame:
    """Return the (`node`, `signature`) postings of every signature used as a probe.

    `probe` marks whether the node itself probes with the signature, and `hub` is the minimum node that does.

    This is prefix filtering: a match shares at least `needed` signatures, so skipping the `needed - 1` most frequent
    still leaves one in common.
    """
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc_nulls_first("frequency"), "signature"
    )
    is_probe = F.row_number().over(frequency_window) >= F.col("needed")
    postings = scratch_table(
        shared_signatures.select("node", "signature", is_probe.alias("probe"))
    )
    probe_hubs = (
        postings.where("probe").groupBy("signature").agg(F.min("node").alias("hub"))
    )
    return Lookup.of(probe_hubs).join_to(postings, ["signature"], spread_by=["node"])


def _assign_blocks(members: DataFrame, texts_per_block: int) -> DataFrame:
    """Hash-partition components with many or long texts into multiple blocks."""
    load = F.greatest(
        F.lit(1 / texts_per_block),
        F.least(F.col("n_shingles") / _SHINGLES_PER_BLOCK, F.lit(1.0)),
    )
    oversized = (
        members.groupBy("component")
        .agg(F.ceil(F.sum(load)).alias("blocks"))
        .where("blocks > 1")
    )
    with_block_counts = Lookup.of(oversized).join_to(
        members, ["component"], "left", spread_by=["node"]
    )
    return with_block_counts.withColumn("block", F.zeroifnull(F.pmod("node", "blocks")))


def _build_candidate_tiles(
    members: DataFrame, postings: DataFrame, texts: DataFrame
) -> DataFrame:
    """Replicate each text only to tiles where it has a candidate, so a long chain's cost scales with its links."""
    block_postings = postings.join(members.select("node", "block"), "node")
    block_index = block_postings.groupBy(
        "signature", F.col("block").alias("other")
    ).agg(F.max("probe").alias("probed"))
    matches = Lookup.of(block_index).join_to(
        block_postings,
        ["signature"],
        where=F.expr("probe OR probed"),
        spread_by=["node"],
    )
    candidates = matches.groupBy("node").agg(
        F.collect_set("other").alias("others"),
        F.collect_set("signature").alias("signatures"),
        F.collect_set(F.when(F.col("probe"), F.col("signature"))).alias("probes"),
    )
    replicated = (
        members.join(candidates, "node")
        .join(texts, "node")
        .withColumn("other", F.explode("others"))
    )
    tile_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return replicated.select(
        "component",
        *tile_key,
        "block",
        "node",
        "copies",
        "signatures",
        "probes",
        "text",
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_chunks(batches, _CHUNK_BYTES):
        nodes, first_indices = np.unique(docs["node"].to_numpy(), return_index=True)
        entries = []
        for node, shingles in zip(
            nodes, build_shingle_sets(docs["text"].take(first_indices), width)
        ):
            entries.append((node, _SIZE_BAND, len(shingles), [node]))
            entries.extend(
                (node, *band_entry) for band_entry in scheme.signatures(shingles)
            )
        entry_nodes, bands, min_overlaps, values = zip(*entries)
        signatures = np.concatenate(values)
        order = np.argsort(signatures)
        signatures = signatures[order]
        entry_indices = np.repeat(np.arange(len(entries)), [*map(len, values)])[order]
        run_starts = np.flatnonzero(mark_run_starts(signatures))
        partial_counts = np.zeros(len(signatures), np.int32)
        partial_counts[run_starts] = np.diff(run_starts, append=len(signatures))
        # Keep each text's rows adjacent for better compression.
        text_order = np.argsort(entry_indices, kind="stable")
        entry_indices = entry_indices[text_order]
        yield pa.record_batch(
            {
                "signature": signatures[text_order],
                "node": np.array(entry_nodes)[entry_indices],
                "band": np.array(bands, np.int32)[entry_indices],
                "needed": np.array(min_overlaps, np.int32)[entry_indices],
                "carries": partial_counts[text_order],
            }
        )


def _verify_candidates(tile: pa.Table, width: int, scheme: PartEnum) -> pa.Table:
    """Verify each probe match using the exact symmetric difference of the shingle sets, and summarize the links."""
    shingle_sets = build_shingle_sets(tile["text"], width)
    sizes = np.array([*map(len, shingle_sets)])
    deltas = diff_from_consensus(shingle_sets)
    signatures, probes = (
        np.split(values, offsets[1:-1])
        for values, offsets in map(unpack_lists, (tile["signatures"], tile["probes"]))
    )
    signature_index = InvertedIndex(signatures)
    delta_index = InvertedIndex(deltas)
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for i in np.flatnonzero([*map(len, probes)]):
        differences = (
            delta_index.sizes[i]
            + delta_index.sizes
            - 2 * delta_index.overlaps(deltas[i])
        )
        is_similar = differences <= scheme.max_differences(sizes[i] + sizes)
        adjacency[i] = (signature_index.overlaps(probes[i]) > 0) & is_similar
    group_ids = tile[
        "node" if tile["low"][0] == tile["high"][0] else "block"
    ].to_numpy()
    return summarize_tile(
        tile, (adjacency | adjacency.T) & (group_ids[:, None] != group_ids)
    )
