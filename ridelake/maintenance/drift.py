"""Profile the JSON paths and types in schemaless documents to detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.documents import json_type, parse_document
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import repartition_small_scan
from ridelake.session import checkpointed

_LEVELS_PER_PASS = 4


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Count documents by JSON path and type, at any nesting depth. Array elements are not traversed.

    Documents with the same schema have the same paths, so they are counted by schema first and only one sample
    per schema is flattened.
    """
    parsed = parse_document(documents.sparkSession, "v")
    schema_samples = (
        repartition_small_scan(documents, "tripid")
        .groupBy(F.schema_of_variant(parsed))
        .agg(F.min("tripid").alias("tripid"), F.count("*").alias("alike"))
        .select("tripid", "alike")
    )
    roots = Lookup.of(schema_samples).join_to(documents, ["tripid"])
    paths = _flatten_json(
        roots.select(
            "tripid", "alike", F.lit("$").alias("json_path"), parsed.alias("value")
        )
    )
    return (
        paths.distinct()
        .groupBy("json_path", "json_type")
        .agg(F.sum("alike").alias("num_docs"), F.min("tripid").alias("first_tripid"))
    )


def _flatten_json(roots: DataFrame) -> DataFrame:
    """Iteratively flatten each `value` into one row per JSON path, with its `json_type`."""
    visited_node = F.struct(
        "json_path",
        F.coalesce("json_type", json_type("value"), F.lit("unreadable")).alias(
            "json_type"
        ),
        F.lit(None).cast("variant").alias("value"),
    )
    child_nodes = F.expr(
        """
        transform(
            map_entries(try_variant_get(value, '$', 'map<string, variant>')),
            member -> struct(
                json_path || '.' || member.key AS json_path, string(NULL) AS json_type, member.value AS value))"""
    )
    exploded_nodes = F.inline(
        F.concat(F.array(visited_node), F.coalesce(child_nodes, F.array()))
    )
    nodes = roots.withColumn("json_type", F.lit(None).cast("string"))
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select("tripid", "alike", exploded_nodes)
        nodes = checkpointed(nodes)
        if nodes.where("json_type IS NULL").isEmpty():
            return nodes.drop("value")
