"""Test that corpus queries with a SQL equivalent return the same results as DuckDB."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ridelake.catalog import get_module_queries
from ridelake.llm import queries
from ridelake.sql_twins import load_statements
from tests.support import assert_matches_sql

QUERIES = get_module_queries(queries)
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample documents and vectors, adding a shifted copy of each vector with cosine similarity near the threshold."""
    data_dir = tmp_path_factory.mktemp("corpus")
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet")
    shifted = [
        [value + 0.05 for value in vector]
        for vector in vectors["embedding"].to_pylist()
    ]
    near_duplicates = {
        "vec_id": pc.add(vectors["vec_id"], 10**6),
        "embedding": shifted,
        "label": vectors["label"],
    }
    pq.write_table(
        pa.concat_tables([vectors, pa.table(near_duplicates, vectors.schema)]),
        data_dir / "embeddings.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(spark, corpus_dir, name):
    assert_matches_sql(QUERIES[name](spark, corpus_dir), corpus_dir, STATEMENTS[name])
