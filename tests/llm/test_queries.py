"""Test the built-in corpus queries on empty tables and all-null rows."""

from __future__ import annotations

import pytest

from ridelake.catalog import get_module_queries
from ridelake.llm import queries
from tests.llm.corpora import with_conflicting_columns

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


@pytest.fixture(scope="module", params=[0, 2])
def null_rows(request, spark, tmp_path_factory) -> tuple[str, int]:
    data_dir = tmp_path_factory.mktemp("nulls")
    for table_name, schema in SCHEMAS.items():
        nulls_df = spark.createDataFrame([{}] * request.param, schema).coalesce(1)
        with_conflicting_columns(
            nulls_df, "kept", "host", "ids", "count", "bad"
        ).write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir), request.param


@pytest.mark.parametrize("name", get_module_queries(queries))
def test_query_returns_one_row_per_input_row(spark, null_rows, name):
    data_dir, n_rows = null_rows
    n_tables = 2 if name == "identified_languages" else 1
    assert len(getattr(queries, name)(spark, data_dir).collect()) == n_tables * n_rows
