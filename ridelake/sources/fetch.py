"""Fetch JSON documents for a column of URLs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.documents import parse_document
from ridelake.operators.lookup import Lookup
from ridelake.session import scratch_table

Fetcher = Callable[[str], str]

_BATCH_CHARACTERS = 8 * 1024**2


def fetch_documents(
    requests: DataFrame,
    url_col: str,
    fetcher: Fetcher,
    parallelism: int | None = None,
    *,
    with_document: bool = True,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add response columns to each request. `fetcher` runs on the executors, once per distinct URL, and may raise.

    Adds `status` ('ok', 'not_json' or 'failed'), `error`, `body_bytes`, `top_keys` and, if `with_document` is set,
    the variant column `document`. Responses are materialized before being joined back, so reading the result never
    refetches them. `parallelism` limits the number of concurrent calls. To mitigate join skew, requests for a hot URL
    are salted by the `spread_by` columns, which default to all other scalar columns.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buffer, buffered_chars = [], 0
            for row_number, url in enumerate(batch[url_col], 1):
                try:
                    body, error = fetcher(url), None
                except Exception as exc:
                    body, error = None, repr(exc)
                buffer.append((url, body, error))
                buffered_chars += len(body or "")
                if buffered_chars >= _BATCH_CHARACTERS or row_number == len(batch):
                    yield pd.DataFrame(buffer, columns=[url_col, "body", "error"])
                    buffer, buffered_chars = [], 0

    num_partitions = (
        parallelism or requests.sparkSession.sparkContext.defaultParallelism
    )
    responses = (
        requests.select(url_col)
        .dropna()
        .distinct()
        .repartition(num_partitions, url_col)
        .mapInPandas(fetch_partition, f"`{url_col}` string, body string, error string")
        .withColumn("document", parse_document(requests.sparkSession, "body"))
        .selectExpr(
            f"`{url_col}`",
            "CASE WHEN body IS NULL THEN 'failed' WHEN document IS NULL THEN 'not_json' ELSE 'ok' END AS status",
            "error",
            "bigint(octet_length(body)) AS body_bytes",
            "array_join(sort_array(json_object_keys(to_json(document))), ',') AS top_keys",
            "document",
        )
    )
    if spread_by is None:
        spread_by = [
            name
            for name, dtype in requests.dtypes
            if name != url_col and "<" not in dtype and dtype != "variant"
        ]
    response_lookup = Lookup.of_stored(
        scratch_table(responses if with_document else responses.drop("document"))
    )
    joined_df = response_lookup.join_to(
        requests, [url_col], "left", spread_by=spread_by
    )
    return joined_df.withColumn("status", F.coalesce("status", F.lit("failed")))
