"""Query log reports for monitoring user and tool activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import timestamp_ntz_literal
from ridelake.operators.medians import with_median

_MEDIAN_BLOCK_MS = 60_000


def recent_activity(
    query_log: DataFrame,
    user: str,
    tag: str,
    *,
    minutes: int = 60,
    cap: int = 500,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Return queries matching `tag` among a user's latest `cap` queries in the `minutes` up to `as_of` (default: now).

    The limit is applied before the tag filter, so queries with other tags count toward `cap`.
    """
    until = F.localtimestamp() if as_of is None else timestamp_ntz_literal(as_of)
    since = F.timestamp_add("minute", F.lit(-minutes), until)
    return (
        query_log.where(
            (F.col("user_name") == user) & F.col("start_time").between(since, until)
        )
        .orderBy(F.desc("start_time"), F.desc("query_id"))
        .limit(cap)
        .where(F.col("query_tag") == tag)
    )


def latency_by_tool(query_log: DataFrame) -> DataFrame:
    """Return the query count, total and exact median latency, and slowest query for each user and tag.

    Queries with a null `elapsed_ms` are excluded.
    """
    group_cols = ["user_name", "query_tag"]
    timed_queries = query_log.where("elapsed_ms IS NOT NULL")
    slowest = F.max(F.struct("elapsed_ms", "query_id"))
    totals = timed_queries.groupBy(*group_cols).agg(
        F.count("*").alias("num_queries"),
        F.sum("elapsed_ms").alias("total_ms"),
        slowest["elapsed_ms"].alias("max_ms"),
        slowest["query_id"].alias("slowest_query_id"),
    )
    return with_median(
        totals, timed_queries, group_cols, "elapsed_ms", _MEDIAN_BLOCK_MS, "median_ms"
    )
