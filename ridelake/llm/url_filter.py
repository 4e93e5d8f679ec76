"""Classify URLs with hand-written site rules, falling back to association rules mined from labelled URLs.

An association rule is a set of URL tokens that co-occur mostly in bad URLs. Mining uses Spark's FP-growth, with
level-wise (Apriori) counting for long URLs. Everything else uses built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.fingerprints import fingerprint
from ridelake.llm.frames import wrap_in_struct
from ridelake.llm.urls import url_host, url_path, url_tokens
from ridelake.operators.lookup import Lookup
from ridelake.session import scratch_table, save_with_metrics
from ridelake.sources.tables import empty_table

_RULE_SCHEMA = "items array<string>, token string, support long, confidence double"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "matched_tokens", "confidence")
# FP-growth enumerates every subset of a frequent itemset, so URLs with more frequent tokens than this are mined
# level-wise instead.
_SHORT_BASKET_TOKENS = 8


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, limited to the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class MiningSettings:
    """Support and confidence thresholds for rule mining.

    A rule must match at least `min_count` bad URLs and a `min_support` fraction of all bad URLs. At least a
    `min_confidence` fraction of the URLs it matches must be bad. The number of tokens per rule is unlimited.
    """

    min_count: int = 10
    min_support: float = 0.002
    min_confidence: float = 0.7


def mine_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine rules from the `url` and `bad` columns, returning `items`, the rarest `token`, `support` and `confidence`.

    A rule is dropped if a proper subset of its items has at least the same confidence. URLs are deduplicated, and
    count as bad if at least half of their labels are bad. Rows with a null URL or label are ignored. The result is
    empty if there are too few bad URLs.
    """
    votes = labelled.select("url", F.col("bad").cast("int").alias("vote")).dropna()
    urls = votes.groupBy("url").agg((F.avg("vote") >= 0.5).alias("bad"))
    examples, label_counts = save_with_metrics(
        scratch_table,
        urls.select(
            F.xxhash64("url").alias("example"), "bad", url_tokens("url").alias("tokens")
        ),
        bad=F.count_if("bad"),
    )
    min_count = max(
        settings.min_count, math.ceil(settings.min_support * label_counts["bad"]), 1
    )
    occurrences = examples.select("example", "bad", F.explode("tokens").alias("token"))
    token_stats = occurrences.groupBy("token").agg(
        F.count("*").alias("urls"), *_support_and_confidence()
    )
    frequent_tokens = Lookup.of(token_stats.where(F.col("support") >= min_count))
    if frequent_tokens.is_empty:
        return empty_table(labelled.sparkSession, _RULE_SCHEMA)

    baskets, basket_counts = save_with_metrics(
        scratch_table,
        frequent_tokens.join_to(
            occurrences, ["token"], "left_semi", spread_by=["example"]
        )
        .groupBy("example", "bad")
        .agg(F.sort_array(F.collect_set("token")).alias("tokens"))
        .withColumn("long", F.col("bad") & (F.size("tokens") > _SHORT_BASKET_TOKENS)),
        short=F.count_if(F.expr("bad AND NOT long")),
        long=F.count_if("long"),
    )
    # A frequent itemset is either frequent among the short bad URLs alone, or contained in a long one.
    itemset_stats = [empty_table(labelled.sparkSession, _RULE_SCHEMA).drop("token")]
    if basket_counts["short"] >= min_count:
        fp_growth = FPGrowth(
            itemsCol="tokens", minSupport=(min_count - 0.5) / basket_counts["short"]
        )
        itemsets = fp_growth.fit(baskets.where("bad AND NOT long")).freqItemsets
        candidates = _with_rarest_token(
            itemsets.select(F.sort_array("items").alias("items")), frequent_tokens
        )
        itemset_stats.append(
            _match_rules(occurrences, Lookup.of(candidates))
            .groupBy("items")
            .agg(*_support_and_confidence())
        )
    if basket_counts["long"]:
        itemset_stats.extend(_mine_long_basket_itemsets(baskets, min_count))
    high_confidence = reduce(DataFrame.unionByName, itemset_stats).where(
        F.col("confidence") >= settings.min_confidence
    )
    rules = _with_rarest_token(high_confidence, frequent_tokens).select(
        "items", "token", "support", "confidence"
    )
    return _drop_redundant_rules(Lookup.of(rules))


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add each URL's `host`, `path`, `verdict` (allow or block) and the reason for the verdict.

    The longest matching site rule takes precedence and is reported in `rule`; ties go to the first one listed.
    Otherwise, a URL is blocked if it contains all items of a mined rule. The highest-confidence match is reported
    in `matched_tokens` and `confidence`, with ties broken by the sort order of the items.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Duplicate rows get the same verdict.
    """
    occurrences = pages.select(
        fingerprint("url").alias("address"), F.explode(url_tokens("url")).alias("token")
    )
    top_rule = F.min(F.struct(-F.col("confidence"), "items", "confidence"))
    best_matches = (
        _match_rules(occurrences, Lookup.of(mined_rules))
        .groupBy("address")
        .agg(top_rule.alias("mined"))
    )

    df = (
        wrap_in_struct(pages, *_RESULT_COLUMNS)
        .withColumn("url", F.col("row.url"))
        .withColumn("address", fingerprint("url"))
    )
    df = Lookup.of(best_matches).join_to(df, ["address"], "left")
    df = df.withColumns({"host": url_host("url"), "path": url_path("url")}).withColumn(
        "site", _match_longest_site_rule(site_rules)
    )
    verdict = F.coalesce(
        "site.verdict", F.when(F.isnull("mined"), "allow").otherwise("block")
    )
    reason_columns = F.col("mined.items").alias("matched_tokens"), "mined.confidence"
    return df.select(
        "row.*", "host", "path", "site.rule", verdict.alias("verdict"), *reason_columns
    )


def _support_and_confidence() -> tuple[Column, Column]:
    return F.count_if("bad").alias("support"), F.avg(F.col("bad").cast("int")).alias(
        "confidence"
    )


def _mine_long_basket_itemsets(
    baskets: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of long baskets by increasing size, with `support` and `confidence` over all URLs.

    A token that excludes no good URL cannot raise the confidence of its itemset or of any superset. Pruning these
    redundant itemsets loses no rules and avoids a combinatorial explosion from tokens that always co-occur.
    """
    basket_columns = ["basket", "bad_urls", "good_urls", "long"]
    unique_baskets = baskets.groupBy("tokens").agg(
        F.min("example").alias("basket"),
        F.count_if("bad").alias("bad_urls"),
        F.count_if(~F.col("bad")).alias("good_urls"),
        F.bool_or("long").alias("long"),
    )
    basket_itemsets = unique_baskets.withColumn("token", F.explode("tokens")).select(
        *basket_columns, F.array("token").alias("items")
    )
    aggs = (
        F.sum("bad_urls").alias("support"),
        F.sum("good_urls").alias("good"),
        F.bool_or("long").alias("long"),
    )
    level = None
    while True:
        itemsets = (
            basket_itemsets.groupBy("items")
            .agg(*aggs)
            .where(F.col("long") & (F.col("support") >= min_count))
            .drop("long")
        )
        level = Lookup.of(
            itemsets if level is None else _prune_itemsets(itemsets, level)
        )
        if level.is_empty:
            return
        yield level.rows.selectExpr(
            "items", "support", "support / (support + good) AS confidence"
        )
        extendable = (
            level.where("good > 0")
            .select("items")
            .join_to(basket_itemsets, ["items"], "left_semi", spread_by=["basket"])
        )
        basket_itemsets = _extend_itemsets(scratch_table(extendable), basket_columns)


def _prune_itemsets(itemsets: DataFrame, previous_level: Lookup) -> DataFrame:
    """Keep itemsets where removing any one item gives a subset in `previous_level` that matches more `good` URLs."""
    subsets = itemsets.withColumn(
        "subset", F.expr("explode(transform(items, item -> array_remove(items, item)))")
    )
    matched_subsets = previous_level.renamed(
        {"items": "subset", "good": "subset_good"}
    ).join_to(
        subsets, ["subset"], where=F.expr("subset_good > good"), spread_by=["items"]
    )
    return (
        matched_subsets.groupBy(*itemsets.columns)
        .count()
        .where("count = size(items)")
        .drop("count")
    )


def _extend_itemsets(
    basket_itemsets: DataFrame, basket_columns: Sequence[str]
) -> DataFrame:
    """Generate candidates by merging each pair of a basket's sorted `items` that differ only in the last token."""
    prefix = F.expr("slice(items, 1, size(items) - 1)").alias("stem")
    last_item = F.element_at("items", -1)
    prefix_groups = basket_itemsets.groupBy(*basket_columns, prefix).agg(
        F.sort_array(F.collect_list(last_item)).alias("ends")
    )
    exploded = prefix_groups.select("*", F.posexplode("ends").alias("place", "one"))
    pairs = exploded.withColumn(
        "other", F.expr("explode(slice(ends, place + 2, size(ends)))")
    )
    return pairs.select(
        *basket_columns, F.concat("stem", F.array("one", "other")).alias("items")
    )


def _with_rarest_token(itemsets: DataFrame, frequent_tokens: Lookup) -> DataFrame:
    """Deduplicate `itemsets` and add `token`, the least frequent of each row's `items`."""
    url_counts = frequent_tokens.select("token", "urls")
    tokens = url_counts.join_to(
        itemsets.withColumn("token", F.explode("items")), ["token"]
    )
    return tokens.groupBy(*itemsets.columns).agg(
        F.min(F.struct("urls", "token"))["token"].alias("token")
    )


def _match_rules(occurrences: DataFrame, rule_index: Lookup) -> DataFrame:
    """Join each basket to the rules whose items are a subset of its tokens. Rules are indexed by their rarest token.

    `occurrences` has one row per `token` in a basket, and its other columns form the basket key. Tokens that appear
    in no rule are filtered out first, so the cost of a very long URL is bounded by the size of the rule set.
    """
    key_columns = occurrences.drop("token").columns
    rule_tokens = Lookup.of(
        rule_index.rows.select(F.explode("items").alias("token")).distinct()
    )
    relevant = rule_tokens.join_to(
        occurrences, ["token"], "left_semi", spread_by=key_columns
    )
    baskets = relevant.groupBy(*key_columns).agg(F.collect_set("token").alias("tokens"))
    has_all_items = F.size(F.array_except("items", "tokens")) == 0
    return rule_index.join_to(
        baskets.withColumn("token", F.explode("tokens")),
        ["token"],
        where=has_all_items,
        spread_by=key_columns,
    )


def _drop_redundant_rules(rules: Lookup) -> DataFrame:
    exploded_rules = rules.rows.selectExpr(
        "items AS own", "confidence AS own_confidence", "explode(items) AS token"
    )
    redundant = _match_rules(exploded_rules, rules).where(
        "size(items) < size(own) AND confidence >= own_confidence"
    )
    return rules.rows.join(redundant.selectExpr("own AS items"), "items", "left_anti")


def _match_longest_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    candidates = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for verdict, host, path in sorted(
        site_rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = (
            (F.col("host") == host) | F.col("host").endswith(f".{host}")
        ) & F.col("path").startswith(path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(*candidates)
