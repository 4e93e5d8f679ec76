"""Test site rules on handwritten cases, and mined rules against brute-force itemset counts. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from ridelake.llm import queries
from ridelake.llm.url_filter import classify_urls, mine_rules
from tests.llm.corpora import with_conflicting_columns

LABELLED_SCHEMA = "url string, bad boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool, list[str]]]:
    """Generate URLs labelled bad if the host is "casino" or the path has both "free" and "pills", with 3% label noise."""
    rng, samples = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki", "blog"])
        modifier = rng.choice(["free", "new", "best"])
        topic = rng.choice(["pills", "books", "maps"])
        tokens = [f"host:{host}", "host:test", f"path:{modifier}", f"path:{topic}"]
        is_bad = host == "casino" or (modifier, topic) == ("free", "pills")
        samples.append(
            (
                f"https://{host}.test/{modifier.upper()}-{topic}?{i}",
                is_bad != (rng.random() < 0.03),
                tokens,
            )
        )
    return samples


def test_mined_rules_match_brute_force(spark):
    samples = generate_labelled_urls(0, 900)
    labels = defaultdict(list)
    for _, is_bad, tokens in samples:
        for itemset in (
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ):
            labels[itemset].append(is_bad)
    confidences = {
        itemset: sum(outcomes) / len(outcomes)
        for itemset, outcomes in labels.items()
        if sum(outcomes) >= max(10, 0.7 * len(outcomes))
    }
    expected = {
        (itemset, sum(labels[itemset]), confidence)
        for itemset, confidence in confidences.items()
        if not any(
            set(other) < set(itemset) and confidences[other] >= confidence
            for other in confidences
        )
    }
    rows = (
        [row[:2] for row in samples]
        + [samples[0][:2]] * 500
        + [(None, True), ("https://casino.test/", None)]
    )
    rules_df = mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA)).cache()
    assert {
        (tuple(rule["items"]), rule.support, rule.confidence)
        for rule in rules_df.collect()
    } == expected

    predictions = classify_urls(
        spark.createDataFrame(
            [row[:2] for row in generate_labelled_urls(1, 400)], LABELLED_SCHEMA
        ),
        rules_df,
    ).collect()
    assert sum((row.verdict == "block") == row.bad for row in predictions) >= 0.94 * 400


def mine_rules_brute_force(
    paths: list[tuple[list[str], bool]],
) -> set[tuple[tuple[str, ...], int, float]]:
    labels = defaultdict(list)
    for words, is_bad in paths:
        tokens = sorted(["host:test", *(f"path:{word}" for word in words)])
        for itemset in (
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ):
            labels[itemset].append(is_bad)
    confidences = {
        itemset: sum(outcomes) / len(outcomes)
        for itemset, outcomes in labels.items()
        if sum(outcomes) >= 10
    }
    return {
        (itemset, sum(labels[itemset]), confidence)
        for itemset, confidence in confidences.items()
        if confidence >= 0.7
        and all(
            confidences[subset] < confidence
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    }


def mine_rules_with_spark(
    spark, paths: list[tuple[list[str], bool]]
) -> list[tuple[tuple[str, ...], int, float]]:
    rows = [
        (f"http://test/{'/'.join(words)}?{i}", is_bad)
        for i, (words, is_bad) in enumerate(paths)
    ]
    rules = mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA)).collect()
    return sorted(
        (tuple(rule["items"]), rule.support, rule.confidence) for rule in rules
    )


def test_finds_jointly_predictive_tokens_in_long_urls(spark):
    common_words = [f"part{i}" for i in range(9)]
    paths = [
        ([*common_words, *words], len(words) == 2)
        for words in ([], ["free"], ["pills"], ["free", "pills"])
    ] * 12
    paths += [(["free"], False), (["pills"], False)] * 60
    assert mine_rules_with_spark(spark, paths) == [
        (("path:free", "path:pills"), 12, 1.0)
    ]


def test_mines_four_token_rule(spark):
    paths = [
        ([*"abcd"], True),
        *[(list(words), False) for words in combinations("abcd", 3)],
    ] * 10
    assert mine_rules_with_spark(spark, paths) == [
        (("path:a", "path:b", "path:c", "path:d"), 10, 1.0)
    ]


def test_mined_rules_match_brute_force_for_mixed_url_lengths(spark):
    rng, paths = random.Random(2), []
    for _ in range(300):
        words = rng.sample("abcdefghijkl", rng.randint(2, 11))
        paths.append(
            (
                words,
                ({*"ab"} <= {*words} or {*"cdef"} <= {*words}) != (rng.random() < 0.1),
            )
        )
    assert mine_rules_with_spark(spark, paths) == sorted(mine_rules_brute_force(paths))


@pytest.mark.parametrize("good", [0, 5])
def test_many_shared_tokens_do_not_cause_itemset_explosion(spark, as_if_large, good):
    path = "/".join(f"part{i}" for i in range(200))
    rows = [(f"http://a.test/{path}?{i}", i < 20) for i in range(20 + good)]
    rules_df = mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert [len(rule["items"]) for rule in rules_df.collect()] == [1] * 202


def test_longest_matching_site_rule_overrides_mined_rules(spark):
    long_path = "".join(f"/{i}" for i in range(100_000)) + "/casino"
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/EN/1/casino",
            "example.org",
            "/EN/1/casino",
            "org/",
            "allow",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://a.org?/x", "a.org", "", None, "allow"),
        ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://É.net/casino#", "É.net", "/casino", None, "block"),
        (f"http://a.net{long_path}", "a.net", long_path, None, "block"),
        ("example.org/es/casino", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    mined_rules_df = spark.createDataFrame(
        [{"items": ["path:casino"], "token": "path:casino", "confidence": 0.9}]
    )
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string"),
        "host",
        "site",
    )
    result_df = classify_urls(pages_df, mined_rules_df, queries.SITE_RULES).select(
        "url", "host", "path", "rule", "verdict", "site"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (*case, "extra") for case in cases
    ]


def test_handles_empty_labels_and_pages(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert classify_urls(empty_df, mine_rules(empty_df)).collect() == []
