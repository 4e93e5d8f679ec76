"""Near-duplicate line removal using an exact set-similarity join (PPJoin, Xiao et al., 2008).

Each line is represented as a set of words, sorted by ascending frequency. Candidate pairs must pass the prefix,
positional and length filters before their Jaccard similarity is computed.
Lines are identified by 64-bit hashes and words by 56-bit hashes. Only built-in Spark functions are used.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import any_of
from ridelake.llm.frames import (
    wrap_in_struct,
    has_word,
    let,
    get_shuffle_partitions,
    with_document_key,
)
from ridelake.operators.hot_keys import SALT, HotKeys
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import top_per_group
from ridelake.session import checkpointed, scratch_table, save_with_metrics

_LINE_POSITION_COLUMNS = ("doc", "digest", "line_no")
_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 2.5
_MIN_CROWD = 50_000
# Up to this many tokens, a 64-bit parity bitmap is enough to filter out unrelated lines.
_SHORT_LINE_THRESHOLD = 80
# Buckets with more unmatched lines than this are pruned against sampled leaders while each round resolves at least 10%.
_FULL_BUCKET = 256
_NUM_SAMPLED_LEADERS = 32
_MIN_PROGRESS_RATIO = 0.1


@dataclass(frozen=True)
class _WordFrequencySketch:
    """Approximate word frequencies, bucketed by the top `bits` bits of each word's hash.

    `table` holds a single array with one XOR mask per bucket, which replaces a hash's top byte with its log frequency.
    """

    table: DataFrame
    bits: int
    num_words: int

    def tokens(self, lines: DataFrame) -> DataFrame:
        """Return each `line` with its distinct words encoded as integer `tokens`, sorted by ascending frequency."""

        def encode_word(word: Column) -> Column:
            level_mask = F.col("levels")[
                F.shiftrightunsigned(F.xxhash64(word), 64 - self.bits)
            ]
            return F.xxhash64(word).bitwiseXOR(F.coalesce(level_mask, F.lit(0)))

        tokens = F.sort_array(_distinct_word_hashes("text", encode_word))
        return lines.withColumn("levels", self.table.scalar()).select(
            "line", tokens.alias("tokens")
        )


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 16
) -> DataFrame:
    """Remove lines from `text` whose word-level Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on line feeds and ordered by `doc_id`, then position, so a match may be in the same document.
    An earlier line counts even if it is also removed. Adds `n_lines_removed`. Corpus-wide word frequencies use
    2^`counter_bits` counters; more counters speed up large vocabularies without changing the result.

    Lines with no words are always kept, null text stays null, and text with all lines removed becomes empty. Null ids
    sort last, and rows sharing an id are ordered by text hash. Rows with the same id and text are treated as one
    document and get the same result. Lines and texts are never truncated.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"a similarity of {threshold} cannot be a threshold")
    if not 8 <= counter_bits <= 24:
        raise ValueError("the counters take from 8 to 24 bits")
    rows = with_document_key(wrap_in_struct(docs, "n_lines_removed"))
    lines = rows.select(
        "doc",
        "digest",
        F.posexplode(F.split("row.text", "\n")).alias("line_no", "text"),
    ).select(
        F.xxhash64("text").alias("line"),
        F.struct(*_LINE_POSITION_COLUMNS).alias("place"),
        "text",
    )
    positions = scratch_table(lines.where(has_word("text")).drop("text"))
    duplicate_hashes = Lookup.of(
        positions.groupBy("line").count().where("count > 1").select("line")
    )
    occurrences = scratch_table(
        duplicate_hashes.join_to(positions, ["line"], "left_semi", spread_by=["place"])
    )
    first_occurrences = Lookup.of(
        occurrences.groupBy("line").agg(F.min("place").alias("first"))
    )
    join_kwargs = {
        "on": ["line"],
        "where": F.col("place") != F.col("first"),
        "spread_by": ["place"],
    }
    exact_duplicates = first_occurrences.join_to(
        occurrences, how="left_semi", **join_kwargs
    )
    distinct_lines = first_occurrences.join_to(lines, how="left_anti", **join_kwargs)
    if not first_occurrences.fits_in_memory:
        # Materialize the join: it is read three times and would otherwise reshuffle all text each time.
        distinct_lines = scratch_table(distinct_lines)

    sketch = _count_words(distinct_lines, counter_bits)
    near_duplicates = _lines_with_earlier_match(
        distinct_lines, sketch, Fraction(threshold).limit_denominator(10_000)
    )
    removed = exact_duplicates.select("place.*").union(
        near_duplicates.select("place.*")
    )
    removed_by_doc = removed.groupBy("doc", "digest").agg(
        F.collect_set("line_no").alias("removed")
    )

    rows = Lookup.of(removed_by_doc).join_to(rows, ["doc", "digest"], "left")
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), _join_retained_lines)
    )
    count = F.zeroifnull(F.array_size("removed")).cast("long")
    return rows.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*", count.alias("n_lines_removed")
    )


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")


def _distinct_word_hashes(
    column: str, hash_fn: Callable[[Column], Column] = lambda word: F.xxhash64(word)
) -> Column:
    """Return the distinct word hashes of the line in `column`.

    Most lines contain no whitespace other than spaces, and splitting on spaces alone is twice as fast. Prepending a
    space makes the empty string the first element, so it can be sliced off without a search.
    """
    padded = F.concat(F.lit(" "), column)
    has_other_whitespace = any_of(map(F.col(column).contains, "\t\v\f\r"))
    words = F.when(has_other_whitespace, F.split(padded, r"[\x20\x09-\x0D]")).otherwise(
        F.split(padded, " ")
    )
    return F.slice(
        F.array_distinct(F.transform(words, hash_fn)), 2, F.octet_length(column)
    )


def _count_words(lines: DataFrame, bits: int) -> _WordFrequencySketch:
    """Build the frequency sketch. Splitting on spaces is enough: counts affect token order, not which lines match."""
    words = lines.select(F.explode(F.split("text", " ")).alias("word"))
    observed = words.groupBy(
        F.shiftrightunsigned(F.xxhash64("word"), 64 - bits).alias("id")
    ).count()
    counts = (
        observed.union(lines.sparkSession.range(2**bits).select("id", F.lit(1)))
        .groupBy("id")
        .sum("count")
    )
    counts, metrics = save_with_metrics(
        checkpointed, counts.toDF("id", "count"), words=F.sum("count")
    )
    level_mask = F.shiftleft(
        _level(F.col("count")).bitwiseXOR(F.shiftright("id", bits - 8)), _LEVEL_SHIFT
    )
    level_masks = F.sort_array(
        F.collect_list(F.struct("id", level_mask.alias("change")))
    )["change"]
    return _WordFrequencySketch(
        scratch_table(counts.select(level_masks.alias("levels"))),
        bits,
        metrics["words"],
    )


def _level(count: Column) -> Column:
    return F.floor(_LEVELS_PER_DOUBLING * F.log2(count))


def _lines_with_earlier_match(
    lines: DataFrame, sketch: _WordFrequencySketch, threshold: Fraction
) -> DataFrame:
    skew_threshold = max(
        _MIN_CROWD, sketch.num_words // (8 * get_shuffle_partitions(lines.sparkSession))
    )
    entries = _apply_size_bands(
        _build_prefix_entries(sketch.tokens(lines), threshold), threshold
    )
    entries = scratch_table(
        _filter_entries_with_candidates(entries, threshold, skew_threshold)
    )
    candidates = Lookup.of(entries.select("line").distinct()).join_to(
        lines, ["line"], "left_semi"
    )
    sets = checkpointed(
        candidates.dropDuplicates(["line"]).select(
            "line", "place", _distinct_word_hashes("text").alias("tokens")
        )
    )
    return _search_buckets(
        Lookup.of(sets.select("line", "place")).join_to(entries, ["line"]),
        sets,
        threshold,
    )


def _search_buckets(
    entries: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the lines that are similar to an earlier line in one of their token buckets.

    A line stops probing once it matches, which avoids all-pairs comparison within near-duplicate clusters. Every line
    is first compared with the earliest in its bucket. Buckets that remain oversized then sample leaders, which hit a
    cluster in proportion to its size, regardless of position. Only the remaining lines probe all earlier ones.
    """
    pending = probes = entries
    leaders = top_per_group(
        entries, ["token"], ["place.doc", "place.digest", "place.line_no"], 1, "rank"
    )
    matches, backlog = [], math.inf
    for seed in itertools.count():
        matches.append(
            _find_matches(probes, _build_earlier_lookup(leaders), sets, threshold)
        )
        pending = scratch_table(
            matches[-1].select("line").join_to(pending, ["line"], "left_anti")
        )
        buckets = pending.groupBy("token").agg(
            F.count("*").alias("count"), F.max("place.doc").alias("last_doc")
        )
        buckets = Lookup.of(buckets)
        oversized = buckets.where(F.col("count") > _FULL_BUCKET)
        previous_backlog = backlog
        backlog = oversized.rows.agg(F.sum("count")).first()[0]
        if not backlog or backlog > (1 - _MIN_PROGRESS_RATIO) * previous_backlog:
            break
        probes = oversized.join_to(pending, ["token"], "left_semi", spread_by=["line"])
        leaders = top_per_group(
            probes,
            ["token"],
            [F.xxhash64("line", F.lit(seed))],
            _NUM_SAMPLED_LEADERS,
            "rank",
        )

    earlier = buckets.join_to(
        entries,
        ["token"],
        "left_semi",
        where=F.expr("place.doc <= last_doc"),
        spread_by=["line"],
    )
    matches.append(
        _find_matches(
            pending,
            _build_earlier_lookup(earlier).with_hubs_split(["token"], ["b"]),
            sets,
            threshold,
        )
    )
    return reduce(DataFrame.union, [matched.rows for matched in matches])


def _build_earlier_lookup(entries: DataFrame) -> Lookup:
    return Lookup.of(entries.drop("rank").select("token", F.struct("*").alias("b")))


def _find_matches(
    entries: DataFrame, earlier: Lookup, sets: DataFrame, threshold: Fraction
) -> Lookup:
    """Return the `line` and `place` of entries that are similar to an `earlier` entry in the same bucket."""
    probes = entries.select("token", F.struct("*").alias("a"))
    condition = _passes_filters(threshold) & F.expr("b.place < a.place")
    pairs = earlier.join_to(
        probes, ["token"], where=condition, spread_by=["a"]
    ).selectExpr("a.line", "b.line AS other")
    return Lookup.of(_verified(checkpointed(pairs.distinct()), sets, threshold))


def _build_prefix_entries(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each line into one row per prefix token. Any similar line must contain at least one of these tokens.

    Every token toggles one bit of the line's `parity` bitmap, and half of the tokens also toggle one in `half_parity`.
    `band_end` is the smallest power of the band ratio greater than the line's size.
    """

    def build_parity(toggle_expr: str) -> Column:
        bit = f"shiftleft({toggle_expr}, int(token & 63))"
        return F.expr(
            f"zeroifnull(aggregate(tokens, 0L, (bits, token) -> bits ^ {bit}))"
        )

    size = F.zeroifnull(F.size("tokens")).cast("long")
    half_parity = F.when(
        size > _SHORT_LINE_THRESHOLD, build_parity("shiftright(token, 6) & 1")
    ).otherwise(0)
    annotated = lines.withColumns(
        {"size": size, "parity": build_parity("1L"), "half_parity": half_parity}
    )
    ratio = _band_ratio(threshold)
    annotated = annotated.withColumn(
        "band_end", F.expr(f"bigint(pow({ratio}, ceil(log({ratio}, size + 0.5d))))")
    )
    prefix_length = F.expr(
        f"int(size * {threshold.denominator - threshold.numerator} DIV {threshold.denominator}) + 1"
    )
    prefixes = annotated.select(
        "*",
        F.posexplode(F.slice("tokens", 1, prefix_length)).alias("position", "token"),
    )
    return prefixes.withColumn("token", F.zeroifnull("token")).drop("tokens")


def _band_ratio(threshold: Fraction) -> int:
    """Return the ratio between size band boundaries, chosen so similar lines fall in the same or adjacent bands."""
    return max(2, math.ceil(1 / threshold))


def _apply_size_bands(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Encode the size band in each token, so the join key applies most of the length filter.

    Two lines are joined in the band of the longer one. An entry is replicated to the next band only if its position
    is early enough to pass the positional filter against the shortest line in that band.
    """
    num = threshold.numerator
    den = threshold.denominator
    needs_next_band = F.expr(
        f"{den + num} * (size - position) >= {num} * (size + band_end)"
    )
    band = F.zeroifnull("band_end")
    bands = F.when(
        needs_next_band, F.array(band, band * _band_ratio(threshold))
    ).otherwise(F.array(band))
    banded = entries.withColumn("band", F.explode(bands))
    return banded.withColumn("token", F.col("token").bitwiseXOR(F.col("band"))).drop(
        "band", "band_end"
    )


def _filter_entries_with_candidates(
    entries: DataFrame, threshold: Fraction, skew_threshold: int
) -> DataFrame:
    """Keep entries that pass the filters against another line. Few do, and the semi join stops at the first match.

    Words occurring more than `skew_threshold` times would overload one task, so their entries are salted and all kept.
    Both sides of the self-join use every column, so Spark computes and shuffles the entries only once.
    """

    def is_hot_token(column: str) -> Column:
        return F.shiftright(column, _LEVEL_SHIFT) > _level(F.lit(skew_threshold))

    # The salt preserves the token's frequency level, so applying it again restores the original token.
    salt = F.when(
        is_hot_token("token"), F.shiftrightunsigned("line", 64 - _LEVEL_SHIFT)
    ).otherwise(0)
    salted_token = F.col("token").bitwiseXOR(salt)
    salted = entries.withColumn("token", salted_token)
    is_candidate = _passes_filters(threshold) & (F.col("a.line") != F.col("b.line"))
    condition = F.expr("a.token = b.token") & (is_candidate | is_hot_token("a.token"))
    return (
        salted.alias("a")
        .join(salted.alias("b").hint("merge"), condition, "left_semi")
        .withColumn("token", salted_token)
    )


def _passes_filters(threshold: Fraction) -> Column:
    """Check whether entries `a` and `b` in a bucket could be the first shared token of two similar lines.

    Applies the length, positional and parity bitmap filters. Each differing parity bit implies a differing token.
    """
    num = threshold.numerator
    den = threshold.denominator
    parity_diff = "(a.parity ^ b.parity)"
    half_diff = "(a.half_parity ^ b.half_parity)"
    split_distance = f"bit_count({half_diff}) + bit_count({half_diff} ^ {parity_diff})"
    return F.expr(
        f"{den + num} * bit_count({parity_diff}) <= {den - num} * (a.size + b.size) "
        f"AND {den} * least(a.size, b.size) >= {num} * greatest(a.size, b.size) "
        f"AND {den + num} * least(a.size - a.position, b.size - b.position) >= {num} * (a.size + b.size) "
        f"AND (least(a.size, b.size) <= {_SHORT_LINE_THRESHOLD} "
        f"OR {den + num} * ({split_distance}) <= {den - num} * (a.size + b.size))"
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `line` and `place` whose exact Jaccard similarity to a paired `other` meets `threshold`."""
    candidate_lines = Lookup.of(
        pairs.select(F.explode(F.array("line", "other")).alias("line")).distinct()
    )
    candidate_sets = candidate_lines.join_to(sets, ["line"], "left_semi")
    hot_keys = {
        side: HotKeys.of(pairs, [side], [other])
        for side, other in itertools.permutations(pairs.columns)
    }
    for side, hot in hot_keys.items():
        tokens = candidate_sets.selectExpr(
            f"line AS {side}", f"struct(place, tokens) AS {side}_set"
        )
        pairs = (
            hot.spread(pairs).join(hot.copied(tokens), [side, SALT]).drop(SALT)
            if hot
            else pairs.join(tokens, side)
        )
    overlap = F.size(F.array_intersect("line_set.tokens", "other_set.tokens")).cast(
        "long"
    )
    total_size = F.size("line_set.tokens").cast("long") + F.size("other_set.tokens")
    is_similar = (
        threshold.denominator + threshold.numerator
    ) * overlap >= threshold.numerator * total_size
    return pairs.where(is_similar).select("line", "line_set.place").distinct()
