"""Text statistics computed with built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.frames import WORD_PATTERN, has_word, let

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WINDOW_WORDS = 3
_POSITION_BITS = 32


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all zero for null or blank text.

    - `n_words`: words
    - `word_chars`: code points in those words
    - `n_symbols`: occurrences of the characters `#*$%&|<>`
    - `n_capitals`: uppercase letters
    - `n_lines`: lines containing at least one word
    - `n_dup_lines`: lines counted in `n_lines` that duplicate an earlier line
    - `n_repeat_words`: words covered by a trigram that occurs more than once
    """
    text = F.coalesce(text, F.lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_words_in_repeated_ngrams(words),
        )
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            ]
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), has_word)
    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash narrows the n-grams to a few candidates, which are then sorted by their words to rule out
    hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start + offset].alias(f"word_{offset}")
            for offset in range(_WINDOW_WORDS)
        ]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return (
            F.shiftleft(F.hash(*get_ngram(start)).cast("long"), _POSITION_BITS) + start
        )

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.struct(*get_ngram(start)).alias("words"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    hashes = F.transform(start_words, pack_hash_and_position)
    candidates = _filter_to_duplicates(
        hashes, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    repeated = _filter_to_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        repeated,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
            | (key(item) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
