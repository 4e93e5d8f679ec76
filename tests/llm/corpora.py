"""Synthetic test documents and pure-Python reference implementations shared by the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  spaces,\tand\r\na break.\n\n\nEnd \n",
    "it's 12.5%, we'll see... <|endoftext|> Über\u00a0naïve e\u0301 \u0301x ΟΔΟΣ. İ \u2003 \u3000語 🙂\u2028z\x85y",
)

# Names that the operators use for intermediate columns.
_CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "digest",
    "node",
    "line",
    "tokens",
    "group",
    "part",
    "pool",
    "prefix",
    "a.b",
    "x0",
)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns set to "extra" whose names could collide with an operator's intermediate columns."""
    return df.withColumns(
        dict.fromkeys((*_CONFLICTING_COLUMN_NAMES, *extra_columns), F.lit("extra"))
    )


def generate_text(seed: int, length: int, vocab_size: int = 5000) -> str:
    """Generate a text of `length` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(length))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_degrees_and_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum ID in its connected component. `edges` are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    min_ids = [
        min((ids[node] for node in nodes if ids[node] is not None), default=None)
        for nodes in components
    ]
    return list(zip(degrees, min_ids))
