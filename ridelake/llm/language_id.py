"""Bayesian language identification from a document's text, declared language and host.

A language's posterior is proportional to the product of the text likelihood, the declared-language likelihood and the
host prior. The last two are estimated from the corpus itself by summing the text-only class probabilities.
Priors are smoothed hierarchically: host toward domain, domain toward top-level domain (TLD), and TLD toward the corpus.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.frames import wrap_in_struct, let
from ridelake.llm.language_model import UNDETERMINED, LanguageModel
from ridelake.llm.urls import url_host
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import with_columns_evaluated_once
from ridelake.session import scratch_table

# Country-code TLDs with one dominant language.
_TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_TLD_ODDS = 10.0
_DECLARED_LANGUAGE_RELIABILITY = 0.8
# Smoothing pseudocount: beyond this many documents, a level's own data outweighs its parent's prior.
_PSEUDO_DOCUMENTS = 10.0
# Floor on the prior, so that text evidence can override even a single-language host.
_MIN_PRIOR = 1e-3

_HOST_LEVEL_PATTERNS = {
    "suffix": r"\.([^.]+)\z",
    "domain": r"(?:^|\.)([^.]+\.[^.]+)\z",
    "site": r"(?s)(.+)",
}
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,10};"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})\b"""
_OUTPUT_COLUMNS = ("language", "confidence", "kept")


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Add each page's visible `text`, its `host` without user and port, and the language `declared` by its markup."""
    return pages.withColumns(
        {
            "text": F.regexp_replace("html", _MARKUP_PATTERN, " "),
            "host": F.regexp_replace(url_host("url"), r"^[^@]*@|:\d*\z", ""),
            "declared": F.nullif(
                F.lower(F.regexp_extract("html", _HTML_LANG_PATTERN, 1)), F.lit("")
            ),
        }
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    host: str | None = None,
    declared: str | None = None,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Add the most likely `language`, its posterior as `confidence`, and `kept` (confidence >= `min_confidence`).

    `host` names a column of host names or other source identifiers, and `declared` names a column of language codes.
    Missing or null evidence is ignored. Each document is excluded from its own host's prior.

    A text that is null, has no letters, or matches none of the model's languages is labeled "und" and not kept; a model
    with no languages keeps every text that has a letter. Ties are broken alphabetically. Duplicate rows each count
    toward the priors and get the same result. Texts are never truncated.
    """
    host_col, declared_col = (
        F.lit(None).cast("string") if name is None else F.col("row")[name]
        for name in (host, declared)
    )
    rows = wrap_in_struct(docs, *_OUTPUT_COLUMNS).withColumns(
        {
            **{
                name: F.nullif(F.regexp_extract(host_col, pattern, 1), F.lit(""))
                for name, pattern in _HOST_LEVEL_PATTERNS.items()
            },
            "claim": F.pmod(
                F.array_position(F.lit(list(model.classes)), declared_col) - 1,
                F.lit(len(model.classes)),
            ),
        }
    )
    rows = with_columns_evaluated_once(
        rows, {"scores": model.log_likelihoods(docs.sparkSession, "row.text")}
    )
    has_letter = F.coalesce(F.regexp_like("row.text", F.lit(r"\p{L}")), F.lit(False))
    rows = with_columns_evaluated_once(
        rows, {"own": _softmax(F.col("scores")), "has_letter": has_letter}
    )
    soft_counts = scratch_table(
        _sum_class_shares(
            rows.where("has_letter"), [*_HOST_LEVEL_PATTERNS, "claim"], "own", model
        )
    )
    corpus_prior, declared_likelihoods = _estimate_priors_and_likelihoods(
        soft_counts, model
    )

    tld_matches = [
        F.col("suffix").isin(*_TLDS_BY_LANGUAGE.get(language, ()))
        for language in model.classes
    ]
    tld_odds = [F.when(is_match, _TLD_ODDS).otherwise(1.0) for is_match in tld_matches]
    prior = _normalize(
        F.array(*[prob * odds for prob, odds in zip(corpus_prior, tld_odds)])
    )
    sites = (
        soft_counts.where("site IS NOT NULL").select(*_HOST_LEVEL_PATTERNS).distinct()
    )
    for level in _HOST_LEVEL_PATTERNS:
        level_counts = _sum_class_shares(
            soft_counts.where(F.isnotnull(level)), [level], "tally", model
        )
        level_lookup = Lookup.of(level_counts).renamed(
            {level: level, "tally": f"{level}_tally"}
        )
        sites = level_lookup.join_to(sites, [level], "left", spread_by=["site"])
        prior = _smooth_toward_prior(F.col(f"{level}_tally"), prior)
    rows = Lookup.of(sites.drop("suffix", "domain")).join_to(
        rows, ["site"], "left", spread_by=["scores"]
    )

    # Pass the matrix as JSON: a nested list literal would create one expression per pair of languages.
    likelihood_matrix = F.from_json(
        F.lit(json.dumps(declared_likelihoods)), "array<array<double>>"
    )
    likelihoods = F.get(
        likelihood_matrix, F.coalesce("claim", F.lit(len(model.classes))).cast("int")
    )
    context_scores = F.zip_with(
        prior,
        likelihoods,
        lambda prob, likelihood: F.log((prob + _MIN_PRIOR) * likelihood),
    )
    rows = with_columns_evaluated_once(
        rows,
        {
            "posterior": _softmax(
                F.zip_with("scores", context_scores, lambda a, b: a + b)
            )
        },
    )
    has_letter = F.col("has_letter")
    confidence = F.array_max("posterior")
    prediction = F.element_at(
        F.lit(list(model.classes)),
        F.array_position("posterior", confidence).cast("int"),
    )
    is_recognized = (prediction != UNDETERMINED) | F.lit(not model.languages)
    return rows.select(
        "row.*",
        F.when(has_letter, prediction).otherwise(UNDETERMINED).alias("language"),
        F.when(has_letter, confidence).otherwise(0.0).alias("confidence"),
        (has_letter & is_recognized & (confidence >= min_confidence)).alias("kept"),
    )


def _sum_class_shares(
    df: DataFrame, keys: list[str], shares_column: str, model: LanguageModel
) -> DataFrame:
    totals = [F.sum(F.col(shares_column)[i]) for i in range(len(model.classes))]
    return df.groupBy(*keys).agg(F.array(*totals).alias("tally"))


def _estimate_priors_and_likelihoods(
    soft_counts: DataFrame, model: LanguageModel
) -> tuple[list[float], list[list[float]]]:
    """Return the corpus class priors and the P(declared language | class) matrix, whose last row is for undeclared."""
    n_classes = len(model.classes)
    counts = np.zeros((n_classes + 1, n_classes))
    for declared_index, class_counts in _sum_class_shares(
        soft_counts, ["claim"], "tally", model
    ).collect():
        counts[n_classes if declared_index is None else declared_index] = class_counts
    expected = (
        _DECLARED_LANGUAGE_RELIABILITY * np.eye(n_classes)
        + (1 - _DECLARED_LANGUAGE_RELIABILITY) / n_classes
    )
    smoothed = counts[:n_classes] + _PSEUDO_DOCUMENTS * expected
    totals = counts.sum(axis=0) + 1
    return (totals / totals.sum()).tolist(), [
        *(smoothed / smoothed.sum(axis=0)).tolist(),
        [1.0] * n_classes,
    ]


def _smooth_toward_prior(counts: Column, prior: Column) -> Column:
    """Return a level's leave-one-out class distribution, smoothed toward the parent level's `prior`."""
    other_counts = F.zip_with(
        F.coalesce(counts, "own"),
        "own",
        lambda total, own: F.greatest(total - own, F.lit(0.0)),
    )
    return _normalize(
        F.zip_with(
            other_counts, prior, lambda count, prob: count + _PSEUDO_DOCUMENTS * prob
        )
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_score: F.transform(
                values, lambda value: F.exp(value - max_score)
            ),
        )

    return _normalize(let(scores, exponentiate))
