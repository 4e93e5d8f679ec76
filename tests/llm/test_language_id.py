"""Tests for language identification: held-out accuracy and the effect of each signal. The web pages are synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter

import pytest

from ridelake.llm.language_id import identify_languages, extract_page_features
from ridelake.llm.language_model import LanguageModel
from tests.llm.corpora import documents, with_conflicting_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "the weather with them hotel"
GERMAN = "ich möchte nicht nach hotel"
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, None, "en"),
        (None, "no label", None),
    ]
    return LanguageModel.fit(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_high_accuracy_and_retention_on_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    fitted_model = LanguageModel.fit(docs.where("doc_id % 2 = 0"), sample_size=40)
    predictions = identify_languages(
        docs.where("doc_id % 2 = 1"), fitted_model, host="source"
    )
    accuracy, retention_rate = predictions.selectExpr(
        "avg(int(language = lang))", "avg(int(kept))"
    ).first()
    assert accuracy > 0.97 and retention_rate > 0.99


def test_learns_all_labels_with_many_languages(spark):
    # The language labels and texts are synthetic.
    rows = [
        (n, "".join(random.Random(n).choices(string.ascii_lowercase, k=60)), f"x{n:03}")
        for n in range(210)
    ]
    docs = spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(1)
    actual = identify_languages(docs, LanguageModel.fit(docs)).collect()
    assert sorted((row.doc_id, row.language, row.kept) for row in actual) == [
        (n, lang, True) for n, _, lang in rows
    ]


def test_html_lang_tld_and_same_site_pages_resolve_ambiguous_text(spark, model):
    def make_page(host: str, text: str, declared_lang: str = "") -> tuple[str, str]:
        script = f"<script>'{ENGLISH * 9}'</script><!-- {ENGLISH * 9} -->"
        return (
            f"https://{host}/",
            f'<html lang="{declared_lang}">{script}<p>{text}&nbsp;</p>',
        )

    context_pages = [
        make_page("www.berg.test", GERMAN, "de"),
        make_page("www.hill.test", ENGLISH, "en-GB"),
    ] * 30
    cases = [
        (make_page("www.berg.test:8080", EITHER), "de"),
        (make_page("www.hill.test", EITHER), "en"),
        (make_page("new.berg.test", EITHER), "de"),
        (make_page("made-up.at", EITHER), "de"),
        (make_page("made-up.uk", EITHER), "en"),
        (make_page("one.example", EITHER, "DE-at"), "de"),
        (make_page("two.example", EITHER, "en"), "en"),
        (make_page("www.berg.test", ENGLISH, "de"), "en"),
        ((None, None), "und"),
    ]
    rows = [(*page, None) for page in context_pages] + [
        (*page, expected) for page, expected in cases
    ]
    pages = extract_page_features(
        spark.createDataFrame(rows, "url string, html string, expected string")
    )
    actual = (
        identify_languages(pages, model, host="host", declared="declared")
        .where("expected IS NOT NULL")
        .collect()
    )
    assert [(row.language, row.kept) for row in actual] == [
        (expected, expected != "und") for _, expected in cases
    ]


def test_handles_edge_case_rows(spark, model, as_if_large):
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3.", "und"),
        (4, "совсем другой язык", "und"),
    ]
    cases += [(None, GERMAN.upper(), "de"), *[(5, f"{ENGLISH} " * 60_000, "en")] * 2]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "kept", "site", "own", "scores"
    )
    actual = (
        identify_languages(docs, model, host="site")
        .select("doc_id", "language", "kept", "own")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, lang, lang != "und", "extra") for doc_id, _, lang in cases
    )


def test_tie_predicts_first_language_and_is_not_kept(spark):
    ambiguous_docs = spark.createDataFrame(
        [(1, EITHER, "yy"), (2, EITHER, "xx")], LABELLED_SCHEMA
    )
    actual = identify_languages(
        ambiguous_docs, LanguageModel.fit(ambiguous_docs)
    ).collect()
    assert [(row.language, row.kept) for row in actual] == [("xx", False)] * 2


def test_empty_model_keeps_only_documents_with_letters(spark):
    empty_model = LanguageModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    predictions = identify_languages(
        documents(spark, [(1, "a"), (2, "1")]), empty_model
    )
    assert [row.kept for row in predictions.collect()] == [True, False]
