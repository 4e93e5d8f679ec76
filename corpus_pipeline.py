"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
returns the `documents` schema, with `n_chars` kept in sync with the text; other columns are dropped. See each operator
for how it handles null and duplicate ids, very long texts and empty tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.frames import has_word
from ridelake.llm.jaccard_join import drop_near_duplicates
from ridelake.llm.language_id import identify_languages
from ridelake.llm.language_model import LanguageModel
from ridelake.llm.line_dedup import remove_similar_lines
from ridelake.llm.packing import pack_documents
from ridelake.llm.substring_dedup import remove_duplicate_substrings
from ridelake.llm.tokenization import get_tokenizer_path
from ridelake.session import scratch_table
from ridelake.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, empty, or of unknown or low-confidence language, and fill in missing labels."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    identified = identify_languages(docs, LanguageModel.fit(docs), host="source")
    return (
        identified.where("kept")
        .withColumn("lang", F.coalesce("lang", "language"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result."""
    deduplicated = remove_similar_lines(docs.select(*DOCUMENT_COLUMNS))
    return _refresh_edited_documents(deduplicated, F.col("n_lines_removed") > 0)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring, and drop documents left with no words as a result."""
    deduplicated = remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), length=200, whole_characters=True
    )
    is_modified = F.size("spans") > 0
    text = F.when(is_modified, F.col("kept_bytes").cast("string")).otherwise(
        F.col("text")
    )
    return _refresh_edited_documents(deduplicated.withColumn("text", text), is_modified)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a 2,048-token sequence."""
    return pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared scratch directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def _refresh_edited_documents(docs: DataFrame, is_modified: Column) -> DataFrame:
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return (
        docs.where(~is_modified | has_word("text"))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )
