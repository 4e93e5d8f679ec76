"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.embedding_dedup import cluster_similar_embeddings
from ridelake.llm.jaccard_join import cluster_near_duplicates
from ridelake.llm.language_id import identify_languages, extract_page_features
from ridelake.llm.language_model import LanguageModel
from ridelake.llm.line_dedup import remove_similar_lines
from ridelake.llm.merge_dropout import encode_pieces
from ridelake.llm.packing import pack_documents
from ridelake.llm.quality import evaluate_quality
from ridelake.llm.substring_dedup import remove_duplicate_substrings
from ridelake.llm.token_shards import read_documents, write_token_shards
from ridelake.llm.tokenization import get_tokenizer_path
from ridelake.llm.url_filter import SiteRule, classify_urls, mine_rules
from ridelake.session import create_scratch_folder
from ridelake.sources.tables import table_path

SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def dropout_segmentations(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE-dropout, and whether they decode losslessly."""
    encoded = encode_pieces(
        _read_table(spark, data_dir, "documents"),
        get_tokenizer_path("piece_bpe_32k.model"),
        seed=seed,
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "lossless"
    )


def compressed_token_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as grammar-compressed token shards, then read them back and summarize each document."""
    folder = folder or create_scratch_folder(spark, "token-shards")
    write_token_shards(
        _read_table(spark, data_dir, "documents"),
        folder,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return the position of each piece."""
    pieces = pack_documents(
        _read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have at least 80% word overlap with an earlier line."""
    return remove_similar_lines(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Rules are mined from pages labelled low-quality or toxic."""
    pages = _read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = _read_table(spark, data_dir, "labels").groupBy(
        F.col("doc_id").alias("page_id")
    )
    labelled_pages = pages.join(
        labels.agg(F.bool_or(F.expr("quality = 0 OR toxic = 1")).alias("bad")),
        "page_id",
    )
    return classify_urls(pages, mine_rules(labelled_pages), SITE_RULES).drop("url")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    deduplicated = remove_duplicate_substrings(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), length=200
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking at 90% Jaccard similarity of three-word shingles."""
    clusters = cluster_near_duplicates(
        _read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the language/source outlier check."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(_read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document from its text and source, and each page from its text, markup and URL."""
    docs = _read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs)
    result_cols = ("language", "confidence", "kept")
    pages = extract_page_features(_read_table(spark, data_dir, "pages")).select(
        "page_id", "text", "host", "declared"
    )
    doc_languages = identify_languages(
        docs.select("doc_id", "text", "source"), model, host="source"
    )
    page_languages = identify_languages(
        pages, model, host="host", declared="declared"
    ).select("page_id", *result_cols)
    return doc_languages.select("doc_id", *result_cols).unionByName(
        page_languages, allowMissingColumns=True
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and links, linking vectors with the same label and cosine similarity >= 0.93."""
    return cluster_similar_embeddings(
        _read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
