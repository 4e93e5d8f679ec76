"""A naive Bayes language classifier over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.draws import random_fraction
from ridelake.llm.arrays import (
    pack_lists,
    iter_row_chunks,
    iter_text_chunks,
    unpack_bytes,
)
from ridelake.llm.frames import prepare_workers, text_bytes

# ISO 639 code for an undetermined language.
UNDETERMINED = "und"

_CELL_BITS = 16
_NO_TRIGRAM = 0
_UNSEEN_SHARE = 0.01
# Each byte appears in three highly correlated trigrams, so downweight them.
_EVIDENCE_PER_TRIGRAM = 1 / 3
_CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class LanguageModel:
    """Per-language trigram log odds relative to a uniform trigram distribution.

    Storage is sparse: `cells` holds only the hash buckets observed for each language, so rare languages stay small.
    """

    languages: tuple[str, ...]
    cells: tuple[np.ndarray, ...]
    log_odds: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, docs: DataFrame, sample_size: int = 5000) -> LanguageModel:
        """Train on the `text` and `lang` columns, sampling about `sample_size` documents per language.

        Every label becomes a class. Rows with a null text or label are ignored.
        """
        prepare_workers(docs.sparkSession)
        labelled = docs.select("doc_id", "text", "lang").where(
            F.col("lang") != UNDETERMINED
        )
        doc_counts = dict(labelled.groupBy("lang").count().collect())
        languages = sorted(doc_counts)
        if not languages:
            return cls((), (), ())
        language_id = F.array_position(F.lit(languages), F.col("lang")) - 1
        fraction = F.get(
            F.lit([sample_size / doc_counts[language] for language in languages]),
            language_id.cast("int"),
        )
        sample = labelled.where(
            random_fraction(0, "language sample", F.xxhash64("doc_id", "text"))
            < fraction
        )
        texts = sample.select(
            language_id.alias("language"), _preprocess_text("text").alias("text")
        )
        trigram_counts = (
            texts.mapInArrow(_count_trigrams, "cell long, n long")
            .groupBy("cell")
            .sum("n")
        )
        trigram_counts = (
            trigram_counts.where(F.col("cell") % 2**_CELL_BITS != _NO_TRIGRAM)
            .toArrow()
            .sort_by("cell")
        )
        language_ids, buckets = np.divmod(trigram_counts[0].to_numpy(), 2**_CELL_BITS)
        starts = np.searchsorted(language_ids, np.arange(1, len(languages)))
        log_odds = [
            _log_odds(counts / max(counts.sum(), 1))
            for counts in np.split(trigram_counts[1].to_numpy(), starts)
        ]
        return cls(
            tuple(languages),
            tuple(np.split(buckets.astype(np.uint16), starts)),
            tuple(log_odds),
        )

    @property
    def classes(self) -> tuple[str, ...]:
        """The model's languages, followed by the catch-all `UNDETERMINED` class."""
        return (*self.languages, UNDETERMINED)

    def log_likelihoods(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the log likelihood for each of `classes`, up to a constant. All are zero for text without letters."""
        prepare_workers(spark)
        observed_buckets = self.cells
        log_odds = self.log_odds

        @F.arrow_udf("array<double>")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches, _CHUNK_BYTES):
                buckets, offsets = _hash_trigrams(texts)
                scores = np.zeros((len(texts), len(log_odds) + 1))
                for language_id, language_log_odds in enumerate(log_odds):
                    weights = np.full(2**_CELL_BITS, _log_odds(0.0))
                    weights[observed_buckets[language_id]] = language_log_odds
                    scores[:, language_id] = np.add.reduceat(
                        weights.take(buckets), offsets[:-1]
                    )
                yield pack_lists(
                    scores.ravel(), scores.shape[1] * np.arange(len(texts) + 1)
                )

        return score_texts(_preprocess_text(text))


def _log_odds(probs: np.ndarray | float) -> np.ndarray:
    return _EVIDENCE_PER_TRIGRAM * np.log(
        (1 - _UNSEEN_SHARE) * probs * 2**_CELL_BITS + _UNSEEN_SHARE
    )


def _preprocess_text(text: Column | str) -> Column:
    return F.concat(F.lit(b" "), text_bytes(F.lower(text)), F.lit(b" "))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centered on each letter byte, treating all ASCII non-letters as the same character."""
    data, offsets = unpack_bytes(texts)
    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    letters = (data * is_letter).astype(np.uint32)
    buckets = np.zeros(len(data), np.uint32)
    buckets[1:-1] = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _CELL_BITS)
    return (buckets * is_letter).astype(np.intp), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_row_chunks(batches, _CHUNK_BYTES):
        buckets, offsets = _hash_trigrams(docs["text"])
        buckets += np.repeat(
            docs["language"].to_numpy() << _CELL_BITS, np.diff(offsets)
        )
        yield pa.record_batch(
            list(np.unique(buckets, return_counts=True)), names=["cell", "n"]
        )
