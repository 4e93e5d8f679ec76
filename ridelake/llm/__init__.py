"""Prepare text corpora for language-model training: filtering, deduplication, tokenization and packing.

Operators read `doc_id` and `text` from documents, `url` and `html` from pages, and `vec_id`, `embedding` and `label`
from vectors. Unless documented otherwise, all other columns pass through unchanged, except that an output column
overwrites an input column of the same name. Empty input produces empty output.
"""
