"""Tokenize text with the `tokenizers` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ridelake.llm.arrays import (
    build_byte_mask,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from ridelake.llm.word_cache import WordCache

_REMEMBERED_BYTES = 64 * 1024**2
_WORDS_PER_CALL = 256
# The representation of a space in a byte-level vocabulary.
_SPACE = "Ġ"

_LETTER = build_byte_mask(string.ascii_letters.encode())
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")

# `_LOCAL_STEPS` are the tokenizer steps that never cross the word boundaries from `_find_word_offsets`.
# `_SPLITTING_STEPS` are the subset that also split at those boundaries.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_SPLITTING_STEPS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
)
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """Return the process-wide encoder for a tokenizer file, so later tasks on the worker reuse its word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(Tokenizer.from_file(tokenizer_file))


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Most words in a corpus repeat, so their token ids are stored in a size-bounded cache. Falls back to encoding
    whole texts if the tokenizer is not known to treat words independently.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._tokenizer = tokenizer
        self._by_word = _treats_words_independently(tokenizer)
        self._word_end = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._marks_word = np.zeros(self.vocabulary_size, bool)
        for token, token_id in tokenizer.get_vocab().items():
            self._marks_word[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_SPACE)
            )
        self._cache = WordCache(self._ask_tokenizer, _REMEMBERED_BYTES)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the texts' offsets in that array."""
        if not 0 <= end_id < self.vocabulary_size:
            raise ValueError(f"the end id {end_id} is not in the vocabulary")
        data, text_offsets = unpack_bytes(texts)
        word_offsets = (
            _find_word_offsets(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = pc.dictionary_encode(pack_bytes(data, word_offsets))
        ids, id_offsets = unpack_bytes(
            self._cache.values_of(words.dictionary).take(words.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize
        )
        return np.insert(
            ids.view(self.id_type), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        """Tokenize each word and return its ids as the raw bytes of an `id_type` array."""
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        fast_path = np.array(
            [
                self._by_word and word[0] == " " and word[1:].isalpha()
                for word in strings
            ],
            bool,
        )
        ids = [np.zeros(0, self.id_type)]
        lengths = [np.zeros(0, np.int64)]
        for mask, encode in (
            (fast_path, self._encode_as_one_text),
            (~fast_path, self._encode_apart),
        ):
            selected_words = list(compress(strings, mask.tolist()))
            for start in range(0, len(selected_words), _WORDS_PER_CALL):
                batch_ids, batch_lengths = encode(
                    selected_words[start : start + _WORDS_PER_CALL]
                )
                ids.append(batch_ids)
                lengths.append(batch_lengths)
        indices = (
            np.where(
                fast_path, np.cumsum(fast_path), fast_path.sum() + np.cumsum(~fast_path)
            )
            - 1
        )
        return pack_bytes(
            np.concatenate(ids),
            self.id_type.itemsize * lengths_to_offsets(np.concatenate(lengths)),
        ).take(indices)

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words separately and return their concatenated ids and the token count per word."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _encode_as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as `_encode_apart` in half the time by encoding the words as one string.

        Each word must be a space followed by letters, so that one of its tokens marks its start or end.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._encode_apart(words)
        return ids, (
            np.diff(boundaries, prepend=-1)
            if self._word_end
            else np.diff(boundaries, append=len(ids))
        )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Texts are split before a word's leading space, on both sides of a newline that precedes a word, and between a
    letter and a following period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    # Trailing whitespace in one text must not attach to the first word of the next.
    separators = separators[
        ~(
            _MAY_BE_SPACE.take(data[1:].take(separators))
            | is_boundary[1:].take(separators)
        )
    ]
    pre_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    for offsets in (
        separators,
        separators[data[separators] == ord("\n")] + 1,
        pre_punct[_LETTER[data[pre_punct]]] + 1,
    ):
        is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _treats_words_independently(tokenizer: Tokenizer) -> bool:
    steps = []
    for component, steps_key in (
        (tokenizer.normalizer, "normalizers"),
        (tokenizer.pre_tokenizer, "pretokenizers"),
    ):
        if component is not None:
            settings = json.loads(component.__getstate__())
            steps += settings.get(steps_key, [settings])

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(pattern.items() <= step.items() for pattern in patterns)

    drops_space = any(matches_any(step, _SPLITTING_STEPS[1:]) for step in steps)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(
            matches_any(step, _LOCAL_STEPS)
            or (drops_space and step == _COLLAPSE_WHITESPACE)
            for step in steps
        )
        and not any(
            set(token.content) & set(" \n.,") or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )
