"""Encode texts with the tokenizers library, caching so that cost scales with distinct words."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from postpulse.llm.packed import PackedWords, counts_to_bounds, concat_ranges

# About 120 MB per Python worker, including the word entries. The cache is cleared when full.
MAX_CACHED_IDS = 16_000_000

_PROBE_TEXT = " It's  one,\ttwo\n\nthree's (Été) 12 34 . , \r\n\x0b\x0cend "
_TEXTS_PER_CALL = 256
# Delimits words that are encoded as one text. Chosen because it rarely occurs in real text.
_SEPARATOR = "\x01"


class TextEncoder:
    """Produces the same ids as tokenizing whole texts, with no special tokens added.

    Most words in a corpus are repeats. If a probe shows that the tokenizer drops whitespace and
    encodes words independently, each word is encoded once and cached.
    """

    def __init__(self, definition: str, max_cached_ids: int = MAX_CACHED_IDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._limit = max_cached_ids
        text_ids = self._tokenize([_PROBE_TEXT])[0]
        per_word_ids = self._tokenize(_PROBE_TEXT.split())[0]
        self._by_word = np.array_equal(text_ids, per_word_ids)
        self._separator = self._tokenize([_SEPARATOR])[0]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        if not self._by_word:
            ids, counts = self._tokenize(texts.fill_null("").to_pylist())
            return ids, counts_to_bounds(counts)
        if len(self._ids) > self._limit:
            self._forget()
        words = PackedWords(texts)
        encoded = pa.array(words.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        distinct_indices = np.empty(len(encoded.dictionary), np.intp)
        distinct_indices[codes] = np.arange(len(codes))
        cache_indices = self._remember(words, distinct_indices)
        counts = self._counts[cache_indices].take(codes)
        ids = self._ids.take(
            concat_ranges(self._starts[cache_indices].take(codes), counts)
        )
        return ids, counts_to_bounds(counts)[words.bounds]

    def _remember(self, words: PackedWords, distinct_indices: np.ndarray) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of each distinct word."""
        order = np.argsort(words.hashes[distinct_indices])
        distinct_indices = distinct_indices[order]
        hashes = words.hashes[distinct_indices]
        positions = np.searchsorted(self._hashes, hashes)
        is_new = self._hashes[positions] != hashes
        ids, counts = self._tokenize_words(words.spell(distinct_indices[is_new]))
        insert_at = positions[is_new]
        self._hashes = np.insert(self._hashes, insert_at, hashes[is_new])
        self._starts = np.insert(
            self._starts, insert_at, len(self._ids) + counts_to_bounds(counts)[:-1]
        )
        self._counts = np.insert(self._counts, insert_at, counts)
        self._ids = np.concatenate([self._ids, ids])
        cache_indices = np.empty_like(positions)
        cache_indices[order] = positions + counts_to_bounds(is_new)[:-1]
        return cache_indices

    def _forget(self) -> None:
        # The maximum hash is a sentinel that keeps every binary search result in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._starts, self._counts = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids = np.zeros(0, np.int32)

    def _tokenize_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each batch of words as one text to amortize the library's per-text overhead."""
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int32)]
        for batch in _groups(words):
            joined_ids, _ = self._tokenize([f" {_SEPARATOR} ".join([*batch, ""])])
            ends = (
                np.flatnonzero(joined_ids == self._separator)
                if len(self._separator) == 1
                else []
            )
            if len(ends) == len(batch):
                batch_ids = np.delete(joined_ids, ends)
                batch_counts = np.diff(ends, prepend=-1) - 1
            else:
                batch_ids, batch_counts = self._tokenize(batch)
            ids.append(batch_ids)
            counts.append(batch_counts)
        return np.concatenate(ids), np.concatenate(counts)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for batch in _groups(texts):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.extend(chain.from_iterable(id_lists))
            counts.extend(map(len, id_lists))
        return np.array(ids, np.int32), np.array(counts, np.int32)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    return (
        texts[i : i + _TEXTS_PER_CALL] for i in range(0, len(texts), _TEXTS_PER_CALL)
    )
