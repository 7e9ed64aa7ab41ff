"""A word-level suffix array over one shard of documents, with vectorized multi-pattern search."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Matches(NamedTuple):
    """Patterns at `starts` whose first `length` words prefix the suffixes in rows [low, high)."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Sorted document suffixes, one per row. Suffixes never cross document boundaries."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        encoded = pa.array(words).dictionary_encode()
        self._vocabulary = encoded.dictionary
        doc_indices = np.arange(len(offsets) - 1)
        codes = encoded.indices.to_numpy().astype(np.int64)
        # Terminate each document with a unique sentinel symbol.
        self._text = np.insert(codes, offsets[1:], len(self._vocabulary) + doc_indices)
        self._firsts = offsets[:-1] + doc_indices
        self._suffixes = _sort_suffixes(self._text)

    def __len__(self) -> int:
        return len(self._suffixes)

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and in-document word offset of each row's suffix."""
        positions = self._suffixes[rows]
        doc_indices = np.searchsorted(self._firsts, positions, side="right") - 1
        return doc_indices, positions - self._firsts[doc_indices]

    def search(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[Matches]:
        """Binary-search all query suffixes, extending by one word per step until none match."""
        symbols = (
            pc.index_in(pa.array(words), self._vocabulary).fill_null(-1).to_numpy()
        )
        ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.flatnonzero(symbols >= 0)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self))
        for depth in count():
            targets = symbols[starts + depth]
            low = self._first_row_from(targets, depth, low, high)
            high = self._first_row_from(targets + 1, depth, low, high)
            found = low < high
            if not found.any():
                return
            yield Matches(depth + 1, starts[found], low[found], high[found])
            can_extend = found & (starts + depth + 1 < ends[starts])
            starts = starts[can_extend]
            low = low[can_extend]
            high = high[can_extend]

    def _first_row_from(
        self, symbols: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_below = self._text[self._suffixes[middle] + depth] < symbols[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only tied rows."""
    suffixes = np.arange(len(text))
    ranks = text.copy()
    tied_rows, prefix_length = np.arange(len(text)), 1
    while len(tied_rows):
        tied_suffixes = suffixes[tied_rows]
        keys = ranks[tied_suffixes] << 32 | ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        is_group_start = np.diff(keys, prepend=-1) != 0
        suffixes[tied_rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffixes
