"""Shared executor-side utilities that store texts as flat arrays, avoiding per-word objects.

A ragged array is a flat array plus `bounds`: row i spans bounds[i] to bounds[i + 1].
Words are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 2 << 20
# 2**64 divided by the golden ratio: an odd number whose multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_BYTES_PER_ROW = 64
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def split_batches(
    batches: Iterable[Batch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[Batch]:
    """Slice text arrays, or batches with a `text` column, to at most `max_bytes` plus one text."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        row_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
        split_points = np.flatnonzero(
            np.diff(np.cumsum(row_bytes) // max_bytes, prepend=-1)
        )
        for start, stop in pairwise([*split_points.tolist(), len(texts)]):
            yield batch[start:stop]


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert per-row item counts to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts` and have lengths `counts`."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_binary(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Convert each row of a ragged array, or of a matrix if `bounds` is None, to Arrow binary."""
    if bounds is None:
        bounds = np.arange(len(values) + 1) * values.shape[1]
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def range_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum unsigned values over each range, modulo 2**64. Ranges may be empty or overlap."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums[stops] - prefix_sums[starts]


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & (data - ord("\t") > 4)


def not_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are digits, lowercase a-z or non-ASCII."""
    return (data - ord("0") < 10) | (data - ord("a") < 26) | (data > 127)


class PackedWords:
    """A tokenized batch of texts, optionally with A-Z lowercased. Null texts have no words.

    `data` holds the newline-terminated texts, which begin at `offsets`. `starts` and `ends` give
    each word's byte range in `data`, and `bounds` groups the words and their `hashes` by text.
    """

    def __init__(
        self,
        texts: pa.Array,
        lower: bool = False,
        in_word: Callable[[np.ndarray], np.ndarray] = not_space,
    ):
        texts = texts.fill_null("")
        data, offsets = flatten_bytes(pc.ascii_lower(texts) if lower else texts)
        # Pad with seven extra newlines so the last word can be read eight bytes at a time.
        self.data = np.insert(data, np.append(offsets[1:], [len(data)] * 7), ord("\n"))
        self.offsets = offsets + np.arange(len(offsets))
        word_boundaries = np.flatnonzero(np.diff(in_word(self.data), prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash()

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        lengths = self.ends[indices] - self.starts[indices]
        data = self.data[concat_ranges(self.starts[indices], lengths)]
        return (
            as_binary(data, counts_to_bounds(lengths))
            .cast(pa.string())
            .to_numpy(False)
            .tolist()
        )

    def line_breaks(self) -> np.ndarray:
        """Return the offset in `data` of each line ending."""
        return np.flatnonzero(self.data[: self.offsets[-1]] == ord("\n"))

    def _hash(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = uint64_view[starts] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            blocks += remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
            return mix64(blocks)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes


class PackedSets:
    """Each row's distinct hashes in ascending order, stored as `items`, `bounds` and `sizes`."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        hashes = hashes.copy()
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        self.items = hashes[unique_indices]
        self.bounds = np.searchsorted(unique_indices, bounds)
        self.sizes = np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set, used to test sets for equality."""
        item_hashes = (mix64(self.items), mix64(self.items + GOLDEN_GAMMA))
        sums = [
            range_sums(hashes, self.bounds[:-1], self.bounds[1:])
            for hashes in item_hashes
        ]
        return as_binary(np.column_stack(sums))

    def bitmaps(self, num_bits: int) -> pa.Array:
        """Return a bitmap of `num_bits` (a power of two) per set, where each item flips one bit.

        The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
        """
        blocks_per_set = num_bits // 64
        block_indices = owners(self.bounds) * blocks_per_set + (
            self.items >> 6 & blocks_per_set - 1
        ).view(np.int64)
        bitmaps = np.zeros(len(self.sizes) * blocks_per_set, np.uint64)
        np.bitwise_xor.at(bitmaps, block_indices, np.uint64(1) << (self.items & 63))
        return as_binary(bitmaps.reshape(-1, blocks_per_set))
