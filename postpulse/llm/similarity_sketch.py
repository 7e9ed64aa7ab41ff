"""Word shingling and sketching, based on Dahlgaard et al., "Fast Similarity Sketching" (2017)."""

import numpy as np

from postpulse.llm.packed import (
    GOLDEN_GAMMA,
    PackedSets,
    PackedWords,
    counts_to_bounds,
    owners,
    concat_ranges,
    mix64,
)

EMPTY_BIN = np.uint64(2**64 - 1)

_VALUE_BITS = 48
_MAX_ROWS_PER_BAND = 16


def build_shingle_sets(words: PackedWords, shingle_size: int) -> PackedSets:
    """Build each text's set of `shingle_size`-word shingles. Shorter non-empty texts yield one."""
    counts = np.diff(words.bounds)
    padded = np.insert(words.hashes, words.bounds[1:].repeat(shingle_size), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    starts = words.bounds[:-1] + shingle_size * np.arange(len(counts))
    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    return PackedSets(
        mix64(hashes[concat_ranges(starts, counts)]), counts_to_bounds(counts)
    )


def sketch(sets: PackedSets, bins: int) -> np.ndarray:
    """Compute `bins` values per set, each with collision probability equal to Jaccard similarity.

    In each of the first `bins` passes, every item is hashed to a bin and a value, and a bin keeps
    the minimum value from its earliest pass. Each later pass maps all items to one bin, which
    guarantees that every bin of a non-empty set is filled. A set is skipped once its bins are full,
    which takes about size + bins * log(bins) hashes, versus size * bins for standard MinHash.
    """
    sketches = np.full((len(sets.sizes), bins), EMPTY_BIN)
    items = sets.items
    row_starts = owners(sets.bounds) * bins
    active_sets = np.flatnonzero(sets.sizes)
    for pass_idx, salt in enumerate(mix64(np.arange(1, 2 * bins + 1, dtype=np.uint64))):
        hashes = mix64(items ^ salt)
        bin_indices = ((hashes & 2**32 - 1) * bins >> 32).view(np.int64)
        flat_indices = row_starts + (
            bin_indices if pass_idx < bins else pass_idx - bins
        )
        np.minimum.at(
            sketches.ravel(),
            flat_indices,
            hashes >> 64 - _VALUE_BITS | pass_idx << _VALUE_BITS,
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bins.any():
            break
        if not has_empty_bins.all():
            item_mask = has_empty_bins.repeat(sets.sizes[active_sets])
            active_sets = active_sets[has_empty_bins]
            items = items[item_mask]
            row_starts = row_starts[item_mask]
    return sketches


def choose_rows_per_band(threshold: float, bands: int, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate <= `miss_rate` at `threshold`."""
    widths = range(1, _MAX_ROWS_PER_BAND + 1)
    valid_widths = [
        rows for rows in widths if (1 - threshold**rows) ** bands <= miss_rate
    ]
    if not valid_widths:
        raise ValueError(f"{bands} bands are too few for this similarity and miss rate")
    return valid_widths[-1]


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Compute one hash per sketch and band. Keys from different bands collide only by chance."""
    salted = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted.reshape(len(sketches), bands, -1).sum(axis=2).view(np.int64)
