"""A small byte-level convolutional document classifier and its training loop, in NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from postpulse.llm.packed import counts_to_bounds, flatten_bytes, owners, concat_ranges

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
LONG_TEXT_BYTES = 256 << 10

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
# Number of chunks convolved per batch, small enough to keep the feature maps in the CPU cache.
_SLAB_CHUNKS = 24


class ByteNetwork(NamedTuple):
    """A convolution layer, per-chunk max pooling, and a logistic output over a text's chunks.

    `filters[offset, byte]` is the contribution of that byte at that offset to each filter's output.
    `weights` apply to the concatenated mean and maximum of the chunk activations, in that order.
    """

    filters: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_filters: int = 16, width: int = 5, seed: int = 0
    ) -> "ByteNetwork":
        """Create a network with random filters. It predicts 0.5 for every text until trained."""
        if not 1 <= width <= OVERLAP_BYTES + 1:
            raise ValueError(f"width must be from 1 to {OVERLAP_BYTES + 1}")
        initial_filters = np.random.default_rng(seed).normal(
            0, 0.5 / width**0.5, (width, 256, num_filters)
        )
        # A filter's maximum output over a chunk is about 2.5 standard deviations above its mean.
        thresholds = np.full(num_filters, 2.5 * 0.5)
        return cls(
            initial_filters.astype(np.float32),
            thresholds,
            np.zeros(2 * num_filters),
            np.zeros(1),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Null texts are treated as empty."""
        chunks, bounds = split_into_chunks(texts)
        pooled = np.concatenate(
            [batch.max(axis=0) for batch in self._responses(chunks)]
        )
        return self._combine(pooled, bounds)[-1]

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "ByteNetwork":
        """Compute the mean cross-entropy gradient, which flows only through each chunk's argmax."""
        chunks, bounds = split_into_chunks(texts)
        width, _, num_filters = self.filters.shape
        max_pos = np.concatenate(
            [batch.argmax(axis=0) for batch in self._responses(chunks)]
        )
        window_bytes = [
            np.take_along_axis(chunks, max_pos + offset, axis=1)
            for offset in range(width)
        ]
        filter_idx = (
            np.arange(width)[:, None, None],
            np.stack(window_bytes),
            np.arange(num_filters),
        )
        activations, features, probs = self._combine(
            self.filters[filter_idx].sum(axis=0), bounds
        )

        d_logits = (probs - labels) / len(labels)
        text_idx = owners(bounds)
        is_max = activations == features[text_idx, num_filters:]
        max_share = is_max / np.add.reduceat(is_max, bounds[:-1])[text_idx]
        mean_weights = self.weights[:num_filters] / np.diff(bounds)[text_idx, None]
        d_activations = d_logits[text_idx, None] * (
            mean_weights + self.weights[num_filters:] * max_share
        )
        d_pooled = d_activations * (1 - activations**2)
        d_filters = np.zeros(self.filters.shape)
        np.add.at(d_filters, filter_idx, d_pooled)
        return ByteNetwork(
            d_filters,
            -d_pooled.sum(0),
            d_logits @ features,
            d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield feature maps of shape (position, chunk, filter) for each batch of chunks."""
        num_positions = CHUNK_BYTES - len(self.filters) + 1
        for start in range(0, len(chunks), _SLAB_CHUNKS):
            columns = chunks[start : start + _SLAB_CHUNKS].T.astype(np.intp, order="C")
            feature_maps = self.filters[0].take(columns[:num_positions], axis=0)
            for offset, byte_weights in enumerate(self.filters[1:], 1):
                feature_maps += byte_weights.take(
                    columns[offset : offset + num_positions], axis=0
                )
            yield feature_maps

    def _combine(
        self, pooled: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        activations = np.tanh(pooled - self.thresholds)
        means = np.add.reduceat(activations, bounds[:-1]) / np.diff(bounds)[:, None]
        features = np.hstack([means, np.maximum.reduceat(activations, bounds[:-1])])
        logits = (features * self.weights).sum(axis=1) + self.bias
        return activations, features, 0.5 + 0.5 * np.tanh(logits / 2)


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each full text into one or more overlapping chunks; return them with per-text bounds."""
    data, offsets = flatten_bytes(texts.fill_null(""))
    lengths = np.diff(offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // stride) + 1
    text_idx = owners(counts_to_bounds(counts))
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(0, counts) * stride, last_start[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING
    return chunks, counts_to_bounds(counts)


def train(
    network: ByteNetwork,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.04,
    seed: int = 0,
    long_bytes: int = LONG_TEXT_BYTES,
) -> ByteNetwork:
    """Train on random mini-batches with Adam (Kingma and Ba, 2015) and linear learning rate decay.

    Texts are never truncated. A text of n times `long_bytes` is sampled 1/n as often as a short
    one, so a step reads at most `batch_size * long_bytes` bytes on average.
    """
    if not len(labels):
        return network
    rng = np.random.default_rng(seed)
    downsample_rng = rng.spawn(1)[0]
    lengths = np.diff(flatten_bytes(texts.fill_null(""))[1])
    network = ByteNetwork(*(param.copy() for param in network))
    exp_avgs, exp_avg_sqs = (
        [np.zeros(param.shape) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=batch_size)
        batch_idx = batch_idx[
            downsample_rng.random(batch_size) * lengths[batch_idx] <= long_bytes
        ]
        if not len(batch_idx):
            continue
        grads = network.gradient(texts.take(batch_idx), labels[batch_idx])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-4)
    return network
