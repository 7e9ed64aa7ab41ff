"""Fit a linear model with its weights and gradients sharded across the executors.

In each pass, the shards send their weights to the example blocks that use them and receive their
partial gradients. The driver runs the optimiser using only losses and dot products, as in Chen et
al., "Large-scale L-BFGS using MapReduce" (2014), and collects the weights once, at the end.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postpulse.storage.files import FolderAllocator
from postpulse.storage.workspace import get_shared_folder

# Maps raw predictions (outputs x examples) and labels to the total loss and its derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

_SHARD_WEIGHTS = 100_000
_BLOCK_VALUES = 8_000_000
_CHECKPOINT_INTERVAL = 25
_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 20


class OptimizationProblem(NamedTuple):
    """Settings for minimising the mean `loss` + `strength` / 2 * |weights|^2.

    Training starts from zero weights and the given `intercepts`, one per output, which are not
    penalised. It converges when the loss improvement or the gradient norm is within the relative
    `tolerance`.
    """

    loss: Loss
    features: int
    intercepts: np.ndarray
    strength: float
    tolerance: float
    max_passes: int


def fit_sharded(
    examples: DataFrame, problem: OptimizationProblem
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Fit `label` on sparse `features` and return (weights per output, intercepts, converged)."""
    vectors = _DistributedVectors(examples, problem)
    try:
        converged = _minimise(vectors, problem)
        return *vectors.model(), converged
    finally:
        vectors.release()


class _ExampleBlock(NamedTuple):
    """A block of sparse examples. `columns` indexes only the active features, ordered by shard."""

    labels: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    in_use: list[np.ndarray]

    def by_shard(self, arrays: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Sum each array, aligned with `values`, by feature and split the sums by shard."""
        sums = np.array([np.bincount(self.columns, row) for row in arrays])
        return np.split(
            sums,
            np.cumsum([len(indices) for indices in self.in_use[:-1]], dtype=int),
            axis=1,
        )


class _FeatureShard(NamedTuple):
    """Optimiser state for a contiguous range of features.

    `wanted` maps each block to the feature indices it uses. `vectors` are in standardised space.
    """

    wanted: dict[int, np.ndarray]
    means: np.ndarray
    scales: np.ndarray
    penalties: np.ndarray
    vectors: np.ndarray


class _DistributedVectors:
    """A small set of sharded, model-sized vectors. The driver holds only their dot `products`."""

    def __init__(self, examples: DataFrame, problem: OptimizationProblem):
        spark = examples.sparkSession
        sparse = F.unwrap_udt("features")
        df = examples.select("label", sparse.indices.alias("indices"), sparse.values)
        self._count, num_values = df.select(
            F.count("*"), F.sum(F.size("indices") + 1)
        ).first()
        num_blocks = max(
            spark.sparkContext.defaultParallelism, ceil(num_values / _BLOCK_VALUES)
        )
        num_shards = ceil(
            (problem.features + 1) * len(problem.intercepts) / _SHARD_WEIGHTS
        )
        edges = np.arange(num_shards + 1) * (problem.features + 1) // num_shards

        packed = df.repartition(num_blocks).rdd.mapPartitionsWithIndex(
            partial(_pack_examples, edges)
        )
        self._blocks = _persist(
            packed.partitionBy(num_blocks).mapValues(_ExampleBlock._make)
        )
        feature_stats = self._blocks.flatMap(_emit_feature_stats).partitionBy(
            num_shards
        )
        init_shard = partial(_init_shard, problem, edges, self._count)
        self._shards = _persist(
            feature_stats.mapPartitionsWithIndex(init_shard, preservesPartitioning=True)
        )
        self._loss, self._passes = problem.loss, 0
        self._own = FolderAllocator(spark)
        self._prefix = f"{get_shared_folder(spark)}/weights"
        self._mix = np.eye(1)
        self.products = np.zeros((1, 1))

    def combine(self, mix: np.ndarray) -> None:
        """Replace the vectors with the linear combinations in the rows of `mix`.

        This is lazy and does not trigger a Spark job.
        """
        self._mix, self.products = mix @ self._mix, mix @ self.products @ mix.T

    def add_gradient(self) -> float:
        """Append the full-batch gradient at the last vector and return the loss at that point."""
        previous_shards, mix = self._shards, self._mix
        weights = previous_shards.flatMap(partial(_send_weights, mix[-1]))
        gradients = _colocate_messages(self._blocks, weights).mapPartitions(
            partial(_send_gradient, self._loss)
        )
        update = partial(_update_shard, mix, self._count)
        updated = _colocate_messages(previous_shards, gradients).mapPartitions(
            update, preservesPartitioning=True
        )
        self._passes += 1
        self._shards = _persist(
            updated if self._passes % _CHECKPOINT_INTERVAL else self._save(updated)
        )
        losses, products = zip(
            *self._shards.map(_compute_loss_and_gram_matrix).collect()
        )
        self.products = sum(products)
        self._mix = np.eye(len(self.products))
        updated.cleanShuffleDependencies()
        previous_shards.unpersist()
        return sum(losses)

    def model(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the second-to-last vector as weights and intercepts on the original scale."""
        shard_weights, offsets = zip(
            *self._shards.map(
                partial(_compute_unscaled_weights, self._mix[-2])
            ).collect()
        )
        weights = np.hstack(shard_weights)
        return weights[:, :-1], weights[:, -1] - sum(offsets)

    def release(self) -> None:
        """Unpersist the cached RDDs and delete the shard checkpoints."""
        self._blocks.unpersist()
        self._shards.unpersist()
        self._own.remove_all()

    def _save(self, shards: RDD) -> RDD:
        """Checkpoint the shards so that only later passes are recomputed if an executor is lost."""
        folder = self._own.new(self._prefix)
        shards.saveAsPickleFile(folder)
        self._own.remove_older_than(folder)
        return shards.context.pickleFile(folder).partitionBy(shards.getNumPartitions())


def _persist(items: RDD) -> RDD:
    return items.persist(StorageLevel.MEMORY_AND_DISK)


def _colocate_messages(receivers: RDD, messages: RDD) -> RDD:
    """Co-partition messages with their receivers, shuffling only the messages.

    Each partition yields its single receiver, followed by the messages for its key.
    """
    return receivers.union(messages.partitionBy(receivers.getNumPartitions()))


def _sort_by_sender(messages: Iterable[tuple]) -> list[tuple]:
    """Sort messages by sender, so that sums are deterministic, and unzip their fields."""
    return list(
        zip(
            *sorted(
                (message for _, message in messages), key=lambda message: message[0]
            )
        )
    )


def _pack_examples(
    edges: np.ndarray, number: int, rows: Iterator[Row]
) -> Iterator[tuple]:
    """Flatten a partition's examples, appending a constant feature of 1 for the intercept."""
    labels, lengths, features, values = (array(typecode) for typecode in "diif")
    intercept_index = int(edges[-1]) - 1
    for label, indices, counts in rows:
        labels.append(label)
        lengths.append(len(indices) + 1)
        features.extend([*indices, intercept_index])
        values.extend([*counts, 1])
    if labels:
        active_features, columns = np.unique(features, return_inverse=True)
        active_by_shard = np.split(
            active_features, np.searchsorted(active_features, edges[1:-1])
        )
        active_by_shard = [
            feature_ids - int(edge) for feature_ids, edge in zip(active_by_shard, edges)
        ]
        fields = labels, lengths, columns.astype(np.int32), values
        yield number, (*map(np.array, fields), active_by_shard)


def _emit_feature_stats(item: tuple[int, _ExampleBlock]) -> Iterator[tuple]:
    block_id, block = item
    moments = block.by_shard([block.values, block.values.astype(float) ** 2])
    return enumerate((block_id, *stats) for stats in zip(block.in_use, moments))


def _sum_by_index(
    size: int, indices: Iterable[np.ndarray], parts: tuple[np.ndarray, ...]
) -> np.ndarray:
    indices = np.concatenate(list(indices))
    return np.array(
        [np.bincount(indices, row, size) for row in np.hstack(parts)], float
    )


def _init_shard(
    problem: OptimizationProblem,
    edges: np.ndarray,
    count: int,
    number: int,
    messages: Iterator[tuple],
) -> Iterator[tuple]:
    block_ids, indices, moments = _sort_by_sender(messages)
    size = edges[number + 1] - edges[number]
    sums, sum_squares = _sum_by_index(size, indices, moments)
    means = sums / count
    stddevs = np.sqrt((sum_squares - sums * means).clip(0) / max(count - 1, 1))
    scales = np.divide(1, stddevs, out=np.zeros(size), where=stddevs > 0)
    penalties = problem.strength * scales**2
    initial_vectors = np.zeros((1, len(problem.intercepts), size))
    if edges[number + 1] > problem.features:
        means[-1], scales[-1], penalties[-1], initial_vectors[0, :, -1] = (
            0,
            1,
            0,
            problem.intercepts,
        )
    yield number, (
        _FeatureShard(
            dict(zip(block_ids, indices)), means, scales, penalties, initial_vectors
        ),
        0.0,
    )


def _compute_unscaled_weights(
    mix: np.ndarray, item: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's original-scale weights and their dot product with the feature means."""
    _, (shard, _) = item
    weights = np.tensordot(mix, shard.vectors, 1) * shard.scales
    return weights, weights @ shard.means


def _send_weights(mix: np.ndarray, item: tuple) -> Iterator[tuple]:
    shard_id, (shard, _) = item
    weights, offsets = _compute_unscaled_weights(mix, item)
    for block_id, indices in shard.wanted.items():
        yield block_id, (shard_id, weights.take(indices, axis=1), offsets)


def _send_gradient(loss: Loss, items: Iterator[tuple]) -> Iterator[tuple]:
    block_id, block = next(items, (None, None))
    if block is None:
        return
    _, weights, offsets = _sort_by_sender(items)
    row_starts = np.cumsum(block.lengths) - block.lengths
    weighted_values = (
        row.take(block.columns) * block.values for row in np.hstack(weights)
    )
    margins = (
        np.array([np.add.reduceat(row, row_starts) for row in weighted_values])
        - sum(offsets)[:, None]
    )
    block_loss, errors = loss(margins, block.labels)
    gradients = block.by_shard(
        row.repeat(block.lengths) * block.values for row in errors
    )
    for shard_id, gradient in enumerate(gradients):
        yield shard_id, (
            block_id,
            gradient,
            errors.sum(axis=1),
            0.0 if shard_id else block_loss,
        )


def _update_shard(
    mix: np.ndarray, count: int, items: Iterator[tuple]
) -> Iterator[tuple]:
    """Append the gradient to the shard's vectors and yield the shard with its partial loss."""
    shard_id, (shard, _) = next(items)
    _, gradients, errors, losses = _sort_by_sender(items)
    vectors = np.tensordot(np.pad(mix, ((0, 1), (0, 0))), shard.vectors, 1)
    gradient_sums = _sum_by_index(len(shard.means), shard.wanted.values(), gradients)
    point = vectors[-2]
    centred = gradient_sums - np.outer(sum(errors), shard.means)
    vectors[-1] = centred * shard.scales / count + shard.penalties * point
    shard_loss = sum(losses) / count + (shard.penalties * point**2).sum() / 2
    yield shard_id, (shard._replace(vectors=vectors), shard_loss)


def _compute_loss_and_gram_matrix(item: tuple) -> tuple[float, np.ndarray]:
    _, (shard, shard_loss) = item
    flattened = shard.vectors.reshape(len(shard.vectors), -1)
    return shard_loss, flattened @ flattened.T


def _minimise(vectors: _DistributedVectors, problem: OptimizationProblem) -> bool:
    """Run L-BFGS and return whether it converged.

    `vectors` holds the (step, gradient difference) history, then the current point and gradient.
    """
    initial_loss = loss = vectors.add_gradient()
    losses = [np.inf]
    for _ in range(problem.max_passes):
        gradient_converged = (
            vectors.products[-1, -1] <= max(problem.tolerance * loss, 1e-8) ** 2
        )
        if (
            gradient_converged
            or max(losses[-_LOSS_HISTORY_SIZE:]) - loss
            <= problem.tolerance * initial_loss
        ):
            return True
        loss = _line_search(vectors, loss)
        *history, point, gradient, new_point, new_gradient = np.eye(
            len(vectors.products)
        )
        if loss is None:
            vectors.combine(np.array([point, gradient]))
            return False
        history = [*history, new_point - point, new_gradient - gradient][
            -2 * _LBFGS_HISTORY_SIZE :
        ]
        vectors.combine(np.array([*history, new_point, new_gradient]))
        losses.append(loss)
    return False


def _compute_search_direction(gram: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion and return the direction as coefficients of the stored vectors."""
    direction = -np.eye(len(gram))[-1]
    step_indices = range(0, len(gram) - 2, 2)
    alphas = {}
    for i in reversed(step_indices):
        alphas[i] = gram[i] @ direction / gram[i, i + 1]
        direction[i + 1] -= alphas[i]
    direction *= gram[-4, -3] / gram[-3, -3] if step_indices else gram[-1, -1] ** -0.5
    for i in step_indices:
        direction[i] += alphas[i] - gram[i + 1] @ direction / gram[i, i + 1]
    return direction


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def _line_search(vectors: _DistributedVectors, loss: float) -> float | None:
    """Append a point that satisfies the strong Wolfe conditions, followed by its gradient.

    Return the loss at that point, or None if the search fails.
    """
    num_vectors = len(vectors.products)
    direction = _compute_search_direction(vectors.products)
    start = _LineSearchTrial(0.0, loss, vectors.products[-1] @ direction)
    best, bracket_end, step_size = start, None, 1.0
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        basis = np.eye(num_vectors, len(vectors.products))
        vectors.combine(np.vstack([basis, basis[-2] + step_size * direction @ basis]))
        trial = _LineSearchTrial(
            step_size,
            vectors.add_gradient(),
            vectors.products[-1, :num_vectors] @ direction,
        )
        if (
            trial.loss > loss + 1e-4 * step_size * start.slope
            or trial.loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= 0.9 * abs(start.slope):
            return trial.loss
        elif (
            trial.slope * (bracket_end.length - best.length if bracket_end else 1) >= 0
        ):
            best, bracket_end = trial, best
        else:
            best = trial
        step_size = (
            _interpolate_cubic(*sorted([best, bracket_end]))
            if bracket_end
            else 1.5 * step_size
        )
    return None


def _interpolate_cubic(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic through two trials, clipped away from the endpoints."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = max(d1**2 - left.slope * right.slope, 0) ** 0.5
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * np.clip(fraction, 0.1, 0.9)
