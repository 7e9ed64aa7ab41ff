"""Weighted PageRank as iterative joins.

Dangling nodes (no outgoing edges) distribute their rank uniformly, which only scales the result.
So the series 1 + M1 + MM1 + ... is summed for the damped transition matrix M, and normalised at
the end. The next term of the series, the residual, bounds every node's relative error.

After each cycle of steps, reduced rank extrapolation picks the combination of steps that minimises
the residual, which cuts the step count to about a third. If that stalls on a graph, later cycles
fall back to plain iteration, which always converges.

The edges always stay on the executors. If the nodes fit in a broadcast, their residuals are sent
as one vector, and convergence is checked after every step. Otherwise they are kept in a DataFrame.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import MAX_BROADCAST_ROWS, RepeatedJoin, fits_broadcast
from postpulse.storage.workspace import checkpoint

_STEPS_PER_CYCLE = 16
_STEPS_PER_CONVERGENCE_CHECK = 4
_EXTRAPOLATED_CYCLES = 10
_EDGES_PER_TASK = 2_000_000


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Compute each `node`'s `rank` (mean 1) from materialized edges (`src`, `dst`, `weight`).

    The edges are prepared once and never reshuffled; a step shuffles only partial sums per node.
    """
    endpoints = F.inline(
        F.expr("array(struct(src AS node, weight), struct(dst AS node, 0 AS weight))")
    )
    nodes = checkpoint(
        edges.select(endpoints).groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    share = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    out_edges = edges.withColumnRenamed("src", "node").join(nodes, "node")
    links = out_edges.select("node", "dst", share)
    if fits_broadcast(nodes, broadcast_rows):
        num_partitions = edges.count() // _EDGES_PER_TASK + 1
        return _solve_as_vector(links, nodes, num_partitions, tolerance)
    return _solve_as_table(
        RepeatedJoin(checkpoint(links), nodes, broadcast_rows), nodes, tolerance
    )


def _solve_as_vector(
    links: DataFrame, nodes: DataFrame, num_partitions: int, tolerance: float
) -> DataFrame:
    spark = nodes.sparkSession
    node_ids = nodes.select("node").toArrow()
    if not node_ids:
        return nodes.selectExpr("node", "0D AS rank")
    node_index = F.broadcast(
        spark.createDataFrame(node_ids.append_column("n", [np.arange(len(node_ids))]))
    )
    indexed_links = links.join(node_index.toDF("node", "giver"), "node")
    indexed_links = indexed_links.join(node_index.toDF("dst", "taker"), "dst").select(
        "giver", "taker", "share"
    )
    # Range-partition by destination so that each task's partial sums are nearly complete.
    indexed_links = checkpoint(
        indexed_links.repartitionByRange(num_partitions, "taker", "giver")
    )

    rank = np.zeros(len(node_ids))
    residual = np.ones(len(node_ids))
    for cycle in count():
        history = residual[None]
        while len(history) <= _STEPS_PER_CYCLE and np.abs(residual).max() > tolerance:
            history = np.vstack(
                [history, _propagate_residual_vector(history[-1], indexed_links)]
            )
            weights = _solve_extrapolation_weights(history @ history.T, cycle)
            residual = weights @ history
        rank += (1 - np.cumsum(weights)) @ history
        if np.abs(residual).max() <= tolerance:
            return spark.createDataFrame(
                node_ids.append_column("rank", [rank / rank.mean()])
            )


def _propagate_residual_vector(
    residual: np.ndarray, indexed_links: DataFrame
) -> np.ndarray:
    """Multiply the residual by M. Collects at most one sum per node, plus one per task."""
    residual_bc = indexed_links.sparkSession.sparkContext.broadcast(residual)

    def sum_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        contributions = np.zeros_like(residual_bc.value)
        for batch in batches:
            src, dst, share = (column.to_numpy() for column in batch.columns)
            np.add.at(contributions, dst, share * residual_bc.value[src])
        nonzero = np.flatnonzero(contributions)
        yield pa.record_batch(
            {"takers": [nonzero.tobytes()], "sums": [contributions[nonzero].tobytes()]}
        )

    next_residual = np.zeros_like(residual)
    for dst_indices, sums in indexed_links.mapInArrow(
        sum_contributions, "takers binary, sums binary"
    ).collect():
        next_residual[np.frombuffer(dst_indices, np.int64)] += np.frombuffer(sums)
    residual_bc.unpersist()
    return next_residual


def _solve_as_table(
    links: RepeatedJoin, nodes: DataFrame, tolerance: float
) -> DataFrame:
    state = nodes.selectExpr("node", "0D AS rank", "1D AS residual")
    for cycle in count():
        residuals = [state.drop("rank")]
        for step in range(1, _STEPS_PER_CYCLE + 1):
            residuals.append(_propagate_residual_table(residuals[-1], links))
            unconverged = residuals[-1].filter(F.abs("residual") > tolerance)
            if step % _STEPS_PER_CONVERGENCE_CHECK == 0 and unconverged.isEmpty():
                break
        history = checkpoint(_pivot_residuals(state.drop("residual"), residuals))
        state = _apply_extrapolation(
            history,
            _solve_extrapolation_weights(
                _compute_gram_matrix(history, len(residuals)), cycle
            ),
        )
        error, mean_rank = state.select(F.max(F.abs("residual")), F.avg("rank")).first()
        if error is None or error <= tolerance:
            return state.select(
                "node", (F.col("rank") / F.lit(mean_rank)).alias("rank")
            )


def _propagate_residual_table(residual: DataFrame, links: RepeatedJoin) -> DataFrame:
    """Multiply the residual by M. Nodes that receive no contribution are omitted."""
    contributions = F.sum(F.col("share") * F.col("residual")).alias("residual")
    return checkpoint(
        links.to(residual).groupBy(F.col("dst").alias("node")).agg(contributions)
    )


def _get_step_settings(links: RepeatedJoin) -> dict[str, str]:
    """Return a step's Spark settings. With few nodes the shuffle is small, so AQE only slows it."""
    if not links.broadcasts_all:
        return {}
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(links.key_count // _NODES_PER_TASK + 1),
    }


def _pivot_residuals(ranks: DataFrame, residuals: Sequence[DataFrame]) -> DataFrame:
    """Return each node's `rank`, and its residual after each step as `r0`, `r1` and so on."""
    renamed = (
        df.withColumnRenamed("residual", f"r{step}")
        for step, df in enumerate(residuals)
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), renamed, ranks
    )
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in unioned.columns[1:]
    )
    return unioned.groupBy("node").agg(*totals)


def _compute_gram_matrix(history: DataFrame, size: int) -> np.ndarray:
    """Compute the pairwise inner products of a cycle's residuals."""
    columns = [f"r{step}" for step in range(size)]
    exploded = history.select(
        *columns, F.posexplode(F.array(*columns)).alias("step", "own")
    )
    products = exploded.groupBy("step").agg(
        *(F.expr(f"sum(own * {name})") for name in columns)
    )
    gram = np.zeros((size, size))
    for step, *row in products.collect():
        gram[step] = row
    return gram


def _solve_extrapolation_weights(gram: np.ndarray, cycle: int) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the norm of the cycle's combined residual."""
    size = len(gram)
    if gram[-1, -1] == 0 or cycle >= _EXTRAPOLATED_CYCLES:
        return np.eye(size)[-1]
    scale = gram.diagonal() ** -0.5
    # A small ridge term keeps nearly collinear residuals from getting huge weights.
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(size), scale
    )
    return weights / weights.sum()


def _apply_extrapolation(history: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute the `rank` and `residual` for a weighted combination of the cycle's steps."""

    def combine_residuals(coefficients: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"r{step} * {coef:.17e}D" for step, coef in enumerate(coefficients)
            )
        )

    rank = F.col("rank") + combine_residuals(1 - np.cumsum(weights))
    return history.select(
        "node", rank.alias("rank"), combine_residuals(weights).alias("residual")
    )
