"""Graph algorithms as iterative joins. Each iteration is materialized in the shared directory."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import narrow_to
from postpulse.storage.workspace import IterationStateTable, checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`src`, `dst`) edges with the minimum node of its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains shrink geometrically, the edge count never grows,
    and a node's neighbours are only ever aggregated to their minimum. Self-loops are ignored.
    """
    edges = edges.filter("src != dst").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    state_table = IterationStateTable(edges.sparkSession, "components")
    edges = state_table.replace(edges.distinct())
    while True:
        nodes = checkpoint(_aggregate_neighbourhoods(edges))
        if nodes.filter("lower_neighbours > 0 AND neighbours > 1").isEmpty():
            return nodes.selectExpr("node", "least AS component")
        edges = state_table.replace(_small_star(checkpoint(_large_star(edges, nodes))))


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        F.count("*").alias("neighbours"),
        F.count_if(F.col("low") != F.col("node")).alias("lower_neighbours"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum node in its neighbourhood."""
    min_neighbours = nodes.selectExpr("node AS low", "least")
    return (
        edges.join(min_neighbours, "low").selectExpr("high", "least AS low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the minimum node among them."""
    min_neighbours = checkpoint(edges.groupBy("high").agg(F.min("low").alias("least")))
    joined = edges.join(min_neighbours, "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add the `root` and `depth` of each `id` by following its `parent` links.

    A root's parent is null or not in `nodes`. Nodes that reach no root, as in a cycle, are dropped.
    Pointer jumping doubles the distance covered in each iteration, so depth d takes about log2(d)
    iterations, and only unresolved nodes are rewritten.
    """
    pending = nodes.selectExpr("*", "id AS root", "0L AS depth", "parent AS next")
    resolved, previous_count = [], None
    while True:
        materialized = materialize(pending, "roots")
        resolved.append(materialized.filter("next IS NULL"))
        pending = materialized.filter("next IS NOT NULL")
        pending_count = pending.count()
        # Each iteration resolves the pending node nearest a root, so no progress means none can be.
        if pending_count in (0, previous_count):
            return reduce(DataFrame.union, resolved).drop("next")
        previous_count = pending_count
        all_nodes = reduce(DataFrame.union, resolved, pending)
        ancestors = all_nodes.selectExpr(
            "struct(root, depth, next) AS above", "id AS next"
        )
        pending = pending.join(
            narrow_to(ancestors, pending, "next"), "next", "left"
        ).selectExpr(
            *nodes.columns,
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth + 1, 0) AS depth",
            "above.next AS next",
        )
