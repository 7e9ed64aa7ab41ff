"""Cluster near-duplicate documents using fast similarity sketches, LSH and exact verification.

Documents with identical shingle sets are first collapsed into one node. Only nodes that share an
LSH band with another node are compared, and only their texts are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm import bucket_search
from postpulse.llm.corpus import join_results, unique_column_name, store, with_row_key
from postpulse.llm.packed import (
    PackedWords,
    as_lists,
    counts_to_bounds,
    owners,
    split_batches,
)
from postpulse.llm.similarity_sketch import (
    compute_band_keys,
    choose_rows_per_band,
    build_shingle_sets,
    sketch,
)
from postpulse.operators.graphs import connected_components
from postpulse.operators.joins import broadcast_if_small

_BITMAP_BITS = 2048
_LINKS_PER_TASK = 1_000_000
_SKETCH_SCHEMA = """doc_id long, place struct<id: long, repeat: long>, size long, digest binary,
    bitmap binary, buckets array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose sets of `shingle`-word n-grams meet `similarity`.

    Words are split on ASCII whitespace, with A-Z lowercased. Bands are as wide as `miss_rate`
    allows, where `miss_rate` is the probability that a pair exactly at the threshold shares no
    band. Buckets with more than `chunk_rows` documents are split across tasks.
    """

    shingle: int = 5
    similarity: float = 0.8
    bands: int = 32
    miss_rate: float = 1e-6
    chunk_rows: int = 128


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the smallest ID in the connected component. Only the component's first row
    is kept, even among duplicate rows; null IDs sort last. A text shorter than the shingle size
    counts as one shingle. Texts that are null or have no words never match, not even each other.
    """
    keyed_docs = with_row_key(docs.select("doc_id", "text"), "place")
    return _group(keyed_docs, likeness).drop("place")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, unchanged."""
    key_col = unique_column_name(docs, "place")
    keyed_docs = with_row_key(docs, key_col)
    clusters = _group(
        keyed_docs.select("doc_id", "text", F.col(key_col).alias("place")), likeness
    )
    duplicates = store(
        clusters.filter("NOT kept").select("place", "kept"), "near-copies"
    )
    return (
        join_results(keyed_docs, key_col, duplicates)
        .filter(F.col(key_col).isNull())
        .drop(key_col)
    )


def _group(keyed_docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    sketches = store(_compute_sketches(keyed_docs, likeness), "sketches")
    first_doc = F.min(F.struct("place", "doc_id")).alias("first")
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("size", "bitmap", "buckets")
    ]
    distinct_sets = (
        sketches.filter("size > 0").groupBy("digest").agg(first_doc, *sketch_aggs)
    )
    nodes = store(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "distinct-sets",
    )

    matched_nodes = nodes.join(
        broadcast_if_small(_find_duplicate_components(nodes, keyed_docs, likeness)),
        "node",
    )
    # Materialize so that Spark can split a skewed component in the following join.
    canonical_docs = store(
        matched_nodes.groupBy("component").agg(F.min("first").alias("leader")),
        "leaders",
    )
    canonical_by_node = matched_nodes.join(
        broadcast_if_small(canonical_docs), "component"
    ).select("node", "leader")
    labeled_nodes = nodes.join(
        broadcast_if_small(store(canonical_by_node, "led")), "node", "left"
    )
    canonical_doc = F.coalesce("leader", "first", F.struct("place", "doc_id"))
    return sketches.join(
        labeled_nodes.select("digest", "first", "leader"), "digest", "left"
    ).select(
        "doc_id",
        "place",
        F.col("size").alias("n_shingles"),
        canonical_doc.doc_id.alias("component_id"),
        (canonical_doc.place == F.col("place")).alias("kept"),
    )


def _compute_sketches(keyed_docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    if likeness.shingle < 1:
        raise ValueError("a shingle must have at least one word")
    shingle_size = likeness.shingle
    num_bands = likeness.bands
    num_bins = num_bands * choose_rows_per_band(
        likeness.similarity, num_bands, likeness.miss_rate
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(
                PackedWords(batch["text"], lower=True), shingle_size
            )
            band_keys = compute_band_keys(sketch(shingle_sets, num_bins), num_bands)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "place": batch["place"],
                    "size": shingle_sets.sizes,
                    "digest": shingle_sets.digests(),
                    "bitmap": shingle_sets.bitmaps(_BITMAP_BITS),
                    "buckets": as_lists(
                        band_keys.ravel(), np.arange(len(band_keys) + 1) * num_bands
                    ),
                }
            )

    texts = keyed_docs.select(F.col("doc_id").cast("long"), "place", "text")
    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _find_duplicate_components(
    nodes: DataFrame, keyed_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node` that has a verified match."""
    threshold = bucket_search.exact_threshold(likeness.similarity)
    candidate_nodes = store(_find_candidate_nodes(nodes, keyed_docs), "suspects")
    members = candidate_nodes.select(
        F.explode("buckets").alias("bucket"),
        "node",
        "size",
        "bitmap",
        bucket_search.max_match_size(threshold, F.lit(0)).alias("largest"),
        F.lit(True).alias("probing"),
    )

    def verify_and_merge(pairs: DataFrame, components: DataFrame) -> DataFrame:
        edges = store(
            bucket_search.verify_pairs(
                pairs, candidate_nodes, likeness.shingle, threshold
            ),
            "links",
        )
        return (
            _compute_connected_components(edges.union(components))
            if edges.count()
            else components
        )

    components = nodes.select("node", F.col("node").alias("component")).limit(0)
    for budget in bucket_search.iter_search_budgets():
        candidates = bucket_search.find_candidates(
            members, threshold, budget, likeness.chunk_rows
        )
        components = verify_and_merge(candidates.pairs, components)
        unfinished_buckets = store(
            candidates.unfinished.select("bucket").distinct(), "unfinished"
        )
        members = members.join(broadcast_if_small(unfinished_buckets), "bucket")
        members = store(_find_unresolved_buckets(members, components), "open-buckets")
        if not members.count():
            return components
        if _find_oversized_buckets(members, likeness).count():
            members = _prune_oversized_buckets(members, candidate_nodes, likeness)
            components = verify_and_merge(
                _pair_with_representative(members, likeness), components
            )
            members = _apply_length_filter(
                store(_find_unresolved_buckets(members, components), "open-buckets")
            )


def _compute_connected_components(edges: DataFrame) -> DataFrame:
    """Compute components, first contracting each task's edges to stars to reduce global passes."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _LINKS_PER_TASK:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    num_partitions = edges.count() // _LINKS_PER_TASK + 1
    star_edges = edges.coalesce(num_partitions).mapInArrow(
        contract_partition, "src long, dst long"
    )
    return store(
        connected_components(star_edges).coalesce(num_partitions), "components"
    )


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each node directly to the smallest node reachable through `edges`."""
    nodes, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
    roots = np.arange(len(nodes))
    while np.ptp(roots[endpoints], axis=0).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch({"src": nodes, "dst": nodes[roots]})


def _find_candidate_nodes(nodes: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Return the nodes that share buckets with others, with those `buckets` and their `text`."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        entries.groupBy("bucket").count().filter("count > 1").drop("count"), "buckets"
    )
    shared_entries = entries.join(
        broadcast_if_small(shared_buckets), "bucket", "left_semi"
    )
    buckets_by_node = shared_entries.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets")
    )
    candidates = buckets_by_node.join(
        nodes.select("node", "first.place", "size", "bitmap"), "node"
    )
    candidates = store(candidates, "sharing")
    candidate_keys = broadcast_if_small(candidates.select("place"))
    return (
        keyed_docs.select("place", "text")
        .join(candidate_keys, "place")
        .join(candidates, "place")
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. Each bucket's largest component skips probing."""
    joined = members.drop("rank").join(broadcast_if_small(components), "node", "left")
    ranked = joined.withColumn("rank", F.coalesce("component", "node")).drop(
        "component"
    )
    component_sizes = ranked.groupBy("bucket", "rank").count()
    unresolved_buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "rank")).rank.alias("main"),
        F.count("*").alias("components"),
    )
    unresolved_buckets = store(
        unresolved_buckets.filter("components > 1").drop("components"), "mixed-buckets"
    )
    is_probing = F.col("rank") != F.col("main")
    probe_cols = {
        "probing": is_probing,
        "rank": F.when(is_probing, F.col("rank")).otherwise(-1),
    }
    return (
        ranked.join(broadcast_if_small(unresolved_buckets), "bucket")
        .withColumns(probe_cols)
        .drop("main")
    )


def _find_oversized_buckets(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return buckets over `chunk_rows`, with member count (`crowd`) and min set size (`least`)."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.min("size").alias("least")
    )
    return bucket_stats.filter(F.col("crowd") > likeness.chunk_rows)


def _prune_oversized_buckets(
    members: DataFrame, candidate_nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Remove nodes from oversized buckets if they cannot match on common shingles alone.

    A large near-duplicate cluster shares buckets with many texts just below the threshold, each
    of which would have to be compared with the whole cluster. Instead, nodes that share a rare
    shingle are compared in a new, small bucket. The oversized bucket then only needs to cover
    pairs that share no rare shingle, so a node's rare shingle count bounds the size of its
    matches, as the position does in the positional filter.
    """
    threshold = bucket_search.exact_threshold(likeness.similarity)
    oversized_buckets = store(_find_oversized_buckets(members, likeness), "crowded")
    members_with_stats = members.join(
        broadcast_if_small(oversized_buckets), "bucket", "left"
    )
    oversized_members = store(
        members_with_stats.filter("crowd IS NOT NULL").dropDuplicates(["node"]),
        "crowding",
    )
    texts = candidate_nodes.join(
        broadcast_if_small(oversized_members.select("node")), "node", "left_semi"
    )
    rare_shingles = store(
        _find_rare_shingles(texts.select("node", "text"), likeness), "rare-shingles"
    )

    rare_bucket_members = (
        rare_shingles.filter("users > 1")
        .join(oversized_members.drop("bucket"), "node")
        .withColumn(
            "largest", bucket_search.max_match_size(threshold, F.col("position"))
        )
        .filter(
            F.col("largest") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
    )
    rare_counts = store(
        rare_shingles.groupBy("node").agg(F.sum("count").alias("count")), "rare-counts"
    )
    # The bound only holds in oversized buckets, since other buckets' members were not counted.
    size_bound = F.when(
        F.isnotnull("crowd"), bucket_search.max_match_size(threshold, F.col("count"))
    )
    retained_members = (
        members_with_stats.join(broadcast_if_small(rare_counts), "node", "left")
        .withColumn("largest", F.least("largest", size_bound))
        .filter("crowd IS NULL OR largest >= least")
    )
    return store(
        retained_members.select(members.columns).union(
            rare_bucket_members.select(members.columns)
        ),
        "open",
    )


def _find_rare_shingles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each `node`'s shingles that occur in fewer than `chunk_rows` of the given texts.

    Shingles that occur in exactly the same texts form one `bucket`, with their `count` and
    document frequency (`users`). `position` counts the node's preceding shingles, rarest first.
    """
    shingle_size = likeness.shingle

    def build_inverted_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(
                PackedWords(batch["text"], lower=True), shingle_size
            )
            shingles, counts = np.unique(shingle_sets.items, return_counts=True)
            node_ids = batch["node"].take(
                owners(shingle_sets.bounds)[np.argsort(shingle_sets.items)]
            )
            posting_lists = as_lists(node_ids, counts_to_bounds(counts))
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "nodes": posting_lists}
            )

    postings = texts.mapInArrow(build_inverted_index, "shingle long, nodes array<long>")
    doc_frequencies = postings.groupBy("shingle").agg(
        F.sum(F.size("nodes")).alias("uses")
    )
    common_shingles = store(
        doc_frequencies.filter(F.col("uses") >= likeness.chunk_rows).select("shingle"),
        "common",
    )
    rare_postings = postings.join(
        broadcast_if_small(common_shingles), "shingle", "left_anti"
    )
    merged_postings = F.sort_array(F.flatten(F.collect_list("nodes"))).alias("nodes")
    buckets = (
        rare_postings.groupBy("shingle").agg(merged_postings).groupBy("nodes").count()
    )
    entries = buckets.select(
        F.xxhash64("nodes").alias("bucket"),
        F.size("nodes").alias("users"),
        "count",
        F.explode("nodes").alias("node"),
    )
    frequency_window = Window.partitionBy("node").orderBy("users", "bucket")
    running_count = F.sum("count").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return entries.withColumn("position", running_count - F.col("count"))


def _pair_with_representative(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Pair each `node` in an oversized bucket with the bucket's representative, if they may match.

    The representative (`partner`) has many common shingles and few rare ones. Without this step,
    a duplicate that matches little besides the original would scan the whole bucket to find it.
    """
    oversized_buckets = store(
        _find_oversized_buckets(members, likeness).select("bucket"), "crowded"
    )
    oversized_members = members.join(broadcast_if_small(oversized_buckets), "bucket")
    representative = F.max(F.struct("largest", "node", "size", "rank")).alias("typical")
    representatives = store(
        oversized_members.groupBy("bucket").agg(representative), "typical"
    )
    pairs = oversized_members.join(
        broadcast_if_small(representatives), "bucket"
    ).filter(
        "rank != typical.rank AND size <= typical.largest AND typical.size <= largest"
    )
    return store(
        pairs.selectExpr("node", "typical.node AS partner").distinct(), "candidates"
    )


def _apply_length_filter(members: DataFrame) -> DataFrame:
    """Drop non-probing members that are too large to match any probing member of their bucket."""
    size_limits = (
        members.filter("probing").groupBy("bucket").agg(F.max("largest").alias("reach"))
    )
    members_with_limits = members.join(
        broadcast_if_small(store(size_limits, "reach")), "bucket"
    )
    return members_with_limits.filter("probing OR size <= reach").drop("reach")
