"""Remove lines that are similar to an earlier line, using an exact set-similarity self-join.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With each line's tokens sorted by ascending frequency, two similar lines must share a prefix
token. Lines are therefore bucketed by prefix token only, and length, positional and bitmap
filters, none of which produce false negatives, leave few candidate pairs to verify.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm import bucket_search
from postpulse.llm.corpus import (
    join_results,
    let,
    unique_column_name,
    store,
    text_or_empty,
    with_row_key,
)
from postpulse.llm.packed import (
    PackedSets,
    PackedWords,
    as_binary,
    as_lists,
    counts_to_bounds,
    owners,
    split_batches,
    concat_ranges,
)
from postpulse.operators.joins import broadcast_if_small, fits_broadcast

COUNTER_BITS = 22

_COUNTER_SLICES = 256
_BITMAP_BITS = 128
# Frequency levels added each time a token's count doubles. Also the level of a token seen once.
_LEVELS_PER_DOUBLING = 5
_LEVEL_SHIFT = 56
_LINE_SCHEMA = """place struct<id: long, repeat: long>, line int, digest binary, size int,
    bitmap binary, prefix array<long>"""


def remove_similar_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    counter_bits: int = COUNTER_BITS,
    chunk_rows: int = bucket_search.CHUNK_ROWS,
) -> DataFrame:
    """Remove lines from `text` whose token set meets `similarity` with that of an earlier line.

    Adds `n_lines` (the line count before removal) and `removed_lines` (zero-based indices). Tokens
    are split on ASCII whitespace, with A-Z lowercased. The earlier line may be in the same
    document and may itself be removed. Lines without tokens are kept and null text stays null.
    Among duplicate rows, lines are removed from all but the first.

    Token frequencies are estimated over all documents with 2 ** `counter_bits` hashed counters
    (at least 256). More counters speed up a larger corpus. Neither `counter_bits` nor
    `chunk_rows` affects the result.
    """
    threshold = bucket_search.exact_threshold(similarity)
    key_col = unique_column_name(docs, "place")
    keyed_docs = with_row_key(docs, key_col)
    texts = keyed_docs.select(F.col(key_col).alias("place"), "text")
    signatures = _compute_line_signatures(
        texts, _estimate_token_frequency_levels(texts, counter_bits), threshold
    )
    lines = _with_node_ids(store(signatures, "lines"))
    distinct_lines, exact_duplicates = _split_exact_duplicates(lines)
    near_duplicates = _find_near_duplicate_nodes(
        distinct_lines, lines, texts, threshold, chunk_rows
    )
    duplicate_lines = lines.join(
        broadcast_if_small(exact_duplicates.union(near_duplicates)), "node", "left_semi"
    )
    by_document = duplicate_lines.groupBy("place")
    removals = store(
        by_document.agg(F.sort_array(F.collect_list("line")).alias("lines")), "removed"
    )

    removed_lines = F.coalesce(F.col(key_col).lines, F.array().cast("array<int>"))
    output_cols = {
        "text": F.when(F.size(removed_lines) > 0, _drop_lines(removed_lines)).otherwise(
            F.col("text")
        ),
        "n_lines": F.size(F.split(text_or_empty(), "\n")).cast("long"),
        "removed_lines": removed_lines,
    }
    return (
        join_results(keyed_docs, key_col, removals)
        .withColumns(output_cols)
        .drop(key_col)
    )


def _drop_lines(removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split("text", "\n"), join_remaining_lines)


def _estimate_token_frequency_levels(texts: DataFrame, counter_bits: int) -> np.ndarray:
    """Return one byte per hashed counter, holding the log-scaled frequency of its tokens."""
    num_counters = 1 << counter_bits

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.uint32)
        for batch in split_batches(batches):
            hashes = PackedWords(batch["text"], lower=True).hashes
            np.add.at(counts, (hashes & num_counters - 1).view(np.int64), np.uint32(1))
        slices = counts.reshape(_COUNTER_SLICES, -1)
        nonempty_ids = np.flatnonzero(slices.any(axis=1))
        yield pa.record_batch(
            {"slice": nonempty_ids, "counts": as_binary(slices[nonempty_ids])}
        )

    def merge_counts_to_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                slice_counts = np.frombuffer(counts.as_buffer(), np.uint32).astype(
                    np.int64
                )
                totals[slice_id] = totals.get(slice_id, 0) + slice_counts
        for slice_id, total in totals.items():
            levels = (_LEVELS_PER_DOUBLING * np.log2(1 + total)).astype(np.uint8)
            yield pa.record_batch({"slice": [slice_id], "levels": [levels.tobytes()]})

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "slice long, counts binary"
    )
    slice_levels = partial_counts.repartition("slice").mapInArrow(
        merge_counts_to_levels, "slice long, levels binary"
    )
    levels = np.zeros((_COUNTER_SLICES, num_counters // _COUNTER_SLICES), np.uint8)
    for slice_id, level_bytes in store(slice_levels, "token-levels").collect():
        levels[slice_id] = np.frombuffer(level_bytes, np.uint8)
    return levels.ravel()


def _compute_line_signatures(
    texts: DataFrame, levels: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Return the digest, size, bitmap and rarest-token prefix of each line that has tokens."""
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(levels)
    numerator, denominator = threshold.as_integer_ratio()

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = PackedWords(batch["text"], lower=True)
            line_breaks = words.line_breaks()
            token_levels = broadcast_levels.value.take(
                (words.hashes & len(broadcast_levels.value) - 1).view(np.int64)
            )
            # Put the frequency level in the top byte so that rare tokens sort first.
            tokens = (
                token_levels.astype(np.uint64) << _LEVEL_SHIFT
                | words.hashes >> 64 - _LEVEL_SHIFT
            )
            token_sets = PackedSets(
                tokens, np.append(0, np.searchsorted(words.starts, line_breaks))
            )
            prefix_lengths = np.minimum(
                token_sets.sizes * (denominator - numerator) // denominator + 1,
                token_sets.sizes,
            )
            prefixes = token_sets.items[
                concat_ranges(token_sets.bounds[:-1], prefix_lengths)
            ].view(np.int64)
            line_bounds = np.searchsorted(line_breaks, words.offsets)
            signatures = {
                "place": batch["place"].take(owners(line_bounds)),
                "line": concat_ranges(0, np.diff(line_bounds)).astype(np.int32),
                "digest": token_sets.digests(),
                "size": token_sets.sizes.astype(np.int32),
                "bitmap": token_sets.bitmaps(_BITMAP_BITS),
                "prefix": as_lists(prefixes, counts_to_bounds(prefix_lengths)),
            }
            yield pa.record_batch(signatures).filter(pa.array(token_sets.sizes > 0))

    return texts.mapInArrow(compute_signatures, _LINE_SCHEMA)


def _with_node_ids(lines: DataFrame) -> DataFrame:
    """Add `node`, an ID that increases in line order.

    The ID packs the row key and line number. Falls back to a sort only if that would overflow.
    """
    range_aggs = (
        F.min("place.id"),
        F.max("place.id"),
        F.max("place.repeat"),
        F.max("line"),
    )
    min_id, max_id, max_repeat, max_line = (
        n or 0 for n in lines.select(*range_aggs).first()
    )
    if (max_id - min_id + 1) * (max_repeat + 1) * (max_line + 1) < 2**63:
        row_index = (F.col("place.id") - min_id) * (max_repeat + 1) + F.col(
            "place.repeat"
        )
        return lines.withColumn("node", row_index * (max_line + 1) + F.col("line"))
    sorted_lines = lines.orderBy("place.id", "place.repeat", "line")
    return store(
        sorted_lines.withColumn("node", F.monotonically_increasing_id()),
        "ordered-lines",
    )


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first line of each distinct token set, and the `node` IDs of the duplicates."""
    digest_stats = lines.groupBy("digest").agg(
        F.min("node").alias("first"), F.count("*").alias("lines")
    )
    duplicate_digests = broadcast_if_small(
        store(digest_stats.filter("lines > 1").drop("lines"), "repeated-lines")
    )
    duplicates = store(
        lines.join(duplicate_digests, "digest").filter("node > first").select("node"),
        "copies",
    )
    if fits_broadcast(duplicates):
        return lines.join(F.broadcast(duplicates), "node", "left_anti"), duplicates
    return (
        store(lines.join(duplicates, "node", "left_anti"), "distinct-lines"),
        duplicates,
    )


def _find_near_duplicate_nodes(
    nodes: DataFrame,
    lines: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    chunk_rows: int,
) -> DataFrame:
    """Return the IDs of the distinct `nodes` that are similar to a node with a lower ID."""
    entries = nodes.select(
        "node", "size", "bitmap", F.posexplode("prefix").alias("at", "bucket")
    )
    max_match_size = bucket_search.max_match_size(threshold, F.col("at"))
    may_be_shared = F.shiftrightunsigned("bucket", _LEVEL_SHIFT) > _LEVELS_PER_DOUBLING
    entries = (
        entries.filter(may_be_shared).withColumn("largest", max_match_size).drop("at")
    )
    members = entries.withColumn("probing", F.lit(True))
    matches = []
    for budget in bucket_search.iter_search_budgets():
        candidates = bucket_search.find_candidates(
            members, threshold, budget, chunk_rows
        )
        line_texts = _lookup_line_texts(candidates.pairs, lines, texts)
        verified_pairs = bucket_search.verify_pairs(
            candidates.pairs, line_texts, 1, threshold
        )
        matches.append(store(verified_pairs.select("node"), "similar-lines"))
        unresolved = candidates.unfinished.join(
            broadcast_if_small(matches[-1]), "node", "left_anti"
        )
        unresolved = store(
            unresolved.withColumn("probing", F.lit(True)), "unsettled-lines"
        )
        if not unresolved.count():
            return reduce(DataFrame.union, matches)
        unresolved_buckets = store(
            unresolved.select("bucket").distinct(), "open-buckets"
        )
        entries = store(
            entries.join(broadcast_if_small(unresolved_buckets), "bucket"),
            "open-entries",
        )
        members = entries.join(
            broadcast_if_small(unresolved), ["bucket", "node"], "left"
        )
        members = members.fillna(False, ["probing"])


def _lookup_line_texts(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the `text` of each `node` in `pairs`, splitting each document only once."""
    paired_nodes = store(
        pairs.select(F.explode(F.array("node", "partner")).alias("node")), "paired"
    )
    paired_lines = lines.join(broadcast_if_small(paired_nodes), "node", "left_semi")
    lines_by_doc = paired_lines.groupBy("place").agg(
        F.collect_list(F.struct("node", "line")).alias("wanted")
    )

    def extract_lines(doc_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: F.struct(entry.node, doc_lines[entry.line])
        )

    joined = texts.join(
        broadcast_if_small(store(lines_by_doc, "wanted-lines")), "place"
    )
    line_texts = joined.select(
        F.inline(let(F.split("text", "\n"), extract_lines))
    ).toDF("node", "text")
    return store(line_texts, "line-texts")
