"""Find benchmark text in training documents with suffix arrays, and remove those documents.

Each task builds a suffix array per shard of its documents and binary-searches it for every suffix
of the benchmark. The corpus is not shuffled, and the cost of searching for a passage is
independent of how often it occurs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.corpus import unique_column_name, store
from postpulse.llm.packed import (
    PackedWords,
    as_lists,
    not_punctuation,
    owners,
    split_batches,
    concat_ranges,
)
from postpulse.llm.suffix_array import Matches, SuffixArray
from postpulse.operators.joins import broadcast_if_small

WINDOW = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

_MATCH_SCHEMA = """struct<n_words: long, hit_words: array<long>, item_ids: array<string>,
    longest: struct<length: long, doc_word: long, item_id: string, item_word: long>>"""
_BYTES_PER_ITEM = 64

# One benchmark block: item ids, concatenated word hashes, and item boundary offsets.
_PackedItems = tuple[pa.Array, np.ndarray, np.ndarray]


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop documents with a benchmark leak (see `find_leaks`) and return the rest unchanged."""
    result_col = unique_column_name(docs, "findings")
    with_matches = _with_benchmark_matches(
        docs, result_col, benchmark, window, BLOCK_BYTES
    )
    return with_matches.filter(
        F.size(F.flatten(F.col(result_col).hit_words)) == 0
    ).drop(result_col)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its exact matches against a benchmark of `item_id` and `text`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A leak is
    `window` consecutive words of an item, or all words of a shorter item. Word positions are
    zero-based. The added columns are:

    - `n_words`: the word count. Null or empty documents and items have no words and never match.
    - `hit_words`: the positions of the words inside any leak.
    - `item_ids`: the ids of the leaked items, as sorted strings. Rows that share an id are listed
      once; items with a null id produce hits but are not listed.
    - `longest_match`: the `length`, `doc_word`, `item_id` and `item_word` of the longest leak, or
      null if there is none. Ties go to the earliest match in the document.

    The benchmark is broadcast in blocks of `block_bytes`, with one corpus scan per block.
    """
    result_col = unique_column_name(docs, "findings")
    results = F.col(result_col)
    keyed_matches = F.transform(
        F.array_compact(results.longest),
        lambda match: F.struct(-match.length, match.alias("match")),
    )
    merged = {
        "n_words": results[0].n_words,
        "hit_words": F.sort_array(F.array_distinct(F.flatten(results.hit_words))),
        "item_ids": F.sort_array(F.array_distinct(F.flatten(results.item_ids))),
        "longest_match": F.array_min(keyed_matches).match,
    }
    return (
        _with_benchmark_matches(docs, result_col, benchmark, window, block_bytes)
        .withColumns(merged)
        .drop(result_col)
    )


def _with_benchmark_matches(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add an array of match results: one for the first block, then one per later block with hits."""
    if window < 1:
        raise ValueError("window must be at least 1")
    search_exprs = (
        _search_benchmark(docs.sparkSession, b, window)
        for b in _blocks(benchmark, block_bytes)
    )
    first_result = F.array(next(search_exprs))
    digest_col = unique_column_name(docs, "digest")
    text_digest = F.sha2("text", 256)
    block_hits = []
    for search_expr in search_exprs:
        results = docs.select(
            text_digest.alias(digest_col), search_expr.alias(result_col)
        )
        hits = results.filter(F.size(F.col(result_col).hit_words) > 0).dropDuplicates(
            [digest_col]
        )
        block_hits.append(store(hits, "leaks"))
    if not block_hits:
        return docs.withColumn(result_col, first_result)
    by_digest = (
        reduce(DataFrame.union, block_hits)
        .groupBy(digest_col)
        .agg(F.collect_list(result_col).alias(result_col))
    )
    by_digest = broadcast_if_small(store(by_digest, "leaks"))
    joined = docs.join(by_digest, text_digest == F.col(digest_col), "left").drop(
        digest_col
    )
    return joined.withColumn(
        result_col, F.concat(first_result, F.coalesce(result_col, F.array()))
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_PackedItems]:
    """Yield the benchmark as one or more blocks, holding only one in memory at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text IS NOT NULL"
    )
    block, size_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if size_bytes >= block_bytes:
            yield _pack_items(block)
            block, size_bytes = [], 0
        block.append((item_id, text))
        size_bytes += len(f"{item_id}{text}".encode()) + _BYTES_PER_ITEM
    yield _pack_items(block)


def _pack_items(block: list[tuple[str | None, str]]) -> _PackedItems:
    block = sorted(block, key=lambda item: (item[0] is not None, item))
    words = _tokenize(pa.array([text for _, text in block], pa.string()))
    return (
        pa.array([item_id for item_id, _ in block], pa.string()),
        words.hashes,
        words.bounds,
    )


def _tokenize(texts: pa.Array) -> PackedWords:
    return PackedWords(texts, lower=True, in_word=not_punctuation)


def _search_benchmark(spark: SparkSession, items: _PackedItems, window: int) -> Column:
    broadcast_items = spark.sparkContext.broadcast(items)

    @F.arrow_udf(_MATCH_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches, SHARD_BYTES):
            yield _ShardMatcher(texts, broadcast_items.value, window).findings()

    # Mark the UDF nondeterministic so predicate pushdown does not evaluate it a second time.
    return search.asNondeterministic()("text")


class _ShardMatcher:
    """Matches one shard against a benchmark block, keeping the longest leak per suffix array row."""

    def __init__(self, texts: pa.Array, items: _PackedItems, window: int):
        self._item_ids, item_words, self._item_bounds = items
        self._item_of = owners(self._item_bounds)
        words = _tokenize(texts)
        self._bounds = words.bounds
        self._index = SuffixArray(words.hashes, words.bounds)
        self._lengths, self._sources = np.zeros((2, len(self._index)), np.int64)
        self._leaked = [np.zeros(0, np.int64)]
        min_lengths = np.minimum(np.diff(self._item_bounds), window)[self._item_of]
        for length, starts, low, high in self._index.search(
            item_words, self._item_bounds
        ):
            if (is_leak := min_lengths[starts] <= length).any():
                self._note_lengths(
                    Matches(length, starts[is_leak], low[is_leak], high[is_leak])
                )
            if (is_new := min_lengths[starts] == length).any():
                self._note_items(
                    Matches(length, starts[is_new], low[is_new], high[is_new])
                )

    def findings(self) -> pa.Array:
        """Return one match result struct per document."""
        rows = np.flatnonzero(self._lengths)
        doc_idx, word_offsets = self._index.locate(rows)
        columns = {
            "n_words": np.diff(self._bounds),
            "hit_words": self._hit_words(self._bounds[doc_idx] + word_offsets, rows),
            "item_ids": self._leaked_items(),
            "longest": self._longest(doc_idx, word_offsets, rows),
        }
        return pa.record_batch(columns).to_struct_array()

    def _note_lengths(self, leaks: Matches) -> None:
        # Identical passages map to the same suffix array range, so process each range only once.
        low, first_idx = np.unique(leaks.low, return_index=True)
        counts = leaks.high[first_idx] - low
        rows = concat_ranges(low, counts)
        self._lengths[rows], self._sources[rows] = leaks.length, leaks.starts[
            first_idx
        ].repeat(counts)

    def _note_items(self, leaks: Matches) -> None:
        item_idx = self._item_of[leaks.starts]
        _, first_idx = np.unique(leaks.low << 32 | item_idx, return_index=True)
        counts = (leaks.high - leaks.low)[first_idx]
        doc_idx, _ = self._index.locate(concat_ranges(leaks.low[first_idx], counts))
        self._leaked.append(
            np.unique(doc_idx << 32 | item_idx[first_idx].repeat(counts))
        )

    def _hit_words(self, starts: np.ndarray, rows: np.ndarray) -> pa.Array:
        ends = np.zeros(self._bounds[-1], np.int64)
        ends[starts] = starts + self._lengths[rows]
        hits = np.flatnonzero(np.maximum.accumulate(ends) > np.arange(len(ends)))
        bounds = np.searchsorted(hits, self._bounds)
        return as_lists(hits - self._bounds[owners(bounds)], bounds)

    def _leaked_items(self) -> pa.Array:
        doc_idx, item_idx = np.divmod(np.unique(np.concatenate(self._leaked)), 1 << 32)
        ids = self._item_ids.take(item_idx)
        valid_doc_idx = doc_idx[ids.is_valid().to_numpy(False)]
        return as_lists(
            ids.drop_null(),
            np.searchsorted(valid_doc_idx, np.arange(len(self._bounds))),
        )

    def _longest(
        self, doc_idx: np.ndarray, word_offsets: np.ndarray, rows: np.ndarray
    ) -> pa.Array:
        order = np.lexsort((word_offsets, -self._lengths[rows], doc_idx))
        matched_docs, first_idx = np.unique(doc_idx[order], return_index=True)
        longest_idx = order[first_idx]
        source_offsets = self._sources[rows[longest_idx]]
        item_idx = self._item_of[source_offsets]
        matches = {
            "length": self._lengths[rows[longest_idx]],
            "doc_word": word_offsets[longest_idx],
            "item_id": self._item_ids.take(item_idx),
            "item_word": source_offsets - self._item_bounds[item_idx],
        }
        match_idx = np.full(len(self._bounds) - 1, -1)
        match_idx[matched_docs] = np.arange(len(matched_docs))
        return (
            pa.record_batch(matches)
            .to_struct_array()
            .take(pa.array(match_idx, mask=match_idx < 0))
        )
