"""Deduplicate spans of consecutive sentences that occur more than once in the corpus.

Detection shuffles only hashes and offsets. Even a span in a third of all documents is aggregated
to its count and first occurrence within each task, with no pairwise comparison. Every table here
grows with the corpus, so none is broadcast; adaptive query execution splits skewed join keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.corpus import join_results, unique_column_name, store, with_row_key
from postpulse.llm.packed import (
    GOLDEN_GAMMA,
    PackedWords,
    owners,
    split_batches,
    range_sums,
    concat_ranges,
    mix64,
)

# Sentence terminators, punctuation that may follow them, and terminators needing no trailing space.
_STOPS = b".!?"
_CLOSERS = b"\"')]"
_WIDE_STOPS = "。！？"

_SPAN_SCHEMA = (
    "place struct<id: long, repeat: long>, start int, stop int, hash long, check int"
)
_CLEANED_SCHEMA = (
    "struct<text: string, removed: array<struct<start: long, stop: long>>>"
)


@dataclass(frozen=True)
class SpanConfig:
    """Size thresholds for the sentence spans to compare.

    Every window of `sentences` sentences is a span. One with fewer than `min_words` words could
    repeat by chance, so it is extended to that length, once forwards and once backwards. A window
    of fewer sentences also qualifies if it has at least `long_words` words.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from each `text` every sentence span that duplicates an earlier one.

    Adds `removed_spans`: the `start` and `stop` of each removed range, in code points of the
    original text. A sentence ends at a line break, period, question mark or exclamation mark. Spans
    match if their sentences have the same words; matching is case-sensitive and ignores whitespace.
    The earlier occurrence may be in the same document. Null text stays null, and among duplicate
    rows only the first keeps its spans.
    """
    if min(shape.sentences, shape.min_words, shape.long_words) < 1:
        raise ValueError("a span must have at least one sentence and one word")
    temp_col = unique_column_name(docs, "place")
    keyed = with_row_key(docs, temp_col)

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_spans(batch, shape) for batch in split_batches(batches))

    texts = keyed.select(F.col(temp_col).alias("place"), "text")
    duplicates = _find_duplicate_spans(
        store(texts.mapInArrow(hash_spans, _SPAN_SCHEMA), "spans")
    )
    cuts = F.sort_array(F.collect_list(F.array("start", "stop"))).alias("cuts")
    joined = join_results(
        keyed,
        temp_col,
        store(duplicates.groupBy("place").agg(cuts), "cuts"),
        narrow=False,
    )
    cleaned = joined.withColumn(
        temp_col, _remove_spans(F.col("text"), F.col(temp_col).cuts)
    )
    columns = {"text": F.col(temp_col).text, "removed_spans": F.col(temp_col).removed}
    return cleaned.withColumns(columns).drop(temp_col)


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return all but each span's first occurrence. Counting first avoids sorting unique spans."""
    duplicate_hashes = store(
        spans.groupBy("hash").count().filter("count > 1").drop("count"), "span-hashes"
    )
    candidates = store(spans.join(duplicate_hashes, "hash"), "repeated-spans")
    position = F.struct("place", "start")
    first_seen = store(
        candidates.groupBy("hash", "check").agg(F.min(position).alias("first")),
        "first-spans",
    )
    return candidates.join(first_seen, ["hash", "check"]).filter(
        position != F.col("first")
    )


def _extract_spans(batch: pa.RecordBatch, shape: SpanConfig) -> pa.RecordBatch:
    """Return each span's hashes and its byte range in the text, from first word to last."""
    texts = batch["text"]
    for terminator in _WIDE_STOPS:
        # The replacement is also three bytes, preserving offsets; the last counts as whitespace.
        texts = pc.replace_substring(texts, terminator, "..\v")
    words = PackedWords(texts)
    sentence_bounds = _find_sentence_bounds(words)
    doc_bounds = np.searchsorted(sentence_bounds, words.bounds)
    start, stop = _find_span_ranges(sentence_bounds, doc_bounds, shape)

    counts = stop - start
    sentence_hashes = _hash_sequences(words.hashes, np.diff(sentence_bounds))[
        concat_ranges(start, counts)
    ]
    doc_idx = owners(doc_bounds)[start]
    ends = words.ends[sentence_bounds[stop] - 1]
    ends += words.data[ends] == ord("\v")
    spans = {
        "place": batch["place"].take(doc_idx),
        "start": (words.starts[sentence_bounds[start]] - words.offsets[doc_idx]).astype(
            np.int32
        ),
        "stop": (ends - words.offsets[doc_idx]).astype(np.int32),
        "hash": _hash_sequences(sentence_hashes, counts).view(np.int64),
        "check": range_sums(
            words.hashes, sentence_bounds[start], sentence_bounds[stop]
        ).astype(np.int32),
    }
    return pa.record_batch(spans)


def _find_sentence_bounds(words: PackedWords) -> np.ndarray:
    """Return sentence boundaries as word indices. Sentences never cross document boundaries."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    closer_after_stop = np.isin(last_byte, list(_CLOSERS)) & np.isin(
        prev_byte, list(_STOPS)
    )
    is_boundary = np.append(True, np.isin(last_byte, list(_STOPS)) | closer_after_stop)
    is_boundary[np.searchsorted(words.starts, words.line_breaks())] = True
    return np.flatnonzero(is_boundary)


def _find_span_ranges(
    sentence_bounds: np.ndarray, doc_bounds: np.ndarray, shape: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's start (inclusive) and stop (exclusive) sentence indices."""
    sentence_idx = np.arange(len(sentence_bounds) - 1)
    doc_idx = owners(doc_bounds)
    min_stop = np.searchsorted(sentence_bounds, sentence_bounds[:-1] + shape.min_words)
    max_start = (
        np.searchsorted(
            sentence_bounds, sentence_bounds[1:] - shape.min_words, side="right"
        )
        - 1
    )
    candidates = [
        (sentence_idx, np.maximum(sentence_idx + shape.sentences, min_stop), 0),
        (
            np.minimum(sentence_idx + 1 - shape.sentences, max_start),
            sentence_idx + 1,
            0,
        ),
        *(
            (sentence_idx, sentence_idx + length, shape.long_words)
            for length in range(1, shape.sentences)
        ),
    ]
    packed = []
    for start, stop, min_words in candidates:
        within_doc = (start >= doc_bounds[doc_idx]) & (stop <= doc_bounds[doc_idx + 1])
        start, stop = start[within_doc], stop[within_doc]
        packed.append(
            (start << 32 | stop)[
                sentence_bounds[stop] - sentence_bounds[start] >= min_words
            ]
        )
    return np.divmod(np.unique(np.concatenate(packed)), 1 << 32)


def _hash_sequences(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each consecutive group of hashes, sized by `lengths`."""
    stops = np.cumsum(lengths)
    salted = mix64(hashes + concat_ranges(1, lengths).view(np.uint64) * GOLDEN_GAMMA)
    return range_sums(salted, stops - lengths, stops)


def _remove_spans(text: Column, cuts: Column) -> Column:
    span_type = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    @F.arrow_udf(_CLEANED_SCHEMA)
    def remove_spans_udf(texts: pa.Array, byte_ranges: pa.Array) -> pa.Array:
        affected = byte_ranges.is_valid()
        results = list(
            map(_remove_byte_ranges, texts.filter(affected), byte_ranges.drop_null())
        )
        cleaned_texts = pa.array([cleaned for cleaned, _ in results], texts.type)
        removed = pa.array([[], *(spans for _, spans in results)], pa.list_(span_type))
        mask = affected.to_numpy(False)
        fields = pc.replace_with_mask(texts, affected, cleaned_texts), removed.take(
            mask.cumsum() * mask
        )
        return pa.StructArray.from_arrays(fields, ["text", "removed"])

    return remove_spans_udf(text, cuts)


def _remove_byte_ranges(
    text: pa.StringScalar, cuts: pa.ListScalar
) -> tuple[str, list[tuple[int, int]]]:
    """Remove sorted byte ranges and their trailing whitespace without merging separate lines."""
    data = text.as_buffer().to_pybytes()
    merged: list[list[int]] = []
    for start, stop in cuts.as_py():
        if merged and not data[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    segments = []
    removed = []
    byte_offset = 0
    char_offset = 0
    for start, stop in merged:
        whitespace = (
            b" \t\n\v\f\r" if data[start - 1 : start] in (b"", b"\n") else b" \t"
        )
        while stop < len(data) and data[stop] in whitespace:
            stop += 1
        segments.append(data[byte_offset:start].decode())
        char_offset += len(segments[-1])
        removed.append((char_offset, char_offset + len(data[start:stop].decode())))
        byte_offset, char_offset = stop, removed[-1][1]
    return "".join(segments) + data[byte_offset:].decode(), removed
