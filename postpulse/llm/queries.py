"""Predefined queries that run each operator with production settings on a data directory.

The input tables are `documents`, `benchmark` and `labels`. Each query returns a compact report
with one row per document or conversation, suitable for auditing and comparing runs.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.llm.chat import format_chats, masked_text, parse_turns
from postpulse.llm.corpus import read_table, store, text_or_empty
from postpulse.llm.decontamination import find_leaks
from postpulse.llm.line_dedup import remove_similar_lines
from postpulse.llm.mixing import MixConfig, sample_copy_counts, round_robin_weights
from postpulse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from postpulse.llm.quality_classifier import fit_quality_model, score_quality
from postpulse.llm.quality_rules import BASE_RULES, apply_rules
from postpulse.llm.sharding import assign_shards
from postpulse.llm.span_dedup import remove_repeated_spans
from postpulse.llm.token_files import read_token_files, write_token_files
from postpulse.storage.workspace import allocate_folder

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.3
MIX_CONFIG = MixConfig(round_robin_weights([3, 1, 2]), scale=1.5, max_repeats=2)

_BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CHAT_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
    loss_sha256 string, formatted_chars long"""


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files and read back each one's offset, length and checksum.

    The tokenizer is loaded from `tokenizer_dir` (default: the TOKENIZER_DIR environment variable).
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    output_dir = allocate_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer_path, EOS_TOKEN_ID
    )
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (_count("hit_words") > 0).alias("contaminated"),
        F.zeroifnull("longest_match.length").alias("longest_match"),
        F.col("longest_match.doc_word").alias("longest_match_at"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base metrics, whether it fails a base rule, and the cascade result."""
    evaluated = apply_rules(_read_documents(spark, data_dir), report=_BASE_MEASURES)
    metrics = {name: F.col(name) for name in _BASE_MEASURES}
    base_failed = F.greatest(*(rule.rejects(metrics) for rule in BASE_RULES))
    return evaluated.select(
        "doc_id", *_BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% similarity of their 3-word shingle sets."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(3, 0.85)
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot. `law` is "rows": row counts differ by at most one."""
    doc_metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return assign_shards(
        store(doc_metadata, "described"), NUM_SHARDS, key="text_hash"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, parse it back, and hash each conversation's turns and loss text."""
    turns = parse_turns(F.col("formatted"))
    parts = format_chats(events).select(
        "conv_id",
        "part",
        F.transform(
            turns, lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))
        ).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )
    schema = to_arrow_schema(StructType.fromDDL(_CHAT_DIGEST_SCHEMA))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_chat(*chat) for chat in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(digests, 1024)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    # SHA-256 is sequential, so a single task streams each conversation's parts in order.
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(compute_digests, _CHAT_DIGEST_SCHEMA)


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines at least 80% similar to an earlier line, and report the number removed."""
    cleaned = remove_similar_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", "n_lines", _count("removed_lines").alias("n_removed")
    )


def span_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans from each text, and report their count and total length."""
    cleaned = remove_repeated_spans(_read_documents(spark, data_dir))
    lengths = F.transform("removed_spans", lambda span: span.stop - span.start)
    removed_chars = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return cleaned.select(
        "doc_id",
        "text",
        _count("removed_spans").alias("n_removed"),
        removed_chars.alias("removed_chars"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document. Training excludes the `held_out` 20%."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        0
    )
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document under `MIX_CONFIG`, with its source's size and target."""
    sampled = sample_copy_counts(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("long")


def _digest_chat(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["loss"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
