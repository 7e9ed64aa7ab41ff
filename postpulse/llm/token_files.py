"""Write a corpus as compressed token ids, and read it back.

A token directory holds two Parquet tables. `blocks` has one row per range-coded block of whole
documents, with their ids and lengths. `parts` stores each partition's start offset in the global
token stream; it is written last, so its presence marks the output as complete.
"""

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm.packed import as_binary, as_lists, counts_to_bounds, split_batches
from postpulse.llm.range_coder import decode_block, encode_block
from postpulse.llm.tokenizing import TextEncoder
from postpulse.operators.joins import broadcast_if_small

BLOCK_IDS = 3_000_000

_BLOCK_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
)
# Each row is megabytes of incompressible data, so check the page size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
}

# (document ids, token count per document, concatenated token ids)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each text's token ids plus `eos_id` to a new directory in ascending `doc_id` order.

    A null or empty text yields only `eos_id`. Null `doc_id`s sort last, and rows with duplicate
    `doc_id`s are all written, ordered by text. A block is flushed soon after reaching `block_ids`
    tokens, never mid-document. `tokenizer_path` is read only on the driver.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    alphabet_size = max(eos_id, *tokenizer.get_vocab().values()) + 1
    # Each Python worker reuses its copy of a broadcast across tasks, so cache the encoder there.
    cache = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in cache.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cache.value["encoder"] = TextEncoder(cache.value["definition"])
        encoded = (
            _encode(batch, cache.value["encoder"], eos_id)
            for batch in split_batches(batches, block_ids)
        )
        offset = 0
        for doc_ids, lengths, ids in _group_into_blocks(encoded, block_ids):
            list_offsets = np.array([0, len(lengths)])
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_ids": [len(ids)],
                    "doc_ids": as_lists(doc_ids, list_offsets),
                    "lengths": as_lists(lengths, list_offsets),
                    "block": [encode_block(ids, alphabet_size)],
                }
            )
            offset += len(ids)

    order = F.col("doc_id").asc_nulls_last()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Include a text prefix to spread a heavily duplicated id across partitions.
    partitioned = texts.repartitionByRange(order, F.substring("text", 1, 32))
    blocks = partitioned.sortWithinPartitions(order, "text").mapInArrow(
        encode, _BLOCK_SCHEMA
    )
    blocks = blocks.withColumn("part", F.spark_partition_id())
    blocks.write.options(**_WRITER_OPTIONS).parquet(f"{path}/blocks")

    partition_sizes = (
        _blocks(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    start_offset = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    partition_sizes.select("part", start_offset.alias("first")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, `start` in the global token stream, `n_tokens` and `ids`.

    `ids` includes the EOS token and is an array or, if `packed`, little-endian uint32 bytes. A
    corrupt block fails the job.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns):
                ids = decode_block(block.as_py())
                offsets = counts_to_bounds(lengths.values.to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": (as_binary if packed else as_lists)(
                            ids.view("<i4"), offsets
                        ),
                    }
                )

    partition_offsets = spark.read.schema("part int, first long").parquet(
        f"{path}/parts"
    )
    blocks = _blocks(spark, path).join(broadcast_if_small(partition_offsets), "part")
    start = (F.col("first") + F.col("offset")).alias("start")
    blocks_with_start = blocks.select(start, "doc_ids", "lengths", "block")
    ids_type = "binary" if packed else "array<int>"
    return blocks_with_start.mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _encode(batch: pa.RecordBatch, encoder: TextEncoder, eos_id: int) -> _EncodedBatch:
    ids, offsets = encoder.encode(batch["text"])
    return batch["doc_id"], np.diff(offsets) + 1, np.insert(ids, offsets[1:], eos_id)


def _group_into_blocks(
    encoded: Iterable[_EncodedBatch], block_ids: int
) -> Iterator[_EncodedBatch]:
    def concat_batches(batches: list[_EncodedBatch]) -> _EncodedBatch:
        doc_ids, lengths, ids = zip(*batches)
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    buffer: list[_EncodedBatch] = []
    for batch in encoded:
        buffer.append(batch)
        if sum(len(ids) for _, _, ids in buffer) >= block_ids:
            yield concat_batches(buffer)
            buffer = []
    if buffer:
        yield concat_batches(buffer)


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, part int").parquet(f"{path}/blocks")
