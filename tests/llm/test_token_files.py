"""Tests that token files round-trip the exact token IDs produced by tokenizing each full text."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm import queries
from postpulse.llm.range_coder import CorruptBlockError, decode_block, encode_block
from postpulse.llm.token_files import read_token_files, write_token_files
from postpulse.llm.tokenizing import TextEncoder
from tests.llm.support import documents, generate_text, get_tokenizer_path
from tests.support import collect_sorted_rows, get_sample_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's ΟΔΟΣ e\u0301 \u0301x İ 1234\u00a0no-break\u2028 <|endoftext|> 日本語 😀\x00",
    "x" * 5000,
    "abcdefgh abcdefgh1 abcdefghabcdefgh abcdefgh2",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def bits_per_id(ids, vocab_size):
    return 8 * len(encode_block(ids, vocab_size)) / len(ids)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.sampled_from([1, 2, 300, 2**19]),
    st.integers(0, 3000),
    st.floats(1.1, 4),
    st.integers(0),
)
def test_block_encoding_round_trips(vocab_size, length, skew, seed):
    ids = np.random.default_rng(seed).zipf(skew, length) % vocab_size
    assert decode_block(encode_block(ids, vocab_size)).tolist() == ids.tolist()


@pytest.mark.parametrize("usual", [0, 49_407])
def test_rare_token_after_long_constant_run_round_trips(usual):
    ids = np.full(200_000, usual)
    ids[[511, 512, 150_000, -1]] = 777
    assert np.array_equal(decode_block(encode_block(ids, 49_408)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(16, size=300_000), 50_000) < 4.5

    # Order 1: every second ID is determined by the previous ID.
    # Order 2: every third ID is determined by the previous two.
    first, second = rng.integers(64, size=(2, 150_000))
    assert bits_per_id(np.column_stack([first, 64 + first]).ravel(), 128) < 4.2
    second_order_ids = np.column_stack(
        [first, 64 + second, 128 + (first + second) % 64]
    ).ravel()
    assert bits_per_id(second_order_ids, 192) < 6


@pytest.mark.parametrize("place", [0, 9, 40, -1])
def test_decode_rejects_corrupt_block(place):
    # Flip one bit to simulate corruption.
    block = bytearray(encode_block(np.arange(1000), 1000))
    block[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block))


def test_encode_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="outside"):
        encode_block(np.array([5]), 5)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered_ids", [10, 10**6])
def test_cached_word_encoding_matches_full_text_tokenization(name, remembered_ids):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str(), remembered_ids)
    control_char_texts = ["u \x01 v\x01 \x01w"]
    for texts in (
        EDGE_CASE_TEXTS,
        [None],
        control_char_texts,
        [generate_text(1, 300), *EDGE_CASE_TEXTS, generate_text(1, 400)],
    ):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        actual = [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]
        assert actual == [get_token_ids(tokenizer, text) for text in texts]


def test_writes_all_rows_in_doc_id_order_across_blocks(spark, tokenizer, out):
    rows = [(-5, "first"), *((n, generate_text(n, 7 * n)) for n in range(60))]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, "a"),
        (200, "a"),
        (200, "b"),
        (None, "last"),
    ]
    write_token_files(
        documents(spark, rows[::-1]), out, get_tokenizer_path(), 2, block_ids=2000
    )
    actual = read_token_files(spark, out).orderBy("start").collect()
    assert [(r.doc_id, r.ids) for r in actual] == [
        (n, [*get_token_ids(tokenizer, t), 2]) for n, t in rows
    ]
    assert [r.start for r in actual] == np.cumsum([0, *(r.n_tokens for r in actual)])[
        :-1
    ].tolist()
    assert spark.read.parquet(f"{out}/blocks").count() > 10


def test_query_matches_tokenizer_on_sample_data(spark, tokenizer):
    data_dir = get_sample_data_dir("sf0.001")
    expected = []
    offset = 0
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*get_token_ids(tokenizer, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(queries.token_files(spark, data_dir)) == expected
