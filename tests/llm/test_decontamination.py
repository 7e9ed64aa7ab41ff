"""Test suffix-array decontamination against a brute-force comparison of all position pairs."""

import random
from os.path import commonprefix

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm.decontamination import decontaminate, find_leaks
from postpulse.llm.packed import counts_to_bounds
from postpulse.llm.suffix_array import SuffixArray
from tests.llm.support import documents, lower, generate_text
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def compute_expected_leaks(text, items, window):
    def tokenize(raw_text):
        return regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    matches = []
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for start, item_start in np.ndindex(len(words), len(item_words)):
            length = len(commonprefix([words[start:], item_words[item_start:]]))
            if length >= min(window, len(item_words)):
                hit_positions.update(range(start, start + length))
                item_ids.update(() if item_id is None else [str(item_id)])
                matches.append((-length, start))
    return (
        len(words),
        sorted(hit_positions),
        sorted(item_ids),
        min(matches, default=None),
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=20), min_size=2, max_size=6))
def test_suffix_array_finds_all_substring_matches(sequences):
    pattern, *texts = sequences
    index = SuffixArray(
        np.array(sum(texts, []), np.uint64), counts_to_bounds(list(map(len, texts)))
    )
    actual = {
        (start, matches.length, *location)
        for matches in index.search(
            np.array(pattern, np.uint64), np.array([0, len(pattern)])
        )
        for start, low, high in zip(*matches[1:])
        for location in zip(*index.locate(np.arange(low, high)))
    }
    assert actual == {
        (start, length + 1, text_id, offset)
        for text_id, text in enumerate(texts)
        for start, offset in np.ndindex(len(pattern), len(text))
        for length in range(len(commonprefix([pattern[start:], text[offset:]])))
    }


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_leaks_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(3)

    def random_text(length):
        return "".join(rng.choice("aAbé") + rng.choice(" ,\n_") for _ in range(length))

    items = [
        (9, random_text(30)),
        (10, random_text(12)),
        (10, random_text(9)),
        (None, random_text(8)),
        (4, "É"),
    ]
    items += [(5, "b é b"), (6, None), (7, "..."), (8, "a " * 15)]
    texts = [
        *(random_text(rng.randrange(40)) for _ in range(60)),
        None,
        "",
        "É",
        "a " * 50,
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_dataframe(spark, items, BENCHMARK_SCHEMA),
        5,
        block_bytes,
    )
    assert leaks_df.count() == len(texts)
    for row in leaks_df.collect():
        longest = row.longest_match and (
            -row.longest_match.length,
            row.longest_match.doc_word,
        )
        assert (
            row.n_words,
            row.hit_words,
            row.item_ids,
            longest,
        ) == compute_expected_leaks(row.text, items, 5)


def test_locates_leak_and_removes_document_without_shuffle(spark):
    item_words = generate_text(1, 30).split()
    contaminated_text = (
        f"{generate_text(2, 4)} {', '.join(item_words[6:18])}! {generate_text(3, 5)}"
    )
    rows = [
        (1, contaminated_text),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18])),
    ]
    docs_df = make_dataframe(spark, rows, "doc_id long, text string").coalesce(1)
    benchmark_df = make_dataframe(spark, [(7, " ".join(item_words))], BENCHMARK_SCHEMA)
    assert find_leaks(docs_df, benchmark_df).first().longest_match == (12, 4, "7", 6)
    clean_df = decontaminate(docs_df, benchmark_df)
    assert collect_sorted_rows(clean_df) == rows[1:]
    assert "Exchange" not in get_physical_plan(clean_df)
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 3
