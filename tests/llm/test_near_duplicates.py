"""Tests for similarity sketches and near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from postpulse.llm import bucket_search
from postpulse.llm.near_duplicates import (
    SimilarityConfig,
    _prune_oversized_buckets,
    drop_near_duplicates,
    find_near_duplicates,
)
from postpulse.llm.packed import PackedSets, counts_to_bounds, mix64
from postpulse.llm.similarity_sketch import EMPTY_BIN, choose_rows_per_band, sketch
from tests.llm.support import (
    meets_jaccard_threshold,
    documents,
    mutate_words,
    generate_words,
    build_shingles,
    generate_text,
)
from tests.support import make_dataframe, collect_sorted_rows


def build_sets(*members):
    items = mix64(np.concatenate(members).astype(np.uint64))
    return PackedSets(items, counts_to_bounds(list(map(len, members))))


def compute_expected_groups(texts, shingle_size, threshold_pct):
    shingles = [build_shingles(text, shingle_size) for text in texts]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if group_ids[i] != group_ids[j] and meets_jaccard_threshold(
            shingles[i], shingles[j], threshold_pct
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    ]


def test_sketch_fills_all_bins_for_non_empty_sets():
    sketches = sketch(build_sets([7], [], [1, 2, 3], range(5000)), 192)
    assert (sketches == EMPTY_BIN).sum(axis=1).tolist() == [0, 192, 0, 0]


def test_union_sketch_equals_elementwise_minimum():
    left, right, union = sketch(build_sets(range(3), range(3, 400), range(400)), 64)
    assert np.array_equal(np.minimum(left, right), union)


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_jaccard_estimate_is_at_least_as_precise_as_minhash(size):
    starts = [
        start + shift
        for start in range(0, 600 * size, 2 * size)
        for shift in (0, size // 4)
    ]
    sketches = sketch(
        build_sets(*(range(start, start + size) for start in starts)), 128
    )
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.std() <= 1.1 * (0.6 * 0.4 / 128) ** 0.5


def test_chooses_max_rows_per_band_within_false_negative_rate():
    assert [
        choose_rows_per_band(similarity, 32, 1e-6) for similarity in (0.8, 0.85)
    ] == [4, 6]
    with pytest.raises(ValueError, match="too few"):
        choose_rows_per_band(0.1, 4, 1e-6)


@pytest.mark.parametrize("chunk_rows", [8, 512])
def test_groups_match_brute_force_including_oversized_buckets(spark, chunk_rows):
    base_words = generate_words(1, 120)
    long_words = generate_words(2, 300)
    near_threshold = [
        mutate_words(base_words, 1 + seed % 6, seed) for seed in range(150)
    ]
    sliding_windows = [long_words[start : start + 100] for start in range(0, 200, 5)]
    # 17 of 20 shared shingles is exactly the 85% threshold; 16 of 19 is just below it.
    boundary_cases = [
        generate_words(3, 22),
        generate_words(3, 19),
        generate_words(4, 21),
        generate_words(4, 18),
    ]
    texts = [
        *map(" ".join, near_threshold + sliding_windows + boundary_cases),
        *[generate_text(5, 30)] * 100,
    ]
    texts += [None, None, "", " ", "One two", "one\tTWO", "two one", "É", "é"]
    groups_df = find_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(3, 0.85, chunk_rows=chunk_rows),
    )
    assert collect_sorted_rows(groups_df) == compute_expected_groups(texts, 3, 85)


def test_node_pruned_from_oversized_bucket_remains_in_other_buckets(spark):
    common_text = generate_text(1, 100)
    outlier_text = generate_text(2, 100)
    texts_df = make_dataframe(
        spark,
        enumerate([common_text, common_text, outlier_text, outlier_text]),
        "node long, text string",
    )
    memberships = [(7, 0), (7, 1), (7, 2), (8, 2), (8, 3)]
    schema = "bucket long, node long, size long, largest long"
    members_df = make_dataframe(
        spark, [(*pair, 96, 120) for pair in memberships], schema
    )
    pruned_df = _prune_oversized_buckets(
        members_df, texts_df, SimilarityConfig(chunk_rows=2)
    )
    assert collect_sorted_rows(pruned_df) == [
        (*pair, 96, 120) for pair in memberships if pair != (7, 2)
    ]


def test_large_near_duplicate_cluster_avoids_redundant_search(spark, monkeypatch):
    # Synthetic variants of one text. Each edit appears in several, so few shingles are unique.
    base_words = generate_words(1, 150)
    rng = random.Random(1)
    edits = [(rng.randrange(150), word) for word in generate_words(2, 900)]
    edit_maps = [dict(rng.sample(edits, 1 + i % 5)) for i in range(900)]
    texts = [
        " ".join(edit_map.get(*indexed_word) for indexed_word in enumerate(base_words))
        for edit_map in [*edit_maps, {}]
    ]
    original_deal_tiles = bucket_search._deal_tiles
    tile_counts = []

    def record_tile_count(*args):
        tiles_df = original_deal_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(bucket_search, "_deal_tiles", record_tile_count)
    groups_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(groups_df) == compute_expected_groups(texts, 5, 80)
    assert sum(tile_counts[1:]) < tile_counts[0]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_a),
        (9, f"{text_a} more"),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, [*rows, (7, ""), (8, "")]))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, text_c),
        *sorted([(5, text_a), (5, text_b)]),
        (7, ""),
        (8, ""),
    ]
