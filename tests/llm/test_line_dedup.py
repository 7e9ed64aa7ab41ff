"""Test the line deduplication similarity join against a brute-force pairwise comparison."""

import random

import pytest

from postpulse.llm.line_dedup import remove_similar_lines
from tests.llm.support import (
    meets_jaccard_threshold,
    documents,
    mutate_words,
    generate_words,
    build_shingles,
)
from tests.support import collect_sorted_rows


def compute_expected_line_dedup(texts, percent):
    seen_token_sets, result = [], []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = (text or "").split("\n"), []
        for i, line in enumerate(lines):
            tokens = build_shingles(line, 1)
            if any(
                meets_jaccard_threshold(tokens, other, percent)
                for other in seen_token_sets
            ):
                removed_indices.append(i)
            seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, text and deduped_text, len(lines), removed_indices))
    return result


@pytest.mark.parametrize(
    "percent, chunk_rows", [(80, 2048), (80, 8), (55, 64), (100, 2048)]
)
def test_removed_lines_match_brute_force(spark, percent, chunk_rows):
    rng = random.Random(percent)
    vocabulary = generate_words(1, 25)
    template = generate_words(2, 30)
    lines = [rng.sample(vocabulary, rng.randrange(13)) for _ in range(500)]
    lines += [mutate_words(template, rng.randrange(7), seed) for seed in range(200)]
    # These long lines saturate the bitmap filter, so only exact verification can distinguish them.
    lines += [
        mutate_words(generate_words(3, 500), 20 + 3 * seed, seed) for seed in range(20)
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 6])) for i in range(0, len(lines), 6)
    ]
    texts += [None, "", "\n \n"]
    docs_df = documents(spark, enumerate(texts))
    deduped_df = remove_similar_lines(
        docs_df, percent / 100, counter_bits=10, chunk_rows=chunk_rows
    )
    assert collect_sorted_rows(deduped_df) == compute_expected_line_dedup(
        texts, percent
    )


def test_handles_ties_matches_with_removed_lines_and_duplicate_rows(spark):
    rows = [
        (1, "a b c d\n\nD C B A e\nb c d e\nb c d x y"),
        (2, "p q\nr"),
        (2, "p q\nr"),
        (None, "r\ns"),
    ]
    assert collect_sorted_rows(remove_similar_lines(documents(spark, rows))) == [
        (None, "s", 2, [0]),
        (1, "a b c d\n\nb c d x y", 5, [2, 3]),
        (2, "", 2, [0, 1]),
        (2, "p q\nr", 2, []),
    ]
