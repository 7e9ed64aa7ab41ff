"""Test sketch estimates against exact results on inputs that exceed sketch capacity."""

import math
from collections import Counter

import numpy as np
import pytest

from postpulse.analytics import sketches
from tests.support import at, make_dataframe, tokenize_text

_DIGITS_TO_LETTERS = str.maketrans("0123456789", "abcdefghij")


def test_quartile_ranks_are_within_one_percent(spark):
    rng = np.random.default_rng(5)
    values_by_day = {
        0: [0.25],
        1: [0.0] * 50 + [1.0],
        2: rng.uniform(-1, 1, 60_000).tolist(),
    }
    rows = [
        ("drask", at(days=day), value)
        for day, values in values_by_day.items()
        for value in values
    ]
    rows += [("drask", None, 1.0), ("drask", at(days=-400), 1.0)]
    scored_df = make_dataframe(
        spark, rows, "keyword string, timestamp timestamp, sentiment double"
    )
    estimates = sketches.approximate_quartiles(scored_df).orderBy("date").collect()
    for row, values in zip(estimates, map(sorted, values_by_day.values()), strict=True):
        assert row.messages == len(values)
        for quantile, estimate in zip([0.25, 0.5, 0.75], [row.q1, row.median, row.q3]):
            lower_index = max(math.floor((quantile - 0.01) * len(values)) - 1, 0)
            upper_index = min(
                math.ceil((quantile + 0.01) * len(values)), len(values) - 1
            )
            assert values[lower_index] <= estimate <= values[upper_index]


def test_merged_author_sketches_count_each_author_once(spark):
    authors_by_day = {
        -1: range(30_000),
        0: range(20_000, 50_000),
        1: [*range(3), *range(3)],
    }
    rows = [
        ("drask", at(days=day), f"u{n}")
        for day, authors in authors_by_day.items()
        for n in authors
    ]
    rows += [("drask", at(days=1), author) for author in (None, "None", "")] + [
        ("drask", None, "x")
    ]
    messages_df = make_dataframe(
        spark, rows, "keyword string, timestamp timestamp, author string"
    )
    estimates = sketches.estimate_distinct_authors(
        sketches.build_daily_author_sketches(messages_df)
    ).collect()
    exact_counts = {
        ("day", "2024-10-31"): (30_000, 30_000),
        ("day", "2024-11-01"): (30_000, 30_000),
        ("day", "2024-11-02"): (7, 4),
        ("month", "2024-10"): (30_000, 30_000),
        ("month", "2024-11"): (30_007, 30_004),
        ("all", "all"): (60_007, 50_001),
    }
    assert {
        (row.grain, row.period): (row.messages, row.authors) for row in estimates
    } == {
        period: (message_count, pytest.approx(author_count, rel=0.05))
        for period, (message_count, author_count) in exact_counts.items()
    }


def test_finds_frequent_words_in_long_tail_distribution(spark):
    ranks = np.random.default_rng(6).zipf(1.1, (30_000, 10))
    texts = [" ".join(map(str, row)).translate(_DIGITS_TO_LETTERS) for row in ranks]
    rows = [
        ("drask", title.upper(), body) for title, body in zip(texts[::2], texts[1::2])
    ]
    rows += [("drask", None, None), ("velmor", "", "123")]
    messages_df = make_dataframe(
        spark, rows, "keyword string, title string, selftext string"
    ).repartition(3)
    exact_counts = Counter(word for text in texts for word in tokenize_text(text))
    error_bound = exact_counts.total() / 1000
    estimates = {
        row.word: row for row in sketches.find_frequent_words(messages_df).collect()
    }
    assert {
        word for word, count in exact_counts.items() if count >= 2 * error_bound
    } <= estimates.keys()
    for word, row in estimates.items():
        assert (
            exact_counts[word] >= error_bound
            and abs(row.occurrences - exact_counts[word]) <= error_bound
        )
        assert (row.keyword, row.total_words) == ("drask", exact_counts.total())
