"""Check catalog queries with bounded results against brute force on the edge-case dataset."""

from collections import Counter
from datetime import datetime, time, timedelta

import pytest

from postpulse.plans import estimates, maintenance, scoring, totals
from postpulse.plans.expected import prepend_definitions
from tests.odd_forum import write_edge_case_forum
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    tokenize_text,
)


@pytest.fixture(scope="module")
def forum(spark, tmp_path_factory):
    return write_edge_case_forum(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def messages(forum):
    """Return the post messages in arrival order, decoded and scored with DuckDB."""
    with connect_duckdb(forum) as conn:
        scored = conn.sql(prepend_definitions("FROM scored")).order(
            "appended_at, message_id"
        )
        return [dict(zip(scored.columns, row)) for row in scored.fetchall()]


def test_closed_daily_windows_count_at_least_on_time_messages(spark, forum, messages):
    watermark_delay = timedelta(days=7)
    max_event_time = datetime.min
    on_time_counts = Counter()
    total_counts = Counter()
    for message in (message for message in messages if message["timestamp"]):
        key = message["keyword"], message["date"]
        total_counts[key] += 1
        on_time_counts[key] += max_event_time < message["timestamp"] + watermark_delay
        max_event_time = max(max_event_time, message["timestamp"])
    cutoff = max_event_time - watermark_delay - timedelta(days=1)
    closed = {key for key in total_counts if datetime.combine(key[1], time()) <= cutoff}
    rows = totals.stream_closed_daily_windows(spark, forum).collect()
    actual = {(row.keyword, row.date): row.number_of_posts for row in rows}
    assert len(actual) == len(rows) and actual.keys() <= closed
    assert all(
        on_time_counts[key] <= actual.get(key, 0) <= total_counts[key] for key in closed
    )


def test_progress_metrics_count_every_message(spark, forum, messages):
    batches = scoring.stream_progress_metrics(spark, forum).collect()
    assert sorted(batch.batch_id for batch in batches) == [0, 1, 2]
    assert sum(batch.input_rows for batch in batches) == len(messages)
    malformed_count = sum(message["body"] is None for message in messages)
    assert sum(batch.broken_payloads for batch in batches) == malformed_count


def test_compaction_preserves_every_message(spark, forum, messages):
    partitions = {}
    for message in messages:
        partitions.setdefault((message["community"], message["keyword"]), []).append(
            message
        )
    expected = [
        (
            *partition_key,
            len(rows),
            len({row["id"] for row in rows} - {None}),
            sum(row["num_comments"] or 0 for row in rows),
            sum(row["sentiment"] for row in rows),
        )
        for partition_key, rows in partitions.items()
    ]
    summary = maintenance.compact_scored_table(spark, forum).collect()
    assert_same_rows([row[:6] for row in summary], expected)
    assert all(1 == row.files_after < row.files_before for row in summary)


def test_sketches_are_exact_below_capacity(spark, forum, messages):
    word_counts = Counter(
        (message["keyword"], word)
        for message in messages
        for word in tokenize_text(message["title"]) + tokenize_text(message["selftext"])
    )
    frequent_words = estimates.approx_frequent_words(spark, forum).collect()
    assert {
        (row.keyword, row.word): row.occurrences for row in frequent_words
    } == word_counts

    pairs = {
        (message["keyword"], message["author"])
        for message in messages
        if message["date"]
    }
    author_counts = Counter(
        keyword for keyword, author in pairs if author not in (None, "None")
    )
    overall = estimates.approx_distinct_authors(spark, forum).filter("grain = 'all'")
    assert collect_sorted_rows(overall, "keyword", "authors") == sorted(
        author_counts.items()
    )
