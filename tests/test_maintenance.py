"""Tests for the reporting and table maintenance jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postpulse.analytics.log_health import throughput_lines
from postpulse.jobs import backfill, compaction, merging, quarantine, reporting
from postpulse.jobs.refresh import IncrementalReport
from postpulse.operators.scoring import score_messages
from postpulse.schemas import LISTING_SCHEMA, MESSAGE_SCHEMA
from postpulse.storage.scored import ScoredTable
from postpulse.streaming.scoring import recover, start_scoring
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests.support import (
    at,
    get_parquet_mtimes,
    make_dataframe,
    make_listing,
    message,
    collect_sorted_rows,
)


def post(
    day: str, title: str = "good", topic: str = "posts_drask_Town", **members
) -> dict:
    return message(
        {"id": "a", "title": title, "timestamp": f"{day} 00:00:00", **members}, topic
    )


@pytest.fixture
def messages(spark):
    return lambda *rows: make_dataframe(spark, rows, MESSAGE_SCHEMA)


def test_daily_report_is_filtered_and_sorted_by_date(spark, messages, lexicon, out):
    days = ["2024-03-02", "2024-01-01", "2024-11-05", "2024-01-02"]
    other_topic_posts = [
        post("2024-06-01", topic=name)
        for name in ("posts_drask_town", "posts_velmor_Town")
    ]
    table = ScoredTable(spark, f"{out}_scored")
    table.create(
        score_messages(messages(*map(post, days), *other_topic_posts), lexicon)
    )
    reporting.write_daily_report(table, out, community="Town", keyword="drask")
    parts = (pq.read_table(path) for path in sorted(get_parquet_mtimes(Path(out))))
    written_dates = [str(day) for part in parts for day in part["date"]]
    assert written_dates == ["2024-01-02", "2024-03-02", "2024-11-05"]


def test_quarantine_preserves_raw_bytes_and_offsets_of_rejected_messages(
    spark, messages, out
):
    # These invalid payloads are synthetic.
    invalid_messages = {
        "bad_timestamp": post("2024-02-30"),
        "empty": message(b""),
        "malformed": message(b"\xfe{", msg_key=b"\xff"),
        "no_id": message({}),
        "no_title": message({"id": "a"}),
    }
    table = quarantine.quarantine_table(spark, out)
    quarantine.quarantine(
        messages(post("2024-11-01", " ", score="x"), *invalid_messages.values()), table
    )
    preserved_columns = ("offset_no", "appended_at", "msg_key", "msg_value")
    expected = [
        (reason, *map(record.get, preserved_columns))
        for reason, record in invalid_messages.items()
    ]
    assert (
        collect_sorted_rows(table.rejected(), "reason", *preserved_columns) == expected
    )
    assert collect_sorted_rows(table.accepted(), "title", "timestamp", "score") == [
        (" ", at(), None)
    ]


def test_backfill_writes_only_target_months_and_is_idempotent(
    spark, messages, lexicon, out
):
    days = ["2024-09-30", "2024-10-01", "someday"]
    source_df = messages(*(post(day, selftext="awful") for day in days))
    table = backfill.monthly_scored_table(spark, out)
    backfill.create_table(source_df, lexicon, table)
    initial_mtimes = get_parquet_mtimes(Path(out))
    for _ in range(2):
        backfill.backfill(lexicon, table, ["2024-10"], ["title", "selftext"])
        assert collect_sorted_rows(
            table.read(), "event_month", "scored_on", "sentiment"
        ) == [
            (None, "title", 0.5),
            ("2024-09", "title", 0.5),
            ("2024-10", "title_and_body", -0.25),
        ]
    assert (
        len(initial_mtimes) == 3
        and initial_mtimes.items() <= get_parquet_mtimes(Path(out)).items()
    )
    assert (
        collect_sorted_rows(table.written(since=1), "event_month") == [("2024-10",)] * 2
    )


def test_merge_listings_is_idempotent(spark, messages, out):
    table = merging.mention_table(spark, out)
    existing_messages = [
        message({"id": post_id, "score": 1}, appended_at=at())
        for post_id in ("a", "b", "c")
    ]
    merging.create_from_messages(messages(*existing_messages), table)
    listings = [
        make_listing("a", "Drask", fetched_at=at(microseconds=1)),
        make_listing("b", "Drask and Velmor", score=2),
    ]
    for _ in range(2):
        merging.merge_listings(make_dataframe(spark, listings, LISTING_SCHEMA), table)
        assert collect_sorted_rows(
            table.read(), "keyword", "id", "action", "score"
        ) == [
            ("drask", "a", "updated", None),
            ("drask", "b", "kept", 1),
            ("drask", "c", "kept", 1),
            ("velmor", "b", "inserted", 2),
        ]


def test_refresh_writes_only_affected_days_and_is_idempotent(
    spark, messages, lexicon, out
):
    report = IncrementalReport(spark, out, lexicon)
    old_messages = [post("2024-03-01"), post("2024-03-02"), message(None)]
    new_messages = [
        post("2024-03-02", "great", num_comments=3),
        post("2024-04-01", "bad"),
        message(None),
    ]
    report.refresh(messages(*old_messages))
    assert collect_sorted_rows(report.read(), "status") == [("kept",)] * 2
    report.refresh(messages(old_messages[0], *new_messages))
    assert report.report.written(since=1).count() == 2
    refreshed_mtimes = get_parquet_mtimes(Path(out))
    report.refresh(messages(*old_messages, *new_messages))
    assert get_parquet_mtimes(Path(out)) == refreshed_mtimes
    assert collect_sorted_rows(report.read()) == [
        ("drask", date(2024, 3, 1), "kept", 1, 0, 0.5),
        ("drask", date(2024, 3, 2), "recomputed", 2, 3, 0.75),
        ("drask", date(2024, 4, 1), "added", 1, 0, -0.5),
    ]


@pytest.fixture
def streamed(spark, log, lexicon, tmp_path):
    """A scored table with three committed files per partition and one orphan file from a failed task."""
    table = ScoredTable(spark, str(tmp_path / "streamed"))
    for _ in range(3):
        log.add(message(None, "posts_velmor"), *(post("2024-11-01") for _ in range(20)))
    await_queries(start_scoring(log, lexicon, table, AVAILABLE_NOW))
    committed_file = min(get_parquet_mtimes(Path(table.root)))
    committed_file.with_name("uncommitted.parquet").write_bytes(
        committed_file.read_bytes()
    )
    return table


@pytest.mark.parametrize(("target_bytes", "files"), [(2**20, 1), (1, 3)])
def test_compaction_preserves_committed_rows_and_partition_layout(
    streamed, out, target_bytes, files
):
    source_mtimes = get_parquet_mtimes(Path(streamed.root))
    result = compaction.compact(streamed, out, target_bytes)
    assert result.table.read().schema == streamed.read().schema
    assert collect_sorted_rows(result.table.read()) == collect_sorted_rows(
        streamed.read()
    )
    assert collect_sorted_rows(result.summary())[1] == (
        "Town",
        "drask",
        60,
        1,
        0,
        30.0,
        3,
        files,
    )
    assert (
        len(
            get_parquet_mtimes(
                Path(out, "generation=0", "community=Town", "keyword=drask")
            )
        )
        == files
    )
    assert get_parquet_mtimes(Path(streamed.root)) == source_mtimes


def test_scoring_resumes_on_compacted_table(streamed, log, lexicon, out):
    compacted_table = compaction.compact(streamed, out).table
    log.add(post("2024-11-02"))
    recover(log, lexicon, compacted_table)
    assert collect_sorted_rows(
        compacted_table.read(), "message_id"
    ) == collect_sorted_rows(log.read(), "message_id")


def test_compaction_verification_detects_changed_value(spark, streamed, out):
    modified_table = ScoredTable(spark, out)
    modified_table.create(streamed.read().replace("good", "gold"))
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.CompactionResult(
            modified_table, *map(compaction.folder_profile, (streamed, modified_table))
        ).verify()


def test_throughput_lines_have_two_decimals(spark):
    schema = (
        "run_id bigint, posts_fetched bigint, latency_ms double, posts_per_ms double"
    )
    runs_df = make_dataframe(spark, [(1, 2, 3.0, 2 / 3), (2, 0, None, None)], schema)
    assert collect_sorted_rows(throughput_lines(runs_df)) == [
        ("run 1: 2 posts fetched, latency 3.00 ms, throughput 0.67 posts/ms",),
        ("run 2: 0 posts fetched, latency n/a ms, throughput n/a posts/ms",),
    ]
