"""Tests for the scoring job: restarts, late and malformed messages, data and checkpoint loss."""

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postpulse.analytics.log_health import build_data_loss_report
from postpulse.session import clone_session
from postpulse.sources.logs import ArchiveLog
from postpulse.storage.scored import ScoredTable
from postpulse.streaming import scoring, totals
from postpulse.streaming.progress import record_progress, get_scoring_progress_table
from postpulse.streaming.sinks import AVAILABLE_NOW, CheckpointMismatch, await_queries
from tests.support import get_parquet_mtimes, message, collect_sorted_rows


class FailingScorer:
    """Fails in the middle of a batch, as a lost executor would."""

    def score(self, df, text, into="sentiment"):
        return df.withColumn(into, F.raise_error("scorer failed").cast("double"))


@pytest.fixture
def table(spark, out):
    return ScoredTable(spark, out)


@pytest.fixture
def run(log, lexicon, table):
    def run_to_completion(scorer=lexicon, **options):
        await_queries(
            scoring.start_scoring(log, scorer, table, AVAILABLE_NOW, **options)
        )

    return run_to_completion


def test_duplicate_late_and_malformed_messages_are_retained_and_counted(
    log, lexicon, table, out
):
    on_time = {"id": "a", "title": "good", "timestamp": "2024-12-01 00:00:00"}
    late = {
        "id": "b",
        "title": "bad",
        "selftext": "great",
        "timestamp": "2023-01-01 00:00:00",
    }
    progress = get_scoring_progress_table(table)
    # The truncated payload is synthetic test data.
    for batch in [message(on_time)], [
        message(on_time),
        message(late),
        message(b'{"i', "posts_velmor"),
    ]:
        log.add(*batch)
        record_progress(
            scoring.start_scoring(log, lexicon, table, AVAILABLE_NOW), progress
        )
    record_progress(scoring.start_scoring(log, lexicon, table, AVAILABLE_NOW), progress)
    assert collect_sorted_rows(
        table.read(), "id", "community", "keyword", "combined_text", "sentiment"
    ) == [
        (None, None, "velmor", "", 0.0),
        ("a", "Town", "drask", "good", 0.5),
        ("a", "Town", "drask", "good", 0.5),
        ("b", "Town", "drask", "bad", -0.5),
    ]
    metrics = collect_sorted_rows(
        progress.read(), "batch_id", "input_rows", "broken_payloads", "late_messages"
    )
    assert metrics == [(0, 1, 0, 0), (1, 3, 1, 1)]
    assert (
        progress.read().filter("duration_ms > 0 AND rows_per_second > 0").count() == 2
    )
    assert Path(out, "generation=0", "community=Town", "keyword=drask").is_dir()


def test_progress_before_failure_is_persisted(log, lexicon, table):
    log.add(message({}))
    # The corrupt file is synthetic test data.
    log.add(message({})).write_bytes(b"no Parquet file")
    progress = get_scoring_progress_table(table)
    with pytest.raises(StreamingQueryException):
        record_progress(scoring.start_scoring(log, lexicon, table), progress)
    assert collect_sorted_rows(progress.read(), "batch_id", "input_rows") == [(0, 1)]


def test_progress_is_written_while_running_and_covers_every_batch(
    log, lexicon, table, run
):
    # Simulate a batch that completed just as the process was killed.
    log.add(message({}))
    run()
    log.add(message({}), message({}))
    progress = get_scoring_progress_table(table)
    query = scoring.start_scoring(log, lexicon, table)
    original_write = progress.write

    def write_then_stop(df):
        original_write(df)
        assert query.isActive
        query.stop()

    with patch.object(progress, "write", write_then_stop):
        record_progress(query, progress)
    assert collect_sorted_rows(progress.read(), "batch_id", "input_rows") == [
        (0, None),
        (1, 2),
    ]


@pytest.mark.parametrize(
    ("start", "new_table"),
    [
        (scoring.start_scoring, ScoredTable),
        (totals.start_monthly_totals, totals.monthly_table),
    ],
    ids=["append", "monthly"],
)
def test_watermark_lags_event_time_by_ten_minutes(
    spark, log, lexicon, out, start, new_table
):
    for _ in range(2):
        log.add(message({"timestamp": "2024-11-05 12:00:00"}))
    query = start(log, lexicon, new_table(spark, out), AVAILABLE_NOW)
    await_queries(query)
    assert query.lastProgress.eventTime["watermark"] == "2024-11-05T11:50:00.000Z"


def test_many_input_partitions_write_few_files_and_split_skewed_topic(
    spark, log, lexicon, out
):
    for file_index in range(32):
        skewed_messages = (
            message({"id": f"{file_index}/{n}"}, "posts_drask_Busy") for n in range(200)
        )
        log.add(
            *skewed_messages, *(message({}, f"posts_drask_Quiet{n}") for n in range(5))
        )
    spark_conf = {
        "spark.sql.files.openCostInBytes": "1g",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    cloned_spark = clone_session(spark, spark_conf)
    table = ScoredTable(cloned_spark, out)
    await_queries(
        scoring.start_scoring(
            ArchiveLog(cloned_spark, log.path), lexicon, table, AVAILABLE_NOW
        )
    )
    file_counts = Counter(
        path.parent.parent.name for path in get_parquet_mtimes(Path(out))
    )
    assert (
        len(file_counts) == 6
        and file_counts["community=Busy"] > 1
        and max(file_counts.values()) <= 8
    )
    assert table.read().count() == 32 * 205


def test_changing_communities_backfills_without_duplicates(log, lexicon, table):
    def score_communities(*communities):
        await_queries(
            scoring.start_community_scoring(
                log, lexicon, table, communities, AVAILABLE_NOW
            )
        )

    for post_id, communities in ("a", ["Kept", "Dropped"]), ("b", ["Kept", "Added"]):
        names = ("Kept", "Dropped", "Added", "kept", "Kept_not")
        log.add(*(message({"id": post_id}, f"posts_drask_{name}") for name in names))
        score_communities(*communities)
    score_communities("Added", "Kept")
    assert collect_sorted_rows(table.read(), "generation", "community", "id") == [
        (0, "Dropped", "a"),
        (0, "Kept", "a"),
        (1, "Added", "a"),
        (1, "Added", "b"),
        (1, "Kept", "b"),
    ]


def test_topic_scoring_uses_dedicated_directory_and_checkpoint(
    spark, log, lexicon, out
):
    log.add(message({"id": "a"}), message({"id": "b"}, "posts_drask_town"))
    await_queries(
        scoring.start_topic_scoring(log, lexicon, "Drask", "Town", out, AVAILABLE_NOW)
    )
    assert collect_sorted_rows(
        ScoredTable.of_topic(spark, out, "drask", "Town").read(), "id"
    ) == [("a",)]
    assert Path(out, "Town", "drask", "generation=0", "_checkpoint").is_dir()


def test_failed_batch_is_written_exactly_once_after_restart(log, table, run):
    log.add(message({"id": "a"}))
    with pytest.raises(StreamingQueryException, match="scorer failed"):
        run(FailingScorer())
    assert table.read().isEmpty()
    run()
    assert collect_sorted_rows(table.read(), "id") == [("a",)]


def test_expired_messages_are_skipped_and_reported_as_data_loss(log, table, run):
    log.add(message({"title": "good"}, offset_no=10))
    run()
    expiring_file = log.add(message({}, offset_no=11), message({}, offset_no=12))
    with pytest.raises(StreamingQueryException):
        run(FailingScorer())
    expiring_file.unlink()
    log.add(message({"title": "great"}, offset_no=13), message({}, offset_no=0))
    run()
    assert collect_sorted_rows(build_data_loss_report(table.read())) == [
        ("posts_drask_Town", 0, 3, 1.5, 2, 1)
    ]


def test_lost_checkpoint_blocks_restart_until_table_is_recovered(
    log, lexicon, table, run, out
):
    log.add(message({"id": "a"}), message(None))
    run(checkpoint=f"{out}_lost")
    initial_mtimes = get_parquet_mtimes(Path(out))
    log.add(message({"id": "a"}))
    with pytest.raises(CheckpointMismatch):
        run()
    assert get_parquet_mtimes(Path(out)) == initial_mtimes

    for _ in range(2):
        scoring.recover(log, lexicon, table)
    log.add(message({"id": "b"}))
    run()
    assert collect_sorted_rows(table.read(), "generation", "id") == [
        (0, None),
        (0, "a"),
        (1, "a"),
        (1, "b"),
    ]
    assert initial_mtimes.items() <= get_parquet_mtimes(Path(out)).items()


def test_reused_checkpoint_is_rejected_for_new_table(
    spark, log, lexicon, table, run, out
):
    log.add(message({}))
    run()
    other_table = ScoredTable(spark, f"{out}_other")
    used_checkpoint = table.generation(0).checkpoint
    with pytest.raises(CheckpointMismatch):
        scoring.start_scoring(log, lexicon, other_table, checkpoint=used_checkpoint)


def test_failure_in_one_query_stops_the_other(spark, log, table, out):
    log.add(message({}))
    daily_table = totals.get_daily_table(spark, f"{out}_daily")
    with pytest.raises(StreamingQueryException, match="scorer failed"):
        totals.run_scores_with_daily_totals(
            log, FailingScorer(), table, daily_table, "1 second"
        )
    assert not spark.streams.active
