"""Tests for running totals and windowed aggregations."""

from datetime import date

from postpulse.streaming import totals, windows
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests.support import at, crash_after_write, message, collect_sorted_rows


def post(day: str, title: str = "good", **fields) -> dict:
    time_fields = {"timestamp": f"{day} 00:00:00", "month_key": day[:7]}
    return message({"title": title, **time_fields, **fields})


def test_emits_only_changed_months_and_counts_late_messages(spark, log, lexicon, out):
    log.add(
        post("2024-11-05", num_comments=2), post("2024-01-05", "awful"), message(None)
    )
    log.add(post("2024-11-06", num_comments=3))
    log.add(post("2024-01-06"))
    table = totals.monthly_table(spark, out)
    await_queries(totals.start_monthly_totals(log, lexicon, table, AVAILABLE_NOW))
    january = ("drask", "2024-01", 2, None, -0.5)
    november = ("drask", "2024-11", 2, 5, 1.0)
    assert collect_sorted_rows(table.written(since=1, before=2)) == [november]
    assert collect_sorted_rows(table.written(since=2)) == [january]
    assert collect_sorted_rows(table.read()) == [
        ("drask", None, 1, None, 0.0),
        january,
        november,
    ]


def test_monthly_totals_printed_to_console_are_also_persisted(
    spark, log, lexicon, out, capsys
):
    log.add(post("2024-11-05"), post("2024-10-05"))
    table = totals.monthly_table(spark, out)
    await_queries(totals.print_monthly_totals(log, lexicon, table, AVAILABLE_NOW))
    assert table.read().count() == 2
    assert "a sample of 2 of 2 rows" in capsys.readouterr().out


def test_batch_replay_after_crash_is_idempotent(spark, log, lexicon, out):
    table = totals.monthly_table(spark, out)
    for _ in range(3):
        log.add(post("2024-11-05", num_comments=1))
        with crash_after_write(table):
            await_queries(
                totals.start_monthly_totals(log, lexicon, table, AVAILABLE_NOW)
            )
    await_queries(totals.start_monthly_totals(log, lexicon, table, AVAILABLE_NOW))
    assert collect_sorted_rows(table.read()) == [("drask", "2024-11", 3, 3, 1.5)]


def test_each_batch_writes_full_snapshot_of_daily_table(spark, log, out):
    table = totals.get_daily_table(spark, out)
    for batch in [post("2024-11-05"), message(None)], [
        post("2024-11-05", num_comments=4)
    ]:
        log.add(*batch)
        await_queries(totals.start_daily_activity(log, table, AVAILABLE_NOW))
    expected = [
        ("Town", "drask", None, 1, None),
        ("Town", "drask", date(2024, 11, 5), 2, 4),
    ]
    assert (
        collect_sorted_rows(table.written(since=1))
        == collect_sorted_rows(table.read())
        == expected
    )


def test_sliding_windows_stay_open_for_late_messages(spark, log, lexicon, out):
    table = windows.get_sliding_window_table(spark, out)
    for batch in [post("2024-11-01"), post("2024-12-01")], [
        post("2024-11-01", "awful")
    ]:
        log.add(*batch)
        await_queries(
            windows.start_sliding_sentiment(log, lexicon, table, AVAILABLE_NOW)
        )
    assert collect_sorted_rows(table.written(since=1)) == [
        ("drask", at(hours=start), at(hours=start + 24), 2, 1, -0.25)
        for start in (-18, -12, -6, 0)
    ]
    assert table.read().count() == 8


def test_closed_day_is_appended_once_and_evicted_from_state(spark, log, out):
    table = windows.get_closed_day_table(spark, out)

    def run_batch(*batch):
        log.add(*batch)
        query = windows.start_closed_days(log, table, AVAILABLE_NOW)
        await_queries(query)
        return (
            collect_sorted_rows(table.read()),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    just_before_cutoff = message({"timestamp": "2024-11-08 23:59:59"}, "posts_velmor")
    closed_days = [("drask", date(2024, 11, 1), 2)]
    assert run_batch(post("2024-11-01"), just_before_cutoff, message(None)) == ([], 2)
    assert run_batch(post("2024-11-01"), post("2024-11-09")) == (closed_days, 2)
    assert run_batch(post("2024-11-01"), post("2024-10-01")) == (closed_days, 2)
