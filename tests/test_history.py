"""Check that per-batch file listings and reads stay bounded as history grows."""

from pathlib import Path
from unittest.mock import patch

from postpulse.storage import files
from postpulse.storage.tables import CompactingTable
from postpulse.streaming import reactions, sessions
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests.support import at, epoch, message, collect_sorted_rows


def test_compacting_table_keeps_file_count_bounded(spark, out):
    table = CompactingTable(spark, out, "id bigint")
    file_counts = {}
    entry_counts = {}
    for version in range(61):
        file_counts[version] = len(table.read(before=version).inputFiles())
        table.write(spark.range(version, version + 1, 1, 1), version)
        entry_counts[version] = len(list(Path(out).iterdir()))
    assert (file_counts[5], file_counts[60]) == (2, 4) and max(
        entry_counts.values()
    ) <= 6
    assert collect_sorted_rows(table.read(before=60)) == [(n,) for n in range(60)]

    restarted = CompactingTable(spark, out, "id bigint")
    for version in range(60, 64):
        restarted.write(spark.range(version, version + 1, 1, 1), version)
    assert collect_sorted_rows(restarted.read()) == [(n,) for n in range(64)]
    assert len(restarted.read().inputFiles()) == 1


def test_stream_lists_output_only_at_startup_and_uses_no_state_store(spark, log, out):
    log.add(message({"id": "p", "created_utc": epoch(at())}))
    for n in range(3):
        log.add(
            message(
                {"id": f"c{n}", "post_id": "p", "created_utc": epoch(at())}, "comments"
            )
        )
    table = reactions.get_pair_table(spark, out)
    with patch.object(files, "glob", wraps=files.glob) as glob_spy:
        query = reactions.start_early_comments(log, log, table, AVAILABLE_NOW)
        glob_spy.reset_mock()
        await_queries(query)
    assert not [
        call
        for call in glob_spy.call_args_list
        if call.args[1].startswith(f"{out}/batch")
    ]
    assert not query.lastProgress.stateOperators
    assert table.read().count() == 3


def test_late_comment_reads_only_sessions_near_its_event_date(spark, log, lexicon, out):
    def process_comments(*days):
        times = (epoch(at(days=day, hours=12)) for day in days)
        log.add(
            *(
                message({"author": "ana", "created_utc": time}, "comments")
                for time in times
            )
        )
        await_queries(sessions.start_sessions(log, lexicon, table, AVAILABLE_NOW))

    table = sessions.get_session_table(spark, out)
    process_comments(*range(60))
    with patch.object(sessions, "narrow_to", wraps=sessions.narrow_to) as narrow_to_spy:
        process_comments(2, 59)
    scanned_df = narrow_to_spy.call_args.args[0]
    assert collect_sorted_rows(scanned_df, "first_at") == [
        (at(days=day, hours=12),) for day in (2, 59)
    ]
