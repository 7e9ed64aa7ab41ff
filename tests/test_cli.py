"""Tests for the CLI, run in-process on the shared Spark session."""

from pathlib import Path

import pytest

from postpulse.cli import batch, streams
from postpulse.cli.main import main
from postpulse.cli.options import open_destination
from postpulse.jobs.backfill import monthly_scored_table
from postpulse.plans.catalog import discover_queries
from postpulse.schemas import LISTING_SCHEMA
from postpulse.sources.files import read_files
from postpulse.sources.logs import Subscription
from postpulse.storage.scored import ScoredTable
from tests.support import (
    LEXICON,
    at,
    get_parquet_mtimes,
    epoch,
    make_dataframe,
    make_listing,
    message,
    collect_sorted_rows,
    write_tables,
)

POST_LOG_ARGS = "--log {data}/post_messages.parquet"
FEED_LOG_ARGS = "--log {data}/feed_messages.parquet"
COMMENT_LOG_PATH = "{data}/comment_messages.parquet"
LISTINGS_ARGS = "--listings {data}/post_listings.parquet"
SCORER_ARGS = "--lexicon {data}/lexicon.parquet"
AVAILABLE_NOW_ARGS = "--trigger available-now"
STREAM_ARGS = f"--out {{out}} {AVAILABLE_NOW_ARGS}"

COMMAND_ARGS = {
    "publish": f"{LISTINGS_ARGS} --log topics:{{out}} --since 2024-11-01 --until 2024-11-02",
    "publish-unsent": f"{LISTINGS_ARGS} --log topics:{{out}}",
    "publish-policies": f"{LISTINGS_ARGS} --log topics:{{out}}",
    "publish-raw": f"{LISTINGS_ARGS} --log topics:{{out}}",
    "publish-live": (
        f"{LISTINGS_ARGS} --log topics:{{out}} --checkpoint {{out}}_position {AVAILABLE_NOW_ARGS} "
        "--communities Town --tally {out}_tally"
    ),
    "chain": f"{LISTINGS_ARGS} {SCORER_ARGS} --out {{out}}",
    "refresh": f"{POST_LOG_ARGS} {SCORER_ARGS} --out {{out}} --appended-since 2024-11-01T09:00+09:00",
    "quarantine": f"{POST_LOG_ARGS} --out {{out}}",
    "merge": f"{POST_LOG_ARGS} {LISTINGS_ARGS} --table {{out}}",
    "query": "topic_catalog --data {data} --out {out}",
    "score-topic": f"{POST_LOG_ARGS} {SCORER_ARGS} {STREAM_ARGS} --keyword drask --community Town",
    "score-communities": (
        f"{POST_LOG_ARGS} {SCORER_ARGS} {STREAM_ARGS} --communities Town --modifiers {{data}}/word_modifiers.parquet"
    ),
    "score-with-totals": f"{POST_LOG_ARGS} {SCORER_ARGS} {STREAM_ARGS}",
    "monthly-totals": f"{POST_LOG_ARGS} {SCORER_ARGS} {STREAM_ARGS} --by topic --topics posts_drask_Town",
    "daily-totals": f"{POST_LOG_ARGS} {STREAM_ARGS} --files-per-batch 1",
    "candidate-counts": f"{POST_LOG_ARGS} {STREAM_ARGS}",
    "sliding-sentiment": f"{POST_LOG_ARGS} {SCORER_ARGS} {STREAM_ARGS}",
    "closed-days": f"{POST_LOG_ARGS} {STREAM_ARGS}",
    "first-mentions": f"{POST_LOG_ARGS} {SCORER_ARGS} {STREAM_ARGS}",
    "latest-mentions": f"{POST_LOG_ARGS} --function builtins:len {STREAM_ARGS}",
    "streak-alerts": f"{POST_LOG_ARGS} {SCORER_ARGS} {STREAM_ARGS}",
    "sessions": f"--log {COMMENT_LOG_PATH} {SCORER_ARGS} {STREAM_ARGS}",
    "early-comments": f"{POST_LOG_ARGS} --comment-log {COMMENT_LOG_PATH} {STREAM_ARGS}",
    "feed": f"raw {FEED_LOG_ARGS} {STREAM_ARGS}",
    "quarantine-live": f"{POST_LOG_ARGS} {STREAM_ARGS}",
    "archive": f"{POST_LOG_ARGS} {STREAM_ARGS}",
    "take-over": f"{FEED_LOG_ARGS} --commits {{data}}/offset_commits.parquet {STREAM_ARGS}",
}
TESTED_IN_SEQUENCE = set(
    "score report overview compact erase score-months backfill train import".split()
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    post = {
        "id": "a",
        "title": "bad",
        "created_utc": epoch(at()),
        "month_key": "2024-11",
    }
    return write_tables(
        tmp_path_factory.mktemp("data"),
        post_listings=[
            make_listing("a", "Good Drask tax", num_comments=2),
            make_listing("b", "Drask great"),
        ],
        post_messages=[
            message({**post, "timestamp": str(at(days=3 * n))}) for n in range(5)
        ],
        feed_messages=[message(post, "raw")],
        comment_messages=[
            message({**post, "post_id": "a", "author": "bo"}, "comments")
        ],
        offset_commits=[(1, "readers", "raw", 0, 0, at())],
        title_ratings=[(1, "a", 1, 1, at()), (2, "b", 1, 1, at())],
        lexicon=LEXICON.items(),
    )


@pytest.fixture
def run(data, out):
    return lambda line: main(
        f"--log-level ERROR {line}".format(data=data, out=out).split()
    )


def test_every_command_is_tested():
    names = {command.name for command in (*batch.COMMANDS, *streams.COMMANDS)}
    assert names == COMMAND_ARGS.keys() | TESTED_IN_SEQUENCE


@pytest.mark.parametrize("name", COMMAND_ARGS)
def test_command_writes_rows(spark, run, out, name):
    run(f"{name} {COMMAND_ARGS[name]}")
    data_files = [
        str(path)
        for path in get_parquet_mtimes(Path(out))
        if "_checkpoint" not in path.parts
    ]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(*data_files).count() > 0
    )


def test_pipeline_stages_build_report_from_listings(spark, run, out, capsys):
    run(f"publish {LISTINGS_ARGS} --log topics:{out}/topics")
    run(
        f"score --log topics:{out}/topics {SCORER_ARGS} --out {out}/scored {AVAILABLE_NOW_ARGS}"
    )
    run(f"compact --table {out}/scored --out {out}/compact")
    run(f"erase {LISTINGS_ARGS} --table {out}/compact --out {out}/erased")
    run(f"report --table {out}/erased --out {out}/report --community Town")
    report = spark.read.parquet(f"{out}/report")
    assert collect_sorted_rows(
        report, "number_of_posts", "total_comments", "median"
    ) == [(2, 2, 0.75)]
    capsys.readouterr()
    run(f"overview --table {out}/scored")
    assert "2024-11-01" in capsys.readouterr().out


def test_backfill_rescores_months_with_different_scorer(spark, run, out):
    run(f"score-months {POST_LOG_ARGS} {SCORER_ARGS} --out {out}")
    run(f"backfill --table {out} --function builtins:len --months 2024-11")
    assert (
        collect_sorted_rows(monthly_scored_table(spark, out).read(), "sentiment")
        == [(3.0,)] * 5
    )


def test_report_supports_imported_scored_posts(spark, run, out):
    posts = make_dataframe(
        spark, [(at(), 0.25)], "timestamp timestamp, sentiment double"
    )
    for topic in ("Town/Drask", "town/Velmor"):
        posts.write.parquet(f"{out}/old/{topic}/rows")
        Path(out, "old", topic, "rows", "_spark_metadata").mkdir()
    run(f"import --root {out}/old --out {out}/scored")
    run(f"report --table {out}/scored --out {out}/report")
    rows = collect_sorted_rows(
        spark.read.parquet(f"{out}/report"), "community", "keyword", "median"
    )
    assert rows == [("Town", "drask", 0.25), ("town", "velmor", 0.25)]


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_supports_non_parquet_input_and_output(spark, run, data, out, file_format):
    listings = read_files(spark, f"{data}/post_listings.parquet", LISTING_SCHEMA)
    listings.write.save(f"{out}/listings", file_format)
    run(
        f"publish-raw --listings {out}/listings --format {file_format} --log topics:{out}/topics"
    )
    assert spark.read.parquet(f"{out}/topics").count() == 2
    run(f"query topic_catalog --data {data} --out {out}/catalog --format {file_format}")
    assert collect_sorted_rows(
        spark.read.load(f"{out}/catalog", file_format), "messages"
    ) == [(5,)]


def test_trained_classifier_scores_stream(spark, run, out):
    ratings_args = "--ratings {data}/title_ratings.parquet"
    run(
        f"train {LISTINGS_ARGS} {ratings_args} --out {out}/model --test-from 2025-01-01"
    )
    run(
        f"score {POST_LOG_ARGS} --classifier {out}/model --out {out}/scored {AVAILABLE_NOW_ARGS} --recover"
    )
    scored = ScoredTable(spark, f"{out}/scored").read()
    assert scored.filter("sentiment IN (-1, 0, 1)").count() == 5


def test_kafka_url_sets_topic_prefix_and_options(spark):
    # The broker addresses are placeholders; no connection is made.
    log = open_destination(
        spark, "kafka://a.invalid:1,b.invalid:2/forum_?minPartitions=64"
    )
    options = log.reader_options(Subscription(topics=["raw"]))
    assert options["kafka.bootstrap.servers"] == "a.invalid:1,b.invalid:2"
    assert (options["subscribe"], options["minPartitions"]) == ("forum_raw", "64")


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    commands = [command.name for command in (*batch.COMMANDS, *streams.COMMANDS)]
    for doc_path, names in {
        "README.md": commands,
        "docs/queries.md": discover_queries(),
    }.items():
        text = (root / doc_path).read_text("utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


def test_queries_are_listed(run, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query --list")
    query_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert query_names == list(discover_queries())


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "query unknown --data {data}",
            "postpulse query: error: argument NAME: invalid choice",
        ),
        (
            f"publish {LISTINGS_ARGS} {POST_LOG_ARGS}",
            "postpulse publish: messages can only be sent to",
        ),
        ("overview --table {out}", "postpulse overview: there is no scored table"),
        ("query topic_catalog --data {out}", "post_messages.parquet does not exist"),
        (
            "query topic_catalog --data {data} --out {data}",
            "exists already; name a new folder",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err


def test_query_accepts_custom_candidates_and_dates(spark, tmp_path, out):
    def make_post(post_id, title, day):
        return {"id": post_id, "title": title, "timestamp": f"2019-05-{day} 12:00:00"}

    messages = [
        message(make_post("a", "good Ito", 20), "posts_ito_Town"),
        message(make_post("b", "awful Okafor", 20), "posts_okafor_Town"),
        message(make_post("c", "great Ito", 10), "posts_ito_Town"),
    ]
    data = write_tables(tmp_path, post_messages=messages, lexicon=LEXICON.items())
    line = f"query candidate_daily_comparison --data {data} --out {out} --report-start 2019-05-15"
    main([*line.split(), "--keywords", "Ito", "OKAFOR"])
    assert collect_sorted_rows(
        spark.read.parquet(out), "ito_sentiment", "okafor_sentiment"
    ) == [(0.5, -1.0)]
    with pytest.raises(SystemExit):
        main([*line.split(), "--keywords", "ito"])
