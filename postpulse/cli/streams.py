"""Streaming commands. Rerun a command with the same `--out` to resume it."""

from argparse import Namespace

from pyspark.sql import SparkSession

from postpulse.cli import options
from postpulse.cli.options import command, load_scorer, open_log, option, subscription
from postpulse.functions.topics import as_topic_keyword
from postpulse.jobs.publishing import (
    start_publishing,
    start_publish_metrics,
    publish_metrics_table,
)
from postpulse.jobs.quarantine import quarantine_table, start_quarantine
from postpulse.schemas import LISTING_SCHEMA, TABLE_SCHEMAS
from postpulse.sources.files import read_files, stream_files
from postpulse.sources.logs import START_POSITIONS, MessageLog
from postpulse.storage.scored import ScoredTable
from postpulse.streaming import (
    alerts,
    delivery,
    feeds,
    mentions,
    reactions,
    scoring,
    sessions,
    totals,
    windows,
)
from postpulse.streaming.progress import record_progress, get_scoring_progress_table
from postpulse.streaming.sinks import await_queries

_BATCH_SIZE = option(
    "--files-per-batch", "work off a folder's backlog in steps", type=int
)
_STREAM_OPTIONS = (options.LOG, options.OUT, options.TRIGGER, _BATCH_SIZE)
_POST_OPTIONS = (*_STREAM_OPTIONS, options.subscription_options)
_SCORED_POST_OPTIONS = (*_POST_OPTIONS, options.scorer_options)
_CONSOLE = option("--console", "also print a sample of each batch", action="store_true")


@command(
    "publish-live",
    options.listing_options,
    options.LOG,
    options.TRIGGER,
    options.KEYWORDS,
    options.COMMUNITIES,
    option(
        "--checkpoint", "the folder that remembers which files were sent", required=True
    ),
    option("--tally", "a folder for the posts scanned and matched per community"),
)
def publish_live(spark: SparkSession, args: Namespace) -> None:
    """Publish candidate messages as listing files arrive in a directory."""
    listings = stream_files(spark, args.listings, LISTING_SCHEMA, args.format)
    destination = options.open_destination(spark, args.log)
    settings = (args.trigger, args.keywords, args.communities)
    queries = [start_publishing(listings, destination, args.checkpoint, *settings)]
    if args.tally:
        queries.append(
            start_publish_metrics(
                listings, publish_metrics_table(spark, args.tally), *settings
            )
        )
    await_queries(*queries)


@command(
    "score",
    *_SCORED_POST_OPTIONS,
    options.TEXT_FIELDS,
    option(
        "--recover",
        "first catch up a table whose checkpoint is gone",
        action="store_true",
    ),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score post messages into a single table partitioned by community and keyword."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    table = ScoredTable(spark, args.out)
    if args.recover:
        scoring.recover(log, scorer, table, subscription(args), args.text)
    query = scoring.start_scoring(
        log, scorer, table, args.trigger, subscription(args), args.text
    )
    record_progress(query, get_scoring_progress_table(table))


@command(
    "score-topic",
    *_STREAM_OPTIONS,
    options.scorer_options,
    option("--keyword", "the candidate", type=as_topic_keyword, required=True),
    option("--community", "the community, in its exact case", required=True),
)
def score_topic(spark: SparkSession, args: Namespace) -> None:
    """Score one candidate's posts in one community into <out>/<community>/<keyword>."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    topic = (args.keyword, args.community)
    await_queries(
        scoring.start_topic_scoring(log, scorer, *topic, args.out, args.trigger)
    )


@command(
    "score-communities",
    *_STREAM_OPTIONS,
    options.scorer_options,
    option(
        "--communities",
        "the communities, in their exact case",
        nargs="+",
        required=True,
    ),
)
def score_communities(spark: SparkSession, args: Namespace) -> None:
    """Score posts in the selected communities, backfilling communities added since the last run."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    table = ScoredTable(spark, args.out)
    await_queries(
        scoring.start_community_scoring(
            log, scorer, table, args.communities, args.trigger
        )
    )


@command("score-with-totals", *_SCORED_POST_OPTIONS)
def score_with_totals(spark: SparkSession, args: Namespace) -> None:
    """Stream to <out>/scored and <out>/daily concurrently; if either query fails, both stop."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    scored_table = ScoredTable(spark, f"{args.out}/scored")
    daily_table = totals.get_daily_table(spark, f"{args.out}/daily")
    totals.run_scores_with_daily_totals(
        log, scorer, scored_table, daily_table, args.trigger, subscription(args)
    )


@command(
    "monthly-totals",
    *_SCORED_POST_OPTIONS,
    option(
        "--by",
        "the grouping",
        choices=["keyword", "community", "topic"],
        default="keyword",
    ),
    _CONSOLE,
)
def monthly_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running totals of messages, comments and sentiment per month."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    table = totals.monthly_table(spark, args.out, args.by)
    start_query = (
        totals.print_monthly_totals if args.console else totals.start_monthly_totals
    )
    await_queries(start_query(log, scorer, table, args.trigger, subscription(args)))


@command("daily-totals", *_POST_OPTIONS)
def daily_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain a complete table of message and comment counts per community, keyword and day."""
    log = _open_stream_log(spark, args)
    table = totals.get_daily_table(spark, args.out)
    await_queries(
        totals.start_daily_activity(log, table, args.trigger, subscription(args))
    )


@command("candidate-counts", *_POST_OPTIONS)
def candidate_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running count of messages per candidate."""
    log = _open_stream_log(spark, args)
    table = totals.get_candidate_count_table(spark, args.out)
    await_queries(
        totals.start_candidate_counts(log, table, args.trigger, subscription(args))
    )


@command("sliding-sentiment", *_SCORED_POST_OPTIONS)
def sliding_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Aggregate sentiment per candidate over 24-hour windows that slide every six hours."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    table = windows.get_sliding_window_table(spark, args.out)
    await_queries(
        windows.start_sliding_sentiment(
            log, scorer, table, args.trigger, subscription(args)
        )
    )


@command(
    "closed-days",
    *_POST_OPTIONS,
    option("--grace", "how long a day stays open", default="7 days"),
)
def closed_days(spark: SparkSession, args: Namespace) -> None:
    """Append each day's final message count, dropping late data after the grace period."""
    log = _open_stream_log(spark, args)
    table = windows.get_closed_day_table(spark, args.out)
    await_queries(
        windows.start_closed_days(
            log, table, args.trigger, subscription(args), args.grace
        )
    )


@command("first-mentions", *_SCORED_POST_OPTIONS)
def first_mentions(spark: SparkSession, args: Namespace) -> None:
    """Append each post once per candidate, dropping duplicate messages."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    table = mentions.first_mention_table(spark, args.out)
    await_queries(
        mentions.start_first_mentions(
            log, scorer, table, args.trigger, subscription(args)
        )
    )


@command("latest-mentions", *_SCORED_POST_OPTIONS)
def latest_mentions(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest row for each post and candidate."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    table = mentions.get_latest_mention_table(spark, args.out)
    await_queries(
        mentions.start_latest_mentions(
            log, scorer, table, args.trigger, subscription(args)
        )
    )


@command("streak-alerts", *_SCORED_POST_OPTIONS)
def streak_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert for each streak of five negative posts in a topic partition."""
    log = _open_stream_log(spark, args)
    scorer = load_scorer(spark, args)
    table = alerts.get_alert_table(spark, args.out)
    await_queries(
        alerts.start_streak_alerts(log, scorer, table, args.trigger, subscription(args))
    )


@command("sessions", *_STREAM_OPTIONS, options.scorer_options)
def author_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group each author's comments into sessions of continuous activity."""
    log = _open_stream_log(spark, args)
    table = sessions.get_session_table(spark, args.out)
    await_queries(
        sessions.start_sessions(log, load_scorer(spark, args), table, args.trigger)
    )


@command(
    "early-comments",
    *_STREAM_OPTIONS,
    option("--comment-log", "where comments are, if not in --log"),
)
def early_comments(spark: SparkSession, args: Namespace) -> None:
    """Join candidate posts to the comments made within their first hour."""
    post_log = _open_stream_log(spark, args)
    comment_log = open_log(spark, args.comment_log or args.log, args.files_per_batch)
    table = reactions.get_pair_table(spark, args.out)
    await_queries(
        reactions.start_early_comments(post_log, comment_log, table, args.trigger)
    )


@command(
    "feed",
    option("name", "the feed", choices=feeds.FEEDS),
    *_STREAM_OPTIONS,
    option(
        "--topics",
        "the topics to follow instead of the feed's own",
        nargs="+",
        default=(),
    ),
    option(
        "--start",
        "where a new reader begins (default: earliest)",
        choices=START_POSITIONS,
    ),
    _CONSOLE,
)
def follow_feed(spark: SparkSession, args: Namespace) -> None:
    """Parse each feed message into a summary row, quarantining invalid messages."""
    log = _open_stream_log(spark, args)
    feed = feeds.FEEDS[args.name].following(args.topics, args.start)
    table = feeds.get_feed_table(spark, args.out, feed)
    if args.console:
        await_queries(*feeds.print_feed(log, feed, table, args.trigger))
    else:
        await_queries(feeds.start_feed(log, feed, table, args.trigger))


@command("quarantine-live", *_POST_OPTIONS)
def quarantine_live(spark: SparkSession, args: Namespace) -> None:
    """Validate post messages as they arrive, quarantining invalid ones with a rejection reason."""
    log = _open_stream_log(spark, args)
    table = quarantine_table(spark, args.out)
    await_queries(start_quarantine(log, table, args.trigger, subscription(args)))


@command("archive", *_POST_OPTIONS)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Write raw messages to an archive that any command can read as its message log."""
    log = _open_stream_log(spark, args)
    table = delivery.get_archive_table(spark, args.out)
    await_queries(
        delivery.start_archiving(log, table, args.trigger, subscription(args))
    )


@command(
    "take-over",
    *_STREAM_OPTIONS,
    option("--commits", "a Parquet table of saved offsets", required=True),
)
def take_over(spark: SparkSession, args: Namespace) -> None:
    """Resume delivery to each consumer group from its committed offsets."""
    commits = read_files(spark, args.commits, TABLE_SCHEMAS["offset_commits"])
    group_delivery = delivery.ConsumerGroupDelivery(spark, args.out)
    await_queries(
        group_delivery.start(_open_stream_log(spark, args), commits, args.trigger)
    )


def _open_stream_log(spark: SparkSession, args: Namespace) -> MessageLog:
    return open_log(spark, args.log, args.files_per_batch)


COMMANDS = (
    publish_live,
    score,
    score_topic,
    score_communities,
    score_with_totals,
    monthly_totals,
    daily_totals,
    candidate_counts,
    sliding_sentiment,
    closed_days,
    first_mentions,
    latest_mentions,
    streak_alerts,
    author_sessions,
    early_comments,
    follow_feed,
    quarantine_live,
    archive,
    take_over,
)
