"""CLI commands for batch jobs."""

import inspect
from argparse import Action, Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postpulse.analytics.daily import build_table_overview
from postpulse.campaign import POLICIES, TRAINING_END
from postpulse.cli import options
from postpulse.cli.options import (
    command,
    load_scorer,
    option,
    read_listings,
    time_option,
)
from postpulse.functions.times import timestamp_literal
from postpulse.jobs import (
    backfill,
    compaction,
    merging,
    publishing,
    quarantine,
    reporting,
)
from postpulse.jobs.erasure import erase_deleted
from postpulse.jobs.importing import import_topic_folders
from postpulse.jobs.refresh import IncrementalReport
from postpulse.learning.title_sentiment import classify_posts
from postpulse.operators.latest import get_latest_posts
from postpulse.plans.catalog import discover_queries
from postpulse.schemas import TABLE_SCHEMAS
from postpulse.sources.files import FILE_FORMATS, read_files
from postpulse.sources.logs import ALL_POSTS
from postpulse.storage.scored import ScoredTable

_ROWS = option("--rows", "how many rows to print", type=int, default=50)


@command(
    "publish",
    options.listing_options,
    options.LOG,
    options.KEYWORDS,
    options.COMMUNITIES,
    time_option("--since", "leave out the posts created before this time"),
    time_option("--until", "leave out the posts created after this time"),
    option("--lines", "a folder for a readable line per message"),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one message per listed post and candidate mentioned in its title."""
    publishing.publish_candidates(
        read_listings(spark, args),
        options.open_destination(spark, args.log),
        args.keywords,
        args.communities,
        start=args.since,
        end=args.until,
        lines_folder=args.lines,
    )


@command(
    "publish-unsent",
    options.listing_options,
    options.LOG,
    options.KEYWORDS,
    option(
        "--earlier-logs",
        "further logs whose posts count as sent",
        nargs="+",
        default=(),
    ),
)
def publish_unsent(spark: SparkSession, args: Namespace) -> None:
    """Publish only posts that are not already in a candidate's topics."""
    destination = options.open_destination(spark, args.log)
    earlier_logs = [options.open_log(spark, address) for address in args.earlier_logs]
    publishing.publish_unsent(
        read_listings(spark, args), destination, earlier_logs, args.keywords
    )


@command(
    "publish-policies",
    options.listing_options,
    options.LOG,
    option("--policies", "what to look for in titles", nargs="+", default=POLICIES),
)
def publish_policies(spark: SparkSession, args: Namespace) -> None:
    """Publish one message to the policy feed per listed post and policy mentioned in its title."""
    destination = options.open_destination(spark, args.log)
    publishing.publish_policies(read_listings(spark, args), destination, args.policies)


@command("publish-raw", options.listing_options, options.LOG)
def publish_raw(spark: SparkSession, args: Namespace) -> None:
    """Publish every listed post to the unfiltered feed."""
    publishing.publish_raw(
        read_listings(spark, args), options.open_destination(spark, args.log)
    )


@command(
    "report",
    options.TABLE,
    options.OUT,
    options.AFTER,
    option("--community", "report on this community only"),
    option("--keyword", "report on this keyword only"),
    _ROWS,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Write daily box-plot statistics, post counts and comment counts for a scored table."""
    table = options.open_scored_table(spark, args.table)
    daily_report = reporting.write_daily_report(
        table, args.out, args.after, args.community, args.keyword
    )
    daily_report.show(args.rows, truncate=False)


@command("overview", options.TABLE, options.AFTER, _ROWS)
def overview(spark: SparkSession, args: Namespace) -> None:
    """Show the size of a scored table and the months and days that it covers."""
    table = options.open_scored_table(spark, args.table)
    build_table_overview(table.read(), args.after).show(args.rows, truncate=100)


@command(
    "chain",
    options.listing_options,
    options.scorer_options,
    options.OUT,
    options.KEYWORDS,
    options.AFTER,
    _ROWS,
)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Publish listed posts, score the messages as a stream and write the daily report."""
    listings = read_listings(spark, args)
    scorer = load_scorer(spark, args)
    daily_report = reporting.report_from_listings(
        listings, scorer, args.out, args.keywords, args.after
    )
    daily_report.show(args.rows, truncate=False)


@command(
    "refresh",
    options.LOG,
    options.scorer_options,
    options.OUT,
    options.AFTER,
    time_option(
        "--appended-since", "skip older messages; overlapping the last run is harmless"
    ),
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh a stored daily report, recomputing only days with new messages."""
    messages = _read_post_messages(spark, args)
    if args.appended_since:
        messages = messages.filter(
            messages.appended_at >= timestamp_literal(args.appended_since)
        )
    IncrementalReport(spark, args.out, load_scorer(spark, args), args.after).refresh(
        messages
    )


@command("quarantine", options.LOG, options.OUT)
def screen(spark: SparkSession, args: Namespace) -> None:
    """Store valid post messages as typed rows and quarantine invalid ones as is, with a reason."""
    quarantine.quarantine(
        _read_post_messages(spark, args), quarantine.quarantine_table(spark, args.out)
    )


@command(
    "score-months",
    options.LOG,
    options.scorer_options,
    options.OUT,
    options.TEXT_FIELDS,
)
def score_months(spark: SparkSession, args: Namespace) -> None:
    """Batch-score all post messages into a new table partitioned by month."""
    table = backfill.monthly_scored_table(spark, args.out)
    backfill.create_table(
        _read_post_messages(spark, args), load_scorer(spark, args), table, args.text
    )


@command(
    "backfill",
    options.TABLE,
    options.scorer_options,
    options.TEXT_FIELDS,
    option("--months", "the months to replace, as yyyy-MM", nargs="+", required=True),
)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Score chosen months of a table from score-months again, and replace only those."""
    table = backfill.monthly_scored_table(spark, args.table)
    backfill.backfill(load_scorer(spark, args), table, args.months, args.text)


@command("merge", options.listing_options, options.LOG, options.TABLE, options.KEYWORDS)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge listed posts into the mentions table, creating it from the log first if needed."""
    table = merging.mention_table(spark, args.table)
    merging.create_from_messages(_read_post_messages(spark, args), table)
    merging.merge_listings(read_listings(spark, args), table, args.keywords)


@command(
    "compact",
    options.TABLE,
    options.OUT,
    option(
        "--file-bytes",
        "the target file size",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
    ),
    _ROWS,
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a scored table's small files into larger files in a new folder."""
    table = options.open_scored_table(spark, args.table)
    result = compaction.compact(table, args.out, args.file_bytes)
    result.summary().show(args.rows, truncate=False)


@command("erase", options.listing_options, options.TABLE, options.OUT)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Copy a scored table to a new folder, redacting the authors and bodies of deleted posts."""
    table = options.open_scored_table(spark, args.table)
    redacted_rows = erase_deleted(
        table, read_listings(spark, args), ScoredTable(spark, args.out)
    )
    print(
        f"Erased {redacted_rows.count()} rows. {args.table} holds their values until you remove it."
    )


@command(
    "import",
    option("--root", "holds <community>/<keyword>/*/", required=True),
    options.OUT,
)
def import_folders(spark: SparkSession, args: Namespace) -> None:
    """Import externally scored posts from per-topic folders into a new scored table."""
    import_topic_folders(spark, args.root, args.out)


@command(
    "train",
    options.listing_options,
    option("--ratings", "a Parquet table of people's ratings of titles", required=True),
    options.OUT,
    time_option(
        "--test-from", "hold out the posts created from this time on", TRAINING_END
    ),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a title classifier that other commands can use as a scorer."""
    posts = get_latest_posts(read_listings(spark, args), "title", "created_utc")
    ratings = read_files(spark, args.ratings, TABLE_SCHEMAS["title_ratings"])
    classify_posts(posts, ratings, args.out, args.test_from)


class _ListQueriesAction(Action):
    """Print the available queries and exit before Spark starts, like `--help`."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        for name, query_fn in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        parser.exit()


@command(
    "query",
    option("name", "the query", choices=discover_queries(), metavar="NAME"),
    option("--list", "list the queries and exit", action=_ListQueriesAction, nargs=0),
    option("--data", "the folder that holds the forum's tables", required=True),
    option("--out", "a new folder for the whole result, instead of printing its start"),
    option("--format", "the format to write", choices=FILE_FORMATS, default="parquet"),
    options.campaign_options,
    option("--communities", "for standings, only these (default: all)", nargs="+"),
    _ROWS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query, optionally overriding the default campaign settings."""
    query_fn = discover_queries()[args.name]
    overrides = options.get_campaign_overrides(args)
    query_params = inspect.signature(query_fn).parameters
    query_kwargs = {"campaign": overrides, "communities": args.communities}
    query_kwargs = {name: value for name, value in query_kwargs.items() if value}
    if unsupported := query_kwargs.keys() - query_params.keys():
        raise options.UsageError(
            f"{args.name} takes no {' or '.join(sorted(unsupported))}"
        )
    if overrides:
        query_kwargs["campaign"] = replace(
            query_params["campaign"].default, **overrides
        )
    result = query_fn(spark, args.data, **query_kwargs)
    if args.out:
        result.write.save(args.out, args.format)
    else:
        result.show(args.rows, truncate=100)


def _read_post_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return options.open_log(spark, args.log).read(ALL_POSTS)


COMMANDS = (
    publish,
    publish_unsent,
    publish_policies,
    publish_raw,
    report,
    overview,
    chain,
    refresh,
    screen,
    score_months,
    rescore,
    merge,
    compact,
    erase,
    import_folders,
    train,
    query,
)
