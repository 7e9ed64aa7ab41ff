"""Shared CLI options and helpers that build objects from the parsed arguments."""

import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import datetime
from typing import cast
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from postpulse.campaign import CANDIDATES, REPORT_START, Campaign
from postpulse.functions.topics import POST_TOPIC_PATTERN, as_topic_keyword
from postpulse.learning.title_sentiment import TitleClassifier
from postpulse.operators.scoring import FunctionScorer, Lexicon, ModifiedLexicon, Scorer
from postpulse.schemas import LISTING_SCHEMA, TABLE_SCHEMAS
from postpulse.sources.files import FILE_FORMATS, read_files
from postpulse.sources.kafka import KafkaLog
from postpulse.sources.logs import (
    START_POSITIONS,
    ArchiveLog,
    WritableMessageLog,
    MessageLog,
    Subscription,
    TopicFolder,
)
from postpulse.storage import files
from postpulse.storage.scored import ScoredTable
from postpulse.streaming.sinks import AVAILABLE_NOW

Option = Callable[[ArgumentParser], object]

_KAFKA_PREFIX = "kafka://"
_TOPICS_PREFIX = "topics:"


class UsageError(ValueError):
    """Raised when command-line options are invalid or incompatible."""


@dataclass(frozen=True)
class Command:
    """A subcommand. The docstring of `run` is its help text."""

    name: str
    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option]


def command(name: str, *options: Option) -> Callable[[Callable], Command]:
    """Return a decorator that wraps a `(spark, args)` handler in a `Command`."""
    return lambda handler: Command(name, handler, options)


def option(name: str, description: str, **kwargs) -> Option:
    """Define a CLI argument, forwarding `kwargs` to `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def time_option(name: str, description: str, default: str | None = None) -> Option:
    """Define an ISO date or timestamp argument. Values without a time zone are treated as UTC."""
    return option(
        name, description, type=datetime.fromisoformat, default=default, metavar="TIME"
    )


LOG = option(
    "--log",
    f"{_KAFKA_PREFIX}HOST:PORT, {_TOPICS_PREFIX}FOLDER, or an archive's path",
    required=True,
)
OUT = option("--out", "the folder to write to", required=True)
TABLE = option("--table", "the folder of the stored table", required=True)
TRIGGER = option("--trigger", f"an interval such as '30 seconds', or {AVAILABLE_NOW}")
KEYWORDS = option(
    "--keywords",
    "what to look for in titles",
    nargs="+",
    type=as_topic_keyword,
    default=CANDIDATES,
)
COMMUNITIES = option("--communities", "publish only these (default: all)", nargs="+")
AFTER = time_option(
    "--after", "report on the posts written after this time", REPORT_START
)
TEXT_FIELDS = option(
    "--text",
    "the texts to score",
    nargs="+",
    choices=["title", "selftext"],
    default=["title"],
)


def open_log(
    spark: SparkSession, address: str, files_per_batch: int | None = None
) -> MessageLog:
    """Open the message log at `address`. A path without a prefix is treated as an archive."""
    if address.startswith(_KAFKA_PREFIX):
        url = urlsplit(address)
        return KafkaLog(
            spark, url.netloc, dict(parse_qsl(url.query)), url.path.lstrip("/")
        )
    if address.startswith(_TOPICS_PREFIX):
        return TopicFolder(spark, address.removeprefix(_TOPICS_PREFIX), files_per_batch)
    return ArchiveLog(spark, address, files_per_batch)


def open_destination(spark: SparkSession, address: str) -> WritableMessageLog:
    """Open the writable log at `address`, either a Kafka broker or a topic folder."""
    if not address.startswith((_KAFKA_PREFIX, _TOPICS_PREFIX)):
        raise UsageError(
            f"messages can only be sent to {_KAFKA_PREFIX}HOST:PORT or {_TOPICS_PREFIX}FOLDER"
        )
    return cast(WritableMessageLog, open_log(spark, address))


def open_scored_table(spark: SparkSession, root: str) -> ScoredTable:
    """Open a scored table, raising if it is missing so a mistyped path is not read as empty."""
    table = ScoredTable(spark, root)
    if not files.exists(spark, table.generation(0).folder):
        raise UsageError(f"there is no scored table in {root}")
    return table


def listing_options(parser: ArgumentParser) -> None:
    """Add the options used by `read_listings`."""
    parser.add_argument(
        "--listings", required=True, help="a file or folder of listed posts"
    )
    parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")


def read_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read post listings from the `--listings` path."""
    return read_files(spark, args.listings, LISTING_SCHEMA, args.format)


def scorer_options(parser: ArgumentParser) -> None:
    """Add the options used by `load_scorer`."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--lexicon", help="score with a Parquet table of word and pol_i")
    group.add_argument(
        "--classifier", help="score with the title classifier in this folder"
    )
    group.add_argument("--function", help="score with the Python function MODULE:NAME")
    parser.add_argument(
        "--modifiers", help="with --lexicon, a table of word and factor_pct"
    )


def load_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    """Load the sentiment scorer selected on the command line."""
    if args.modifiers and not args.lexicon:
        raise UsageError("--modifiers needs --lexicon")
    if args.classifier:
        return TitleClassifier(args.classifier)
    if args.function:
        return FunctionScorer(pkgutil.resolve_name(args.function))
    lexicon = Lexicon(read_files(spark, args.lexicon, TABLE_SCHEMAS["lexicon"]))
    if not args.modifiers:
        return lexicon
    modifiers = read_files(spark, args.modifiers, TABLE_SCHEMAS["word_modifiers"])
    return ModifiedLexicon(lexicon, modifiers)


def campaign_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_campaign_overrides`."""
    parser.add_argument(
        "--keywords", dest="candidates", nargs="+", help="the candidates"
    )
    parser.add_argument("--policies", nargs="+", help="the policy keywords")
    parser.add_argument(
        "--followed", nargs=2, metavar=("KEYWORD", "COMMUNITY"), help="one topic"
    )
    time_option("--report-start", "report on the posts written after this time")(parser)
    time_option("--start", "the start of the campaign")(parser)
    time_option("--vote-day", "the day of the vote")(parser)
    time_option("--end", "the end of the campaign")(parser)
    time_option("--training-end", "models learn from the posts before this time")(
        parser
    )


def get_campaign_overrides(args: Namespace) -> dict[str, object]:
    """Return the `Campaign` fields that were set on the command line."""
    field_values = {field.name: getattr(args, field.name) for field in fields(Campaign)}
    return {name: value for name, value in field_values.items() if value is not None}


def subscription_options(parser: ArgumentParser) -> None:
    """Add the options used by `subscription`."""
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--topics", nargs="+", default=(), help="the exact topics to follow"
    )
    group.add_argument(
        "--pattern", default=POST_TOPIC_PATTERN, help="or a regular expression"
    )
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default="earliest",
        help="where a new reader begins",
    )
    parser.add_argument(
        "--fail-on-data-loss",
        action="store_true",
        help="stop if unread messages have expired",
    )


def subscription(args: Namespace) -> Subscription:
    """Build a `Subscription` from the selected topics and start position."""
    return Subscription(
        args.topics, args.pattern, args.start, tolerate_loss=not args.fail_on_data_loss
    )
