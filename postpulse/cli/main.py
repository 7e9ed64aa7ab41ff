"""Parse the command line, start Spark and run the selected job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

import postpulse
from postpulse.campaign import CampaignError
from postpulse.cli import batch, streams
from postpulse.cli.options import UsageError
from postpulse.session import build_session
from postpulse.streaming.sinks import CheckpointMismatch

_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "{path} does not exist",
    "PATH_ALREADY_EXISTS": "{outputPath} exists already; name a new folder",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = ArgumentParser(prog="postpulse", description=postpulse.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--log-level", default="WARN", help="Spark's log level (default: WARN)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        summary = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(run=command.run)
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Streaming commands block until their stream terminates."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(postpulse.__name__).setLevel(logging.INFO)
    spark = build_session(
        f"postpulse-{args.command}", args.master, log_level=args.log_level
    )
    try:
        args.run(spark, args)
    except (UsageError, CampaignError, CheckpointMismatch) as error:
        parser.exit(2, f"postpulse {args.command}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        message = _PATH_ERROR_MESSAGES[error.getCondition()].format(
            **error.getMessageParameters()
        )
        parser.exit(2, f"postpulse {args.command}: {message}\n")
