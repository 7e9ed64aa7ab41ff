"""Apply one corpus operator to Parquet tables: `python -m postpulse.llm OPERATOR --help`."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse.cli.options import OUT, command, option
from postpulse.llm import decontamination, mixing, near_duplicates, span_dedup
from postpulse.llm.chat import format_chats
from postpulse.llm.line_dedup import remove_similar_lines
from postpulse.llm.quality_classifier import fit_quality_model, score_quality
from postpulse.llm.quality_rules import keep_good
from postpulse.llm.sharding import assign_shards
from postpulse.llm.token_files import write_token_files
from postpulse.session import build_session

_IO_OPTIONS = (option("--input", "the Parquet table to read", required=True), OUT)
_SIMILARITY = option(
    "--similarity", "the least Jaccard similarity", type=float, default=0.8
)


@command("filter", *_IO_OPTIONS)
def filter_rules(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents that pass the quality rules."""
    keep_good(_read_input(spark, args)).write.parquet(args.out)


@command(
    "score",
    *_IO_OPTIONS,
    option("--labels", "a table of doc_id and quality", required=True),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Train a quality classifier on the labels and score each document."""
    docs = _read_input(spark, args)
    model = fit_quality_model(docs, spark.read.parquet(args.labels))
    score_quality(docs, model).write.parquet(args.out)


@command("dedup-documents", *_IO_OPTIONS, _SIMILARITY)
def dedup_documents(spark: SparkSession, args: Namespace) -> None:
    """Keep the first document of each group of near duplicates."""
    config = near_duplicates.SimilarityConfig(similarity=args.similarity)
    near_duplicates.drop_near_duplicates(
        _read_input(spark, args), config
    ).write.parquet(args.out)


@command("dedup-lines", *_IO_OPTIONS, _SIMILARITY)
def dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove lines that are near duplicates of an earlier line."""
    remove_similar_lines(_read_input(spark, args), args.similarity).write.parquet(
        args.out
    )


@command("dedup-spans", *_IO_OPTIONS)
def dedup_spans(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate sentence spans, keeping the first occurrence."""
    span_dedup.remove_repeated_spans(_read_input(spark, args)).write.parquet(args.out)


@command(
    "decontaminate",
    *_IO_OPTIONS,
    option("--benchmark", "a table of item_id and text", required=True),
    option("--window", "the words of a leak", type=int, default=decontamination.WINDOW),
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain benchmark text."""
    benchmark = spark.read.parquet(args.benchmark)
    clean_docs = decontamination.decontaminate(
        _read_input(spark, args), benchmark, args.window
    )
    clean_docs.write.parquet(args.out)


@command(
    "mix",
    *_IO_OPTIONS,
    option("--weights", "weights as SOURCE=NUMBER", nargs="+", default=()),
    option("--others", "the weight of each other source", type=float, default=1.0),
    option(
        "--scale",
        "the words of the mix, relative to the input",
        type=float,
        default=1.0,
    ),
    option("--max-repeats", "the most copies of a document", type=int, default=2),
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Downsample and upsample documents to match the given source weights."""
    entries = (entry.rpartition("=") for entry in args.weights)
    weights = mixing.named_weights(
        {name: float(w) for name, _, w in entries}, args.others
    )
    config = mixing.MixConfig(weights, args.scale, args.max_repeats)
    mixing.mix_sources(_read_input(spark, args), config).write.parquet(args.out)


@command("shard", *_IO_OPTIONS, option("--shards", "how many", type=int, required=True))
def shard(spark: SparkSession, args: Namespace) -> None:
    """Assign each document a shard and slot, and write the output partitioned by shard."""
    assign_shards(_read_input(spark, args), args.shards).write.partitionBy(
        "shard"
    ).parquet(args.out)


@command(
    "tokenize",
    *_IO_OPTIONS,
    option("--tokenizer", "a JSON file of the tokenizers library", required=True),
    option("--end-id", "the id that ends each document", type=int, required=True),
)
def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as compressed token ids."""
    write_token_files(_read_input(spark, args), args.out, args.tokenizer, args.end_id)


@command("format-chats", *_IO_OPTIONS)
def chats(spark: SparkSession, args: Namespace) -> None:
    """Convert a chat event log into formatted conversations with loss spans."""
    format_chats(_read_input(spark, args)).write.parquet(args.out)


COMMANDS = (
    filter_rules,
    score,
    dedup_documents,
    dedup_lines,
    dedup_spans,
    decontaminate,
    mix,
    shard,
    tokenize,
    chats,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    parser = ArgumentParser(
        "python -m postpulse.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="OPERATOR", required=True)
    for cmd in COMMANDS:
        subparser = subparsers.add_parser(
            cmd.name, help=cmd.run.__doc__, description=cmd.run.__doc__
        )
        subparser.set_defaults(run=cmd.run)
        for add_option in cmd.options:
            add_option(subparser)
    args = parser.parse_args(argv)
    args.run(spark or build_session("postpulse-corpus"), args)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.input)


if __name__ == "__main__":
    main()
