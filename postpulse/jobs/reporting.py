"""Write the daily report, either from a scored table or end to end from listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.analytics.daily import REPORT_KEY, build_daily_report
from postpulse.campaign import CANDIDATES, REPORT_START
from postpulse.functions.times import TimestampLike
from postpulse.functions.topics import as_topic_keyword
from postpulse.jobs.publishing import publish_candidates
from postpulse.operators.scoring import Scorer
from postpulse.schemas import LISTING_SCHEMA
from postpulse.sources.files import append_json_lines, read_files
from postpulse.sources.logs import TopicFolder
from postpulse.storage.scored import ScoredTable
from postpulse.streaming.scoring import start_scoring
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries


def write_daily_report(
    table: ScoredTable,
    output_path: str,
    start: TimestampLike = REPORT_START,
    community: str | None = None,
    keyword: str | None = None,
) -> DataFrame:
    """Write the report to a new directory, sorted by date per community and keyword, and return it.

    Passing a community or keyword prunes the scan to the matching partitions.
    """
    scored = table.read()
    if community is not None:
        scored = scored.filter(F.col("community") == community)
    if keyword is not None:
        scored = scored.filter(F.col("keyword") == as_topic_keyword(keyword))
    report = build_daily_report(scored, start)
    report.orderBy(*REPORT_KEY).write.parquet(output_path)
    return table.spark.read.schema(report.schema).parquet(output_path)


def report_from_listings(
    listings: DataFrame,
    scorer: Scorer,
    root: str,
    keywords: Sequence[str] = CANDIDATES,
    start: TimestampLike = REPORT_START,
) -> DataFrame:
    """Run the full pipeline in a new directory: ingest, publish, score and report.

    Stage outputs are stored in `listings`, `topics`, `scored` and `report` under `root`. Each
    stage reads the previous stage's output, so any of them can later be rerun independently.
    """
    spark = listings.sparkSession
    topics = TopicFolder(spark, f"{root}/topics")
    table = ScoredTable(spark, f"{root}/scored")
    append_json_lines(listings, f"{root}/listings")
    staged_listings = read_files(spark, f"{root}/listings", LISTING_SCHEMA, "json")
    publish_candidates(staged_listings, topics, keywords)
    await_queries(start_scoring(topics, scorer, table, AVAILABLE_NOW))
    return write_daily_report(table, f"{root}/report", start)
