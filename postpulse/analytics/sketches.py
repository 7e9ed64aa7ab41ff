"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.analytics.daily import filter_after_start
from postpulse.campaign import REPORT_START
from postpulse.functions.text import concat_text, null_if_deleted_author, words
from postpulse.functions.times import TimestampLike, month_key
from postpulse.operators.quantiles import QUARTILES

AUTHOR_SKETCH_SCHEMA = "keyword string, date date, messages bigint, sketch binary"

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14

_MERGE_BUCKETS = 1000


def approximate_quartiles(
    scored: DataFrame, start: TimestampLike = REPORT_START, rank_error: float = 0.001
) -> DataFrame:
    """Estimate sentiment quartiles per keyword and day, with a rank error up to `rank_error`."""
    probabilities = list(QUARTILES.values())
    quartiles = F.percentile_approx(
        "sentiment", probabilities, math.ceil(1 / rank_error)
    )
    return (
        filter_after_start(scored, start)
        .groupBy("keyword", "date")
        .agg(
            F.count("*").alias("messages"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )


def build_daily_author_sketches(messages: DataFrame) -> DataFrame:
    """Count decoded messages and build a HyperLogLog sketch of authors per keyword and day."""
    # Hash author names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), _HLL_PRECISION)
    return (
        filter_after_start(
            messages.filter(null_if_deleted_author("author").isNotNull()), None
        )
        .groupBy("keyword", "date")
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per keyword and `grain`: day, month and all."""
    periods = F.create_map(
        *(F.lit("day"), F.col("date").cast("string")),
        *(F.lit("month"), month_key("date")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("keyword", "grain", "period")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
        )
    )


def find_frequent_words(messages: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find words that make up at least `min_support` of each keyword's title and body words.

    A frequent-items sketch estimates each frequency to within `min_support / 4`. A cutoff of
    `0.75 * min_support` therefore includes every qualifying word and none below `min_support / 2`.
    """
    cutoff = 0.75 * min_support
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(16 / min_support)
    # Merge in two stages. With few keywords, a single task would otherwise merge every sketch.
    merge_bucket = F.spark_partition_id() % _MERGE_BUCKETS
    top_words = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        messages.withColumn("lane", merge_bucket)
        .withColumn("word", F.explode(words(concat_text(["title", "selftext"]))))
        .groupBy("keyword", "lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("keyword")
        .agg(top_words.alias("frequent"), F.sum("n").alias("total_words"))
        .select(
            "keyword", F.inline("frequent").alias("word", "occurrences"), "total_words"
        )
        .filter(F.col("occurrences") >= cutoff * F.col("total_words"))
    )
