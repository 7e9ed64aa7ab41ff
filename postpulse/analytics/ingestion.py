"""Coverage, latency and routing accuracy of post ingestion from the forum into topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.campaign import CANDIDATES, POLICIES
from postpulse.functions.text import distinct_words
from postpulse.functions.times import micros_between, month_key
from postpulse.operators.joins import broadcast_if_small
from postpulse.operators.matching import explode_by_keyword
from postpulse.operators.ordered import with_previous
from postpulse.operators.payloads import decode_posts
from postpulse.operators.quantiles import QUARTILES, compute_box_plot_stats
from postpulse.operators.scoring import Scorer
from postpulse.schemas import FETCH_ORDER, MENTION_KEY
from postpulse.storage.workspace import checkpoint


def compute_publish_coverage(
    posts: DataFrame, mentions: DataFrame, keywords: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Count `listed` posts, the subset `sent`, and `unlisted` posts per community and keyword.

    A listed post is attributed to its listing's community, regardless of where it was published.
    """
    expected = explode_by_keyword(posts, keywords).selectExpr(
        *MENTION_KEY, "community AS listed_in"
    )
    published = mentions.selectExpr(
        *MENTION_KEY, "community AS sent_to", "true AS was_sent"
    )
    return (
        expected.join(published, list(MENTION_KEY), "full")
        .groupBy(F.coalesce("listed_in", "sent_to").alias("community"), "keyword")
        .agg(
            F.count("listed_in").alias("listed"),
            F.count_if(F.isnotnull("listed_in") & F.col("was_sent")).alias("sent"),
            F.count_if(F.isnull("listed_in")).alias("unlisted"),
        )
        .withColumn("coverage", F.try_divide("sent", "listed"))
    )


def compute_discovery_latency(listings: DataFrame) -> DataFrame:
    """Compute quartiles of whole minutes from post creation to first fetch, per community.

    `sightings_per_post` indicates how much fetching is spent on previously seen posts.
    """
    minutes = F.floor((F.unix_seconds("fetched_at") - F.floor("created_utc")) / 60)
    first_fetch = F.min_by(
        F.struct("community", minutes.alias("minutes")), F.struct(*FETCH_ORDER)
    )
    posts = listings.groupBy("id").agg(
        first_fetch.alias("first"), F.count("*").alias("seen")
    )
    latencies = posts.select("first.*", "seen")
    return compute_box_plot_stats(
        latencies, ["community"], "minutes", {"sightings": "seen"}
    ).select(
        "community",
        F.col("n").alias("posts"),
        (F.col("sightings") / F.col("n")).alias("sightings_per_post"),
        *(F.col(name).alias(f"{name}_minutes") for name in QUARTILES),
    )


def fetch_outages(runs: DataFrame, factor: float = 5) -> DataFrame:
    """Find gaps between completed fetches that exceed `factor` times the community's mean gap.

    Listings have limited lookback, so posts created during these gaps may be missing.
    A crashed run does not end a gap.
    """
    completed = runs.filter(F.isnotnull("ended_at")).select(
        "community", "started_at", "run_id"
    )
    span = micros_between(F.min("started_at"), F.max("started_at"))
    mean_gaps = completed.groupBy("community").agg(
        F.try_divide(span, F.count("*") - 1).alias("usual")
    )
    previous_start = F.col("previous")[0].started_at
    gap = micros_between(previous_start, "started_at")
    return (
        with_previous(
            completed, ["community"], ["started_at", "run_id"], ["started_at"]
        )
        .join(broadcast_if_small(checkpoint(mean_gaps)), "community")
        .filter(gap > factor * F.col("usual"))
        .select(
            "community",
            previous_start.alias("paused_at"),
            F.col("started_at").alias("resumed_at"),
            F.try_divide(gap, "usual").alias("times_usual"),
        )
    )


def count_routing_errors(messages: DataFrame) -> DataFrame:
    """Count messages per post topic whose fields are inconsistent with the topic or each other.

    Missing or unparseable fields are not counted as errors.
    """
    keyword = F.col("keyword")
    error_conditions = {
        "wrong_key": F.col("msg_key") != keyword.cast("binary"),
        "wrong_candidate": F.col("candidate_key") != keyword,
        "keyword_not_in_title": ~F.lower("title").contains(keyword),
        "wrong_month": F.col("month_key") != month_key("timestamp"),
        "wrong_clock": F.col("created_utc") != F.unix_seconds("timestamp"),
    }
    return (
        decode_posts(
            messages, "candidate_key", "title", "month_key", "timestamp", "created_utc"
        )
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )


def summarize_keyword_matches(
    posts: DataFrame, scorer: Scorer, keywords: Sequence[str] = (*CANDIDATES, *POLICIES)
) -> DataFrame:
    """Summarize title words that contain each keyword as a substring, such as "syntax" for "tax".

    `doubtful_posts` counts the word's posts that have no whole-word match for the keyword.
    """
    matching_words = F.filter("words", lambda word: word.contains(F.col("keyword")))
    return (
        scorer.score(explode_by_keyword(posts, keywords), "title")
        .withColumn("words", distinct_words("title"))
        .withColumn("word", F.explode(matching_words))
        .groupBy("keyword", "word")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(~F.array_contains("words", F.col("keyword"))).alias(
                "doubtful_posts"
            ),
            F.avg("sentiment").alias("mean_sentiment"),
        )
    )
