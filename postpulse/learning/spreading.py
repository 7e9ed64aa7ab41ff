"""Infer polarities for out-of-lexicon words by label propagation over title co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numbers import array_sum
from postpulse.functions.text import distinct_words
from postpulse.operators.joins import MAX_BROADCAST_ROWS, RepeatedJoin
from postpulse.operators.scoring import POLARITY_SCALE, Lexicon
from postpulse.storage.workspace import IterationStateTable, checkpoint


def propagate_polarity(
    posts: DataFrame,
    lexicon: Lexicon,
    num_iterations: int = 10,
    min_posts: int = 5,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the `polarity` of each out-of-lexicon `word` with at least `min_posts` `posts`.

    Unknown words start at 0. Each iteration assigns every title the mean polarity of its distinct
    words, then every unknown word the mean polarity of its titles. An iteration shuffles only
    partial sums, never individual word occurrences, and materialises the word polarities.
    """
    titles = checkpoint(_deduplicate_titles(posts, lexicon)).repartition("title")
    title_words = titles.withColumn("word", F.explode("unknown"))
    words = checkpoint(
        title_words.groupBy("word").agg(
            F.sum("copies").alias("posts"), F.lit(0.0).alias("polarity")
        )
    )
    word_join = RepeatedJoin(
        title_words.select("title", "word"), words.drop("polarity"), broadcast_rows
    )
    weighted_polarity = (
        F.col("copies") * (F.col("known") + F.col("learned")) / F.col("length")
    )
    state_table = IterationStateTable(posts.sparkSession, "polarities")
    for _ in range(num_iterations):
        learned_sums = (
            word_join.to(words).groupBy("title").agg(F.sum("polarity").alias("learned"))
        )
        words = state_table.replace(
            titles.join(learned_sums, "title")
            .select(
                "copies",
                weighted_polarity.alias("pull"),
                F.explode("unknown").alias("word"),
            )
            .groupBy("word")
            .agg(
                F.sum("copies").alias("posts"),
                F.expr("sum(pull) / sum(copies) AS polarity"),
            )
        )
    return words.filter(F.col("posts") >= min_posts)


def _deduplicate_titles(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per word set, with a `title` ID, `copies`, `length` and `unknown` words.

    Lexicon polarities are constant across iterations, so they are summed once here into `known`.
    """
    word_sets = posts.groupBy(
        F.sort_array(distinct_words("title")).alias("words")
    ).count()
    polarities_df = lexicon.with_values(
        word_sets, F.array_join("words", " "), "polarities"
    )
    return polarities_df.select(
        F.monotonically_increasing_id().alias("title"),
        F.col("count").alias("copies"),
        F.size("words").alias("length"),
        (array_sum(F.array_compact("polarities")) / POLARITY_SCALE).alias("known"),
        F.filter("words", lambda _, index: F.col("polarities")[index].isNull()).alias(
            "unknown"
        ),
    )
