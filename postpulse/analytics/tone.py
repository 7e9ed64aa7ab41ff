"""Fine-grained sentiment scoring and lexicon coverage of post titles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.campaign import CANDIDATES
from postpulse.functions.numbers import array_sum
from postpulse.functions.text import is_blank, concat_text, matched_keywords, words
from postpulse.functions.times import from_epoch, month_key
from postpulse.operators.scoring import Lexicon, ModifiedLexicon, Scorer, mean_polarity


def title_and_body(
    posts: DataFrame,
    scorer: Scorer,
    title_col: str = "title",
    body_col: str = "selftext",
) -> DataFrame:
    """Add sentiment columns for the title, the full body and their combined text.

    `lexicon_hits` counts lexicon matches across both fields and is null for non-lexicon scorers.
    A lexicon scorer tokenizes each field once and reuses the matches for the combined score.
    """
    if not isinstance(scorer, Lexicon):
        text_cols = {
            "title": title_col,
            "body": body_col,
            "combined": concat_text([title_col, body_col]),
        }
        for name, text_col in text_cols.items():
            posts = scorer.score(posts, text_col, f"{name}_sentiment")
        return posts.withColumn("lexicon_hits", F.lit(None).cast("bigint"))
    posts_with_hits = scorer.with_hits(
        scorer.with_hits(posts, title_col, "_title"), body_col, "_body"
    )
    hit_cols = {
        "title": "_title",
        "body": "_body",
        "combined": F.concat("_title", "_body"),
    }
    return posts_with_hits.select(
        *posts.columns,
        *(
            mean_polarity(array_sum(hit_col), F.size(hit_col)).alias(
                f"{name}_sentiment"
            )
            for name, hit_col in hit_cols.items()
        ),
        F.size(hit_cols["combined"]).cast("bigint").alias("lexicon_hits"),
    )


def with_modifiers(posts: DataFrame, scorer: ModifiedLexicon) -> DataFrame:
    """Return each title's sentiment with and without modifiers, and its modified word count."""
    return scorer.read(posts, "title", "reading").select("id", "reading.*")


def compute_targeted_sentiment(
    posts: DataFrame, lexicon: Lexicon, keywords: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Compute per-keyword sentiment for titles that mention every keyword.

    Each lexicon word is attributed to the nearest keyword. Ties count toward each tied keyword.
    """
    forward_window, backward_window = (
        Window.partitionBy("id").orderBy(direction("position"))
        for direction in (F.asc, F.desc)
    )

    def distance_to(keyword: str) -> Column:
        match_pos = F.when(F.col("word").contains(keyword), F.col("position"))
        prev_pos = F.max(match_pos).over(forward_window)
        next_pos = F.min(match_pos).over(backward_window)
        return F.least(F.col("position") - prev_pos, next_pos - F.col("position"))

    def score_keyword(index: int, keyword: str) -> Column:
        target_polarity = F.when(
            F.col("distances")[index] == F.array_min("distances"), F.col("polarity")
        )
        return F.struct(
            F.lit(keyword).alias("keyword"),
            F.count(target_polarity).alias("words"),
            mean_polarity(F.sum(target_polarity), F.count(target_polarity)).alias(
                "sentiment"
            ),
        )

    matching_posts = posts.filter(
        F.size(matched_keywords("title", keywords)) == len(keywords)
    )
    title_words = F.arrays_zip(words("title").alias("word"), "polarity")
    return (
        lexicon.with_values(matching_posts, "title", "polarity")
        .select("id", F.posexplode(title_words).alias("position", "entry"))
        .select("id", "position", "entry.*")
        .withColumn("distances", F.array(*map(distance_to, keywords)))
        .groupBy("id")
        .agg(
            F.array(*(score_keyword(*item) for item in enumerate(keywords))).alias(
                "shares"
            ),
            mean_polarity(F.sum("polarity"), F.count("polarity")).alias(
                "title_sentiment"
            ),
        )
        .select("id", F.inline("shares"), "title_sentiment")
    )


def compute_lexicon_coverage(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count blank, unmatched, neutral and polar titles per community and month."""
    title_stats = lexicon.with_values(posts, "title", "polarity").select(
        "community",
        month_key(from_epoch("created_utc")).alias("month_key"),
        is_blank("title").alias("blank"),
        F.size("polarity").alias("words"),
        F.size(F.array_compact("polarity")).alias("hits"),
        array_sum(F.array_compact("polarity")).alias("total"),
    )
    return title_stats.groupBy("community", "month_key").agg(
        F.count("*").alias("posts"),
        F.count_if("blank").alias("blank_titles"),
        F.count_if(F.expr("NOT blank AND hits = 0")).alias("unmatched_titles"),
        F.count_if(F.expr("hits > 0 AND total = 0")).alias("neutral_titles"),
        F.count_if(F.expr("total != 0")).alias("polar_titles"),
        F.sum("words").alias("words"),
        F.sum("hits").alias("lexicon_hits"),
    )
