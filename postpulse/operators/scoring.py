"""Sentiment scorers that assign text a score between -1 and 1."""

from collections.abc import Callable, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName
from postpulse.functions.numbers import array_sum
from postpulse.functions.text import is_blank, concat_text, or_empty
from postpulse.operators.payloads import decode_posts
from postpulse.operators.word_lookup import INLINE_LIMIT, WordLookup
from postpulse.schemas import POST_FIELDS

# Polarities are stored as scaled integers so sums are exact and order-independent.
POLARITY_SCALE = 10_000.0


class Scorer(Protocol):
    """Interface for adding a sentiment column to a DataFrame."""

    def score(
        self, df: DataFrame, text: ColumnOrName, output_col: str = "sentiment"
    ) -> DataFrame:
        """Add the sentiment score of `text`. Null and blank texts score exactly 0."""


class Lexicon(WordLookup):
    """Scores text as the mean polarity of the words found in the lexicon, including repeats.

    `entries` has the columns `word` and `pol_i` (the polarity multiplied by `POLARITY_SCALE`).
    """

    def __init__(self, entries: DataFrame, inline_limit: int = INLINE_LIMIT):
        super().__init__(entries, "pol_i", inline_limit)

    def score(
        self, df: DataFrame, text: ColumnOrName, output_col: str = "sentiment"
    ) -> DataFrame:
        """Add the sentiment score of `text`, or 0 if no word matches the lexicon."""
        hits = self.with_hits(df, text, output_col)
        return hits.withColumn(
            output_col, mean_polarity(array_sum(output_col), F.size(output_col))
        )


class ModifiedLexicon:
    """Lexicon scorer in which consecutive modifiers, as in "not very good", scale the next word.

    `modifiers` has the columns `word` and `factor_pct`. Scaled polarities are clipped to [-1, 1].
    A word in both tables acts as both a sentiment word and a modifier.
    """

    def __init__(self, lexicon: Lexicon, modifiers: DataFrame):
        self._lexicon = lexicon
        self._modifiers = WordLookup(modifiers, "factor_pct")

    def score(
        self, df: DataFrame, text: ColumnOrName, output_col: str = "sentiment"
    ) -> DataFrame:
        """Add the sentiment score of `text`, or 0 if no word matches the lexicon."""
        return self.read(df, text, output_col).withColumn(
            output_col, F.col(output_col).sentiment
        )

    def read(self, df: DataFrame, text: ColumnOrName, output_col: str) -> DataFrame:
        """Add a struct column with `sentiment`, `plain_sentiment` and `modified_words` fields."""

        def merge_word(acc: Column, word: Column) -> Column:
            polarity = word["_polarity"]
            factor = F.coalesce(acc.factor, F.lit(1.0))
            # A long modifier chain can overflow to infinity, and infinity times zero is NaN.
            scaled = F.nanvl(polarity * factor, F.lit(0.0))
            clipped = F.greatest(
                F.least(scaled, F.lit(POLARITY_SCALE)), F.lit(-POLARITY_SCALE)
            )
            is_modified = polarity.isNotNull() & acc.factor.isNotNull()
            return F.struct(
                (factor * (word["_percent"] / 100)).alias("factor"),
                (acc.total + F.when(polarity.isNull(), 0.0).otherwise(clipped)).alias(
                    "total"
                ),
                (acc.modified + is_modified.cast("int")).alias("modified"),
            )

        def finalize(acc: Column) -> Column:
            hits = F.array_compact("_polarity")
            return F.struct(
                mean_polarity(acc.total, F.size(hits)).alias("sentiment"),
                mean_polarity(array_sum(hits), F.size(hits)).alias("plain_sentiment"),
                acc.modified.alias("modified_words"),
            )

        enriched = self._lexicon.with_values(df, text, "_polarity")
        enriched = self._modifiers.with_values(enriched, text, "_percent")
        initial = F.expr(
            "struct(CAST(NULL AS double) AS factor, 0D AS total, 0L AS modified)"
        )
        scores = F.aggregate(
            F.arrays_zip("_polarity", "_percent"), initial, merge_word, finalize
        )
        return enriched.withColumn(output_col, scores).drop("_polarity", "_percent")


class FunctionScorer:
    """Scores text with a user-supplied Python function wrapped in a pandas UDF."""

    def __init__(self, function: Callable[[str], float]):
        def score_batch(texts: pd.Series) -> pd.Series:
            return texts.map(function, na_action="ignore").astype("float64")

        self._udf = F.pandas_udf(score_batch, "double")

    def score(
        self, df: DataFrame, text: ColumnOrName, output_col: str = "sentiment"
    ) -> DataFrame:
        """Add the function's score for `text`. Null and blank texts score 0 without calling it."""
        sentiment = self._udf(F.when(~is_blank(text), or_empty(text)))
        return df.withColumn(output_col, F.coalesce(sentiment, F.lit(0.0)))


def mean_polarity(total: Column, hit_count: Column) -> Column:
    """Return the mean polarity of `hit_count` lexicon words whose `pol_i` values sum to `total`."""
    return F.coalesce(F.try_divide(total, hit_count * POLARITY_SCALE), F.lit(0.0))


def score_messages(
    messages: DataFrame, scorer: Scorer, text_fields: Sequence[str] = ("title",)
) -> DataFrame:
    """Decode all post fields and add `combined_text` and its `sentiment`, one row per message."""
    posts = decode_posts(messages, *POST_FIELDS)
    posts = posts.withColumn("combined_text", concat_text(text_fields))
    return scorer.score(posts, "combined_text")


def score_titles(messages: DataFrame, scorer: Scorer, *fields: str) -> DataFrame:
    """Decode only `title` and `fields` from post messages and add the title's `sentiment`."""
    return scorer.score(decode_posts(messages, "title", *fields), "title")
