"""Match posts to the keywords that their titles contain, producing one row per match."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import matched_keywords, or_empty

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

AUTOMATON_LIMIT = 200_000
_PREFIX_LENGTH = 4


def explode_by_keyword(
    posts: DataFrame, keywords: Sequence[str], output_col: str = "keyword"
) -> DataFrame:
    """Return one row per post and keyword matched in its `title`. Suits short keyword lists."""
    return posts.withColumn(output_col, F.explode(matched_keywords("title", keywords)))


def filter_single_keyword_posts(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep the posts whose `title` matches exactly one keyword, and add it as `keyword`."""
    matches = matched_keywords("title", keywords)
    return posts.where(F.size(matches) == 1).withColumn("keyword", F.get(matches, 0))


def match_terms(
    posts: DataFrame, terms: DataFrame, automaton_limit: int = AUTOMATON_LIMIT
) -> DataFrame:
    """Return one row per post and `term` found in its lower-cased `title`. Suits long term lists.

    Terms must be unique, non-empty and lower case, and may overlap. Up to `automaton_limit` terms
    are broadcast as an Aho-Corasick automaton, which scans each title once regardless of the term
    count. Longer lists, and installations without `pyahocorasick`, fall back to a join.
    """
    if ahocorasick is not None:
        term_list = [
            row.term
            for row in terms.select("term").limit(automaton_limit + 1).collect()
        ]
        if 0 < len(term_list) <= automaton_limit:
            return _match_by_automaton(posts, term_list)
    return _match_by_join(posts, terms)


def _match_by_automaton(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    automaton_bc = posts.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf("array<string>")
    def find_terms(titles: pd.Series) -> pd.Series:
        search = automaton_bc.value.iter
        return titles.map(lambda title: sorted({term for _, term in search(title)}))

    # With a plain explode, Spark adds a filter on the array and evaluates the UDF twice.
    matched = posts.withColumn(
        "term", F.explode_outer(find_terms(F.lower(or_empty("title"))))
    )
    return matched.where(F.isnotnull("term"))


def _match_by_join(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Join short title substrings to term prefixes, then verify the full match."""
    substrings = [
        F.regexp_extract_all("_lowered", F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in range(1, _PREFIX_LENGTH + 1)
    ]
    term_prefixes = terms.select(
        "term", F.substring("term", 1, _PREFIX_LENGTH).alias("_anchor")
    )
    return (
        posts.withColumn("_lowered", F.lower("title"))
        .withColumn("_anchor", F.explode(F.array_distinct(F.concat(*substrings))))
        .join(term_prefixes, "_anchor")
        .where(F.contains("_lowered", "term"))
        .select(*posts.columns, "term")
    )
