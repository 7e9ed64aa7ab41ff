"""Column expressions for tokenization, keyword matching and whitespace handling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName
from postpulse.schemas import DELETED_AUTHOR

_WORD_PATTERN = r"\p{L}+"
_NON_WHITESPACE_PATTERN = r"(?U)\S"
# The lookbehind ensures each inner whitespace run is tried once, so trimming takes linear time.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def concat_text(columns: Sequence[ColumnOrName]) -> Column:
    """Concatenate the columns with single spaces, treating nulls as empty strings."""
    return F.concat_ws(" ", *map(or_empty, columns))


def words(text: ColumnOrName) -> Column:
    """Tokenize into lowercase runs of Unicode letters, in order. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(_WORD_PATTERN), 0)


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct words in the text."""
    return F.array_distinct(words(text))


def title_key(title: ColumnOrName) -> Column:
    """Normalize a title to space-separated words, ignoring case, digits and punctuation."""
    return F.array_join(words(title), " ")


def names(text: ColumnOrName, keyword: str) -> Column:
    """Check whether the keyword is a case-insensitive substring of the text. Never returns null."""
    return F.lower(or_empty(text)).contains(keyword.lower())


def matched_keywords(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the distinct keywords found in the text, lowercased. Intended for short keyword lists."""
    unique_keywords = dict.fromkeys(keyword.lower() for keyword in keywords)
    matches = F.array(
        *(F.when(names(text, keyword), keyword) for keyword in unique_keywords)
    )
    return F.array_compact(matches.cast("array<string>"))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return ~or_empty(text).rlike(_NON_WHITESPACE_PATTERN)


def one_line(text: ColumnOrName) -> Column:
    """Replace each line feed with a space, then trim Unicode whitespace from both ends."""
    return F.regexp_replace(F.replace(text, F.lit("\n"), F.lit(" ")), _TRIM_PATTERN, "")


def preview(text: ColumnOrName, length: int) -> Column:
    """Truncate to `length` characters for display. Null or empty text becomes the string `NULL`."""
    return F.when(F.octet_length(text) > 0, F.substring(text, 1, length)).otherwise(
        "NULL"
    )


def null_if_deleted_author(author: ColumnOrName) -> Column:
    """Replace the deleted-account placeholder with null."""
    return F.nullif(author, F.lit(DELETED_AUTHOR))
