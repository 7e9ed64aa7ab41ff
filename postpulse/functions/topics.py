"""Topic names. Posts use `posts_<keyword>_<community>`; legacy producers omit the community."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName

POST_TOPIC_FORMAT = "posts_%s_%s"
POST_TOPIC_PATTERN = "posts_.*"

CANDIDATE_TOPIC = "candidate"
POLICY_TOPIC = "policy"
RAW_TOPIC = "raw"
COMMENT_TOPIC = "comments"


def as_topic_keyword(keyword: str) -> str:
    """Validate a keyword and lowercase it for use in topic names and tables.

    Raises:
        ValueError: If the keyword is empty or contains `_`, the delimiter in topic names.
    """
    if not keyword or "_" in keyword:
        raise ValueError(
            f"{keyword!r} cannot name a topic: it is empty or holds an underscore"
        )
    return keyword.lower()


def post_topic(keyword: ColumnOrName, community: ColumnOrName) -> Column:
    """Build the post topic name for a keyword and community."""
    return F.format_string(POST_TOPIC_FORMAT, keyword, community)


def topic_keyword(topic: ColumnOrName) -> Column:
    """Extract the keyword from a post topic name."""
    return F.substring_index(F.substring_index(topic, "_", 2), "_", -1)


def topic_community(topic: ColumnOrName) -> Column:
    """Extract a post topic's community, preserving case and underscores, or null if absent."""
    start = F.length(F.substring_index(topic, "_", 2)) + 2
    return F.nullif(F.substr(topic, start), F.lit(""))
