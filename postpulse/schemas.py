"""Explicit schemas for input tables and message payloads. Schema inference is never used."""

LISTING_SCHEMA = (
    "id string, run_id bigint, community string, fetched_at timestamp, title string, "
    "selftext string, created_utc double, author string, score int, num_comments int"
)

POSITION_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, appended_at timestamp"
)
MESSAGE_SCHEMA = (
    f"message_id bigint, {POSITION_SCHEMA}, msg_key binary, msg_value binary"
)

TABLE_SCHEMAS = {
    "post_listings": LISTING_SCHEMA,
    "fetch_runs": "run_id bigint, community string, started_at timestamp, ended_at timestamp",
    "post_messages": MESSAGE_SCHEMA,
    "feed_messages": MESSAGE_SCHEMA,
    "comment_messages": MESSAGE_SCHEMA,
    "offset_commits": (
        "commit_id bigint, group_name string, topic string, partition_no int, "
        "next_offset bigint, committed_at timestamp"
    ),
    "title_ratings": (
        "rating_id bigint, post_id string, rater_id bigint, label int, rated_at timestamp"
    ),
    "lexicon": "word string, pol_i int",
    "lexicon_next": "word string, pol_i int",
    "word_modifiers": "word string, factor_pct int",
    "communities": "community string, grp string",
    "watch_terms": "term string",
}

# Fields present in every post payload, mapped to the types they are parsed as.
POST_FIELDS = {
    "id": "string",
    "title": "string",
    "timestamp": "string",
    "created_utc": "double",
    "author": "string",
    "score": "int",
    "num_comments": "int",
    "selftext": "string",
    "month_key": "string",
}

# A decoded post message: its topic's community and keyword, plus the post fields with typed times.
TYPED_POST_SCHEMA = (
    "community string, keyword string, id string, title string, timestamp timestamp, "
    "created_utc bigint, author string, score int, num_comments int, selftext string, "
    "month_key string"
)

# Post fields, plus the fields specific to the feed topics and the comment topic.
PAYLOAD_FIELDS = {
    **POST_FIELDS,
    "candidate_key": "string",
    "policy_key": "string",
    "sentiment": "double",
    "post_id": "string",
    "parent_id": "string",
    "text": "string",
}

# Sentinel author value in payloads from deleted accounts.
DELETED_AUTHOR = "None"

# Sort keys that order messages by arrival time and post snapshots by fetch time.
ARRIVAL_ORDER = ("appended_at", "message_id")
FETCH_ORDER = ("fetched_at", "run_id")

# Uniquely identifies a message, even on a broker, where IDs are unique only within a partition.
MESSAGE_KEY = ("message_id", "topic", "partition_no", "appended_at")

MENTION_KEY = ("keyword", "id")
PARTITION_KEY = ("topic", "partition_no")
GROUP_PARTITION_KEY = ("group_name", *PARTITION_KEY)
