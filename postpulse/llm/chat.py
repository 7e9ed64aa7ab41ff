r"""Reconstruct conversations from an event log and render them for training.

Each event has a `conv_id`, a `seq` that orders the log, the `turn` and `message_id` of the message
it applies to, a `kind`, a `role` and a `text`. The event kinds are:

    message      creates a message with its initial text
    delta        appends streamed text
    edit         replaces the full text
    regenerate   replaces the previous attempt with this event's text and any later deltas
    delete       deletes the message

A turn is rendered as `<turn>role<text>text</turn>` plus a newline. Roles and texts are escaped to
prevent turn injection: backslashes are doubled, and one is inserted after the `<` of a marker.

Conversations are split into parts of `PART_TURNS` turns, so even a very long one is distributed
across tasks. Reconstruction and rendering share a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.corpus import let, text_or_empty

PART_TURNS = 256
TRAINED_ROLE = "assistant"
OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

# Events with the same sequence number are applied in this order.
_EVENT_TYPES = ("message", "regenerate", "edit", "delta", "delete")
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")
_MAX_PART = 2**63 - 1


def format_chats(events: DataFrame, turns_per_part: int = PART_TURNS) -> DataFrame:
    """Return one row per `conv_id` and `part` with `n_turns`, `formatted` text and `loss_spans`.

    Concatenating the parts in order gives the full conversation. Loss spans hold the `start` and
    `stop` of each assistant text as zero-based code point offsets. Messages are ordered by turn
    (nulls last), then by role and text. See `reconstruct_messages` for malformed event handling.
    """
    messages = reconstruct_messages(events, turns_per_part)
    header = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(TEXT))
    rendered = messages.withColumn(
        "rendered", F.concat(header, escape(F.col("text")), F.lit(CLOSE))
    )
    turn_window = Window.partitionBy(*_PART_KEY).orderBy("turn", "role", "text")
    end = F.sum(F.length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("end") - F.length("rendered") + F.length(header)
    span = F.struct(start.alias("start"), (F.col("end") - len(CLOSE)).alias("stop"))
    turns = F.sort_array(F.collect_list(F.struct("end", "rendered"))).rendered
    loss_spans = F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))
    parts = rendered.withColumn("end", end).groupBy(*_PART_KEY)
    return parts.agg(
        F.count("*").alias("n_turns"),
        F.array_join(turns, "").alias("formatted"),
        F.sort_array(loss_spans).alias("loss_spans"),
    )


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = PART_TURNS
) -> DataFrame:
    """Return each final message's `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    Duplicate events and events with a null or unknown kind are dropped. Null sequence numbers sort
    first, null text is treated as empty, and null ids are valid keys. The role is the message's
    first non-null role, or empty if there is none. Orphan deltas create a message, but deltas do
    not restore a deleted one. Other columns are dropped.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(_MAX_PART)).alias(
        "part"
    )
    valid_events = events.filter(F.col("kind").isin(*_EVENT_TYPES)).select(
        "conv_id",
        part,
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        text_or_empty().alias("text"),
    )
    precedence = F.array_position(F.lit(list(_EVENT_TYPES)), F.col("kind"))
    window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", precedence, "text", "role"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = (
        valid_events.repartition(*_PART_KEY)
        .distinct()
        .withColumn("number", F.row_number().over(window))
    )
    restart = F.when(F.col("kind") != "delta", F.col("number")).otherwise(0)
    annotated = numbered.withColumns(
        {
            "restart": F.max(restart).over(full_window),
            "role": F.first("role", True).over(full_window),
        }
    )
    active_events = annotated.filter("number >= restart").groupBy(*_MESSAGE_KEY)
    texts = F.sort_array(F.collect_list(F.struct("number", "text"))).text
    messages = active_events.agg(
        F.coalesce(F.first("role"), F.lit("")).alias("role"),
        F.array_join(texts, "").alias("text"),
        F.bool_or(F.col("kind") == "delete").alias("deleted"),
    )
    return messages.filter("NOT deleted").drop("deleted")


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers so the text can be embedded in a turn."""
    return F.regexp_replace(text, r"\\|<(?=turn>|text>|/turn>)", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped `role` and `text` of each turn."""

    def to_turn_struct(fields: Column) -> Column:
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    turns = F.regexp_extract_all(formatted, F.lit(f"(?s){OPEN}(.*?){CLOSE}"))
    return F.transform(turns, lambda turn: let(F.split(turn, TEXT), to_turn_struct))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substring(formatted, span.start + 1, span.stop - span.start))

    return F.array_join(F.transform(loss_spans, extract_span), "")
