"""Payload data quality checks: schema drift, clock offsets and duplicate messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numbers import sum_or_zero
from postpulse.functions.times import from_epoch, month_key
from postpulse.operators.payloads import decode, with_json_object
from postpulse.schemas import ARRIVAL_ORDER, POST_FIELDS

# Maps Spark variant type prefixes to JSON types. All other types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields by JSON type and flag those `declared` in the schema."""
    fields = with_json_object(messages, "map<string, variant>").select(
        "appended_at", F.explode("payload").alias("field", "value")
    )
    return (
        fields.withColumn(
            "type", F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
        )
        .groupBy("field", _json_type(F.col("type")).alias("json_type"))
        .agg(
            F.col("field").isin(*POST_FIELDS).alias("declared"),
            F.count("*").alias("messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )


def _json_type(spark_type: Column) -> Column:
    cases = (
        F.when(spark_type.startswith(prefix), name)
        for prefix, name in _JSON_TYPES.items()
    )
    return F.coalesce(*cases, F.lit("number"))


def reconcile_timestamps(messages: DataFrame) -> DataFrame:
    """Resolve event time per message, preferring epoch over text, and report their difference."""
    text_ts = F.col("timestamp")
    epoch_ts = from_epoch("created_utc")
    event_time = F.coalesce(epoch_ts, text_ts)
    source = (
        F.when(epoch_ts.isNotNull(), "epoch")
        .when(text_ts.isNotNull(), "text")
        .otherwise("none")
    )
    return decode(messages, "timestamp", "created_utc").select(
        "message_id",
        event_time.alias("event_time"),
        source.alias("time_source"),
        month_key(event_time).alias("month_key"),
        (F.unix_seconds(text_ts) - F.col("created_utc")).alias("clock_offset_seconds"),
        (F.to_date(text_ts) != F.to_date(epoch_ts)).alias("day_changed"),
    )


def measure_duplicate_inflation(scored: DataFrame) -> DataFrame:
    """Compare per-topic totals before and after deduplicating to each post's latest message."""
    latest = F.max_by(F.struct("num_comments", "sentiment"), F.struct(*ARRIVAL_ORDER))
    per_post = (
        scored.filter(F.isnotnull("id"))
        .groupBy("topic", "id")
        .agg(
            F.count("*").alias("copies"),
            F.sum("num_comments").alias("comments"),
            F.sum("sentiment").alias("total"),
            latest.alias("last"),
        )
    )
    return per_post.groupBy("topic").agg(
        F.sum("copies").alias("messages"),
        F.count("*").alias("posts"),
        F.max("copies").alias("max_copies"),
        sum_or_zero("comments").alias("comments_all"),
        sum_or_zero("last.num_comments").alias("comments_once"),
        (F.sum("total") / F.sum("copies")).alias("sentiment_all"),
        F.avg("last.sentiment").alias("sentiment_once"),
    )
