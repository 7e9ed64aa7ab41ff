"""Deserialize message payloads into typed columns, and serialize columns into payloads."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from postpulse.functions import ColumnOrName
from postpulse.functions.times import parse_time
from postpulse.functions.topics import topic_community, topic_keyword
from postpulse.schemas import PAYLOAD_FIELDS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_doubtful",
}

# Randomly generated on each run, so that no payload can contain it.
_SENTINEL_KEY = f"_{secrets.token_hex(8)}"


def encode_payload(*columns: ColumnOrName) -> Column:
    """Serialize the columns as one UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def with_json_object(messages: DataFrame, data_type: str) -> DataFrame:
    """Add `payload`: `msg_value` as a struct or map, null unless it is one complete JSON object.

    `from_json` ignores anything after the first value, so the payload is wrapped in an array where
    it must be followed by exactly one sentinel object. A payload that closes the array can neither
    forge the sentinel nor reopen the array, as both use a secret key; struct schemas get that key
    as their last field. `from_json` also continues past a field that it cannot parse, so only those
    rows are reparsed to validate their syntax.
    """

    def extract_valid_payload(envelope: Column) -> Column:
        reparsed = F.from_json(
            envelope["_doubtful"], "_complete boolean", _STRICT_JSON_OPTIONS
        )
        is_valid = envelope["_complete"] & (
            envelope["_doubtful"].isNull() | reparsed["_complete"]
        )
        has_sentinel = (F.size(envelope[_SENTINEL_KEY]) == 2) & F.get(
            envelope[_SENTINEL_KEY], 1
        )[_SENTINEL_KEY].isNotNull()
        return F.when(is_valid & has_sentinel, envelope[_SENTINEL_KEY][0])

    element_type = DataType.fromDDL(data_type)
    if isinstance(element_type, StructType):
        element_type.add(_SENTINEL_KEY, "string")
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":""}}],"_complete":true}}'
    wrapped = F.concat(F.lit(prefix), text, F.lit(suffix))
    schema = f"{_SENTINEL_KEY} array<{element_type.simpleString()}>, _complete boolean, _doubtful string"
    parsed = F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    # The explode stops the optimizer from inlining the JSON parsing into every downstream filter.
    return messages.withColumn(
        "payload", F.explode_outer(F.transform(parsed, extract_valid_payload))
    )


def with_payload(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the given payload fields as columns, and `broken` if the payload is not a JSON object.

    No rows are dropped: a missing or mistyped field is null and does not affect the others. Fields
    that are not requested are skipped without being decoded.
    """
    fields = tuple(dict.fromkeys(fields))
    fields_ddl = ", ".join(f"`{name}` {PAYLOAD_FIELDS[name]}" for name in fields)
    parsed = with_json_object(messages, f"struct<{fields_ddl}>")
    values = (F.col("payload")[name].alias(name) for name in fields)
    return parsed.select("*", *values, F.isnull("payload").alias("broken")).drop(
        "payload"
    )


def with_topic_parts(messages: DataFrame) -> DataFrame:
    """Add `keyword` and `community` from the name of a post topic."""
    return messages.withColumns(
        {"keyword": topic_keyword("topic"), "community": topic_community("topic")}
    )


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Like `with_payload`, but also parse `timestamp` and floor `created_utc` to whole seconds."""
    conversions = {"timestamp": parse_time, "created_utc": F.floor}
    return with_payload(messages, *fields).withColumns(
        {name: convert(name) for name, convert in conversions.items() if name in fields}
    )


def decode_posts(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages from post topics, adding the topic's `keyword` and `community`."""
    return with_topic_parts(decode(messages, *fields))
