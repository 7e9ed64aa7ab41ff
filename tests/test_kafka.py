"""Tests for Kafka log options, column mapping and end-to-end jobs using a fake connector."""

import pytest
from pyspark import cloudpickle

from postpulse.jobs import publishing
from postpulse.schemas import LISTING_SCHEMA, MESSAGE_SCHEMA
from postpulse.sources import kafka
from postpulse.sources.files import append_json_lines, stream_files
from postpulse.sources.logs import ALL_POSTS, Subscription
from postpulse.storage.scored import ScoredTable
from postpulse.streaming.scoring import start_scoring
from postpulse.streaming.sinks import AVAILABLE_NOW, await_queries
from tests import fake_kafka
from tests.support import at, make_dataframe, make_listing, collect_sorted_rows


def test_subscription_maps_to_kafka_reader_options(spark):
    # The broker address is a placeholder; no connection is made.
    log = kafka.KafkaLog(spark, "broker.invalid:9092", {"minPartitions": "64"})
    subscription = Subscription(
        ["a", "b"], start="latest", group="readers", tolerate_loss=False
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "minPartitions": "64",
    }
    assert log.reader_options(subscription) == common_options | {
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "groupIdPrefix": "readers",
        "failOnDataLoss": "true",
    }
    assert log.reader_options(ALL_POSTS) == common_options | {
        "subscribePattern": "posts_.*",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_topic_prefix_is_escaped_in_subscribe_pattern(spark):
    log = kafka.KafkaLog(spark, "broker.invalid:9092", topic_prefix="forum.")
    assert (
        log.reader_options(Subscription(pattern="a|b"))["subscribePattern"]
        == r"forum\.(?:a|b)"
    )


@pytest.mark.parametrize("prefix", ["", "forum."])
def test_kafka_records_round_trip_through_messages(spark, prefix):
    record = (b"k", b"v", f"{prefix}raw", 2, 7, at())
    messages = kafka.from_records(
        make_dataframe(spark, [record], fake_kafka.KAFKA_RECORD_SCHEMA), prefix
    )
    assert messages.dtypes == make_dataframe(spark, [], MESSAGE_SCHEMA).dtypes
    assert collect_sorted_rows(messages) == [(7, "raw", 2, 7, at(), b"k", b"v")]
    assert collect_sorted_rows(
        kafka.to_records(messages, prefix), "key", "value", "topic"
    ) == [record[:3]]


@pytest.fixture
def log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(kafka, "CONNECTOR", fake_kafka.FakeKafka.name())
    cloudpickle.register_pickle_by_value(fake_kafka)
    spark.dataSource.register(fake_kafka.FakeKafka)
    (tmp_path / "broker").mkdir()
    return kafka.KafkaLog(spark, str(tmp_path / "broker"), topic_prefix="forum.")


def test_posts_are_published_and_scored_through_connector(spark, log, lexicon, out):
    posts = [make_listing("a", "Good Drask"), make_listing("b", "Awful Velmor")]

    append_json_lines(make_dataframe(spark, posts[:1], LISTING_SCHEMA), f"{out}/landed")
    listings = stream_files(spark, f"{out}/landed", LISTING_SCHEMA, "json")
    await_queries(
        publishing.start_publishing(listings, log, f"{out}/publisher", AVAILABLE_NOW)
    )
    assert (
        publishing.publish_unsent(
            make_dataframe(spark, posts, LISTING_SCHEMA), log
        ).messages_sent
        == 1
    )

    table = ScoredTable(spark, f"{out}/scored")
    await_queries(start_scoring(log, lexicon, table, AVAILABLE_NOW))
    scored = collect_sorted_rows(
        table.read(), "id", "keyword", "community", "sentiment"
    )
    assert scored == [("a", "drask", "Town", 0.5), ("b", "velmor", "Town", -1.0)]
