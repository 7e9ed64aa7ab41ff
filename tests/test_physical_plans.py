"""Tests for physical plan properties that performance at scale depends on."""

import re
from unittest.mock import patch

import pytest

from postpulse.analytics.daily import build_daily_report
from postpulse.operators import quantiles
from postpulse.operators.scoring import score_messages
from postpulse.plans import audits, candidates, posts, tone, trends
from postpulse.plans.forum import Forum
from postpulse.sources.logs import Subscription
from postpulse.storage.scored import ScoredTable
from tests.support import get_physical_plan, get_sample_data_dir


@pytest.fixture
def plan_of(spark):
    return lambda query: get_physical_plan(query(spark, get_sample_data_dir("sf0.001")))


def test_scoring_parses_once_without_shuffle_or_python_udf(spark):
    forum = Forum(spark, get_sample_data_dir("sf0.001"))
    messages_df = forum.log("post_messages").read(
        Subscription.to_posts("drask", "Town")
    )
    plan = get_physical_plan(
        score_messages(messages_df, forum.lexicon).filter("id > 'a' AND score > 0")
    )
    assert (
        len(re.findall(r"from_json\(StructField\(\w+,ArrayType\(StructType", plan)) == 1
    )
    assert (
        plan.count("from_json(StructField(_complete") == 1
    ), "the recheck of doubtful payloads"
    assert plan.count("from_json") == 2 and plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(topic,posts_drask_Town)" in plan


def test_daily_report_prunes_columns_and_partitions(spark, out):
    forum = Forum(spark, get_sample_data_dir("sf0.001"))
    table = ScoredTable(spark, out)
    table.create(score_messages(forum.table("post_messages"), forum.lexicon))
    with patch.object(
        quantiles, "checkpoint", wraps=quantiles.checkpoint
    ) as checkpoint_spy:
        build_daily_report(table.read().filter("keyword = 'drask'"))
    plan = get_physical_plan(*checkpoint_spy.call_args.args)
    assert (
        "ReadSchema: struct<timestamp:timestamp,num_comments:int,sentiment:double>"
        in plan
    )
    assert re.search(r"PartitionFilters: .*keyword#\d+ = drask", plan)
    assert "GreaterThan(timestamp," in plan and "partial_count" in plan


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (audits.topic_catalog, "msg_value"),
        (audits.offset_gap_audit, "msg_value"),
        (audits.consumer_group_lag, "msg_value"),
        (posts.post_engagement_growth, "title"),
        (tone.lexicon_coverage, "selftext"),
        (candidates.candidate_daily_comparison, "selftext"),
    ],
)
def test_unused_large_columns_are_pruned(plan_of, query, column):
    assert column not in plan_of(query)


@pytest.mark.parametrize(
    "query", [posts.newest_posts_per_community, trends.top_discussed_posts]
)
def test_deduplication_and_top_n_reduce_rows_before_shuffle(plan_of, query):
    plan = plan_of(query)
    assert "partial_max_by" in plan and re.search(r"row_number\(\), \d+, Partial", plan)
