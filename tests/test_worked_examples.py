"""Tests for catalog queries on small synthetic datasets with hand-computed expected values."""

from datetime import date
from math import log, sqrt

import pytest

from postpulse.campaign import Campaign
from postpulse.plans.catalog import discover_queries
from tests.support import (
    LEXICON,
    assert_same_rows,
    at,
    epoch,
    make_listing,
    message,
    write_tables,
)

FIRST = date(2024, 11, 1)
MONDAY = date(2024, 10, 28)


def sent(post_id, title, days=0, topic="posts_drask_Town", key=None, **fields):
    timestamp = f"{at(days=days):%Y-%m-%d %H:%M:%S}"
    payload = {"id": post_id, "title": title, "timestamp": timestamp, **fields}
    return message(payload, topic, msg_key=key)


def make_comment_message(comment_id, text, **fields):
    payload = {"id": comment_id, "text": text, "created_utc": epoch(at()), **fields}
    return message(payload, "comments")


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, *query_args, **tables):
        data_dir = write_tables(tmp_path, lexicon=LEXICON.items(), **tables)
        assert_same_rows(
            discover_queries()[query_name](spark, data_dir, *query_args).collect(),
            expected,
        )

    return assert_query_result


def test_raw_posts_use_placeholder_for_deleted_author(check):
    expected = [("raw", "a", None, "2024-11-01 00:00:00", "None", "2024-11")]
    check(
        "publish_raw_posts",
        expected,
        post_listings=[make_listing("a", None, author=None)],
    )


def test_coverage_counts_published_unpublished_and_unlisted_posts(check):
    check(
        "publish_coverage_audit",
        [("Town", "drask", 2, 1, 1, 0.5)],
        post_listings=[
            make_listing("a", "Drask"),
            make_listing("b", "drask"),
            make_listing("c", "other"),
        ],
        post_messages=[sent("a", "Drask"), sent("a", "Drask"), sent("z", "drask")],
    )


def test_discovery_delay_is_measured_from_creation_to_first_fetch(check):
    fetches = [("a", 10), ("a", 90), ("b", 30)]
    listings = [
        make_listing(post_id, "", fetched_at=at(minutes=n)) for post_id, n in fetches
    ]
    check(
        "post_discovery_delay", [("Town", 2, 1.5, 15, 20, 25)], post_listings=listings
    )


def test_crashed_fetch_does_not_end_outage(check):
    runs = [(n, "Town", at(hours=n), at(hours=n)) for n in (*range(10), 100)]
    expected = [("Town", at(hours=9), at(hours=100), 9.1)]
    check(
        "fetch_outages", expected, fetch_runs=[*runs, (50, "Town", at(hours=50), None)]
    )


def test_routing_audit_counts_each_mismatch(check):
    mismatched_fields = {
        "candidate_key": "velmor",
        "month_key": "2024-10",
        "created_utc": epoch(at(hours=2)),
    }
    messages = [
        sent("a", "DRASK", key=b"drask"),
        sent("b", "nobody", key=b"x", **mismatched_fields),
    ]
    check(
        "message_routing_audit",
        [("posts_drask_Town", 2, 1, 1, 1, 1, 1)],
        post_messages=messages,
    )


def test_keyword_substring_match_is_flagged_unless_whole_word_also_matches(check):
    listings = [make_listing("a", "good syntax"), make_listing("b", "great syntax tax")]
    expected = [("tax", "syntax", 2, 1, 0.75), ("tax", "tax", 1, 0, 1.0)]
    check("keyword_match_audit", expected, post_listings=listings)


def test_rejection_rates_are_relative_to_topic_total(check):
    messages = [sent("a", "fine"), sent("b", None), message(None), message(b"")]
    expected = [
        ("posts_drask_Town", "empty", 2, 0.5),
        ("posts_drask_Town", "no_title", 1, 0.25),
    ]
    check("stream_rejection_rates", expected, post_messages=messages)


def test_month_over_month_change_requires_consecutive_months(check):
    posts = [("good", 0), ("bad", 30), ("awful", 31), ("great", 95)]
    expected = [
        ("Town", "drask", FIRST, 1, 2, 0.5, 0.5, 1, None),
        ("Town", "drask", date(2024, 12, 1), 2, 4, -1.5, -0.75, 1, -1.25),
        ("Town", "drask", date(2025, 2, 1), 1, 2, 1.0, 1.0, 1, None),
    ]
    messages = [sent(title, title, days, num_comments=2) for title, days in posts]
    check("monthly_sentiment_changes", expected, post_messages=messages)


def test_turning_point_is_first_day_of_sentiment_shift(check):
    messages = [sent(str(n), "good" if n < 12 else "bad", n) for n in range(24)]
    expected = [("Town", "drask", date(2024, 11, 13), 12, 12, 0.5, -0.5, sqrt(6))]
    check("sentiment_turning_points", expected, post_messages=messages)


def test_authors_are_weighted_equally_regardless_of_post_count(check):
    messages = [sent(str(n), "awful", author="bot") for n in range(3)]
    messages += [sent("a", "great", author="ana"), sent("b", "great", author="None")]
    expected = [("drask", MONDAY, 4, 2, 0.75, -0.5, 0.0)]
    check("author_balanced_sentiment", expected, post_messages=messages)


def test_stance_changes_include_authors_who_stop_posting(check):
    posts = [("ana", "good", 3), ("ana", "bad", 4), ("bo", "good", 0)]
    messages = [
        sent(f"{days}", title, days, author=author) for author, title, days in posts
    ]
    expected = [
        ("drask", "positive", "negative", 1, 0.5),
        ("drask", "positive", "silent", 1, 0.5),
    ]
    check("author_stance_changes", expected, post_messages=messages)


def test_word_unique_to_one_candidate_is_distinctive(check):
    titles = ["Velmor on rent", "Velmor on rent", "on Drask", "on Drask"]
    expected = [("velmor", "rent", 2, 0, log(25) / sqrt(4.8), 1)]
    listings = [make_listing(str(n), title) for n, title in enumerate(titles)]
    check("distinctive_candidate_words", expected, post_listings=listings)


def test_rater_agreement_is_computed_on_shared_posts(check):
    rating_values = [
        ("a", 1, 1),
        ("a", 2, 1),
        ("a", 3, 0),
        ("b", 1, -1),
        ("b", 2, None),
    ]
    expected = [(1, 2, 0, 1, 1.0, 0.5), (2, 2, 1, 1, 1.0, 0.5), (3, 1, 0, 1, 0.0, -1.0)]
    ratings = [(n, *rating, at()) for n, rating in enumerate(rating_values)]
    check("rater_agreement", expected, title_ratings=ratings)


def test_accuracy_rises_then_falls_as_neutral_threshold_increases(check):
    expected_metrics = [(0.0, 0.5)] * 10 + [(0.5, 1.0)] * 10 + [(1.0, 0.5)]
    check(
        "neutral_threshold_accuracy",
        [(step / 20, 2, *metrics) for step, metrics in enumerate(expected_metrics)],
        post_listings=[make_listing("a", "good"), make_listing("b", "great")],
        title_ratings=[(1, "a", 1, 0, at()), (2, "b", 1, 1, at())],
    )


def test_comment_box_plot_stats_use_latest_text(check):
    versions = [("1", "awful"), ("1", "plain"), ("2", "good"), ("3", "great")]
    comments = [
        make_comment_message(*version, title="On Drask") for version in versions
    ]
    expected = [("drask", FIRST, 3, 0.0, 0.25, 0.5, 0.75, 1.0)]
    check("daily_comment_report", expected, comment_messages=comments)


def test_tied_candidates_share_rank_and_unmentioned_candidate_is_unranked(check):
    campaign = Campaign(
        ["Ito", "Lund", "Roy", "Sow"], start=at(), vote_day=at(days=1), end=at(days=2)
    )
    listings = [
        make_listing("a", "good Ito, Lund"),
        make_listing("b", "bad Roy"),
        make_listing("c", "awful roy"),
    ]
    listings.append(
        make_listing("late", "great Sow", created_utc=epoch(at(days=2)) + 0.5)
    )
    standings = [
        ("ito", 1, 0.25, 0.5, 1),
        ("lund", 1, 0.25, 0.5, 1),
        ("roy", 2, 0.5, -0.75, 3),
        ("sow", 0, 0.0, None, None),
    ]
    expected = [("Town", "before", *row) for row in standings]
    check("race_standings", expected, campaign, post_listings=listings)


def test_lead_lag_detects_one_day_lag_between_groups(spark, tmp_path):
    daily_titles = list(enumerate(["good", "awful", "great", "plain"]))
    messages = [
        sent(f"n{day}", title, day, "posts_drask_Wire") for day, title in daily_titles
    ]
    messages += [sent(f"s{day}", title, day + 1) for day, title in daily_titles]
    tables = {
        "lexicon": LEXICON.items(),
        "communities": [("Wire", "news"), ("Town", "states")],
    }
    data_dir = write_tables(tmp_path, post_messages=messages, **tables)
    result = discover_queries()["community_group_lead_lag"](spark, data_dir).collect()
    lag_stats = {
        (row.leader, row.lag_days): (row.days, row.correlation) for row in result
    }
    assert len(lag_stats) == 16 and lag_stats["news", 1] == (4, pytest.approx(1))
    assert (lag_stats["news", 3], lag_stats["states", 7]) == ((2, None), (0, None))


def test_replies_are_counted_by_author_camp_pair(check):
    check(
        "cross_camp_replies",
        [("drask", "velmor", 2, 1.0, -0.75), ("neither", "drask", 1, 1.0, 0.5)],
        post_listings=[
            make_listing("p", "good Velmor"),
            make_listing("q", "bad Velmor", author="bo"),
        ],
        comment_messages=[
            make_comment_message("1", "bad", post_id="p", author="bo"),
            make_comment_message("2", "awful", post_id="p", author="bo"),
            make_comment_message("3", "good", post_id="p", parent_id="1", author="cy"),
            make_comment_message("4", "great", post_id="p", author="ana"),
        ],
    )


def test_lexicon_impact_includes_only_days_with_changed_scores(check):
    old_and_new_stats = (
        0.75,
        0.5,
        0.5,
        0.0,
        0.625,
        0.25,
        0.75,
        0.5,
        0.875,
        0.75,
        1.0,
        1.0,
    )
    check(
        "lexicon_change_impact",
        [("Town", "drask", FIRST, 2, 1, *old_and_new_stats, True)],
        post_messages=[sent("a", "good"), sent("b", "great"), sent("c", "great", 1)],
        lexicon_next=[("great", 10000)],
    )


def test_negation_inverts_sentiment_in_daily_report(check):
    check(
        "stream_negation_aware_report",
        [("Town", "drask", FIRST, 2, 1, -0.25, -0.625, -0.25, 0.125)],
        post_messages=[sent("a", "not great"), sent("b", "good, not")],
        word_modifiers=[("not", -100)],
    )


def test_publish_summary_includes_exactly_the_tracked_communities(check):
    listings = [
        make_listing("a", "Drask v Velmor"),
        make_listing("b", None, fetched_at=at(hours=1)),
    ]
    check(
        "stream_publish_tracked_communities",
        [("Town", 2, 1, 2, at(hours=1)), ("Idle", 0, 0, 0, None)],
        post_listings=[*listings, make_listing("c", "Drask", community="town")],
        communities=[("Town", "states"), ("Idle", None)],
    )


def test_every_copy_of_deleted_post_is_redacted(check):
    copies = [
        ("a", "ana", "mine"),
        ("a", "None", ""),
        ("b", "bo", None),
        ("c", None, "stays"),
    ]
    messages = [
        sent(post_id, "good", author=author, selftext=body)
        for post_id, author, body in copies
    ]
    redacted_copies = [
        ("a", "None", "[deleted]"),
        copies[1],
        ("b", "None", None),
        copies[3],
    ]
    expected = [
        (msg["message_id"], "Town", "drask", *redacted, 0.5, redacted != original)
        for msg, original, redacted in zip(messages, copies, redacted_copies)
    ]
    listings = [make_listing("b", "good", author=None)]
    check(
        "erase_deleted_posts", expected, post_messages=messages, post_listings=listings
    )


def test_json_injection_payloads_are_quarantined_as_malformed(check):
    # These suffixes are synthetic test data.
    valid_payload = sent("a", "good")["msg_value"]
    suffixes = [
        b'],"x":[1',
        b'],"_complete":true} junk',
        b',{}],"_complete":true,"x":[1',
        b",{}",
    ]
    messages = [message(valid_payload + suffix) for suffix in suffixes]
    expected = [
        (m["message_id"], m["topic"], "malformed", len(m["msg_value"]))
        for m in messages
    ]
    check(
        "quarantine_bad_messages",
        expected,
        post_messages=[*messages, message(valid_payload)],
    )
