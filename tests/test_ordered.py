"""Test range-partitioned window operators and exact quartiles against sort-based references."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.analytics.posts import get_latest_posts
from postpulse.operators import ordered
from postpulse.operators.quantiles import compute_box_plot_stats
from postpulse.schemas import LISTING_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    make_listing,
    collect_sorted_rows,
)

SCHEMA = "key string, time timestamp, number bigint, value int"
ORDER_COLUMNS = ["time", "number"]


@pytest.fixture(scope="module", params=[40, 3000])
def events(request):
    """Sorted rows with one hot key, many tied timestamps and some null values."""
    rng = random.Random(request.param)
    return sorted(
        (
            rng.choice(["hot", "hot", "é", f"rare {rng.randrange(500)}"]),
            at(microseconds=rng.choice([0, 0, rng.randrange(2000)])),
            number,
            rng.choice([None, rng.randrange(100_000)]),
        )
        for number in range(request.param)
    )


def group_by_key(events):
    return [list(group) for _, group in groupby(events, key=lambda event: event[0])]


def test_range_buckets_split_hot_key_with_identical_timestamps(spark):
    df = spark.range(100_000).selectExpr(
        "'hot' AS key", "timestamp'2024-11-05' AS time", "id"
    )
    bucket_sizes_df = df.groupBy(ordered.compute_range_bucket(df, df.columns)).count()
    assert bucket_sizes_df.select(F.max("count")).first()[0] < 10_000


@pytest.mark.parametrize("depth", [1, 4])
def test_previous_rows(spark, events, depth):
    result_df = ordered.with_previous(
        make_dataframe(spark, events, SCHEMA), ["key"], ORDER_COLUMNS, ["number"], depth
    )
    expected = {
        event[2]: [
            group[index - n][2] if n <= index else None for n in range(1, depth + 1)
        ]
        for group in group_by_key(events)
        for index, event in enumerate(group)
    }
    assert collect_sorted_rows(result_df, "number", "previous.number") == sorted(
        expected.items()
    )


def test_only_first_duplicate_differs_from_previous_row(spark, events):
    result_df = ordered.with_previous(
        make_dataframe(spark, events * 3, SCHEMA), ["key"], ORDER_COLUMNS, ["number"]
    )
    deduplicated_df = result_df.filter("NOT previous[0].number <=> number")
    assert collect_sorted_rows(deduplicated_df, "number") == [
        (number,) for number in range(len(events))
    ]


def test_running_max(spark, events):
    result_df = ordered.with_running_max(
        make_dataframe(spark, events, SCHEMA), ["key"], ORDER_COLUMNS, "value"
    )
    expected = [
        (
            event[2],
            max(
                (row[3] for row in group[:frame_end] if row[3] is not None),
                default=None,
            ),
        )
        for group in group_by_key(events)
        for frame_end, event in enumerate(group, start=1)
    ]
    assert collect_sorted_rows(result_df, "number", "so_far") == sorted(expected)


@pytest.mark.parametrize("limit", [3, 1001, 1100, None])
def test_get_latest_posts_with_and_without_limit(spark, limit):
    listings = [
        make_listing(f"p{n}", "t", created_utc=1e9 + n % 7 / 2) for n in range(1200)
    ]
    listings.sort(key=lambda post: (post["created_utc"], post["id"]), reverse=True)
    posts_df = make_dataframe(
        spark,
        [*listings, make_listing("alone", None, community="town")],
        LISTING_SCHEMA,
    )
    expected = [
        ("Town", n, post["id"]) for n, post in enumerate(listings[:limit], start=1)
    ]
    latest_df = get_latest_posts(posts_df.repartition(2), limit)
    assert collect_sorted_rows(latest_df, "community", "position", "id") == [
        *expected,
        ("town", 1, "alone"),
    ]
    assert latest_df.dtypes == get_latest_posts(posts_df, 1).dtypes


@pytest.mark.parametrize("values_per_task", [1000, 10], ids=["whole", "sliced"])
def test_box_plot_stats_match_numpy_reference(spark, values_per_task):
    rng = random.Random(3)
    samples = {
        "single": [0.3],
        "flat": [0.0] * 9 + [1.0],
        "whisker inside the box": [-1.0, 0.5, 0.5, 0.5],
        "on the fence": [0.1, 0.1, 0.2, 0.3, 0.6],
        None: [round(rng.gauss(0, 0.3), 2) for _ in range(1002)],
    }
    expected = []
    for key, values in samples.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        fence_distance = 1.5 * (q3 - q1) + 1e-9
        inliers = [
            value
            for value in values
            if q1 - fence_distance <= value <= q3 + fence_distance
        ]
        expected.append(
            (key, len(values), min(*inliers, q1), q1, median, q3, max(*inliers, q3))
        )
    rows = [(key, value) for key, values in samples.items() for value in values]
    scored_df = make_dataframe(spark, rows, "key string, value double")
    stats_df = compute_box_plot_stats(
        scored_df, ["key"], "value", values_per_task=values_per_task
    )
    assert_same_rows(stats_df.collect(), expected)
