"""Exact quartiles and box-plot whiskers."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numbers import TOLERANCE, sum_or_zero
from postpulse.operators.joins import join_null_safe
from postpulse.operators.ordered import with_running_sum
from postpulse.storage.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges outside the box.
IQR_MULTIPLIER = 1.5

# Maximum number of distinct values per group to sort in a single task.
VALUES_PER_TASK = 500_000


def classify_outlier(value: str) -> Column:
    """Return `low` or `high` for a value outside the Tukey fences of `q1` and `q3`, else null."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + TOLERANCE
    is_low = F.col(value) < F.col("q1") - margin
    is_high = F.col(value) > F.col("q3") + margin
    return F.when(is_low, "low").when(is_high, "high")


def compute_box_plot_stats(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    sum_columns: Mapping[str, str] | None = None,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute `n`, `whisker_low`, `q1`, `median`, `q3` and `whisker_high` per group.

    `value` must be non-null. Quartiles are interpolated linearly. Whiskers extend to the outermost
    values inside the fences, and never into the box. `sum_columns` specifies additional columns to
    sum, as {output name: input column}.

    Rows are first counted per distinct value, and only that histogram is sorted. If a group has
    over `values_per_task` distinct values, it is sorted in range buckets, with the same result.
    """
    sum_columns = sum_columns or {}
    histogram = checkpoint(
        rows.groupBy(*keys, value).agg(
            F.count("*").alias("_copies"),
            *(F.sum(column).alias(name) for name, column in sum_columns.items()),
        )
    )
    oversized_groups = (
        histogram.groupBy(*keys).count().filter(F.col("count") > values_per_task)
    )
    with_quartiles = (
        _with_quartiles_by_window
        if oversized_groups.isEmpty()
        else _with_quartiles_by_range_bucket
    )
    inlier_value = F.when(classify_outlier(value).isNull(), F.col(value))
    return (
        with_quartiles(histogram, keys, value)
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("n"),
            *(sum_or_zero(name).alias(name) for name in sum_columns),
            F.min(F.least(inlier_value, "q1")).alias("whisker_low"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max(F.greatest(inlier_value, "q3")).alias("whisker_high"),
        )
    )


def _with_quartiles_by_window(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    row_count = F.sum("_copies")
    ranked = histogram.withColumns(
        {
            "so_far": row_count.over(window.orderBy(value)),
            "overall": row_count.over(window),
        }
    )
    return ranked.withColumns(
        _build_quartile_columns(value, lambda column: F.min(column).over(window))
    )


def _with_quartiles_by_range_bucket(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    ranked = with_running_sum(histogram, keys, [value], "_copies")
    quartiles = (
        quartile.alias(name)
        for name, quartile in _build_quartile_columns(value, F.min).items()
    )
    group_quartiles = checkpoint(ranked.groupBy(*keys).agg(*quartiles))
    return join_null_safe(histogram, group_quartiles, keys, "inner")


def _build_quartile_columns(
    value: str, group_min: Callable[[Column], Column]
) -> dict[str, Column]:
    """Build quartile expressions from the cumulative count `so_far` and total count `overall`."""

    def value_at(rank: Column) -> Column:
        return group_min(F.when(F.col("so_far") > rank, F.col(value)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("overall") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * group_min(position - F.floor(position))

    return {
        name: interpolate_quantile(probability)
        for name, probability in QUARTILES.items()
    }
