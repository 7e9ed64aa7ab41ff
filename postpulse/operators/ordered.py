"""Order-dependent operators for groups too large for one task.

A plain window sorts a whole group in one task, and one topic may hold a third of all messages.
These operators split rows into similarly sized range buckets by group and sort key, process the
buckets in parallel, and shuffle only a few rows per bucket by group. That holds however skewed
the keys are and however many rows share a timestamp.

The input is scanned once to count rows and once to sample range boundaries, so pass a table or a
checkpoint rather than the result of an expensive computation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName
from postpulse.functions.times import JSON_TIMESTAMP_OPTIONS

# Boundaries are embedded in the query plan. This many are enough even for a trillion rows.
MAX_RANGE_BOUNDARIES = 32_768
_BUCKETS_PER_TASK = 16

# Up to this many rows per group, Spark applies the limit within each task before the shuffle.
PARTIAL_TOP_LIMIT = 1000


def compute_range_bucket(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a bucket id that is non-decreasing in `columns` and splits `df` roughly evenly.

    Boundaries are randomly sampled rows. They affect only work distribution, never results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(num_partitions * _BUCKETS_PER_TASK, MAX_RANGE_BOUNDARIES // 2)
    sort_key = F.struct(*columns)
    sampled = df.select(sort_key.alias("cut")).sample(
        sample_size / (df.count() + sample_size), seed=0
    )
    bounds_df = sampled.limit(MAX_RANGE_BOUNDARIES).select(
        F.sort_array(F.collect_list("cut")).alias("cuts")
    )
    bounds_json, num_bounds = bounds_df.select(
        F.to_json("cuts", JSON_TIMESTAMP_OPTIONS), F.size("cuts")
    ).first()
    bounds = F.from_json(
        F.lit(bounds_json), bounds_df.schema["cuts"].dataType, JSON_TIMESTAMP_OPTIONS
    )
    steps = F.lit(
        [2**power for power in reversed(range(max(num_bounds.bit_length(), 1)))]
    )

    def bisect(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(F.get(bounds, index + step) <= key, index + step).otherwise(
                index
            )

        return F.aggregate(steps, F.lit(-1), advance)

    # The array evaluates the sort key only once, and the coalesce avoids a null check in joins.
    return F.coalesce(F.transform(F.array(sort_key), bisect)[0], F.lit(-1))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    num_lags: int = 1,
) -> DataFrame:
    """Add `previous`: an array of `columns` from the preceding `num_lags` rows, nearest first.

    Elements are null where the group has no such row. Rows tied on `order_by` must be duplicates.
    """

    def build_lag_array(window: WindowSpec) -> Column:
        lagged = (
            F.lag("_entry", offset).over(window) for offset in range(1, num_lags + 1)
        )
        current_group = F.col("_entry.group")
        return F.array(
            *(F.when(entry.group == current_group, entry.values) for entry in lagged)
        )

    bucket_window = Window.partitionBy("_slice").orderBy(*keys, *order_by)
    group_window = Window.partitionBy(*keys).orderBy("_slice", "_number")
    bucketed = df.withColumns(
        {
            "_slice": compute_range_bucket(df, [*keys, *order_by]),
            "_entry": F.struct(
                F.struct(*keys).alias("group"), F.struct(*columns).alias("values")
            ),
        }
    ).withColumns(
        {
            "previous": build_lag_array(bucket_window),
            "_number": F.row_number().over(bucket_window),
            "_closes": F.lead("_slice", num_lags).over(bucket_window).isNull(),
        }
    )
    is_bucket_start = F.col("_number") <= num_lags
    boundary_rows = bucketed.filter(is_bucket_start | F.col("_closes")).withColumn(
        "previous", build_lag_array(group_window)
    )
    return (
        bucketed.filter(~is_bucket_start)
        .unionByName(boundary_rows.filter(is_bucket_start))
        .select(*df.columns, "previous")
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Add `so_far`: the running maximum of `value` per group, including the current row."""
    return _with_running_aggregate(df, keys, order_by, value, F.max, F.greatest).drop(
        "overall"
    )


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Add each group's inclusive running sum `so_far` and total `overall` of a non-null `value`."""
    return _with_running_aggregate(
        df, keys, order_by, value, F.sum, lambda a, b: F.zeroifnull(a) + b
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: ColumnOrName,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each bucket's running aggregate with the aggregate of the group's earlier buckets."""
    bucket_keys = ["_group", "_slice"]
    bucketed = df.withColumns(
        {
            "_group": F.struct(*keys),
            "_slice": compute_range_bucket(df, [*keys, *order_by]),
        }
    )
    group_window = Window.partitionBy("_group")
    preceding_buckets = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = bucketed.groupBy(*bucket_keys).agg(
        aggregate(aggregate(value)).over(preceding_buckets).alias("_carried"),
        aggregate(aggregate(value)).over(group_window).alias("overall"),
    )
    running_in_bucket = aggregate(value).over(
        Window.partitionBy(*bucket_keys).orderBy(*order_by)
    )
    running_in_group = combine(F.col("_carried"), running_in_bucket).alias("so_far")
    return bucketed.join(prefix_aggregates, bucket_keys).select(
        *df.columns, running_in_group, "overall"
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `position`.

    For any limit, each input partition sends at most that many rows per group to the final ranking.
    """

    def take_top_n(candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    if limit > PARTIAL_TOP_LIMIT:
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = take_top_n(with_partition_id, [*keys, "_task"]).drop("_task")
    return take_top_n(df, keys)
