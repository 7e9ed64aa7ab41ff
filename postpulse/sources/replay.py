"""Replay archived rows to a streaming job one period at a time, in arrival order.

Watermarks, first occurrences and streaks depend on that order. If an archive's file names sort in
arrival order, it is read in place. Otherwise it is first copied, in one pass, to a folder per period.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.times import TimestampLike, timestamp_literal
from postpulse.storage import files

_QUANTILE_ERROR = 0.001


def find_period_end_files(
    df: DataFrame, sort_columns: Sequence[str], periods: int
) -> list[str]:
    """Return the file names that end each period but the last, spaced as evenly as possible.

    A file is a valid boundary if all rows in it and in earlier files precede all remaining rows.
    Return an empty list if no file qualifies.
    """
    sort_key = F.struct(*sort_columns)
    file_name = F.col("_metadata.file_name").alias("name")
    name_window = Window.orderBy("name")
    later_files_window = Window.orderBy(F.desc("name")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_ranges = df.groupBy(file_name).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    is_boundary = F.max("last").over(name_window) < F.min("first").over(
        later_files_window
    )
    flagged_files = file_ranges.withColumns(
        {"share": F.cume_dist().over(name_window), "closes": is_boundary}
    )
    distances = (F.abs(F.col("share") - index / periods) for index in range(1, periods))
    nearest_files = F.array(
        *(F.min_by("name", F.struct(distance, "name")) for distance in distances)
    )
    return (
        flagged_files.filter("closes").select(F.array_compact(nearest_files)).first()[0]
    )


def compute_period_boundaries(
    df: DataFrame, time_column: str, periods: int
) -> list[TimestampLike]:
    """Return timestamps that split `df` into the given number of roughly equal-sized periods."""
    probabilities = [index / periods for index in range(1, periods)]
    epoch_seconds = df.select(F.unix_seconds(time_column).alias("seconds"))
    quantiles = (
        epoch_seconds.approxQuantile("seconds", probabilities, _QUANTILE_ERROR)
        if probabilities
        else []
    )
    return [
        datetime.fromtimestamp(quantile, UTC)
        for quantile in quantiles or [0] * len(probabilities)
    ]


def replay(
    df: DataFrame, time_column: str, boundaries: Sequence[TimestampLike], folder: str
) -> list[str]:
    """Write `df` to a new folder, partitioned by period.

    Return one glob path for the rows before each boundary, followed by one for all rows.
    """
    period = sum(
        (F.col(time_column) >= timestamp_literal(boundary)).cast("int")
        for boundary in boundaries
    )
    df.withColumn("period", F.lit(period)).write.partitionBy("period").parquet(folder)
    period_ids = [str(period_id) for period_id in range(len(boundaries) + 1)]
    for period_id in period_ids:
        files.make_folder(df.sparkSession, f"{folder}/period={period_id}")
    return [
        f"{folder}/period={{{','.join(period_ids[: int(last_id) + 1])}}}"
        for last_id in period_ids
    ]
