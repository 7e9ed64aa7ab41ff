"""Sums, ratios and means with defined results for empty inputs and zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName

# Differences below this are floating-point noise.
TOLERANCE = 1e-9


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if all values are null."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean_where(condition: Column, value_col: str) -> Column:
    """Return the aggregate mean over rows matching the condition, or null if none match."""
    return F.avg(F.when(condition, F.col(value_col)))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the aggregate weighted mean, treating null and negative weights as 0."""
    clamped_weight = F.greatest(weight_col, F.lit(0))
    return F.try_divide(F.sum(clamped_weight * F.col(value_col)), F.sum(clamped_weight))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def array_sum(integers: ColumnOrName) -> Column:
    """Return the exact sum of an array of non-null integers."""
    return F.aggregate(integers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def sign(value: ColumnOrName) -> Column:
    """Return the sign as an integer: -1, 0 or 1."""
    return F.signum(value).cast("int")
