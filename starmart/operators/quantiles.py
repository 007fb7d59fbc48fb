"""Exact per-group quantiles computed from value counts, so no task holds all rows of a group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_histogram(
    df: DataFrame, key_column: str, value_column: str, *aggregates: Column
) -> DataFrame:
    """Build a cumulative histogram with one row per key and value, plus any extra ``aggregates``.

    ``rows`` is the value's frequency, ``rows_through`` its inclusive cumulative frequency and
    ``rows_in_all`` the key's total row count.
    """
    running_window = Window.partitionBy(key_column).orderBy(value_column)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(key_column, value_column)
        .agg(F.count("*").alias("rows"), *aggregates)
        .withColumns(
            {
                "rows_through": F.sum("rows").over(running_window),
                "rows_in_all": F.sum("rows").over(full_window),
            }
        )
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank percentile given by ``percent``."""
    meets_threshold = F.col("rows_through") * 100 >= F.col("rows_in_all") * percent
    return F.min(F.when(meets_threshold, F.col(value_column)))


def median(value_column: str) -> Column:
    """Aggregate a cumulative histogram to the median, averaging the two middle values if needed."""
    upper_median = F.min(
        F.when(F.col("rows_through") * 2 > F.col("rows_in_all"), F.col(value_column))
    )
    return (percentile(value_column, 50).cast("double") + upper_median) / 2
