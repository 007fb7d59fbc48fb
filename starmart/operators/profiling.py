"""Key and value profiling. Each function scans a column at most once, however many it profiles."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import union_all


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``row_count`` per key. Null keys form one group."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def duplicate_keys(
    df: DataFrame, key: str, max_count: int = 1, flag_null: bool = False
) -> DataFrame:
    """Return keys with more than ``max_count`` rows, plus any null key if ``flag_null`` is set."""
    exceeds_max = F.col("row_count") > max_count
    return count_by(df, key).filter(
        exceeds_max | F.col(key).isNull() if flag_null else exceeds_max
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and exact ``value``, for columns of one type."""
    return count_by(
        df.unpivot([], list(columns), "column_name", "value"), "column_name", "value"
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, min, max and max string length.

    Values are compared in their native type and cast to string only for output. An empty table
    still produces one row per column.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    return union_all(
        _statistics_for_type(df, names, dtype)
        for dtype, names in columns_by_type.items()
    )


def _cast_to_string(value: Column, dtype: str) -> Column:
    """Cast to string, dropping fractional seconds. Formatting would depend on a time zone."""
    text = value.cast("string")
    return F.substring_index(text, ".", 1) if dtype.startswith("timestamp") else text


def _statistics_for_type(
    df: DataFrame, columns: Sequence[str], dtype: str
) -> DataFrame:
    value = F.col("value")
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.lit(0).alias("row_count"),
    )
    max_length = (
        F.max(F.length(value)) if dtype == "string" else F.lit(None).cast("int")
    )
    return (
        union_all([value_counts(df, columns), zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.when(value.isNull(), F.col("row_count"))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            _cast_to_string(F.min(value), dtype).alias("min_value"),
            _cast_to_string(F.max(value), dtype).alias("max_value"),
            max_length.alias("max_length"),
        )
    )
