"""Row numbers, running totals and lead values without moving a table or hot key to a single task.

Rows are range-partitioned, sorted and materialized. One summary row per partition is then used to
compute its offset, so each partition can be processed independently.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starmart.operators.skew import (
    COPIES_COLUMN,
    counted,
    explode_copies,
    find_hot_keys,
    with_row_salt,
)
from starmart.scratch import materialize

SortOrder = Sequence[Column | str]


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort, adding a partition id ``_span`` and a row id ``_slot``.

    Row ids are consecutive within a partition, and tied rows may span many partitions. The result
    is materialized because range boundaries are sampled and differ between runs.
    """
    position_columns = {
        "_span": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    return materialize(
        with_row_salt(df, "_salt")
        .repartitionByRange(*order_by, "_salt")
        .sortWithinPartitions(*order_by)
        .withColumns(position_columns)
        .drop("_salt")
    )


def _summarize_partitions(partitioned: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one summary row per partition, in order. Bounded by the shuffle partition count."""
    return sorted(partitioned.groupBy("_span").agg(*aggregates).collect())


def _lookup_partition_value(summaries: Sequence[Row], values: Iterable[int]) -> Column:
    """Look up the value for each row's partition in an array literal indexed by partition id."""
    by_partition = {
        summary["_span"]: value for summary, value in zip(summaries, values)
    }
    literals = ", ".join(
        f"{by_partition.get(i, 0)}L" for i in range(max(by_partition, default=0) + 1)
    )
    return F.expr(f"array({literals})[_span]")


def number_rows(
    df: DataFrame, order_by: SortOrder, output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive 64-bit row numbers beginning at ``start``."""
    partitioned = _range_partition(df, order_by)
    summaries = _summarize_partitions(
        partitioned, F.count("*").alias("rows"), F.min("_slot").alias("slot")
    )
    first_numbers = accumulate((summary.rows for summary in summaries), initial=start)
    offsets = (
        first_number - summary.slot
        for summary, first_number in zip(summaries, first_numbers)
    )
    return partitioned.select(
        (F.col("_slot") + _lookup_partition_value(summaries, offsets)).alias(
            output_column
        ),
        *df.columns,
    )


def running_totals(
    df: DataFrame, order_by: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total for each non-null integer expression in ``values``."""
    partitioned = _range_partition(df.withColumns(dict(values)), order_by)
    summaries = _summarize_partitions(
        partitioned, *[F.sum(name).alias(name) for name in values]
    )
    running_window = (
        Window.partitionBy("_span")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name in values:
        offsets = accumulate((summary[name] for summary in summaries), initial=0)
        totals[name] = _lookup_partition_value(summaries, offsets) + F.sum(name).over(
            running_window
        )
    return partitioned.withColumns(totals).drop("_span", "_slot")


def number_within(
    df: DataFrame, key: Column, order_by: SortOrder, output_column: str
) -> DataFrame:
    """Add a 64-bit row number within each key, starting at 1. Null keys form one group.

    Regular keys use a window function. The distinct rows of hot keys are numbered across tasks.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumn(output_column, row_number)

    distinct_rows = counted(df.filter(hot_keys.include(key)))
    cumulative = materialize(
        running_totals(
            distinct_rows, [key, *order_by], {"_through": F.col(COPIES_COLUMN)}
        )
    )
    row_offset = F.col("_through") - F.col(COPIES_COLUMN)
    key_offsets = materialize(
        cumulative.groupBy(key.alias("_hot")).agg(F.min(row_offset).alias("_start"))
    )
    hot_rows = explode_copies(
        cumulative.join(key_offsets, key.eqNullSafe(F.col("_hot")))
    ).select(
        *df.columns, (row_offset - F.col("_start") + F.col("copy")).alias(output_column)
    )
    return (
        df.filter(~hot_keys.include(key))
        .withColumn(output_column, row_number)
        .unionByName(hot_rows)
    )


def lead_within(
    df: DataFrame, key: Column, order_by: SortOrder, value: Column, output_column: str
) -> DataFrame:
    """Add the next row's ``value`` within each key, or null for the last row.

    Null keys form one group. Regular keys use a window function. The distinct rows of hot keys are
    numbered across tasks and self-joined on the next row number.
    """
    lead_value = F.lead(value).over(Window.partitionBy(key).orderBy(*order_by))
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumn(output_column, lead_value)

    numbered = number_rows(
        counted(df.filter(hot_keys.include(key))), [key, *order_by], "_place"
    )
    successors = numbered.select(
        (F.col("_place") - 1).alias("_follows"),
        key.alias("_hot"),
        value.alias(output_column),
    )
    is_next = (F.col("_place") == F.col("_follows")) & key.eqNullSafe(F.col("_hot"))
    next_value = (
        F.when(F.col("copy") < F.col(COPIES_COLUMN), value)
        .otherwise(F.col(output_column))
        .alias(output_column)
    )
    hot_rows = explode_copies(numbered.join(successors, is_next, "left")).select(
        *df.columns, next_value
    )
    return (
        df.filter(~hot_keys.include(key))
        .withColumn(output_column, lead_value)
        .unionByName(hot_rows)
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: SortOrder,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so few rows of a hot key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")
