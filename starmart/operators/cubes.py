"""A cube with exact distinct counts that avoids expanding rows before a shuffle.

Spark's built-in cube copies each row once per grouping set and per distinct count: 24 times for
three dimensions and two counts. Here each distinct value flags its first base cell in every group
of each grouping set. The flags are additive like any other measure, so only the base cell totals
are expanded.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.operators.frames import union_all

# Up to this many dimensions, every grouping set is a prefix of a rotation of the dimension list.
MAX_DIMENSIONS = 3


def cube(
    df: DataFrame,
    dimensions: Mapping[str, str],
    sums: Sequence[str],
    counts: Mapping[str, str],
) -> DataFrame:
    """Aggregate by every subset of the dimensions, scanning the input once per distinct count.

    ``dimensions`` maps each column to a flag column indicating whether a row is grouped by it.
    ``counts`` maps one or more output columns to the column whose distinct values each counts.
    """
    dim_cols = list(dimensions)
    if len(dim_cols) > MAX_DIMENSIONS:
        raise ValueError(f"a cube has at most {MAX_DIMENSIONS} dimensions")
    # Compute the sums together with the first count to avoid an extra scan.
    base_cells = union_all(
        _aggregate_base_cells(
            df, dim_cols, distinct_col, count_col, sums if i == 0 else ()
        )
        for i, (count_col, distinct_col) in enumerate(counts.items())
    )

    def count_distinct(count_col: str) -> Column:
        totals = [
            total(f"{count_col}_{grouping_id}")
            for grouping_id in range(2 ** len(dim_cols))
        ]
        return F.get(F.array(*totals), F.grouping_id().cast("int")).alias(count_col)

    flags = [(F.grouping(name) == 0).alias(flag) for name, flag in dimensions.items()]
    return (
        base_cells.cube(*dim_cols)
        .agg(
            *flags,
            *[total(name).alias(name) for name in sums],
            *map(count_distinct, counts),
        )
        .select(*dimensions.values(), *dim_cols, *sums, *counts)
    )


def _aggregate_base_cells(
    df: DataFrame,
    dim_cols: list[str],
    distinct_col: str,
    count_col: str,
    sums: Sequence[str],
) -> DataFrame:
    """Compute each base cell's ``sums`` and, per grouping set, the count of values first seen in it.

    Rows are pre-aggregated to one per value and cell, so no window partition exceeds the result
    size.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    is_first = {}
    for shift in range(len(dim_cols)):
        order_by = dim_cols[shift:] + dim_cols[:shift]
        window = Window.partitionBy(distinct_col).orderBy(*order_by)
        starts_group = F.lag(distinct_col).over(window).isNull()
        is_first.setdefault(_grouping_id((), dim_cols), starts_group)
        for prefix_len, name in enumerate(order_by, 1):
            starts_group |= ~F.col(name).eqNullSafe(F.lag(name).over(window))
            is_first.setdefault(
                _grouping_id(order_by[:prefix_len], dim_cols), starts_group
            )
    flags = {
        f"{count_col}_{grouping_id}": condition & F.col(distinct_col).isNotNull()
        for grouping_id, condition in is_first.items()
    }
    return (
        df.groupBy(distinct_col, *dim_cols)
        .agg(F.count("*"), *sum_exprs)
        .withColumns(flags)
        .groupBy(*dim_cols)
        .agg(*sum_exprs, *[F.count_if(flag).alias(flag) for flag in flags])
    )


def _grouping_id(grouping_set: Collection[str], dim_cols: Sequence[str]) -> int:
    """Return Spark's ``grouping_id`` for a grouping set: one bit per dimension, set if excluded."""
    return sum(
        2**bit
        for bit, name in enumerate(reversed(dim_cols))
        if name not in grouping_set
    )
