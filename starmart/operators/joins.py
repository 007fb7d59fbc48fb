"""Single-key joins that handle data skew.

None of these joins forces a broadcast. The smaller side is materialized first, so Spark broadcasts
it only if its actual size allows. Otherwise both sides are shuffled. Adaptive query execution (AQE)
then splits hot keys on the left side, and ``left_join`` salts hot keys on the right side.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.operators.skew import (
    COPIES_COLUMN,
    counted,
    explode_copies,
    find_hot_keys,
    shuffle_partitions,
)
from starmart.scratch import materialize, materialize_with_metrics


def null_safe_equal(left: str, right: str) -> Column:
    """Build a null-safe join condition, for use when one side was just aggregated by the join key.

    AQE splits a skewed partition only if both sides are shuffled for the join itself. Plain
    equality would reuse the aggregation's partitioning.
    """
    return F.col(left).eqNullSafe(F.col(right))


def join_on(
    left: DataFrame,
    left_key: Column,
    right: DataFrame,
    right_key: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a materialized table with few rows per key. Null keys never match.

    The join keys are projected into temporary columns so that they are evaluated once rather than
    in every sort comparison. This also stops downstream steps from reusing the join's partitioning,
    which would prevent AQE from splitting skewed partitions.
    """
    left = left.withColumn("_left_key", left_key)
    right = right.withColumn("_right_key", right_key)
    return left.join(right, F.expr("_left_key = _right_key"), how).drop(
        "_left_key", "_right_key"
    )


def unmatched(
    df: DataFrame, key: Column, other: DataFrame, other_key: Column
) -> DataFrame:
    """Return the rows for which ``join_on`` finds no match.

    Filters an outer join because Spark would push an anti join below the join key projection.
    """
    joined = join_on(
        df, key, other.select(other_key.alias("_match")), F.col("_match"), "left"
    )
    return joined.filter(F.col("_match").isNull()).drop("_match")


def left_join(
    left: DataFrame, left_key: Column, right: DataFrame, right_key: Column
) -> DataFrame:
    """Left join to a table that may contain any number of duplicate keys or rows."""
    return chain_left_joins(left, [(left_key, right, right_key)])


def chain_left_joins(
    left: DataFrame, joins: Sequence[tuple[Column, DataFrame, Column]]
) -> DataFrame:
    """Apply each ``left_join`` in order, sampling the right tables for hot keys concurrently."""
    samplers = [
        partial(find_hot_keys, right.filter(key.isNotNull()), key)
        for _, right, key in joins
    ]
    for (left_key, right, right_key), hot_keys in zip(
        joins, run_concurrently(left.sparkSession, *samplers)
    ):
        if not hot_keys:
            left = join_on(left, left_key, right, right_key, "left")
            continue
        left_is_hot = hot_keys.include(left_key)
        right_is_hot = hot_keys.include(right_key)
        unsalted = join_on(
            left.filter(~left_is_hot),
            left_key,
            right.filter(~right_is_hot),
            right_key,
            "left",
        )
        salted = _salted_join(
            left.filter(left_is_hot), left_key, right.filter(right_is_hot), right_key
        )
        left = unsalted.union(salted)
    return left


def _salted_join(
    left: DataFrame, left_key: Column, right: DataFrame, right_key: Column
) -> DataFrame:
    """Left join by salting the distinct right rows and replicating left rows per salt of their key.

    Duplicate right rows are collapsed before the join, so they are never sorted or broadcast.
    """
    salt = F.pmod(F.hash(*right.columns), F.lit(shuffle_partitions(right.sparkSession)))
    right_salted_key = F.struct(right_key.alias("key"), salt.alias("salt"))
    distinct_right = materialize(counted(right.withColumn("_slot", right_salted_key)))
    salted_keys = materialize(
        distinct_right.select(F.col("_slot").alias("_wanted")).distinct()
    )
    replicated_left = join_on(left, left_key, salted_keys, F.col("_wanted.key"), "left")
    # Unmatched rows keep their own key to avoid shuffling them all to the null key's partition.
    left_salted_key = F.coalesce(
        "_wanted", F.struct(left_key.alias("key"), F.lit(0).alias("salt"))
    )
    joined = join_on(
        replicated_left, left_salted_key, distinct_right, F.col("_slot"), "left"
    )
    with_copies = joined.withColumn(COPIES_COLUMN, F.coalesce(COPIES_COLUMN, F.lit(1)))
    return explode_copies(with_copies).drop("_wanted", "_slot", COPIES_COLUMN, "copy")


def orphans(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: Column,
    null_aware: bool = True,
) -> DataFrame:
    """Return the rows of ``child`` whose key is missing from ``parent``.

    With ``null_aware``, nulls follow SQL ``NOT IN`` semantics: any null parent key makes the result
    empty, and a null child key is reported only if the parent is empty. Otherwise, null keys never
    match. Spark's own ``NOT IN`` is avoided because it broadcasts the parent regardless of size.
    """
    parent_keys, metrics = materialize_with_metrics(
        parent.select(parent_key.alias("_known")).distinct(),
        keys=F.count("*"),
        non_null_keys=F.count("_known"),
    )
    if null_aware and metrics["keys"]:
        child = child.filter(
            child_key.isNotNull() & F.lit(metrics["keys"] == metrics["non_null_keys"])
        )
    return unmatched(child, child_key, parent_keys, F.col("_known"))


def key_counts(df: DataFrame, key: Column, count_column: str) -> DataFrame:
    """Count rows per key into ``count_column`` and materialize the result for ``with_match_count``.

    Rows are weighted by the ``copies`` column if it is present.
    """
    row_count = F.sum(COPIES_COLUMN) if COPIES_COLUMN in df.columns else F.count("*")
    return materialize(
        df.groupBy(key.alias("_known")).agg(row_count.alias(count_column))
    )


def with_match_count(df: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Add each row's count from ``key_counts``, or 0 if unmatched. Null keys never match."""
    count_column = counts.columns[-1]
    return (
        join_on(df, key, counts, F.col("_known"), "left")
        .drop("_known")
        .fillna({count_column: 0})
    )
