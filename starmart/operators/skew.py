"""Hot key detection and duplicate row handling for skewed data.

The set of hot keys affects only partitioning, never results, so it can be estimated from a sample.
Skew is measured in rows rather than bytes because duplicate rows compress to almost nothing.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.predicates import null_safe_isin

ROWS_PER_TASK_SETTING = "spark.starmart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
SAMPLED_ROWS_PER_TASK = 100
# Above this many hot keys, stop listing them and treat every key as hot.
MAX_LISTED_KEYS = 1_000
SPLITS_PER_TASK = 10

COPIES_COLUMN = "copies"


@dataclass(frozen=True)
class HotKeys:
    """The hot ``values`` of a key, which may include null. ``values=None`` means all are hot."""

    values: Collection | None

    def __bool__(self) -> bool:
        return self.values is None or bool(self.values)

    def include(self, key: Column) -> Column:
        """Return a non-null boolean column that is true where the key is hot."""
        if self.values is None:
            return F.lit(True)
        return F.coalesce(null_safe_isin(key, self.values), F.lit(False))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should receive for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: Column) -> HotKeys:
    """Estimate which values of ``key`` have more rows than ``spark.starmart.rowsPerTask``."""
    row_limit = rows_per_task(df.sparkSession)
    sample_threshold = min(SAMPLED_ROWS_PER_TASK, row_limit)
    hot_counts = (
        df.sample(sample_threshold / row_limit, seed=0)
        .groupBy(key.alias("value"))
        .count()
        .filter(f"count > {sample_threshold}")
        .orderBy("count")
        .take(MAX_LISTED_KEYS + 1)
    )
    return HotKeys(
        {row.value for row in hot_counts}
        if len(hot_counts) <= MAX_LISTED_KEYS
        else None
    )


def counted(df: DataFrame) -> DataFrame:
    """Collapse duplicate rows into one with a ``copies`` count, using map-side aggregation."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES_COLUMN))


def explode_copies(counted_rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times across multiple tasks, numbered from 1 in ``copy``."""
    spark = counted_rows.sparkSession
    chunk_size = max(rows_per_task(spark) // SPLITS_PER_TASK, 1)
    return (
        counted_rows.selectExpr(
            "*", f"explode(sequence(1L, {COPIES_COLUMN}, {chunk_size})) AS _from"
        )
        .repartition(
            shuffle_partitions(spark),
            F.hash("_from", *_unambiguous_columns(counted_rows)),
        )
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {chunk_size - 1}, {COPIES_COLUMN}))) AS copy",
        )
        .drop("_from")
    )


def _unambiguous_columns(df: DataFrame) -> list[str]:
    """Return the column names that occur only once, since a join can leave duplicate names."""
    return [name for name in df.columns if df.columns.count(name) == 1]


def with_row_salt(df: DataFrame, name: str) -> DataFrame:
    """Add a salt column that is unique even for identical rows from the same file.

    Each partition is sorted first, so the salt doesn't depend on input order. A task retried after
    an executor failure therefore sends every row to the same partition as before.
    """
    return df.sortWithinPartitions(*df.columns).withColumn(
        name, F.monotonically_increasing_id()
    )
