"""Shared Spark helpers for batching text, adding computed columns and materializing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from starmart.llm.arrays import mark_run_starts, find_run_bounds
from starmart.operators.ordering import first_per_key
from starmart.operators.skew import shuffle_partitions
from starmart.scratch import scratch_folder, scratch_scope

# Approximate amount of text a task processes at once, to bound memory. Texts are never split.
BLOCK_BYTES = 2 << 20
SPANS_TYPE = "array<struct<start: long, end: long>>"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of whitespace to one space and trim. The regex skips existing single spaces."""
    return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def _iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    return (
        slice(start, end)
        for start, end in pairwise(find_run_bounds(mark_run_starts(block_ids)))
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks of about ``BLOCK_BYTES`` of ``text``."""
    for batch in batches:
        for block_slice in _iter_block_slices(batch["text"]):
            yield batch[block_slice]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one block, unless the session already sets a limit.

    At Spark's 64 MB default, several copies of a batch would be held outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], ddl: str
) -> DataFrame:
    """Apply ``func`` to each block. It returns a list of columns with any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(func(block), schema=schema)

    return df.mapInArrow(process_batches, ddl)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    temp_col = unique_column_name(df, "_fields")
    fields = {name: F.col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., list[tuple]],
    ddl: str,
    text: Column,
    *extra_cols: Column
) -> DataFrame:
    """Add the columns defined by ``ddl``. ``func`` maps a block of inputs to one tuple per row."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[block] for column in columns]
            for block in _iter_block_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(func(*block), arrow_type) for block in blocks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    return _with_struct_fields(df, compute_udf(text, *extra_cols), schema.names)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns while preventing Spark from inlining them into filters or lambdas."""
    values = F.explode_outer(F.array(F.struct(*columns)))
    return _with_struct_fields(df.withColumns(dict(columns)), values, columns)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the lexicographically greatest text.

    If there are no duplicates, only the IDs are shuffled.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    order_by = [F.desc("row.text"), F.col("row").cast("string")]
    return first_per_key(rows, ["doc_id"], order_by).select("row.*")


def choose_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return a hash bucket count large enough to bound bucket size and balance the tasks."""
    return max(ceil(total_size / bucket_size), 4 * shuffle_partitions(spark))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build`` to shared scratch storage and delete its intermediate tables.

    Shuffle files are cleaned up as soon as each intermediate table is written. Later steps read
    that table, so executors only need disk space for one step at a time.
    """
    path = scratch_folder(spark, "table").uri
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            result = build()
            result.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(result.schema).parquet(path)
