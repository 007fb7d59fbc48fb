"""Find the hashed word n-grams that occur in multiple documents.

A corpus has about as many n-gram keys as words, so postings are packed into arrays for the
shuffle, one per bucket and document batch, costing little more than eight bytes per key. Hot keys
would skew their buckets, so they are detected from a sample and excluded from the shuffle: they
are already known to be shared. Sampling therefore affects performance only, never the result.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import mark_run_starts, find_in_sorted, find_run_bounds
from starmart.llm.frames import arrow_schema, choose_bucket_count, map_blocks

# Returns the distinct 64-bit keys of each text.
KeyExtractor = Callable[[pa.Array], list[np.ndarray]]

POSTINGS_PER_BUCKET = 1_000_000
# Maximum buckets per batch in a single shuffle. More would make the packed arrays too short.
MAX_FAN_OUT = 16_384
HOT_KEY_THRESHOLD = 20_000
# Expected sample count of a key that is exactly at the hot key threshold.
SAMPLES_PER_HOT_KEY = 20
# Caps the data sent to each task at 16 MB. Any key past the cap has under a millionth of all postings.
MAX_HOT_KEYS = 1_000_000

_PACKED_SCHEMA = "bucket long, keys array<long>, gaps array<long>"


class HotKeys(NamedTuple):
    """Hot keys in ascending order, with their estimated document frequencies."""

    keys: np.ndarray
    holders: np.ndarray


class SharedPostings(NamedTuple):
    """(key, document) postings sorted by key. The n-th key spans ``bounds[n]:bounds[n + 1]``."""

    keys: np.ndarray
    doc_ids: np.ndarray
    bounds: np.ndarray


def find_hot_keys(
    docs: DataFrame, extract_keys: KeyExtractor, hot_documents: int
) -> HotKeys:
    """Estimate from a sample which keys occur in more than ``hot_documents`` documents."""
    sample_threshold = min(SAMPLES_PER_HOT_KEY, hot_documents)
    sample = docs.sample(sample_threshold / hot_documents, seed=0)
    top_keys = (
        map_blocks(
            sample,
            lambda batch: [np.concatenate(extract_keys(batch["text"]))],
            "key long",
        )
        .groupBy("key")
        .count()
        .filter(F.col("count") > sample_threshold)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
        .sort_by("key")
    )
    counts = top_keys["count"].to_numpy()
    return HotKeys(
        top_keys["key"].to_numpy(), counts * hot_documents // sample_threshold
    )


def reduce_shared_postings(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    hot_keys: HotKeys,
    expected_postings: int,
    reducer: Callable[[SharedPostings], list],
    ddl: str,
) -> DataFrame:
    """Apply ``reducer`` per bucket to the postings of non-hot keys in two or more documents."""
    target_buckets = choose_bucket_count(
        docs.sparkSession, expected_postings, POSTINGS_PER_BUCKET
    )
    num_buckets = min(target_buckets, MAX_FAN_OUT)
    schema = arrow_schema(ddl)

    def partition_batch(batch: pa.RecordBatch) -> list:
        key_sets = extract_keys(batch["text"])
        keys = np.concatenate(key_sets)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(doc_keys) for doc_keys in key_sets]
        )
        is_hot, _ = find_in_sorted(hot_keys.keys, keys)
        return _pack_postings(keys[~is_hot], doc_ids[~is_hot], num_buckets)

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(
            reducer(_group_shared_postings(*_unpack_postings(bucket))), schema=schema
        )

    bucketed = map_blocks(docs, partition_batch, _PACKED_SCHEMA).withColumn(
        "lane", F.spark_partition_id()
    )
    return (
        _split_buckets(bucketed, num_buckets, target_buckets)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, ddl)
    )


def _split_buckets(
    bucketed: DataFrame, num_buckets: int, target_buckets: int
) -> DataFrame:
    """Split buckets recursively to reach the target count, salting oversized ones by ``lane``."""
    split_factor = ceil(target_buckets / num_buckets)
    if split_factor == 1:
        return bucketed.drop("lane")
    next_num_buckets = num_buckets * min(split_factor, MAX_FAN_OUT)
    ddl = f"{_PACKED_SCHEMA}, lane int"
    schema = arrow_schema(ddl)

    def rebucket(rows: pa.Table) -> pa.Table:
        packed = _pack_postings(*_unpack_postings(rows), next_num_buckets)
        return pa.table(
            [*packed, pa.repeat(rows["lane"][0], len(packed[0]))], schema=schema
        )

    salted_groups = bucketed.withColumn("lane", F.col("lane") % split_factor).groupBy(
        "bucket", "lane"
    )
    return _split_buckets(
        salted_groups.applyInArrow(rebucket, ddl), next_num_buckets, target_buckets
    )


def _pack_postings(keys: np.ndarray, doc_ids: np.ndarray, num_buckets: int) -> list:
    """Pack postings into one row per bucket, delta-encoding document ids for better compression."""
    bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, keys, doc_ids = bucket_ids[order], keys[order], doc_ids[order]
    is_run_start = mark_run_starts(bucket_ids)
    gaps = np.where(is_run_start, doc_ids, np.diff(doc_ids, prepend=0))
    bounds = find_run_bounds(is_run_start)
    return [
        bucket_ids[is_run_start],
        *(pa.ListArray.from_arrays(bounds, values) for values in (keys, gaps)),
    ]


def _unpack_postings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, gaps = (rows[name].combine_chunks() for name in ("keys", "gaps"))
    lengths = gaps.value_lengths().to_numpy()
    prefix_sums = np.append(0, np.cumsum(gaps.flatten().to_numpy()))
    row_start_sums = prefix_sums[np.cumsum(lengths) - lengths]
    return keys.flatten().to_numpy(), prefix_sums[1:] - np.repeat(
        row_start_sums, lengths
    )


def _group_shared_postings(keys: np.ndarray, doc_ids: np.ndarray) -> SharedPostings:
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    is_singleton = is_run_start & np.roll(is_run_start, -1)
    order = order[~is_singleton]
    return SharedPostings(
        keys[order], doc_ids[order], find_run_bounds(is_run_start[~is_singleton])
    )
