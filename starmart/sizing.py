"""Spark settings that bound task size regardless of input size.

Spark sizes tasks by compressed bytes. An order line takes about ten bytes on disk and several
hundred in a sort or a hash table, so a task of the default 128 MB would need gigabytes of memory.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_TASK_SETTING = "spark.starmart.bytesPerTask"
DEFAULT_BYTES_PER_TASK = "8m"
FILES_PER_TASK = 32
# One open file per output partition, such as a year, lets a task write without sorting its rows.
OPEN_FILES = 16

_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SKEW_FACTOR_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_UNKNOWN_SIZE = 2**63 - 1

_lock = Lock()
_active_scopes: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily cap task size so that larger ``inputs`` produce more tasks, not larger ones.

    The settings apply to everything the session executes while the context is active, but not to
    DataFrames evaluated later. Contexts may nest and overlap; the last to exit restores the
    session's original settings.
    """
    spark = inputs[0].sparkSession
    input_bytes = sum(map(_estimate_input_bytes, inputs))
    with _lock:
        settings = _task_size_settings(spark, input_bytes)
        _original_settings.setdefault(
            spark, {name: spark.conf.get(name, None) for name in settings}
        )
        _apply_settings(spark, settings)
        _active_scopes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scopes[spark] -= 1
            if not _active_scopes[spark]:
                del _active_scopes[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum source table sizes from plan statistics without a scan, skipping unknown sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _task_size_settings(spark: SparkSession, input_bytes: int) -> dict[str, str | None]:
    """Return the settings that cap task size, preserving any stricter session values."""
    get_conf = spark.conf.get
    as_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    task_bytes = as_bytes(get_conf(BYTES_PER_TASK_SETTING, DEFAULT_BYTES_PER_TASK))
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_bytes // 8,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * task_bytes,
    }
    settings = {
        name: min(as_bytes(get_conf(name, str(cap))), cap)
        for name, cap in limits.items()
    }
    # Shuffled rows take about 4x their on-disk size, and coalescing cannot split partitions.
    partitions = int(
        get_conf(_PARTITIONS_SETTING, None) or get_conf("spark.sql.shuffle.partitions")
    )
    settings[_PARTITIONS_SETTING] = max(partitions, 2 * input_bytes // task_bytes)
    settings[_SKEW_FACTOR_SETTING] = min(float(get_conf(_SKEW_FACTOR_SETTING)), 2)
    settings[_MAX_WRITERS_SETTING] = max(
        int(get_conf(_MAX_WRITERS_SETTING)), OPEN_FILES
    )
    return {name: str(value) for name, value in settings.items()}


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
