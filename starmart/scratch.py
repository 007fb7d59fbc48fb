"""Intermediate tables stored in the shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.concurrency import run_concurrently
from starmart.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] in ("local", "local-cluster"):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    root = checkpoint_root(spark)
    if (app_id, root) not in _application_folders:
        _application_folders[app_id, root] = (
            Folder(spark, root).until_exit("starmart").uri
        )
    return _application_folders[app_id, root]


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique temporary folder under the checkpoint root.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, at application exit.
    """
    parent = _scope_folder.get() or _application_folder(spark)
    return Folder(spark, parent) / f"{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within this context on exit.

    This keeps a long-lived application, such as a stream, from filling the shared folder.
    """
    with Folder(spark, _application_folder(spark)).staging() as folder:
        token = _scope_folder.set(folder.uri)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage so the rows are never recomputed. It also prepares the smaller side
    of a join: Spark sees its on-disk size, broadcasts it only if that is below
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise plans a shuffle on both sides, which
    adaptive execution needs in order to split a hot key. Duplicate rows compress to almost
    nothing, so a side that may have many must be counted first, as ``left_join`` does.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table").uri
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``df`` that are computed during its next write."""
    observation = Observation()
    columns = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *columns), observation


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with aggregate metrics, without an extra scan."""
    observed_df, observation = observe_metrics(df, **metrics)
    return materialize(observed_df), observation.get
