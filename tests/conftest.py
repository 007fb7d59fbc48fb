import os
from collections.abc import Iterator
from pathlib import Path
from threading import Event, Thread
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from starmart.operators.skew import ROWS_PER_TASK_SETTING
from starmart.session import build_session
from starmart.sources.snapshot import Snapshot
from starmart.warehouse.layers import Warehouse
from tests import odd_rows
from tests.task_log import logged_tasks


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Reduce planning and compilation overhead, which dominates run time on small inputs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        # Make completed tasks visible to the status tracker immediately.
        "spark.ui.liveUpdate.period": "0",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session options for the duration of one test."""
    original_values = {}

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so small inputs span many tasks, like a large table."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def tasks_of(spark, tmp_path_factory):
    """Return a factory for context managers that record the Spark tasks run inside them."""
    return lambda: logged_tasks(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample snapshots", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_rows.write_snapshot(
        tmp_path_factory.mktemp("odd"), odd_rows.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_rows.write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def odd(spark, odd_dir) -> Snapshot:
    return Snapshot(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), catalog_prefix=None)


@pytest.fixture
def cataloged(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(
        spark, str(tmp_path / "sales warehouse"), f"test_{uuid4().hex}_"
    )
    warehouse.define_layers()
    return warehouse


@pytest.fixture
def struck_stages(spark, configure, many_tasks) -> Iterator[set[int]]:
    """Simulate the loss of all shuffle output once per job, while a stage is partially complete.

    Yields the IDs of the stages that were running when a failure was injected.
    """
    sc = spark.sparkContext
    configure(
        {
            "spark.sql.shuffle.partitions": 4 * sc.defaultParallelism,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            ROWS_PER_TASK_SETTING: 2,
        }
    )
    tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()
    affected_jobs = set()
    affected_stages = set()
    stop_event = Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            active_stages = [
                tracker.getStageInfo(stage_id)
                for stage_id in tracker.getActiveStageIds()
            ]
            partial_stages = {
                stage.stageId
                for stage in active_stages
                if stage and stage.numCompletedTasks
            }
            unaffected_jobs = set(tracker.getActiveJobsIds()) - affected_jobs
            if partial_stages and unaffected_jobs:
                affected_jobs.update(unaffected_jobs)
                affected_stages.update(partial_stages)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    injector_thread = Thread(target=inject_shuffle_loss)
    injector_thread.start()
    yield affected_stages
    stop_event.set()
    injector_thread.join()
