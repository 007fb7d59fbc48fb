"""Check that task size stays bounded even if session settings would put all sales in one task."""

import pyarrow.parquet as pq
import pytest

from starmart import schemas
from starmart.catalog import QUERIES
from starmart.plain_sql import has_plain_sql, plain_sql
from starmart.sizing import BYTES_PER_TASK_SETTING, bounded_tasks
from tests import odd_rows
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    make_arrow_table,
    to_multiset,
    run_reference_sql,
)

NUM_ORDER_LINES = 20_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
JOBS = [
    "warehouse_incremental_refresh",
    "quarantine_bad_sales",
    "sales_cube",
    "detect_delivery_anomalies",
    "product_report",
    "publish_curated_star",
    "erase_departed_customers",
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write the edge-case snapshot with a much larger synthetic sales table."""
    snapshot_dir = tmp_path_factory.mktemp("busy")
    odd_rows.write_snapshot(snapshot_dir, odd_rows.generate_edge_case_tables(seed=1))
    order_lines = [
        (f"{n**5 % 2**61:x}", f"P{n % 401}", n % 997, *[20240101 + n % 28] * 3, n, 1, n)
        for n in range(NUM_ORDER_LINES)
    ]
    sales_table = make_arrow_table(schemas.BRONZE[schemas.SALES], order_lines)
    pq.write_table(
        sales_table, snapshot_dir / f"{schemas.SALES}.parquet", row_group_size=1_000
    )
    return str(snapshot_dir)


@pytest.mark.parametrize("name", JOBS)
def test_each_task_reads_less_than_half_of_sales(
    spark, configure, tasks_of, busy_dir, name
):
    configure(
        {
            BYTES_PER_TASK_SETTING: "32k",
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    with tasks_of() as tasks:
        result = to_multiset(QUERIES[name](spark, busy_dir))
    assert 0 < max(task.scanned + task.received for task in tasks) < NUM_ORDER_LINES / 2
    if has_plain_sql(name):
        assert result == to_multiset(run_reference_sql(plain_sql(name), busy_dir))


def test_bounded_tasks_restores_config_when_outermost_block_exits(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1g"})
    original_conf = spark.conf.getAll
    df = spark.range(1)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE), bounded_tasks(df):
        with bounded_tasks(df):
            pass
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(8 * 2**20)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)
    assert spark.conf.getAll == original_conf


def test_bounded_tasks_preserves_smaller_max_partition_bytes(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1k"})
    with bounded_tasks(spark.range(1)):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1024"
