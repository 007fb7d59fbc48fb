"""Test streams, including recovery from a failure between publishing and committing a batch."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from starmart import schemas
from starmart.catalog import QUERIES
from starmart.datasets import open_silver
from starmart.plans.gold import build_dimensions
from starmart.sources.tables import Table
from starmart.streaming import replay, sales
from starmart.streaming.bronze import watch_extracts
from starmart.streaming.master_data import track_product_versions
from starmart.streaming.runner import LandingZone, checkpoint_folder
from starmart.warehouse.bronze import rejected_lines, count_rows_per_file
from tests.extract_files import write_files
from tests.support import INJECTED_FAILURE_MESSAGE, to_multiset, run_reference_sql

TABLE_STREAMS = [
    "stream_bronze_files",
    "stream_order_upsert",
    "stream_daily_revenue",
    "stream_quality_windows",
    "stream_latest_customers",
    "stream_product_versions",
]


@pytest.mark.parametrize("name", TABLE_STREAMS)
def test_replayed_batch_does_not_drop_or_duplicate_rows(
    spark, odd_dir, monkeypatch, name
):
    original_publish = Table.publish
    original_land_waves = replay._land_waves
    failed_uris = set()

    def publish_then_fail(table, files, label, append=False):
        original_publish(table, files, label, append)
        if label.endswith("-00000001") and table.folder.uri not in failed_uris:
            failed_uris.add(table.folder.uri)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    def replay_with_restarts(folder, stream, waves):
        def run_with_retries(landing_zone):
            for _ in range(20):
                with suppress(StreamingQueryException):
                    query = stream(landing_zone)
                    query.awaitTermination()
                    break
            return query

        original_land_waves(folder, run_with_retries, waves)

    monkeypatch.setattr(Table, "publish", publish_then_fail)
    monkeypatch.setattr(replay, "_land_waves", replay_with_restarts)
    assert to_multiset(QUERIES[name](spark, odd_dir)) == to_multiset(
        run_reference_sql(f"FROM {{{name}}}", odd_dir)
    )
    assert failed_uris


def test_fact_log_skips_already_written_batch(spark, warehouse, odd, odd_dir):
    dimensions = build_dimensions(open_silver(spark, odd_dir))
    commits_dir = (
        Path(urlparse(checkpoint_folder(warehouse, "fact_log").uri).path) / "commits"
    )

    def restart_after_lost_commit(landing_zone):
        sales.log_facts(warehouse, dimensions, landing_zone).awaitTermination()
        latest_commit = max(commits_dir.glob("[0-9]"))
        for path in (
            latest_commit,
            latest_commit.with_name(f".{latest_commit.name}.crc"),
        ):
            path.unlink()
        return sales.log_facts(warehouse, dimensions, landing_zone)

    replay.replay_rows(odd.sales_feed, restart_after_lost_commit, waves=2)
    assert to_multiset(sales.fact_log(warehouse)) == to_multiset(
        run_reference_sql("FROM {stream_fact_sales}", odd_dir)
    )


def test_running_stream_ingests_new_files(warehouse, tmp_path):
    file_names = ["source_erp/loc_a101_1.csv", "source_erp/loc_a101_2.csv"]
    write_files(tmp_path / "outbox", dict.fromkeys(file_names, "CID,CNTRY\nK-1,DE\n\n"))
    (tmp_path / "inbox" / "source_erp").mkdir(parents=True)
    query = watch_extracts(
        warehouse, LandingZone(str(tmp_path / "inbox"), interval="100 milliseconds")
    )
    try:
        for expected_loads, name in enumerate(file_names, 1):
            (tmp_path / "outbox" / name).rename(tmp_path / "inbox" / name)
            while len(warehouse.bronze["erp_loc_a101"].loads()) < expected_loads:
                query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(count_rows_per_file(warehouse)) == to_multiset(
        [(name, "erp_loc_a101", 1, 1) for name in file_names]
    )


def test_small_files_share_tasks_and_preserve_line_numbers(
    warehouse, tmp_path, configure, tasks_of
):
    # Generate synthetic files that each end with a truncated line.
    row_counts = {f"source_erp/loc_a101_{n}.csv": n % 5 for n in range(400)}
    row_counts["source_erp/loc_a101_in_blocks.csv"] = 200_000
    line = f"K-1,{'x' * 45}\n"
    files = {
        name: f"CID,CNTRY\n{line * num_rows}cut\n"
        for name, num_rows in row_counts.items()
    }
    configure({"spark.sql.files.maxPartitionBytes": "8m"})
    with tasks_of() as tasks:
        watch_extracts(
            warehouse, LandingZone(write_files(tmp_path / "inbox", files))
        ).awaitTermination()
    assert len(tasks) < len(files)
    counts_df = count_rows_per_file(warehouse).drop("source_table")
    assert to_multiset(counts_df) == to_multiset(
        [(name, num_rows, 1) for name, num_rows in row_counts.items()]
    )
    rejected_df = rejected_lines(warehouse).select("file_name", "line_no")
    assert to_multiset(rejected_df) == to_multiset(
        [(name, num_rows + 2) for name, num_rows in row_counts.items()]
    )


NUM_HISTORY_ROWS = 300_000
ORDER_LINE_EXPRS = (
    *("string(id) AS sls_ord_num", "'P' AS sls_prd_key", "id AS sls_cust_id"),
    *[
        f"20250101 AS {name}"
        for name in (*schemas.SALES_DATES, *schemas.SALES_MEASURES[:1])
    ],
    *[f"1 AS {name}" for name in schemas.SALES_MEASURES[1:]],
)


@pytest.mark.parametrize(
    ("stream", "most_rows"),
    [
        (sales.track_orders, 20),
        (sales.track_daily_revenue, 20),
        (track_product_versions, 100_000),
    ],
)
def test_small_batch_does_not_scan_full_history(
    spark, warehouse, tmp_path, tasks_of, stream, most_rows
):
    def ingest_batch(num_rows: int, day: int) -> None:
        timestamp_expr = f"TIMESTAMP_NTZ '2025-01-0{day}'"
        version_exprs = (
            "concat('AB-CD-', id) AS prd_key",
            f"{timestamp_expr} AS prd_start_dt",
        )
        batch_df = spark.range(num_rows).selectExpr(
            *ORDER_LINE_EXPRS, f"{timestamp_expr} AS delivered_at", *version_exprs
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream(warehouse, LandingZone(str(tmp_path / "inbox"))).awaitTermination()

    ingest_batch(NUM_HISTORY_ROWS, 1)
    with tasks_of() as tasks:
        ingest_batch(1, 2)
    assert sum(task.scanned for task in tasks) < most_rows
