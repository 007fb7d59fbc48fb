"""Tests for loading CSV extracts from disk. All data, including malformed lines, is synthetic."""

import gzip

import pytest

from starmart import schemas
from starmart.operators.frames import union_all
from starmart.sources import extracts
from starmart.sources.archive import restore_extracts, restore_source_folder
from starmart.sources.conform import parse_lines
from starmart.sources.extracts import SourceFolder, with_absolute_line_numbers
from starmart.sources.folders import Folder
from starmart.warehouse import bronze
from tests.extract_files import FILES, write_files
from tests.support import to_multiset, frame

SALES_CSV_LINE = "SO1,P1,1,20230105,20230107,20230110,20,2,10\n"


def data_lines(spark, source_dir):
    """Return all non-header lines with their line numbers in the source files."""
    source = SourceFolder(spark, str(source_dir))
    lines = union_all([source.whole_lines(), *map(source.block_lines, schemas.BRONZE)])
    lines = lines.filter("line_no > 1")
    return with_absolute_line_numbers(lines, lines).drop("block")


@pytest.fixture(params=[100, 2**20], ids=["in_blocks", "whole"])
def either_way(request, configure, monkeypatch):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    monkeypatch.setattr(extracts, "MAX_WHOLE_FILE_BYTES", request.param)


def test_block_and_whole_file_reads_preserve_line_numbers(spark, tmp_path, either_way):
    files = {
        "source_erp/loc_a101 a+b%.csv": [
            f"K{n},é\rx\r" if n % 7 else "" for n in range(1, 501)
        ],
        "source_erp/LOC_A101.CSV": ["CID,CNTRY", "", "K1, "],
        **{
            f"source_erp/loc_a101_{n}.csv": ["CID,CNTRY", *["K1,DE"] * 20]
            for n in range(3)
        },
    }
    contents = {name: "\n".join(lines) + "\n" for name, lines in files.items()}
    expected = [
        (name, line_no, schemas.LOCATIONS, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines[1:], 2)
    ]
    assert to_multiset(
        data_lines(spark, write_files(tmp_path / "my #1 source", contents))
    ) == to_multiset(expected)


def test_archived_lines_are_restored_unchanged(spark, odd, tmp_path, either_way):
    lines = odd.extract_lines.filter("source_table != 'no_such_table'")
    restore_extracts(lines, str(tmp_path / "restored"), max_lines=40)
    assert to_multiset(data_lines(spark, tmp_path / "restored")) == to_multiset(
        lines.filter("line_no > 1")
    )


def test_restore_uses_original_paths_only_when_safe(spark, tmp_path):
    names = [
        "source_erp/May/loc_a101.csv",
        "../source_erp/loc_a101.csv",
        "source_crm/prd_info.csv",
    ]
    rows = [
        (name, line_no, schemas.LOCATIONS, "K,DE")
        for name in names
        for line_no in (1, 2)
    ]
    source = tmp_path / "source"
    restore_source_folder(
        frame(spark, schemas.EXTRACT_LINES, rows), Folder(spark, str(source))
    )
    assert [path for path in tmp_path.rglob("*.csv") if path.is_file()] == [
        source / names[0]
    ]
    assert to_multiset(data_lines(spark, source)) == to_multiset(rows[1::2])


def test_large_file_is_written_once_and_rejects_keep_line_numbers(
    warehouse, tmp_path, either_way, tasks_of
):
    lines = [
        "cut\n" if line_no % 100 == 0 else SALES_CSV_LINE for line_no in range(1, 401)
    ]
    source = write_files(
        tmp_path / "source", {"source_crm/sales_details.csv": "".join(lines)}
    )
    with tasks_of() as tasks:
        bronze.load_bronze(warehouse, source, tables=[schemas.SALES])
    assert sum(task.written for task in tasks) < 410
    assert warehouse.read_bronze().sales.count() == 395
    rejects = bronze.rejected_lines(warehouse).select("line_no")
    assert to_multiset(rejects) == to_multiset([(100,), (200,), (300,), (400,)])


def test_every_file_is_audited_by_full_path(warehouse, tmp_path):
    files = {
        "a/source_crm/sales_details.csv": "header\n" + SALES_CSV_LINE,
        "b/source_crm/sales_details.csv": "header\n"
        + SALES_CSV_LINE
        + "garbled\n" * 11,
        "source_crm/2025-01-01/sales_details_2.csv": "header\n" + SALES_CSV_LINE * 2,
    }
    unmatched_paths = [
        "source_crm/notes.txt",
        "sales_details.csv",
        "source_crm/sales_details.csv.zip",
    ]
    source = write_files(
        tmp_path / "source",
        files | dict.fromkeys(unmatched_paths, "header\n" + SALES_CSV_LINE),
    )
    gzip_path = "source_crm/sales_details_1.csv.gz"
    (tmp_path / "source" / gzip_path).write_bytes(
        gzip.compress(f"header\n{SALES_CSV_LINE * 4}".encode())
    )

    run = bronze.load_bronze(warehouse, source, max_errors=10, tables=[schemas.SALES])
    rows_loaded = dict(
        warehouse.file_audit.read().select("file_name", "rows_loaded").collect()
    )
    assert rows_loaded == dict(zip([*files, gzip_path], [1, 0, 2, 4]))
    registered_files = warehouse.source_files.read_load(run.id)
    table_by_file = dict(registered_files.select("file_name", "source_table").collect())
    assert table_by_file == dict.fromkeys(rows_loaded, schemas.SALES) | dict.fromkeys(
        unmatched_paths
    )
    assert warehouse.read_bronze().sales.count() == 7


def test_missing_extract_fails_load_when_all_are_required(warehouse, tmp_path):
    bronze.load_bronze(warehouse, write_files(tmp_path / "first"), require_all=True)
    files_without_sales = {
        name: text for name, text in FILES.items() if "sales" not in name
    }
    partial_source = write_files(tmp_path / "second", files_without_sales)
    run = warehouse.run()
    with pytest.raises(bronze.MissingExtractError, match="source_crm/sales_details"):
        bronze.load_bronze(warehouse, partial_source, run=run, require_all=True)
    statuses = dict(run.entries().select("table_name", "status").collect())
    assert [statuses[name] for name in schemas.BRONZE] == [
        "ok",
        "ok",
        "failed",
        *["skipped"] * 3,
    ]
    assert warehouse.read_bronze().sales.count() == 2
    bronze.load_bronze(warehouse, partial_source)
    assert warehouse.read_bronze().sales.isEmpty()


def test_malformed_line_reports_first_invalid_column(spark):
    expected = {
        "K1, 2024-02-29 ,F\r": (None, None),
        " ,  ,": (None, None),
        "": ("field_count", None),
        '"K,1",2024-02-29,F': ("field_count", None),
        "K1,2023-02-29," + "F" * 51: ("bad_value", "bdate"),
        "K" * 51 + ",soon,F": ("too_long", "cid"),
        "K1,2024-2-9,F": ("bad_value", "bdate"),
    }
    rows = [
        ("file", line_no, "table", text)
        for line_no, text in enumerate(["header", *expected], 1)
    ]
    parsed = parse_lines(
        frame(spark, schemas.EXTRACT_LINES, rows), schemas.BRONZE[schemas.DEMOGRAPHICS]
    )
    parse_errors = parsed.orderBy("line_no").select("reason", "column_name")
    assert parse_errors.collect() == [*expected.values()]
