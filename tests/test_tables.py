from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from starmart.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    checkpoint_root,
)
from starmart.sources.folders import Folder
from starmart.sources.keyed import KeyedTable
from starmart.sources.partitioned import PartitionedTable
from starmart.sources.tables import Table
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    with_injected_failure,
    frame,
)

SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SCHEMA, list(values))


def test_existing_reader_keeps_snapshot_after_table_replace(folder, rows):
    table = Table(folder, SCHEMA)
    assert not to_multiset(table.read())
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    assert table.replace(rows((2, "new")).select("value", "key")) == 1
    assert to_multiset(snapshot_df) == to_multiset([(1, "old")])
    assert to_multiset(Table(folder, SCHEMA).read()) == to_multiset([(2, "new")])
    assert [Path(version_dir.uri).name for version_dir in table.superseded()] == [
        "v000001"
    ]


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_preserves_rows_and_leaves_no_partial_files(folder, rows, write):
    table = Table(folder, SCHEMA)
    table.replace(rows((1, "old")))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write(table, with_injected_failure(rows((2, "new"))).coalesce(1))
    assert to_multiset(table.read()) == to_multiset([(1, "old")])
    assert folder.names() == ["v000001"]


def test_replace_rejects_schema_mismatch(folder, rows):
    for invalid_df in (
        rows((1, "a")).drop("value"),
        rows((1, "a")).toDF("value", "key"),
    ):
        with pytest.raises(AnalysisException):
            Table(folder, SCHEMA).replace(invalid_df)


def test_append_is_idempotent_per_label(folder, rows):
    table = Table(folder, SCHEMA)
    appended_counts = [
        table.append(rows((1, label)), label) for label in ("a", "b", "a")
    ]
    assert appended_counts == [1, 1, 0]
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (1, "b")])


def test_replace_overwrites_only_specified_partitions(folder, rows):
    table = PartitionedTable(folder, SCHEMA, "key")
    table.replace(rows((1, "kept"), (2, "emptied"), (None, "old")))
    unchanged_files = {path for path in table.read().inputFiles() if "key=1" in path}

    table.replace(rows((1, "ignored"), (None, "new"), (3, "added")), only=[2, 3, None])
    expected = to_multiset([(1, "kept"), (None, "new"), (3, "added")])
    assert to_multiset(table.read()) == expected
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())
    assert len(table.superseded()) == 2

    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(with_injected_failure(rows((1, "lost"))))
    assert to_multiset(table.read()) == expected


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_replaces_all_rows_for_matching_keys(folder, rows, compact_after):
    table = KeyedTable(folder, SCHEMA, "key", compact_after)
    table.upsert(rows((1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")), "first")
    table.upsert(
        rows((1, "c"), (1, "c")), "second", clear=rows((2, None)).select("key")
    )
    for value in ("d", "repeated"):
        table.upsert(rows((None, value)), "third")
    assert to_multiset(table.read()) == to_multiset(
        [(1, "c"), (1, "c"), (3, "a"), (None, "d")]
    )
    assert to_multiset(
        table.read(rows((None, None), (2, None)).select("key"))
    ) == to_multiset([(None, "d")])
    assert len(table.loads()) == (1 if compact_after == 2 else 3)


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows((1, "a"))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark, rows):
    def exists_on_disk(df):
        return Folder(spark, df.inputFiles()[0]).exists()

    outer_df = materialize(rows((1, "a")))
    with scratch_scope(spark):
        scoped_dfs = materialize_all(rows((2, "b")), rows((3, "c")))
        assert all(map(exists_on_disk, scoped_dfs))
    assert not any(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(outer_df) and exists_on_disk(materialize(rows((4, "d"))))
