"""Ingest raw CSV extracts into bronze and quarantine malformed lines."""

from collections.abc import Iterable
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.measures import total
from starmart.operators.frames import add_literal_columns, union_all
from starmart.scratch import materialize_with_metrics, observe_metrics, scratch_scope
from starmart.sources.conform import REJECTED_LINES_SCHEMA, parse_lines
from starmart.sources.extracts import (
    BLOCK_SCHEMA,
    SourceFolder,
    with_absolute_line_numbers,
)
from starmart.sources.folders import Folder
from starmart.sources.routing import describe_expected_files
from starmart.sources.tables import split_write
from starmart.warehouse.audit import Counts, Run
from starmart.warehouse.layers import Warehouse

JOB = "load_bronze"
DEFAULT_ERROR_LIMIT = 10

# Lineage columns stored with every bronze row, outside the table schema. For files read in
# blocks, ``with_absolute_line_numbers`` uses them to compute the line number within the file.
LINEAGE_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "source_table": "string",
} | BLOCK_SCHEMA


class MissingExtractError(Exception):
    """Raised when a required table has no extract file."""


def load_bronze(
    warehouse: Warehouse,
    source_dir: str,
    max_errors: int | None = None,
    tables: Iterable[str] = tuple(schemas.BRONZE),
    run: Run | None = None,
    require_all: bool = False,
) -> Run:
    """Overwrite the bronze tables with the extracts found recursively under ``source_dir``.

    Every file is registered in ``source_files``, even if it maps to no table. Malformed lines are
    quarantined, and a file with more than ``max_errors`` of them is rejected entirely. A table with
    no files is truncated; with ``require_all``, the load instead fails at that table and skips the
    rest. Failures are audited and re-raised, and leave the affected table unchanged.
    """
    run, tables = run or warehouse.run(), list(tables)

    def load_table(name: str) -> Counts:
        lines_df = whole_file_lines_df
        if name in file_metrics["in_blocks"]:
            lines_df = lines_df.unionByName(source.block_lines(name))
        return load_lines(warehouse, lines_df, name, run.id, max_errors)

    with run.recording(JOB), scratch_scope(warehouse.spark):
        source = SourceFolder(warehouse.spark, source_dir)
        file_metrics = _register_source_files(warehouse, source, run.id)
        whole_file_lines_df = source.whole_lines()
        tables_to_load = list(
            takewhile(
                lambda name: not require_all or name in file_metrics["tables"], tables
            )
        )
        run.steps(JOB, {name: partial(load_table, name) for name in tables_to_load})
        if tables_to_load != tables:
            missing_table, *skipped_tables = tables[len(tables_to_load) :]
            run.skip(JOB, skipped_tables)
            with run.recording(JOB, missing_table):
                raise MissingExtractError(
                    f"no extract of {missing_table} ({describe_expected_files(missing_table)})"
                )
    return run


def _register_source_files(
    warehouse: Warehouse, source: SourceFolder, run_id: str
) -> dict[str, list]:
    """Register all source files and return the tables they map to.

    ``tables`` lists those with at least one file; ``in_blocks`` those with a file read in blocks.
    """
    files_df, observation = observe_metrics(
        add_literal_columns(source.files(), run_id=run_id),
        tables=F.collect_set("source_table"),
        in_blocks=F.collect_set(F.when(F.col("in_blocks"), F.col("source_table"))),
    )
    with warehouse.source_files.folder.staging() as staging_dir:
        warehouse.source_files.write(files_df, staging_dir)
        warehouse.source_files.publish(staging_dir, run_id, append=True)
    return observation.get


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    name: str,
    label: str,
    max_errors: int | None = None,
    append: bool = False,
) -> Counts:
    """Load the lines for table ``name``, writing valid and rejected rows in a single pass."""
    table = warehouse.bronze[name]
    is_rejected = F.col("reason").isNotNull()
    null_count = F.expr(" + ".join(f"int({column} IS NULL)" for column in table.schema))
    is_in_later_block = F.expr(
        "block.start > 0" if "block" in lines.columns else "false"
    )
    parsed_df, observation = observe_metrics(
        parse_lines(lines.filter(F.col("source_table") == name), table.schema),
        rows_read=F.count("*"),
        rows_written=F.count_if(~is_rejected),
        rows_rejected=F.count_if(is_rejected),
        null_values=total(F.when(~is_rejected, null_count)),
        misnumbered=F.count_if(is_rejected & is_in_later_block),
    )
    with table.folder.staging() as staging_dir:
        valid_dir, rejects_dir = split_write(
            parsed_df, is_rejected, staging_dir / "typed"
        )
        counts = observation.get
        if counts.pop("misnumbered"):
            rejects_dir = _write_renumbered_rejects(
                rejects_dir, staging_dir / "typed", staging_dir / "renumbered"
            )
        if max_errors is not None:
            rejected_files_df, counts["files_refused"] = _record_file_outcomes(
                warehouse, staging_dir / "typed", label, max_errors
            )
            if counts["files_refused"]:
                reader = warehouse.spark.read.schema(
                    schemas.to_ddl(table.schema | LINEAGE_SCHEMA)
                )
                accepted_df, observation = observe_metrics(
                    reader.parquet(valid_dir.uri).join(
                        rejected_files_df, "file_name", "left_anti"
                    ),
                    rows_written=F.count("*"),
                    null_values=total(null_count),
                )
                valid_dir = staging_dir / "without_refused"
                table.write(accepted_df, valid_dir, LINEAGE_SCHEMA)
                counts |= observation.get
        warehouse.rejected_lines[name].publish(rejects_dir, label, append)
        table.publish(valid_dir, label, append)
    return counts


def _write_renumbered_rejects(
    rejects_dir: Folder, parsed_dir: Folder, target_dir: Folder
) -> Folder:
    """Rewrite the rejected rows with absolute line numbers."""
    reader = target_dir.spark.read.schema(
        schemas.to_ddl(REJECTED_LINES_SCHEMA | BLOCK_SCHEMA)
    )
    renumbered_df = with_absolute_line_numbers(
        reader.parquet(rejects_dir.uri), reader.parquet(parsed_dir.uri)
    )
    renumbered_df.write.parquet(target_dir.uri)
    return target_dir


def _record_file_outcomes(
    warehouse: Warehouse, parsed_dir: Folder, run_id: str, max_errors: int
) -> tuple[DataFrame, int]:
    """Record each staged file's outcome. Return the rejected files and their count."""
    reader = warehouse.spark.read.schema(
        schemas.to_ddl(LINEAGE_SCHEMA | {"reason": "string"})
    )
    exceeds_limit = F.col("bad_lines") > max_errors
    outcomes_df, metrics = materialize_with_metrics(
        reader.parquet(parsed_dir.uri)
        .groupBy("file_name", "source_table")
        .agg(F.count("*").alias("data_lines"), F.count("reason").alias("bad_lines"))
        .withColumn("status", F.when(exceeds_limit, "refused").otherwise("loaded"))
        .withColumn(
            "rows_loaded",
            F.when(exceeds_limit, 0).otherwise(F.expr("data_lines - bad_lines")),
        ),
        refused=F.count_if(exceeds_limit),
    )
    warehouse.file_audit.append(add_literal_columns(outcomes_df, run_id=run_id))
    return outcomes_df.filter(exceeds_limit).select("file_name"), metrics["refused"]


def rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined lines of all six tables, with file name, line number and reason."""
    return union_all(table.read() for table in warehouse.rejected_lines.values())


def count_rows_per_file(warehouse: Warehouse) -> DataFrame:
    """Count the loaded and quarantined rows for each source file."""
    file_cols = ["file_name", "source_table"]
    loaded_df = union_all(
        table.read(LINEAGE_SCHEMA).select(*file_cols)
        for table in warehouse.bronze.values()
    )
    rejected_df = rejected_lines(warehouse).select(*file_cols, "reason")
    return (
        rejected_df.unionByName(loaded_df, allowMissingColumns=True)
        .groupBy(*file_cols)
        .agg(
            F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
            F.count("reason").alias("rows_rejected"),
        )
    )
