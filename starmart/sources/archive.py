"""Restore archived extract lines to files that the loaders can read.

Spark cannot control output file names, so each extract is written to a partition folder whose name
encodes its table, first line number and original file name::

    extract=crm_cust_info.1.source_crm~2Fcust_info_000001.csv/part-*.txt

``restore_source_folder`` then moves the files to their original paths where that is safe.
"""

import re
from collections import Counter
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.folders import Folder
from starmart.sources.routing import is_extract_for_table

MAX_LINES_PER_CHUNK = 250_000
RESTORED_PATH_PATTERN = r"/extract=\w+\.(-?\d+)\.([^/]*)/[^/]+$"
# File names come from the data, so validate them to prevent path traversal.
SAFE_PATH_PATTERN = re.compile(
    r"([A-Za-z0-9][\w-]*/)*[A-Za-z0-9][\w-]*\.(?i:csv)", re.ASCII
)


def restore_extracts(
    lines: DataFrame,
    target_dir: str,
    *partition_cols: str,
    max_lines: int = MAX_LINES_PER_CHUNK,
) -> None:
    """Write the lines as text files under the new folder ``target_dir``.

    ``partition_cols`` adds partition levels above the extracts. An extract with more than
    ``max_lines`` lines is split into chunks so that multiple tasks can write it.
    """
    chunk_keys = [
        "source_table",
        "file_name",
        F.floor((F.col("line_no") - 1) / max_lines),
    ]
    first_line = F.min("line_no").over(Window.partitionBy(*chunk_keys))
    escaped = F.translate(
        F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    (
        lines.withColumn(
            "extract", F.concat_ws(".", "source_table", first_line, escaped)
        )
        .sortWithinPartitions(*partition_cols, "extract", "line_no")
        .select(*partition_cols, "extract", "line_text")
        .write.partitionBy(*partition_cols, "extract")
        .option("maxRecordsPerFile", 0)
        .text(target_dir)
    )


def restore_source_folder(lines: DataFrame, target: Folder) -> None:
    """Write the lines under ``target`` in the source systems' original file layout.

    An extract stays in its ``extract=`` folders if it was split into chunks, or if its name is not
    a safe relative path that routes to its table.
    """
    with target.staging() as staging:
        restore_extracts(lines, staging.uri)
        folders = [name for name in staging.names() if name.startswith("extract=")]
        parsed_names = [name.removeprefix("extract=").split(".", 2) for name in folders]
        chunk_counts = Counter(escaped for *_, escaped in parsed_names)
        for folder, (table, first_line, escaped) in zip(folders, parsed_names):
            path = unquote_plus(escaped.replace("~", "%"))
            is_complete = first_line == "1" and chunk_counts[escaped] == 1
            if (
                is_complete
                and SAFE_PATH_PATTERN.fullmatch(path)
                and is_extract_for_table(path, table)
            ):
                [part_file] = (staging / folder).names()
                (target / path.rpartition("/")[0]).make()
                (staging / folder / part_file).move_to(target / path)
            else:
                (staging / folder).move_to(target / folder)


def restored_path_pattern(table: str) -> str:
    """Return a regex matching the paths of the table's restored extracts."""
    return rf"(^|/)extract={table}\.[^/]*/[^/]+$"


def parse_restored_origin(path: Column) -> Column:
    """Parse the first line number and file name from a restored path; return null for others."""
    first_line, name = (
        F.regexp_extract(path, RESTORED_PATH_PATTERN, group) for group in (1, 2)
    )
    origin = F.struct(
        first_line.try_cast("bigint").alias("first_line"),
        F.url_decode(F.translate(name, "~", "%")).alias("file_name"),
    )
    return F.when(path.rlike(RESTORED_PATH_PATTERN), origin)
