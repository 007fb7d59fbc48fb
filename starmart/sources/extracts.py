"""Read folders of CSV extracts as numbered lines, without duplicates.

Small files are read whole. Large files are split into blocks and read by multiple tasks, none of
which knows how many lines precede its block. Those lines carry a ``block`` column and are numbered
as if their block were the first. ``with_absolute_line_numbers`` applies the block offsets to the
few lines that need an exact line number.
"""

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import strip_trailing_char
from starmart.scratch import materialize
from starmart.sources.archive import restored_path_pattern, parse_restored_origin
from starmart.sources.folders import Folder
from starmart.sources.routing import COMPRESSION_SUFFIX_PATTERN, PATH_PATTERNS

MAX_WHOLE_FILE_BYTES = 32 * 2**20
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
BLOCK_SCHEMA = {"block": "struct<first_line: bigint, start: bigint>"}

_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a task.
_ROWS_PER_TASK = 2**33


class SourceFolder:
    """Recursive reader for a folder of source files. Spark ignores empty and hidden files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        root = re.sub(_SCHEME_AND_HOST, "", Folder(spark, path).qualified().uri)
        self._root_pattern = rf"{_SCHEME_AND_HOST}(/[^/]+){{{root.count('/')}}}/"

    def files(self) -> DataFrame:
        """List each file's full relative path, size and ``source_table`` (null if unmatched)."""
        return self._binary.select(
            self._origin()["file_name"].alias("file_name"),
            self._table(),
            F.col("length").alias("bytes"),
            self._is_read_in_blocks().alias("in_blocks"),
        )

    def whole_lines(self) -> DataFrame:
        """Read the lines of small uncompressed files. A ``source_table`` filter prunes files."""
        line_texts = F.split(
            strip_trailing_char(F.col("content").cast("string"), "\n"), "\n"
        )
        lines = (
            self._binary.filter(~self._is_read_in_blocks())
            .select(self._table(), self._origin(), "content")
            .select(
                "source_table",
                "origin",
                F.posexplode(line_texts).alias("position", "line_text"),
            )
        )
        return _with_line_numbers(lines.withColumn("start", F.lit(0).cast("bigint")))

    def block_lines(self, table: str) -> DataFrame:
        """Read the lines of the table's large or compressed files."""
        text = (
            single_block_session(self.spark)
            .read.options(**TEXT_OPTIONS)
            .text(self.path)
        )
        return self.lines_of(
            text.filter(self._is_read_in_blocks() & (self._table() == table))
        )

    def lines_of(self, text: DataFrame) -> DataFrame:
        """Number the lines of a text scan of this folder created by a ``single_block_session``."""
        lines = text.select(
            self._table(),
            self._origin(),
            F.col("_metadata.file_block_start").alias("start"),
            (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("position"),
            F.col("value").alias("line_text"),
        )
        return _with_line_numbers(lines)

    def stored_lines_of(self, text: DataFrame) -> DataFrame:
        """Number the lines of any text scan of this folder, even if a task reads multiple files.

        The lines are materialized with an ID that is consecutive within each task, and therefore
        within each file block. The minimum ID in a block identifies its first line.
        """
        lines = materialize(
            text.select(
                self._table(),
                self._origin(),
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_block_start").alias("start"),
                F.monotonically_increasing_id().alias("slot"),
                F.col("value").alias("line_text"),
            )
        )
        first_ids = materialize(
            lines.groupBy("path", "start").agg(F.min("slot").alias("first_slot"))
        )
        joined = lines.join(first_ids, ["path", "start"])
        return _with_line_numbers(
            joined.withColumn("position", F.col("slot") - F.col("first_slot"))
        )

    @cached_property
    def _binary(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )

    def _is_read_in_blocks(self) -> Column:
        is_large = F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES
        return is_large | F.col("_metadata.file_path").rlike(
            f"{COMPRESSION_SUFFIX_PATTERN}$"
        )

    def _relative_path(self) -> Column:
        return F.regexp_replace("_metadata.file_path", self._root_pattern, "")

    def _table(self) -> Column:
        path = self._relative_path()
        table_matches = [
            F.when(path.rlike(f"{pattern}|{restored_path_pattern(table)}"), table)
            for table, pattern in PATH_PATTERNS.items()
        ]
        # At most one of these is not null. Unlike ``coalesce``, this computes the path only once.
        return F.greatest(*table_matches).alias("source_table")

    def _origin(self) -> Column:
        """Build a struct of the file's first line number and URL-decoded relative path."""
        file_name = F.url_decode(
            F.replace(self._relative_path(), F.lit("+"), F.lit("%2B"))
        )
        default = F.struct(
            F.lit(1).cast("bigint").alias("first_line"), file_name.alias("file_name")
        )
        return F.coalesce(
            parse_restored_origin(F.col("_metadata.file_path")), default
        ).alias("origin")


def file_packing_session(spark: SparkSession) -> SparkSession:
    """Create a session that lists and reads many files per task to cut task reporting overhead."""
    session = spark.newSession()
    for setting in (_MAX_PARTITION_BYTES_SETTING, "spark.sql.shuffle.partitions"):
        session.conf.set(setting, spark.conf.get(setting))
    session.conf.set(
        _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.files.openCostInBytes", "256k")
    return session


def single_block_session(spark: SparkSession) -> SparkSession:
    """Create a session whose file scans assign exactly one file block to each task."""
    session = file_packing_session(spark)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        session.conf.get(_MAX_PARTITION_BYTES_SETTING),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    first_data_line = F.when(F.col("start") > 0, 2)
    return lines.select(
        "origin.file_name",
        (F.greatest("origin.first_line", first_data_line) + F.col("position")).alias(
            "line_no"
        ),
        "source_table",
        "line_text",
        F.struct("origin.first_line", "start").alias("block"),
    )


def with_absolute_line_numbers(
    lines: DataFrame, all_data_lines: DataFrame
) -> DataFrame:
    """Add block offsets to ``line_no``, computed from the ``block`` of every non-header line."""
    file_window = Window.partitionBy("file_name", "block.first_line").orderBy(
        "block.start"
    )
    line_offset = F.sum("count").over(file_window) - F.col("count")
    blocks = (
        all_data_lines.groupBy("file_name", "block")
        .count()
        .withColumn("before", line_offset)
    )
    return (
        lines.join(blocks, ["file_name", "block"])
        .withColumn("line_no", F.col("line_no") + F.col("before"))
        .select(*lines.columns)
    )
