"""Stream CSV extracts from the landing zone into bronze."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.extracts import TEXT_OPTIONS, SourceFolder, file_packing_session
from starmart.streaming.runner import LandingZone, for_each_batch
from starmart.warehouse.bronze import load_lines
from starmart.warehouse.layers import Warehouse

JOB = "watch_extracts"


def watch_extracts(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Append each new file's lines to its bronze table or that table's quarantine, exactly once."""

    def write_batch(batch: DataFrame, label: str) -> None:
        lines = SourceFolder(warehouse.spark, inbox.path).stored_lines_of(batch)
        load_table = partial(load_lines, warehouse, lines, label=label, append=True)
        warehouse.run(label).steps(
            JOB, {name: partial(load_table, name) for name in warehouse.bronze}
        )

    text = (
        inbox.reader(file_packing_session(warehouse.spark))
        .options(**TEXT_OPTIONS)
        .text(inbox.path)
    )
    return for_each_batch(
        warehouse, JOB, inbox, text.select("value", "_metadata"), write_batch
    )
