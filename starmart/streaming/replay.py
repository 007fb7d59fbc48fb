"""Backfill a streaming load by replaying stored rows.

Rows arrive in several batches, out of event-time order, and the stream restarts from its checkpoint
for each batch. The result is the same as if the rows had been streamed live.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.scratch import scratch_folder
from starmart.sources.archive import restore_extracts
from starmart.sources.folders import Folder
from starmart.streaming.runner import LandingZone

NUM_BATCHES = 3

StreamFactory = Callable[[LandingZone], StreamingQuery]


def replay_rows(
    rows: DataFrame, stream: StreamFactory, waves: int = NUM_BATCHES
) -> None:
    """Replay all rows through the stream as Parquet files, in ``waves`` batches."""
    folder = scratch_folder(rows.sparkSession, "replay")
    batched_rows = rows.withColumn(
        "wave", F.pmod(F.xxhash64(*rows.columns), F.lit(waves))
    )
    batched_rows.write.partitionBy("wave").parquet((folder / "waiting").uri)
    _land_waves(folder, stream, waves)


def replay_extracts(
    lines: DataFrame, stream: StreamFactory, waves: int = NUM_BATCHES
) -> None:
    """Replay all archived CSV files through the stream, keeping each file in a single batch."""
    folder = scratch_folder(lines.sparkSession, "replay")
    batched_lines = lines.withColumn(
        "wave", F.pmod(F.xxhash64("file_name"), F.lit(waves))
    )
    restore_extracts(batched_lines, (folder / "waiting").uri, "wave")
    _land_waves(folder, stream, waves)


def _land_waves(folder: Folder, stream: StreamFactory, waves: int) -> None:
    landing_folder = folder / "inbox"
    landing_folder.make()
    for batch_no in range(waves):
        batch_folder = folder / "waiting" / f"wave={batch_no}"
        if batch_folder.exists():
            batch_folder.move_to(landing_folder / f"wave-{batch_no}")
        stream(LandingZone(landing_folder.uri)).awaitTermination()
