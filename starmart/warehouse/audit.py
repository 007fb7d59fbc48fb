"""Load audit log: status, row counts, duration and errors per table and per batch."""

import json
import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from starmart.concurrency import run_concurrently
from starmart.operators.frames import empty_dataframe
from starmart.schemas import to_ddl
from starmart.sources.folders import Folder

log = logging.getLogger(__name__)

# An entry with a null ``table_name`` covers the job's entire batch.
AUDIT_SCHEMA = {
    "run_id": "string",
    "job": "string",
    "table_name": "string",
    "status": "string",
    "started_at": "timestamp",
    "seconds": "double",
    "rows_read": "bigint",
    "rows_written": "bigint",
    "rows_rejected": "bigint",
    "null_values": "bigint",
    "files_refused": "bigint",
    "error": "string",
}

Counts = dict[str, int]


def read_audit(folder: Folder) -> DataFrame:
    """Read all audit entries under ``folder``."""
    if not folder.exists():
        return empty_dataframe(folder.spark, AUDIT_SCHEMA)
    return folder.spark.read.schema(to_ddl(AUDIT_SCHEMA)).json(
        folder.uri, recursiveFileLookup=True
    )


class Run:
    """An audited run of one or more jobs.

    Each entry is written to a small file as soon as its step ends, without launching a Spark job.
    The log is therefore complete up to a crash and can be written even when Spark cannot run jobs.
    """

    def __init__(self, audit: Folder, run_id: str | None = None):
        self.id = (
            run_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        self.folder = audit / self.id

    def entries(self) -> DataFrame:
        """Return the audit entries recorded so far in this run."""
        return read_audit(self.folder)

    def finished(self, job: str) -> set[str]:
        """Return the names of the tables that ``job`` loaded successfully in this run."""
        file_names = [name for name in self.folder.names() if name.startswith("entry-")]
        entries = [json.loads(self.folder.read_text(name)) for name in file_names]
        succeeded = [
            entry
            for entry in entries
            if entry["job"] == job and entry["status"] == "ok"
        ]
        return {entry["table_name"] for entry in succeeded} - {None}

    def remember(self, job: str, parameters: Mapping[str, object]) -> None:
        """Persist a job's parameters so it can be restarted."""
        self.folder.write_text(f"_{job}.json", json.dumps(parameters))

    def recall(self, job: str) -> dict:
        """Load the job parameters saved by ``remember``."""
        return json.loads(self.folder.read_text(f"_{job}.json"))

    @contextmanager
    def recording(self, job: str, table_name: str | None = None) -> Iterator[dict]:
        """Record the block's duration and outcome, plus any counts added to the yielded entry."""
        entry = {
            "run_id": self.id,
            "job": job,
            "table_name": table_name,
            "status": "ok",
        }
        entry["started_at"] = datetime.now(timezone.utc).isoformat()
        start = time.monotonic()
        try:
            yield entry
        except BaseException as error:
            entry["status"] = "failed"
            entry["error"] = f"{type(error).__name__}: {error}"
            raise
        finally:
            entry["seconds"] = seconds = time.monotonic() - start
            self.folder.write_text(f"entry-{uuid4().hex}.json", json.dumps(entry))
            log.info(
                "%s %s: %s in %.1f s",
                job,
                table_name or "batch",
                entry["status"],
                seconds,
            )

    def skip(self, job: str, tables: Iterable[str]) -> None:
        """Record the given tables as skipped by ``job``."""
        for table_name in tables:
            with self.recording(job, table_name) as entry:
                entry["status"] = "skipped"

    def steps(
        self,
        job: str,
        steps: Mapping[str, Callable[[], Counts]],
        workers: int | None = None,
    ) -> None:
        """Run and audit one step per table. On failure, start no further steps and re-raise."""

        def run_step(table_name: str) -> None:
            with self.recording(job, table_name) as entry:
                entry.update(steps[table_name]())

        actions = [partial(run_step, table_name) for table_name in steps]
        run_concurrently(self.folder.spark, *actions, workers=workers)
