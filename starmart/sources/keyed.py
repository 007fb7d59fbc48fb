"""A merge-on-read table for frequent small upserts that write only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.predicates import equals_any
from starmart.operators.joins import null_safe_equal
from starmart.schemas import Schema
from starmart.sources.folders import Folder
from starmart.sources.tables import Table

COMPACTION_THRESHOLD = 32
# Up to this many lookup keys are pushed down as a filter, so the scan can skip Parquet pages.
MAX_INLINE_KEYS = 256


class KeyedTable:
    """A table in which an upsert replaces all existing rows for each incoming key.

    Upserts are appended with an increasing change number, and reads filter out superseded rows.
    Files are sorted by key. Every ``compact_after`` upserts, the table is compacted if at least a
    third of its rows are new, which caps total compaction cost at three times the upsert cost.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        key: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.folder = folder
        self.schema = dict(schema)
        self.key = key
        self.compact_after = compact_after
        self._changes = Table(
            folder, self.schema | {"change_no": "int", "removed": "boolean"}
        )

    def exists(self) -> bool:
        return self._changes.exists()

    def loads(self) -> list[str]:
        """Return the labels of the last full rewrite and all later upserts."""
        return self._changes.loads()

    def holds(self, label: str) -> bool:
        """Return whether the table contains the upsert with this label."""
        return self._changes.holds(label)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by the single-column DataFrame ``keys``."""
        rows = self._changes.read()
        load_count = len(self.loads())
        if (
            keys is not None
            and len(key_rows := keys.take(MAX_INLINE_KEYS + 1)) <= MAX_INLINE_KEYS
        ):
            rows = rows.filter(
                equals_any(F.col(self.key), [row[0] for row in key_rows])
            )
        changed_keys = rows.filter("change_no > 0").select(self.key, "change_no")
        key_matches = null_safe_equal(self.key, "_key")
        is_outdated = F.col("change_no") < F.col("_newest")
        if keys is not None and load_count > 0:
            # Add the requested keys as change 0 so one join filters by key and drops outdated rows.
            requested = _change_range_per_key(
                changed_keys.union(keys.select("*", F.lit(0)))
            ).filter("_oldest = 0")
            rows = rows.join(requested, key_matches & ~is_outdated, "left_semi")
        elif load_count > 1:
            rows = rows.join(
                _change_range_per_key(changed_keys),
                key_matches & is_outdated,
                "left_anti",
            )
        return rows.filter(~F.col("removed")).select(*self.schema)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        sorted_df = df.orderBy(self.key, F.hash(*self.schema))
        self._changes.replace(self._marked(sorted_df, 0, removed=False), label)

    def upsert(
        self, df: DataFrame, label: str | None = None, clear: DataFrame | None = None
    ) -> None:
        """Replace the rows for each key in ``df``, and delete existing rows for keys in ``clear``.

        Retrying the latest upsert with the same label is a no-op.
        """
        loads = self.loads()
        if label in loads:
            return
        changes = self._marked(df.select(*self.schema), len(loads), removed=False)
        if clear is not None:
            tombstones = self._marked(clear.toDF(self.key), len(loads), removed=True)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(changes.sortWithinPartitions(self.key), label)
        if loads and len(loads) % self.compact_after == 0:
            needs_compaction = self._changes.read().selectExpr(
                "3 * count_if(change_no > 0) >= count(*)"
            )
            if needs_compaction.first()[0]:
                self.replace(self.read(), label)

    def superseded(self) -> list[Folder]:
        """List folders that new readers no longer use, for a retention job to delete."""
        return self._changes.superseded()

    @staticmethod
    def _marked(df: DataFrame, change_no: int, removed: bool) -> DataFrame:
        return df.withColumns(
            {"change_no": F.lit(change_no), "removed": F.lit(removed)}
        )


def _change_range_per_key(key_changes: DataFrame) -> DataFrame:
    """Aggregate (key, change number) pairs to ``_newest`` and ``_oldest`` per ``_key``."""
    return (
        key_changes.toDF("_key", "number")
        .groupBy("_key")
        .agg(F.max("number").alias("_newest"), F.min("number").alias("_oldest"))
    )
