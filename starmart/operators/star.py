"""Dimensions and facts, declared once and available both as DataFrames and as view SQL."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import chain_left_joins
from starmart.operators.ordering import number_rows
from starmart.operators.skew import COPIES_COLUMN
from starmart.scratch import materialize_all

COPIES_PER_ARRAY = 100_000

# Repeats each row ``copies`` times, exploding in two steps to bound the array size.
EXPLODE_COPIES_SQL = f"""
LATERAL VIEW explode(sequence(1L, copies, {COPIES_PER_ARRAY})) AS piece
LATERAL VIEW explode(sequence(piece, least(piece + {COPIES_PER_ARRAY - 1}, copies))) AS copy
"""

# A view cannot materialize sorted partitions as ``number_rows`` does. Instead, it uses the sort
# keys with the lowest hashes, a uniform and deterministic sample, as range boundaries (``fences``)
# and finds each row's partition (``span``) by binary search. Only the per-partition counts go to a
# single task. Duplicate rows stay collapsed through the joins, sort and numbering, and are exploded
# at the end.
NUMBERED_VIEW_SQL = """
WITH members AS (
    SELECT {columns}, struct({order}) AS span_key, sum(copies) AS copies
    FROM ({rows}) GROUP BY {columns}
),
fences AS (
    SELECT sort_array(collect_set(span_key)) AS span_keys
    FROM (SELECT xxhash64(span_key, copies) AS draw, span_key FROM members
          ORDER BY draw, span_key LIMIT {fence_count})
),
placed AS (
    SELECT {columns}, copies, coalesce(aggregate(
        array({steps}), 0,
        (passed, step) -> IF(get(fences, passed + step - 1) <= span_key, passed + step, passed)
    ), 0) AS span
    FROM (SELECT *, (SELECT span_keys FROM fences) AS fences FROM members)
),
spans AS (
    SELECT span, sum(sum(copies)) OVER (ORDER BY span) - sum(copies) AS rows_before
    FROM placed GROUP BY span
),
numbered AS (
    SELECT /*+ BROADCAST(spans) */ {columns}, copies,
        rows_before + sum(copies) OVER (PARTITION BY span ORDER BY {order}) - copies AS keys_before
    FROM placed LEFT JOIN spans USING (span)
)
SELECT keys_before + copy AS {key}, {columns} FROM numbered {expansion}
"""


@dataclass(frozen=True)
class Lookup:
    """A lookup ``table``, joined where its SQL ``key`` equals the base table's ``base_key``.

    ``offers`` lists the columns that can be selected from it. One of them may be a ``serial``
    column, whose values are consecutive within each key.
    """

    table: str
    key: str
    base_key: str
    offers: Sequence[str]
    serial: str | None = None


@dataclass(frozen=True)
class Enrichment:
    """A base table enriched through left joins, which preserve every base row.

    ``columns`` maps each output column to its SQL expression, and ``where`` filters the base rows.
    Duplicate keys in a lookup cause join fan-out.
    """

    base: str
    lookups: Sequence[Lookup]
    columns: Mapping[str, str]
    where: str = "true"

    def showing(self, columns: Mapping[str, str]) -> "Enrichment":
        """Return a copy with the same joins and the given output columns."""
        return replace(self, columns=columns)

    def only(self, *names: str) -> "Enrichment":
        """Return a copy with the same joins and only the named output columns."""
        return self.showing({name: self.columns[name] for name in names})

    def _select_list(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.columns.items()]

    def rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Join the given DataFrames and select the output columns. The base may be a stream."""
        joins = [
            (
                F.expr(lookup.base_key),
                tables[lookup.table].alias(lookup.table),
                F.expr(lookup.key),
            )
            for lookup in self.lookups
        ]
        base = tables[self.base].alias(self.base).filter(self.where)
        return chain_left_joins(base, joins).selectExpr(*self._select_list())

    def weighted_rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Join like ``rows``, but represent fan-out duplicates as a ``copies`` count.

        Each lookup is pre-aggregated by its join key and the columns used in the output.
        """
        lookup_counts = [
            tables[lookup.table]
            .alias(lookup.table)
            .groupBy(
                F.expr(lookup.key).alias(f"{lookup.table}_key"), *self._shown(lookup)
            )
            .agg(F.count("*").alias(f"{lookup.table}_rows"))
            for lookup in self.lookups
        ]
        materialized = {
            lookup.table: df
            for lookup, df in zip(self.lookups, materialize_all(*lookup_counts))
        }
        return self._over_counts().rows({self.base: tables[self.base], **materialized})

    def sql(self, table_names: Mapping[str, str]) -> str:
        """Build the SQL for ``rows`` over the given catalog tables, exploding duplicates last.

        At most one lookup may have a serial column, and no other column may be selected from it.
        """
        count_columns = {
            lookup.serial: f"{lookup.table}_rows"
            for lookup in self.lookups
            if lookup.serial
        }
        with_counts = self.showing(
            {**self.columns, **{column: column for column in count_columns.values()}}
        )
        columns = ", ".join(
            (
                f"{name} + copy % {count_columns[name]} AS {name}"
                if name in count_columns
                else name
            )
            for name in self.columns
        )
        return f"SELECT {columns} FROM ({with_counts.weighted_sql(table_names)}) {EXPLODE_COPIES_SQL}"

    def weighted_sql(self, table_names: Mapping[str, str]) -> str:
        """Build the SQL for ``weighted_rows`` over the given catalog tables.

        A serial column holds the minimum value of each group.
        """

        def build_counts_sql(lookup: Lookup) -> str:
            select_list = [
                name for name in self._shown(lookup) if name != lookup.serial
            ]
            group_by = [lookup.key, *select_list]
            if lookup.serial:
                select_list.append(f"min({lookup.serial}) AS {lookup.serial}")
                group_by.append(f"{lookup.serial} div {COPIES_PER_ARRAY}")
            select_list += [
                f"{lookup.key} AS {lookup.table}_key",
                f"count(*) AS {lookup.table}_rows",
            ]
            source = f"{table_names[lookup.table]} AS {lookup.table}"
            return f"SELECT {', '.join(select_list)} FROM {source} GROUP BY {', '.join(group_by)}"

        joins = " ".join(
            f"LEFT JOIN ({build_counts_sql(lookup)}) ON {lookup.base_key} = {lookup.table}_key"
            for lookup in self.lookups
        )
        columns = ", ".join(self._over_counts()._select_list())
        return (
            f"SELECT {columns} FROM {table_names[self.base]} {joins} WHERE {self.where}"
        )

    def _shown(self, lookup: Lookup) -> list[str]:
        referenced_names = re.findall(r"\w+", " ".join(self.columns.values()))
        return [name for name in lookup.offers if name in referenced_names]

    def _over_counts(self) -> "Enrichment":
        lookups = [
            replace(lookup, key=f"{lookup.table}_key") for lookup in self.lookups
        ]
        copies_sql = " * ".join(
            f"coalesce({lookup.table}_rows, 1)" for lookup in self.lookups
        )
        return replace(
            self, lookups=lookups, columns={**self.columns, COPIES_COLUMN: copies_sql}
        )


@dataclass(frozen=True)
class Dimension:
    """Enriched rows with a sequential surrogate ``key`` starting at 1.

    ``order`` holds SQL sort expressions over the output columns. Tied rows must be identical.
    """

    members: Enrichment
    key: str
    order: Sequence[str]

    def sort_keys(self) -> list[Column]:
        """Return the ``order`` expressions as columns."""
        return [F.expr(expression) for expression in self.order]

    def rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the dimension rows, materialized so every reader sees the same surrogate keys."""
        return number_rows(self.members.rows(tables), self.sort_keys(), self.key)

    def sql(self, table_names: Mapping[str, str], num_partitions: int) -> str:
        """Build the SQL for ``rows``. Each read recomputes keys over ``num_partitions`` ranges."""
        return NUMBERED_VIEW_SQL.format(
            rows=self.members.weighted_sql(table_names),
            columns=", ".join(self.members.columns),
            order=", ".join(dict.fromkeys([*self.order, *self.members.columns])),
            fence_count=num_partitions - 1,
            steps=", ".join(
                str(2**bit) for bit in reversed(range(num_partitions.bit_length()))
            ),
            expansion=EXPLODE_COPIES_SQL,
            key=self.key,
        )
