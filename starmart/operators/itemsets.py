"""Exact level-wise frequent itemset mining for baskets of any size.

An ordinary basket is stored as a short sorted array, in which only frequent itemsets are extended.
A bulk basket may hold a large share of all rows, so it is never collected or expanded. It stays as
rows that candidates are joined against. Both support counts are summed, so every basket is fully
counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import unmatched
from starmart.scratch import materialize, materialize_with_metrics, observe_metrics

MAX_ORDINARY_ROWS = 500
# Maximum number of frequent items for which pairs are pruned before counting. Above this, the
# pruning joins would add two shuffles while removing few pairs.
MAX_PRUNING_ITEMS = 200_000
# Candidate pair generation for a bulk basket is spread over this many tasks.
TILES = 32


def item_columns(size: int) -> list[str]:
    """Return the column names for an itemset of the given size."""
    return [f"item_{position}" for position in range(1, size + 1)]


class Baskets:
    """Baskets built from non-null ``basket`` and ``item`` columns. Duplicate rows are ignored."""

    def __init__(self, rows: DataFrame, max_ordinary_rows: int = MAX_ORDINARY_ROWS):
        sizes, observation = observe_metrics(
            rows.groupBy("basket").agg(F.count("*").alias("rows")), baskets=F.count("*")
        )
        bulk, metrics = materialize_with_metrics(
            sizes.filter(F.col("rows") > max_ordinary_rows), baskets=F.count("*")
        )
        self.count = observation.get["baskets"]
        self._bulk_count = metrics["baskets"]
        if self._bulk_count:
            self._bulk = materialize(rows.join(bulk, "basket").distinct())
            rows = unmatched(rows, F.col("basket"), bulk, F.col("basket"))
        items = F.sort_array(F.collect_set("item")).alias("items")
        self._ordinary = materialize(rows.groupBy("basket").agg(items).select("items"))

    def frequent_sets(self, min_support: int, max_size: int) -> list[DataFrame]:
        """Return the itemsets found in at least ``min_support`` baskets, with their ``support``.

        There is one DataFrame per itemset size, starting at 1. Items are in ascending order across
        the ``item_columns``.
        """
        levels, pruning_sets = [], None
        occurrences = self._ordinary.withColumn("used", F.lit(0))
        for size in range(1, max_size + 1):
            columns = item_columns(size)
            occurrences = _extend(occurrences, columns, pruning_sets)
            counts = occurrences.groupBy(*columns).agg(F.count("*").alias("support"))
            if self._bulk_count:
                counts = self._add_bulk(counts, columns, levels, min_support)
            frequent, metrics = materialize_with_metrics(
                counts.filter(F.col("support") >= min_support), sets=F.count("*")
            )
            levels.append(frequent)
            pruning_sets = (
                frequent if size > 1 or metrics["sets"] <= MAX_PRUNING_ITEMS else None
            )
        return [level.drop("bulk_support") for level in levels]

    def _add_bulk(
        self,
        counts: DataFrame,
        columns: list[str],
        levels: Sequence[DataFrame],
        min_support: int,
    ) -> DataFrame:
        """Add each candidate itemset's ``bulk_support`` to its support in ordinary baskets."""
        counts = counts.filter(F.col("support") + self._bulk_count >= min_support)
        first, *rest = [
            self._bulk.select("basket", F.col("item").alias(name)) for name in columns
        ]
        matches = first
        if levels:
            counts = materialize(counts)
            candidates = counts.select(*columns)
            if self._bulk_count >= min_support:
                bulk_only = self._bulk_candidates(levels[-1], columns, min_support)
                candidates = candidates.union(bulk_only).distinct()
            matches = candidates.join(first, columns[0])
            for basket_items in rest:
                matches = matches.join(basket_items, basket_items.columns, "left_semi")
        return (
            counts.withColumn("bulk_support", F.lit(0))
            .union(matches.select(*columns, F.lit(1), F.lit(1)))
            .groupBy(*columns)
            .agg(
                F.sum("support").alias("support"),
                F.sum("bulk_support").alias("bulk_support"),
            )
        )

    def _bulk_candidates(
        self, prev_level: DataFrame, columns: list[str], min_support: int
    ) -> DataFrame:
        """Generate candidate itemsets that may be frequent in bulk baskets alone."""
        if len(columns) > 2:
            prefixes = prev_level.filter(F.col("bulk_support") >= min_support).select(
                *columns[:-1]
            )
            return prefixes.join(prefixes.toDF(*columns[1:]), columns[1:-1]).select(
                *columns
            )
        # Prefix filtering: a frequent pair must share a basket outside either item's
        # ``min_support - 1`` largest. Skip those baskets, where the pair count would explode.
        largest_first = Window.partitionBy("item").orderBy(F.desc("rows"), "basket")
        eligible = self._bulk.withColumn(
            "place", F.row_number().over(largest_first)
        ).filter(F.col("place") >= min_support)
        salt = f"pmod(hash(item), {TILES})"
        all_salts = f"explode(sequence(0, {TILES - 1}))"
        left = eligible.selectExpr("basket", "item AS item_1", f"{salt} AS tile")
        right = eligible.selectExpr("basket", "item AS item_2", f"{all_salts} AS tile")
        pairs = left.join(right.hint("merge"), ["basket", "tile"])
        return pairs.filter("item_1 < item_2").select(*columns)


def _extend(
    occurrences: DataFrame, columns: list[str], frequent: DataFrame | None
) -> DataFrame:
    """Extend each itemset with every subsequent item in its basket.

    If the previous level's ``frequent`` itemsets are given, keep only candidates whose prefix and
    suffix are both frequent.
    """
    prefix, suffix = columns[:-1], columns[1:]
    if frequent is not None:
        occurrences = occurrences.join(frequent, prefix, "left_semi")
    remaining_items = F.expr("slice(items, used + 1, size(items) - used)")
    extended = occurrences.select(
        *prefix,
        "items",
        "used",
        F.posexplode(remaining_items).alias("skipped", columns[-1]),
    ).selectExpr(*columns, "items", "used + skipped + 1 AS used")
    if frequent is None:
        return extended
    return extended.join(frequent.select(*prefix).toDF(*suffix), suffix, "left_semi")
