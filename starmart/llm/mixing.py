"""Mix sources to target weights by hierarchical budgeting, using only built-in Spark functions.

Documents are grouped into a tree, for example by domain, language and source. A token budget is
allocated top-down by weight. Budget that exceeds a node's capacity is redistributed to its
siblings, and to its parent's siblings only once those are all at capacity. Each leaf then samples
its documents in seeded epochs until its budget is met.

The plan is computed on a narrow table of token counts and has one row per leaf. The texts are only
joined to that plan, which Spark broadcasts if its materialized size allows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import with_columns_evaluated_once
from starmart.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: its grouping column and the relative weights of sibling nodes.

    Each key of ``weights`` is a node name or, to target one node, a tuple with its path from the
    root. All other nodes, including the null node, use ``default``. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"a weight of {self.column} is negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path``."""
        name_weights = {
            key: float(w) for key, w in self.weights.items() if isinstance(key, str)
        }
        weight_map = F.map_from_arrays(
            F.lit(list(name_weights)), F.lit(list(name_weights.values()))
        )
        path_overrides = [
            F.when(path == F.lit(list(key)), float(weight))
            for key, weight in self.weights.items()
            if key not in name_weights
        ]
        name_lookup = F.try_element_at(
            weight_map.cast("map<string, double>"), F.element_at(path, -1)
        )
        return F.coalesce(*path_overrides, name_lookup, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Configuration for a data mixture. ``total_tokens`` defaults to the size of the corpus.

    Each leaf is capped at ``max_epochs`` times its token count, even if the total then falls short.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words, as an approximation when token counts are unavailable."""
    return F.regexp_count(text_col, F.lit(r"\S+"))


def plan_budgets(
    docs: DataFrame, recipe: MixtureRecipe, token_count: Column
) -> DataFrame:
    """Return ``path``, ``documents``, ``tokens`` and ``budget`` for each leaf.

    Leaves with zero weight or no tokens are omitted.
    """
    return _compute_leaf_budgets(_prepare_documents(docs, recipe, token_count), recipe)


def mix(docs: DataFrame, recipe: MixtureRecipe, token_count: Column) -> DataFrame:
    """Return one row per sampled document and ``epoch`` (zero-based), with its ``n_tokens``.

    Each leaf contributes full epochs, then the shortest prefix of the next epoch that meets its
    budget. Documents are never split, so a leaf exceeds its budget by less than one document. Each
    epoch is ordered by a hash of the seed, epoch, ``doc_id`` and ``text``; tied rows are included
    or excluded together.

    Rows with a null or non-positive ``token_count`` are never sampled. Null is a valid node name,
    and null IDs are allowed. Empty input gives an empty result.
    """
    prepared_docs = _prepare_documents(docs, recipe, token_count)
    doc_sizes = materialize(prepared_docs.drop("row"))
    leaves = materialize(
        _compute_leaf_budgets(doc_sizes, recipe).selectExpr(
            "path",
            "documents",
            "budget div tokens AS whole_epochs",
            "budget % tokens AS needed",
        )
    )
    rank = F.shiftrightunsigned(
        F.xxhash64("identity", F.lit(recipe.seed), "whole_epochs"), 1
    )
    cutoff_ranks = _find_cutoff_ranks(
        doc_sizes.join(leaves, "path").withColumn("rank", rank)
    )
    plan = materialize(leaves.join(cutoff_ranks, "path", "left"))
    epochs = F.col("whole_epochs") + F.when(rank <= F.col("last_rank"), 1).otherwise(0)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("epoch", "n_tokens")
    ]
    return prepared_docs.join(plan, "path").select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        F.explode(F.when(epochs > 0, F.sequence(F.lit(0), epochs - 1))).alias("epoch"),
        "n_tokens",
    )


def _prepare_documents(
    docs: DataFrame, recipe: MixtureRecipe, token_count: Column
) -> DataFrame:
    rows = docs.select(
        F.struct("*").alias("row"),
        F.array(*[F.col(level.column).cast("string") for level in recipe.levels]).alias(
            "path"
        ),
        F.xxhash64("doc_id", "text").alias("identity"),
        token_count.cast("long").alias("n_tokens"),
    )
    return with_columns_evaluated_once(rows, {"n_tokens": F.col("n_tokens")}).filter(
        "n_tokens > 0"
    )


def _compute_leaf_budgets(doc_sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    def ancestor_path(depth: int) -> Column:
        return F.slice("path", 1, depth)

    levels = list(enumerate(recipe.levels, 1))
    leaves = materialize(
        doc_sizes.groupBy("path")
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
        .filter(
            reduce(
                and_,
                [level.weight(ancestor_path(depth)) > 0 for depth, level in levels],
            )
        )
    )
    capacity = F.sum(F.floor(F.col("tokens") * recipe.max_epochs))
    target_tokens = (
        F.sum("tokens") if recipe.total_tokens is None else F.lit(recipe.total_tokens)
    )
    budgets = leaves.groupBy(ancestor_path(0)).agg(F.least(target_tokens, capacity))
    for depth, level in levels:
        nodes = leaves.groupBy(ancestor_path(depth).alias("path")).agg(
            capacity.alias("capacity")
        )
        nodes = nodes.withColumns(
            {"parent": ancestor_path(depth - 1), "weight": level.weight(F.col("path"))}
        )
        budgets = _allocate_to_children(
            nodes.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets, "path")


def _allocate_to_children(nodes: DataFrame) -> DataFrame:
    """Allocate each parent's ``available`` tokens to its children by weight, capped at capacity.

    Uses water-filling: children saturate in order of capacity per unit weight. For each child,
    assuming all preceding siblings are saturated gives a candidate rate of tokens per unit weight
    for the rest. The actual rate is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")

    def sum_preceding(name: str) -> Column:
        return F.zeroifnull(
            F.sum(name).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        )

    remaining_weight = F.greatest(
        F.sum("weight").over(sibling_window) - sum_preceding("weight"), F.col("weight")
    )
    rate = (F.col("available") - sum_preceding("capacity")) / remaining_weight
    share = F.least(
        F.col("capacity"), F.max("rate").over(sibling_window) * F.col("weight")
    )
    # Take differences of the rounded running total so the budgets sum exactly to ``available``.
    budget = F.rint(sum_preceding("share") + F.col("share")) - F.rint(
        sum_preceding("share")
    )
    return (
        nodes.withColumn("rate", rate)
        .withColumn("share", share)
        .select("path", budget.cast("long").alias("budget"))
    )


def _find_cutoff_ranks(ranked_docs: DataFrame) -> DataFrame:
    """Find the rank at which each leaf's cumulative token count reaches ``needed``.

    A leaf of n documents is bucketed into about sqrt(n) rank ranges. The range totals identify the
    range containing the cutoff, and only that range is sorted, so no task holds a large leaf.
    """
    range_id = F.expr("shiftright(rank, 63 - int(ceil(log2(documents) / 2)))")
    ranked_docs = ranked_docs.filter("needed > 0").withColumn("range", range_id)
    cutoff_ranges = materialize(_find_cutoff_step(ranked_docs, "range"))
    cutoff_range_docs = ranked_docs.drop("needed").join(
        cutoff_ranges, ["path", "range"]
    )
    return _find_cutoff_step(cutoff_range_docs, "rank").selectExpr(
        "path", "rank AS last_rank"
    )


def _find_cutoff_step(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches ``needed``.

    In the result, ``needed`` is the number of tokens still required from the rows with that value.
    """
    running_total = F.sum("tokens").over(Window.partitionBy("path").orderBy(order_col))
    return (
        df.groupBy("path", "needed", order_col)
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("needed", F.col("needed") - running_total + F.col("tokens"))
        .filter("needed BETWEEN 1 AND tokens")
        .select("path", order_col, "needed")
    )
