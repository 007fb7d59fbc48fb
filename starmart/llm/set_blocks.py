"""Partition ordered sets into blocks and tasks for a set similarity join.

Each set is stored in one size-bounded block (``home``) and may probe other blocks. Two similar sets
always share a ``prefix`` token (prefix filtering; Chaudhuri et al., 2006), so the prefix tokens of
a block's sets are the only join keys (``door``) needed to find it. Each set has a ``set_id`` and a
``cost`` in tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_on
from starmart.scratch import materialize

# With this many hubs, a set similar to 10% of its family has about a 0.1% chance of matching none.
HUBS_PER_FAMILY = 64


def assign_blocks_by_family(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Group sets into families by their highest-load prefix token, and hash each into blocks."""
    prefixes = sets.select("set_id", "cost", F.explode("prefix").alias("token"))
    home_block = F.min(_assign_block("token", block_tokens))
    return (
        _with_total_cost(prefixes, "token")
        .groupBy("set_id", "cost")
        .agg(home_block.alias("home"), F.collect_list("token").alias("prefix"))
    )


def assign_blocks_by_component(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Assign dedicated blocks to each known connected component (``clan``).

    Sets with no component, or whose component fits in one block, fall back to
    ``assign_blocks_by_family``.
    """
    with_load = _with_total_cost(
        sets.select("set_id", "cost", "prefix", "clan"), "clan"
    )
    by_component = materialize(
        with_load.filter(F.col("load") > block_tokens)
        .withColumn("home", _assign_block("clan", block_tokens))
        .drop("load")
    )
    by_family = assign_blocks_by_family(
        sets.join(by_component, "set_id", "left_anti"), block_tokens
    )
    return by_component.unionByName(by_family, allowMissingColumns=True)


def find_candidate_blocks(sets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each set to every candidate ``block``, with one row per shared prefix token."""
    block_index = materialize(
        _starts(assignments).selectExpr("token AS door", "home AS block").distinct()
    )
    return join_on(_starts(sets), F.col("token"), block_index, F.col("door"))


def find_earlier_blocks(assignments: DataFrame) -> DataFrame:
    """Return candidate blocks that sort before each set's ``home``, to avoid duplicate pairs."""
    return find_candidate_blocks(assignments, assignments).filter("block < home")


def find_earlier_cross_component_blocks(assignments: DataFrame) -> DataFrame:
    """Like ``find_earlier_blocks``, but exclude the blocks of the set's own component.

    Expects the output of ``assign_blocks_by_component``. Blocks are filtered once per component
    and token, so a component's sets are never joined to its own blocks.
    """
    prefixes = _starts(assignments).withColumn("origin", F.struct("token", "clan"))
    block_index = materialize(
        prefixes.selectExpr("token AS door", "clan", "home AS block").distinct()
    )
    route_keys = prefixes.selectExpr("origin AS route").distinct()
    routes = materialize(
        join_on(route_keys, F.col("route.token"), block_index, F.col("door"))
        .filter("(route.clan = clan) IS NOT TRUE")
        .select("route", "block")
    )
    return join_on(prefixes, F.col("origin"), routes, F.col("route")).filter(
        "block < home"
    )


def sample_hubs(assignments: DataFrame, block_tokens: int) -> DataFrame:
    """Sample about ``HUBS_PER_FAMILY`` sets per family into one block, capped by the block size."""
    hash_bucket = F.pmod(F.xxhash64("set_id", "home.name"), -F.col("home.rank"))
    hubs = assignments.filter(
        hash_bucket
        < F.least(HUBS_PER_FAMILY * F.col("cost").cast("long"), F.lit(block_tokens))
    )
    return hubs.withColumn(
        "home", F.col("home").withField("piece", F.lit(0).cast("long"))
    )


def plan_block_probes(
    assignments: DataFrame,
    probes: DataFrame,
    block_tokens: int,
    self_probe_condition: str = "true",
) -> DataFrame:
    """Route sets to a ``block`` and partition (``share``), with ``stored`` and ``searches`` flags.

    A block's own sets and its incoming ``probes`` are split into size-bounded partitions, and the
    block is replicated to each one. Its own sets also probe it if they satisfy the SQL predicate
    ``self_probe_condition``.
    """
    home_exprs = [
        "home AS block",
        "true AS stored",
        f"{self_probe_condition} AS searches",
    ]
    routed = materialize(
        assignments.selectExpr("set_id", "cost", *home_exprs).union(
            probes.selectExpr("set_id", "cost", "block", "false", "true").distinct()
        )
    )
    num_partitions = _pieces(block_tokens)
    probe_partition = F.pmod(F.hash("set_id"), num_partitions)
    partitions = F.when(
        F.col("stored"), F.sequence(F.lit(0), num_partitions - 1)
    ).otherwise(F.array(probe_partition))
    return (
        _with_total_cost(routed, "block")
        .withColumn("share", F.explode(partitions))
        .withColumn("searches", F.col("searches") & (F.col("share") == probe_partition))
        .select("set_id", "block", "share", "stored", "searches")
    )


def _starts(sets: DataFrame) -> DataFrame:
    return sets.withColumn("token", F.explode("prefix")).drop("prefix")


def _with_total_cost(df: DataFrame, key: str) -> DataFrame:
    """Add ``load``, the total cost per key, dropping rows with a null key."""
    loads = df.groupBy(F.col(key).alias("loaded")).agg(F.sum("cost").alias("load"))
    return join_on(df, F.col(key), materialize(loads), F.col("loaded")).drop("loaded")


def _pieces(block_tokens: int) -> Column:
    return F.ceil(F.col("load") / block_tokens)


def _assign_block(key: str, block_tokens: int) -> Column:
    """Hash a set to one of its key's blocks. Blocks of keys with a higher ``load`` sort first."""
    bucket = F.pmod(F.xxhash64("set_id"), _pieces(block_tokens))
    return F.struct(
        (-F.col("load")).alias("rank"), F.col(key).alias("name"), bucket.alias("piece")
    )
