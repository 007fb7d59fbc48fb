"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration shortens every path by a constant factor and never adds edges. Neighbours are aggregated
to their minimum and never collected, so a node may have any degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import null_safe_equal
from starmart.scratch import materialize, materialize_with_metrics


def build_edges_by_key(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Connect all nodes that share a non-null key, with one edge per node rather than per pair."""
    shared_keys = (
        df.groupBy(key)
        .agg(F.min(node_col).alias("_least"), F.max(node_col).alias("_greatest"))
        .filter("_least < _greatest")
    )
    return df.join(materialize(shared_keys), key).select(node_col, "_least")


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return edges.join(min_neighbours, null_safe_equal(node_col, "node"), "left")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node of its component.

    That minimum node, the ``root``, has no row of its own.
    """
    endpoints = edge_list.toDF("a", "b").filter("a != b")
    edges = endpoints.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    while True:
        large_star = _with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star = _with_min_neighbour(large_star, "high").selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        edges, metrics = materialize_with_metrics(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")


def with_clusters(df: DataFrame, node_col: str, edge_list: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the minimum node of the row's component) and ``cluster_size``."""
    roots = connected_components(edge_list)
    sizes = roots.groupBy(F.col("root").alias("_root")).agg(
        (F.count("*") + 1).alias("_size")
    )
    return (
        df.join(roots, F.col(node_col) == F.col("node"), "left")
        .withColumn("cluster_id", F.coalesce("root", node_col))
        .join(sizes, null_safe_equal("cluster_id", "_root"), "left")
        .select(
            *df.columns,
            "cluster_id",
            F.coalesce("_size", F.lit(1)).alias("cluster_size")
        )
    )
