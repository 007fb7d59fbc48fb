"""Deterministic record linkage by shared customer number, or similar name and same birth date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_key
from starmart.layer import Layer
from starmart.operators.components import build_edges_by_key, with_clusters
from starmart.operators.joins import null_safe_equal
from starmart.operators.similarity import find_one_edit_pairs
from starmart.plans.silver import customer_ids
from starmart.scratch import materialize


def cluster_by_customer_number(raw_customers: DataFrame) -> DataFrame:
    """Cluster customer IDs into connected components over shared, non-blank customer numbers."""
    customer_numbers = raw_customers.select(
        "cst_id", normalize_key("cst_key").alias("number")
    ).filter(F.col("cst_id").isNotNull() & (F.col("number") != ""))
    edges = build_edges_by_key(customer_numbers, "cst_id", "number")
    return with_clusters(customer_ids(raw_customers), "customer_id", edges)


def find_duplicate_pairs(silver: Layer) -> DataFrame:
    """Find customer pairs with the same birth date and full names within edit distance 1.

    Distinct names are matched first, and IDs are joined only to matching names. Cost therefore
    scales with the output size, even when many customers share a placeholder birth date.
    """
    customer_names = silver.customers.filter(
        "cst_firstname != '' AND cst_lastname != ''"
    ).select(
        "cst_id",
        normalize_key("cst_key").alias("number"),
        F.lower(F.concat_ws(" ", "cst_firstname", "cst_lastname")).alias("name"),
    )
    birthdates = (
        silver.demographics.select(
            normalize_key("cid").alias("cid"), F.col("bdate").alias("birthdate")
        )
        .dropna()
        .distinct()
    )
    customers = materialize(
        customer_names.join(birthdates, null_safe_equal("number", "cid")).select(
            "cst_id", "birthdate", "name"
        )
    )
    left = customers.toDF("id_a", "birthdate", "text_a")
    right = customers.toDF("id_b", "birthdate", "text_b")
    exact_matches = left.join(
        right.withColumnRenamed("text_b", "text_a"), ["birthdate", "text_a"]
    )
    fuzzy_matches = (
        find_one_edit_pairs(customers, "name", within=["birthdate"])
        .join(left, ["birthdate", "text_a"])
        .join(right, ["birthdate", "text_b"])
    )
    return (
        exact_matches.filter("id_a < id_b")
        .selectExpr(
            "id_a AS customer_id_a", "id_b AS customer_id_b", "birthdate", "0 AS edits"
        )
        .union(
            fuzzy_matches.selectExpr(
                "least(id_a, id_b)", "greatest(id_a, id_b)", "birthdate", "1"
            )
        )
        .groupBy("customer_id_a", "customer_id_b")
        .agg(
            F.min("birthdate").alias("birthdate"), F.min("edits").alias("name_distance")
        )
    )
