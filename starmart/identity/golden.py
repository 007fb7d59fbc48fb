"""Build one golden record per person from their CRM and ERP records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.identity.matching import match_parties, with_frequencies
from starmart.identity.parties import max_by_non_null, build_parties
from starmart.layer import Layer
from starmart.operators.components import with_clusters
from starmart.scratch import materialize_with_metrics


def resolve_identities(bronze: Layer, as_of: date) -> DataFrame:
    """Return every party with its attributes and the ``master_id`` of the person it resolves to."""
    parties, metrics = materialize_with_metrics(
        with_frequencies(build_parties(bronze, as_of)), parties=F.count("*")
    )
    clustered = with_clusters(
        parties, "party", match_parties(parties, metrics["parties"])
    )
    return clustered.withColumnsRenamed(
        {"cluster_id": "master_id", "cluster_size": "party_count"}
    )


def build_crosswalk(resolved_parties: DataFrame) -> DataFrame:
    """Map each customer ID or orphan customer number to its master record."""
    return resolved_parties.select(
        "party", "customer_id", "customer_number", "master_id", "party_count"
    )


def build_golden_records(resolved_parties: DataFrame) -> DataFrame:
    """Merge each person's parties into a golden record using survivorship rules.

    Names use the most frequent spelling, since typos are rare. Other attributes use the latest
    non-null value, and CRM gender takes precedence over ERP gender. The customer ID and number
    come from the party identified by ``master_id``.
    """
    is_master = F.col("party") == F.col("master_id")
    return resolved_parties.groupBy("master_id").agg(
        max_by_non_null("customer_id", is_master),
        max_by_non_null("customer_number", is_master),
        *[
            max_by_non_null(
                name_col, count_col, F.col(name_col) != F.upper(name_col), "last_seen"
            )
            for name_col, count_col in (
                ("first_name", "first_count"),
                ("last_name", "last_count"),
            )
        ],
        max_by_non_null("gender", F.col("crm_gender").isNotNull(), "last_seen"),
        *[
            max_by_non_null(column, "last_seen")
            for column in ("marital_status", "birthdate", "country")
        ],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("customer_id").alias("id_count"),
        total("crm_records").alias("crm_records"),
        total("erp_records").alias("erp_records"),
    )
