"""Group CRM and ERP records into parties, matching customers on keys only.

A party is a CRM id, or a customer number that no id currently holds. Customer numbers are
normalized more aggressively than in silver, so padded or mis-prefixed ERP keys still match.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.functions.text import UNKNOWN
from starmart.layer import Layer
from starmart.plans import silver as rules
from starmart.quality.checks import EARLIEST_BIRTHDATE
from starmart.scratch import materialize_all


def normalize_customer_number(key_col: str) -> Column:
    """Return the key as uppercase alphanumerics without the ERP prefix, or null if empty."""
    alphanumeric = F.upper(F.regexp_replace(key_col, r"[^\p{L}\p{N}]", ""))
    return F.nullif(
        F.regexp_replace(alphanumeric, f"^{rules.ERP_KEY_PREFIX}", ""), F.lit("")
    )


def max_by_non_null(col_name: str, *order_by: Column | str) -> Column:
    """Return the non-null value with the greatest ``order_by``, breaking ties by greatest value."""
    ranked = F.when(
        F.col(col_name).isNotNull(), F.struct(*order_by, F.col(col_name).alias("value"))
    )
    return F.max(ranked)["value"].alias(col_name)


def _trim_to_null(col_name: str) -> Column:
    """Trim spaces, tabs and non-breaking spaces, and map empty or unknown values to null."""
    trimmed = F.btrim(col_name, F.lit(" \t\N{NO-BREAK SPACE}"))
    return F.when(~trimmed.isin("", UNKNOWN), trimmed)


def _build_crm_parties(raw_customers: DataFrame) -> DataFrame:
    customer_number = normalize_customer_number("cst_key")
    party_key = F.coalesce(
        F.concat(F.lit("id:"), "cst_id"),
        F.concat(F.lit("number:"), customer_number),
        F.concat(F.lit("record:"), F.md5(F.to_json(F.struct(*raw_customers.columns)))),
    )
    attributes = {
        "customer_id": F.col("cst_id"),
        "customer_number": customer_number,
        "first_name": _trim_to_null("cst_firstname"),
        "last_name": _trim_to_null("cst_lastname"),
        "marital_status": _trim_to_null("cst_marital_status"),
        "crm_gender": _trim_to_null("cst_gndr"),
    }
    return (
        rules.tidy_customers(raw_customers)
        .withColumns({"party": party_key} | attributes)
        .groupBy("party")
        .agg(
            *[max_by_non_null(name, "cst_create_date") for name in attributes],
            F.min("cst_create_date").alias("first_seen"),
            F.max("cst_create_date").alias("last_seen"),
            F.count("*").alias("crm_records"),
        )
    )


def _aggregate_erp_attributes(bronze: Layer, as_of: date) -> DataFrame:
    """Pick each customer number's birth date, gender and country from its most frequent rows."""
    birthdate = F.col("bdate")
    demographics = rules.clean_demographics(bronze.demographics, as_of).select(
        "cid",
        F.when(birthdate >= date_literal(EARLIEST_BIRTHDATE), birthdate).alias(
            "birthdate"
        ),
        _trim_to_null("gen").alias("erp_gender"),
    )
    locations = rules.clean_locations(bronze.locations).select(
        "cid", _trim_to_null("cntry").alias("country")
    )
    attributes = ("birthdate", "erp_gender", "country")
    return (
        demographics.unionByName(locations, allowMissingColumns=True)
        .groupBy(normalize_customer_number("cid").alias("erp_number"), *attributes)
        .count()
        .filter(F.col("erp_number").isNotNull())
        .groupBy("erp_number")
        .agg(
            *[max_by_non_null(name, "count") for name in attributes],
            F.sum("count").alias("erp_records"),
        )
    )


def build_parties(bronze: Layer, as_of: date) -> DataFrame:
    """Return one row per ``party``, with the latest known value of each attribute.

    If several ids share a customer number, its ERP rows go only to the most recently seen id.
    """
    crm, erp = materialize_all(
        _build_crm_parties(bronze.customers), _aggregate_erp_attributes(bronze, as_of)
    )
    party_by_number = crm.groupBy(F.col("customer_number").alias("erp_number")).agg(
        max_by_non_null("party", "last_seen")
    )
    party_key = F.coalesce("party", F.concat(F.lit("number:"), "erp_number"))
    erp_parties = erp.join(party_by_number, "erp_number", "left").withColumn(
        "party", party_key
    )
    coalesced_cols = {
        "customer_number": F.coalesce("customer_number", "erp_number"),
        "gender": F.coalesce("crm_gender", "erp_gender"),
    }
    return (
        crm.join(erp_parties, "party", "full")
        .withColumns(coalesced_cols)
        .drop("erp_number")
    )
