"""Golden record tests on synthetic customers with known duplicates and similar non-matches."""

import random
import string
from datetime import date, timedelta

import pytest

from starmart.identity import golden, queries
from starmart.identity.parties import normalize_customer_number
from starmart.plans.silver import CleanedLayer
from starmart.sources.snapshot import AS_OF
from tests.support import to_multiset, make_bronze_layer, run_reference_sql

BORN, FILLER = date(1980, 5, 1), date(1900, 1, 1)


@pytest.fixture(scope="module")
def people(spark):
    rng = random.Random(0)
    customers, demographics = [], []

    def add_customer(
        customer_id, first_name, last_name, birthdate, key=None, erp_key=None, year=2020
    ):
        key = key or f"K{customer_id}"
        customers.append(
            (customer_id, key, first_name, last_name, "S", "F", date(year, 1, 1))
        )
        demographics.append((erp_key or f"NAS{key}", birthdate, "F"))

    names = [
        "".join(rng.choices(string.ascii_lowercase, k=7)).title() for _ in range(500)
    ]
    for customer_id in range(100, 1100):
        person = *rng.choices(names, k=2), BORN + timedelta(rng.randrange(1, 9000))
        add_customer(customer_id, *person)
        if customer_id % 40 == 0:
            add_customer(customer_id + 5000, *person)
    add_customer(1, "Marit", "Oberholt", BORN)
    add_customer(2, "Marit", "Oberhlt", BORN, erp_key=" NAS-k2 ", year=2023)
    add_customer(3, "Ingrid", "Oberholt", BORN)
    add_customer(4, "Marit", "Oberholt", date(1955, 1, 1))
    add_customer(5, "Tove", "Lindqvist", None, key="SHARED")
    add_customer(6, "Yara", "Benali", None, key="SHARED")
    for customer_id in range(10, 90):
        add_customer(customer_id, "Test", "Customer", FILLER)
    add_customer(None, "Noor", "Haddad", None, key="TMP1")
    locations = [("K-1", "DE"), ("K-2", " "), ("Z-9", "US")]
    bronze = make_bronze_layer(
        spark,
        crm_cust_info=customers,
        erp_cust_az12=demographics,
        erp_loc_a101=locations,
    )
    return golden.resolve_identities(bronze, AS_OF)


def test_merges_exactly_the_known_duplicates(people):
    merged = people.filter("party != master_id").select("party", "master_id").collect()
    duplicate_pairs = [
        (1, 2),
        *[(customer_id, customer_id + 5000) for customer_id in range(120, 1100, 40)],
    ]
    expected = {
        frozenset(f"id:{customer_id}" for customer_id in pair)
        for pair in duplicate_pairs
    }
    assert set(map(frozenset, merged)) == expected


def test_golden_record_keeps_most_common_spelling_and_coalesces_attributes(people):
    golden_records = {
        row.master_id: row for row in golden.build_golden_records(people).collect()
    }
    marit = golden_records["id:1"]
    assert (marit.last_name, marit.birthdate, marit.country) == (
        "Oberholt",
        BORN,
        "Germany",
    )
    assert (
        marit.customer_id,
        marit.id_count,
        marit.crm_records,
        marit.erp_records,
    ) == (1, 2, 2, 4)
    assert golden_records["number:TMP1"].first_name == "Noor"
    assert golden_records["number:Z9"].country == "United States"


def test_record_counts_reconcile_with_sources(spark, odd, odd_dir):
    golden_records = queries.golden_customer_records(spark, odd_dir).collect()
    assert (
        sum(record.crm_records for record in golden_records)
        == odd.bronze.customers.count()
    )
    silver = CleanedLayer(odd.bronze, AS_OF)
    erp_keys = silver.demographics.select("cid").union(silver.locations.select("cid"))
    valid_key_count = erp_keys.filter(
        normalize_customer_number("cid").isNotNull()
    ).count()
    assert sum(record.erp_records for record in golden_records) == valid_key_count


def test_model_agrees_with_deterministic_matching(spark, sample_dir):
    crosswalk = queries.golden_customer_crosswalk(spark, sample_dir).collect()
    master_ids = {row.customer_id: row.master_id for row in crosswalk}
    pairs = to_multiset(
        run_reference_sql("FROM {duplicate_customer_pairs}", sample_dir)
    )
    assert sum(master_ids[a] == master_ids[b] for a, b, *_ in pairs) >= 0.95 * len(
        pairs
    )
    assert sum(row.party != row.master_id for row in crosswalk) <= 1.3 * len(pairs)
