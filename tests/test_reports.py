"""Check each exact report against hand-computed results on a small synthetic snapshot."""

from datetime import date, datetime

import pytest

from starmart import schemas
from starmart.catalog import QUERIES
from tests.odd_rows import write_snapshot
from tests.support import to_multiset

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)

# Customer 2 has two locations, so join fan-out duplicates their order lines in the star schema.
# Customer 9 and product X are orphan keys. The first line's amount and the fifth line's price
# are null and get derived during cleaning.
INPUT_TABLES = {
    schemas.CUSTOMERS: [(1, "K1"), (2, "K2"), (3, "K3")],
    schemas.LOCATIONS: [("K-1", "DE"), ("K-2", "DE"), ("K-2", "US")],
    schemas.CATEGORIES: [("SH_TE", "Shelter"), ("KI_ST", "Kitchen")],
    schemas.PRODUCTS: [
        (10, "SH-TE-T", "Tent", 50, "M", datetime(2023, 1, 1, 10, 0, 0, 250_000)),
        (11, "SH-TE-T", "Tent", 60, "M", datetime(2024, 1, 1)),
        (20, "KI-ST-S", "Stove", 5, "M", datetime(2023, 6, 1)),
        (30, "KI-ST-P", "Pot", 1, "M", datetime(2024, 6, 1)),
    ],
    schemas.SALES: [
        ("A", "T", 1, 20231230, 20240102, 20231231, None, 3, 100),
        ("a ", "s", 1, 20231230, 20231231, 20231231, 20, 2, 10),
        ("B", "T", 1, 20240101, 20240103, 20240105, 440, 4, 110),
        ("B", "S", 1, 20240101, 20240102, 20240105, 10, 1, 10),
        ("C", "T", 2, 20240201, 20240201, 20240205, 120, 1, None),
        ("C", "S", 2, 20240201, 20240211, 20240205, 90, 9, 10),
        ("D", "P", 9, 20240201, 0, 20240205, 20, 4, 5),
        ("D", "X", None, 0, 0, 20240205, 7, 1, 7),
    ],
}

# Maps each report name to a (filter condition, expected rows) pair.
EXPECTED_REPORTS = {
    "customer_report": (
        "true",
        [
            (1, 4, 2, 2, 10, 770, date(2023, 12, 30), JAN, 366, 385.0),
            (2, 2, 1, 2, 10, 210, FEB, FEB, 335, 210.0),
            (3, 0, 0, 0, 0, 0, None, None, None, None),
        ],
    ),
    "cohort_retention": (
        "true",
        [(DEC, 0, 1, 1, 320, 1.0), (DEC, 1, 1, 1, 450, 1.0), (FEB, 0, 2, 2, 230, 1.0)],
    ),
    "rfm_scores": (
        "true",
        [
            (1, 366, 2, 770, 1, 4, 4),
            (2, 335, 1, 210, 2, 1, 2),
            (9, 335, 1, 20, 2, 1, 1),
        ],
    ),
    "rolling_active_customers": (
        "day(calendar_date) IN (1, 7, 8, 30, 31) AND year(calendar_date) = 2024",
        [
            (JAN, 1, 1, 1),
            (date(2024, 1, 7), 0, 1, 1),
            (date(2024, 1, 8), 0, 0, 1),
            (date(2024, 1, 30), 0, 0, 1),
            (date(2024, 1, 31), 0, 0, 0),
            (FEB, 2, 2, 2),
        ],
    ),
    "product_report": (
        "true",
        [
            (1, "S", "Stove", "Kitchen", 3, 3, 2, 12, 120, FEB, 10.0),
            (2, "T", "Tent", "Shelter", 3, 3, 2, 8, 860, FEB, 107.5),
            (3, "P", "Pot", "Kitchen", 1, 1, 1, 4, 20, FEB, 5.0),
        ],
    ),
    "top_products": (
        "order_year = 2024",
        [
            (2024, "kitchen", 1, "s", 190, 19),
            (2024, "kitchen", 2, "p", 20, 4),
            (2024, "shelter", 1, "t", 680, 6),
        ],
    ),
    "product_abc_classes": (
        "true",
        [("t", 860, 1, 0.86, "A"), ("s", 120, 2, 0.98, "B"), ("p", 20, 3, 1.0, "C")],
    ),
    "sales_margin_as_of": (
        "product_number IN ('T', 'P')",
        [
            ("A", "T", date(2023, 12, 30), 3, 300, 10, 50, 150),
            ("B", "T", JAN, 4, 440, 11, 60, 200),
            ("C", "T", FEB, 1, 120, 11, 60, 60),
            ("D", "P", FEB, 4, 20, None, None, None),
        ],
    ),
    "sales_cube": (
        "NOT by_month AND NOT by_category",
        [
            (False, True, False, None, "germany", None, 6, 20, 980, 3, 2),
            (False, True, False, None, "united states", None, 2, 10, 210, 1, 1),
            (False, True, False, None, None, None, 2, 5, 27, 1, 0),
            (False, False, False, None, None, None, 10, 35, 1217, 4, 2),
        ],
    ),
    "monthly_sales_trend": (
        "true",
        [
            (DEC, 1, 320, 320, None, None),
            (JAN, 1, 450, 450, None, None),
            (FEB, 2, 230, 680, None, None),
        ],
    ),
    "shipping_performance": (
        "true",
        [
            (DEC, 2, 1, 0.5, 2.0, 1, 3),
            (JAN, 2, 0, 0.0, 1.5, 1, 2),
            (FEB, 2, 1, 0.5, 5.0, 0, 10),
        ],
    ),
    "reconcile_sales_layers": (
        "true",
        [
            (DEC, 2, 20, 320, 1, 0, 2, 320),
            (JAN, 2, 450, 450, 0, 0, 2, 450),
            (FEB, 3, 230, 230, 0, 1, 5, 440),
            (None, 1, 7, 7, 0, 0, 1, 7),
        ],
    ),
    "basket_pairs": ("true", [("s", "t", 3, 3, 3, 1.0, 4 / 3)]),
    "frequent_product_sets": ("true", [("s", "t", None, None, 2, 3)]),
    "open_order_backlog": (
        "snapshot_date < '2024-01-04' OR snapshot_date IN ('2024-02-06', '2025-01-01')",
        [
            (date(2023, 12, 30), 2, 1, 320, 0, 0, date(2023, 12, 30)),
            (date(2023, 12, 31), 1, 1, 300, 0, 0, date(2023, 12, 30)),
            (JAN, 3, 2, 750, 1, 300, date(2023, 12, 30)),
            (date(2024, 1, 2), 1, 1, 440, 0, 0, JAN),
            (date(2024, 1, 3), 0, 0, 0, 0, 0, None),
            (date(2024, 2, 6), 1, 1, 90, 1, 90, FEB),
            (date(2025, 1, 1), 0, 0, 0, 0, 0, None),
        ],
    ),
    "revenue_bridge": (
        "true",
        [
            (2024, "shelter", 300, 560, 200, 60, 0, 0),
            (2024, "kitchen", 20, 120, 80, 0, 20, 0),
        ],
    ),
    "check_order_headers": (
        "true",
        [("a", 2, "sls_ord_num"), ("d", 2, "sls_cust_id,sls_order_dt")],
    ),
    "profile_columns": (
        "column_name = 'prd_start_dt'",
        [
            (schemas.PRODUCTS, "prd_start_dt", 4, 0, 4)
            + ("2023-01-01 10:00:00", "2024-06-01 00:00:00", None)
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("tiny"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, tiny_dir, name):
    condition, expected_rows = EXPECTED_REPORTS[name]
    assert to_multiset(QUERIES[name](spark, tiny_dir).filter(condition)) == to_multiset(
        expected_rows
    )
