"""Generate a small synthetic snapshot of deliberately corrupted rows for testing.

Values are sampled from small pools so that nulls, ties, duplicate rows and variants of the same key
occur together far more often than in real extracts.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from starmart import schemas
from tests.support import make_arrow_table

SCHEMAS = schemas.BRONZE | {
    "crm_cust_next": schemas.BRONZE[schemas.CUSTOMERS],
    "crm_prd_changes": schemas.BRONZE[schemas.PRODUCTS],
    "crm_sales_feed": schemas.SALES_FEED,
    "extract_lines": schemas.EXTRACT_LINES,
}

CUSTOMER_IDS = [None, -1, 0, 2**40, 2**63 - 1, *range(1, 26)]
CUSTOMER_NUMBERS = [
    "",
    "  ",
    "k1",
    "K1 ",
    " K1",
    "NASK2",
    *[f"K{n}" for n in range(1, 40)],
]
FIRST_NAMES = [
    None,
    "",
    "  ",
    "Ana",
    " Ana ",
    "ANA",
    "Anna",
    "Ana\t",
    "Añа",
    "An𠮷",
    "An～",
]
LAST_NAMES = [None, "Lo", "Lo", "Lo ", "Lo ", "Li", "L" * 50]
CREATE_DATES = [
    None,
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2022, 2, 28),
    date(2024, 2, 29),
]
STATUSES = [None, "S", " m", "Single"]
GENDERS = [None, "F", "m "]
CUSTOMER_VALUE_POOLS = [
    CUSTOMER_IDS,
    CUSTOMER_NUMBERS,
    FIRST_NAMES,
    LAST_NAMES,
    STATUSES,
    GENDERS,
    CREATE_DATES,
]

PRODUCT_NUMBERS = [
    "",
    "p-1",
    "P-1 ",
    " P-1",
    "P-𠮷",
    "P-～",
    *[f"P-{n}" for n in range(1, 8)],
]
PRODUCT_KEYS = [
    "AB",
    *[f"{c}-{n}" for c in ("AB-CD", "ab-cd", "EF-GH") for n in PRODUCT_NUMBERS],
]
START_TIMESTAMPS = [
    None,
    *[datetime(2023, 5, 1, hour) for hour in (0, 9, 23)],
    *[datetime(year, month, 2) for year in (2022, 2023, 2024) for month in (5, 11)],
]
PRODUCT_VALUE_POOLS = [
    [None, *range(60)],
    [*PRODUCT_KEYS, "IJ-KL-P-2", "XX-YY-P-9"],
    [None, "", "Tent", " Tent", "Stove ", "  "],
    [None, -5, 0, 3, 70],
    [None, "M ", " r", "S", "T", "Z"],
    START_TIMESTAMPS,
    START_TIMESTAMPS,
]

VALID_INT_DATES = [
    20220502,
    20230430,
    20230501,
    20230502,
    20240229,
    20240530,
    20240701,
    20241231,
]
INT_DATES = [
    None,
    0,
    -1,
    5489,
    20230230,
    20231301,
    202301011,
    -2023011,
    *VALID_INT_DATES * 4,
]
SALES_VALUE_POOLS = [
    [None, "", "so1", "SO1 ", " SO1", *[f"SO{n}" for n in range(1, 70)]],
    [None, "P-unknown", *PRODUCT_NUMBERS],
    [*CUSTOMER_IDS, 777],
    INT_DATES,
    INT_DATES,
    INT_DATES,
    [None, -(2**31), -7, 0, 7, 20, 2**31 - 1],
    [None, -2, 0, 1, 2, 2, 50_000],
    [None, -(2**31), -5, 0, 1, 9, 10, 10, 10, 11, 50, 51],
]
DELIVERY_TIMESTAMPS = [
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 6, 15),
    datetime(2025, 1, 31, 23, 59, 59),
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 30),
]

BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(1924, 1, 1),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
DEMOGRAPHIC_VALUE_POOLS = [
    [
        None,
        *[
            prefix + n
            for prefix in ("", "NAS", "nas ", " NAS")
            for n in CUSTOMER_NUMBERS
        ],
    ],
    BIRTH_DATES,
    [None, "", "F", " male ", "FEMALE", "x"],
]
LOCATION = [
    [None, *CUSTOMER_NUMBERS, *[n.replace("K", "K--") for n in CUSTOMER_NUMBERS]],
    [None, "", "  ", " us ", "USA", "de", "Japan", "japan ", " Japan", "\t", "n/a"],
]
CATEGORY_VALUE_POOLS = [
    [None, "AB_CD", "ab_cd ", "EF_GH", "IJ_KL", " EF_GH", "UN_US", "un_us"],
    [None, "Shelter", "shelter ", "Kitchen"],
    [None, " Pots", "Tents"],
    [None, "Yes", "No "],
]

EDGE_CASE_CSV_FIELDS = [
    *[
        "",
        " ",
        " 7 ",
        "+7",
        "-0",
        "007",
        "7\t",
        "1e3",
        "1.0",
        "٧",
        "+",
        "7\r",
        '"7"',
        '"a,b"',
    ],
    *["2147483647", "2147483648", "-2147483648", "9223372036854775808", "0" * 60 + "1"],
    *[
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-01-01 ",
        "0000-01-01",
        "2024-01-01T00:00:00",
    ],
    *[
        "2024-01-01 23:59:59",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01 10:00",
    ],
    *["𠮷" * 50, "x" * 51, " " * 51],
]
FILE_NAMES = ["source/{}_1.csv", "other dir/{} +%2F*~=é.CSV"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_rows(value_pools: list[list], count: int) -> list[tuple]:
        rows = [tuple(map(rng.choice, value_pools)) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    tables = {
        schemas.CUSTOMERS: generate_rows(CUSTOMER_VALUE_POOLS, 48),
        schemas.PRODUCTS: generate_rows(PRODUCT_VALUE_POOLS, 90),
        schemas.SALES: generate_rows(SALES_VALUE_POOLS, 400),
        schemas.DEMOGRAPHICS: generate_rows(DEMOGRAPHIC_VALUE_POOLS, 110),
        schemas.LOCATIONS: generate_rows(LOCATION, 50),
        schemas.CATEGORIES: generate_rows(CATEGORY_VALUE_POOLS, 10),
    }
    lines = [
        ("notes/readme.csv", line_number, "no_such_table", "a,b")
        for line_number in (1, 2)
    ]
    lines.append(("source/header_only.csv", 1, schemas.SALES, "header"))
    for table, rows in tables.items():
        for file_index, path_template in enumerate(FILE_NAMES):
            csv_lines = [
                "a,b",
                *[_generate_csv_line(rng, row) for row in rows[file_index::2]],
                "",
            ]
            line_ending = "\r" * file_index
            lines += [
                (path_template.format(table), line_number, table, text + line_ending)
                for line_number, text in enumerate(csv_lines, 1)
            ]
    rng.shuffle(lines)
    return tables | {
        "crm_cust_next": generate_rows(CUSTOMER_VALUE_POOLS, 20)
        + rng.sample(tables[schemas.CUSTOMERS], 35),
        "crm_prd_changes": generate_rows(PRODUCT_VALUE_POOLS, 30),
        "crm_sales_feed": generate_rows([*SALES_VALUE_POOLS, DELIVERY_TIMESTAMPS], 120),
        "extract_lines": lines,
    }


def _generate_csv_line(rng: random.Random, row: tuple) -> str:
    fields = ["" if value is None else str(value) for value in row]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_CSV_FIELDS)
    return ",".join(fields[:-1] if rng.random() < 0.03 else fields)


def write_snapshot(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all ten tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
