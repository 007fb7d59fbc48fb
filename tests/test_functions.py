from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import int_to_date, null_if_future
from starmart.functions.measures import repair_amount, repair_price
from starmart.functions.text import (
    decode,
    padded_side,
    standardize,
    strip_prefix,
    strip_trailing_char,
)
from starmart.plans import silver
from tests.support import frame

INT32_MIN = -(2**31)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def applied(request, spark, configure):
    """Return a helper that evaluates an expression on column ``value`` and maps inputs to results."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate(expression, inputs, data_type="string"):
        df = frame(spark, {"value": data_type}, [(value,) for value in inputs])
        return dict(zip(inputs, df.select(expression).toArrow()[0].to_pylist()))

    return evaluate


def test_int_to_date_parses_only_valid_calendar_dates(applied):
    years = (1000, 1582, 1900, 2000, 2023, 2024)
    days = [
        date(year, 1, 1) + timedelta(offset) for year in years for offset in range(366)
    ]
    valid_dates = {
        day.year * 10_000 + day.month * 100 + day.day: day for day in [*days, date.max]
    }
    inputs = [year * 10_000 + month_day for year in years for month_day in range(1400)]
    inputs += [
        None,
        0,
        5489,
        9991231,
        99991231,
        100000101,
        -2023011,
        -20230101,
        INT32_MIN,
    ]
    assert applied(int_to_date("value"), inputs, "int") == {
        raw: valid_dates.get(raw) for raw in inputs
    }


def test_only_dates_after_as_of_date_become_null(applied):
    today = date(2025, 1, 1)
    past = date(1916, 2, 10)
    future = date(2025, 1, 2)
    expected = {today: today, past: past, future: None, None: None}
    assert applied(null_if_future(F.col("value"), today), expected, "date") == expected


def test_decode_ignores_case_and_surrounding_spaces(applied):
    expected = {
        " f": "Female",
        "M ": "Male",
        "Female": "n/a",
        "F\t": "n/a",
        "": "n/a",
        None: "n/a",
    }
    assert applied(decode("value", silver.CRM_GENDERS), expected) == expected


def test_unknown_countries_pass_through_untrimmed(applied):
    expected = {" usa ": "United States", "de": "Germany", " Peru": " Peru"}
    expected |= {" ": "n/a", None: "n/a"}
    assert applied(standardize(F.col("value"), silver.COUNTRIES), expected) == expected


def test_strip_prefix_removes_only_one_leading_occurrence(applied):
    expected = {"nas K1 ": "K1", "NASNASK": "NASK", "NAS": ""}
    expected |= {unchanged: unchanged for unchanged in (" NASK", "K ", None)}
    assert applied(strip_prefix(F.col("value"), "NAS"), expected) == expected


def test_product_keys_split_into_category_and_number(applied):
    parts = F.array(
        silver.extract_category_id("value"), silver.extract_product_number("value")
    )
    expected = {"C1-S2-P-9 ": ["C1_S2", "P-9 "], "abc": ["abc", ""], None: [None, None]}
    assert applied(parts, expected) == expected


def test_only_ascii_spaces_count_as_padding(applied):
    expected = {" a": "leading", "a ": "trailing", " ": "both", "\ta ": None, "": None}
    assert applied(padded_side(F.col("value")), expected) == expected


def test_strip_trailing_char_removes_only_one_occurrence(applied):
    expected = {"a\r\r": "a\r", "𠮷\r": "𠮷", "\r": "", "a\rb": "a\rb"}
    assert applied(strip_trailing_char(F.col("value"), "\r"), expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_amount_and_price_repairs_use_raw_measures(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (7, 2, None): (7, 3),
        (7, 2, -5): (10, 3),
        (-7, 2, -5): (10, -3),
        (None, 2, -5): (10, None),
        (20, 2, 0): (0, 10),
        (20, None, 10): (20, 10),
        (-20, None, 10): (None, 10),
        (20, -2, 10): (-20, 10),
        (20, 0, None): (20, None),
        (INT32_MIN, -1, INT32_MIN): (INT32_MIN, INT32_MIN),
        (5, INT32_MIN, INT32_MIN): (-(2**62), 0),
    }
    df = frame(
        spark, dict.fromkeys(("amount", "quantity", "price"), "int"), list(expected)
    )
    raw_columns = [df[name] for name in df.columns]
    repaired = df.select(
        repair_amount(*raw_columns), repair_price(*raw_columns)
    ).collect()
    assert dict(zip(expected, repaired)) == expected
