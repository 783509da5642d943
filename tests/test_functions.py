from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.odd_tables import make_dim_date_row
from tests.support import collect_sorted, settings
from tillhouse.functions.dates import calendar_columns, utc_date
from tillhouse.functions.money import rounded_money_mean, to_cents
from tillhouse.functions.parsing import as_amount, as_date, as_integer, is_missing
from tillhouse.session import small_frame

DATE_CASES = {
    "2024-03-07": date(2024, 3, 7),
    "2024-3-7": date(2024, 3, 7),
    "2024-02-29": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
    **dict.fromkeys(
        [
            "",
            "2024",
            "2024-03",
            "24-03-07",
            "02024-03-07",
            "0000-01-01",
            "2023-02-29",
            "2024-13-01",
        ]
    ),
    **dict.fromkeys(
        [
            " 2024-03-07",
            "2024-03-07\n",
            "2024-03-07 10:05:00",
            "2024-03-07T",
            "２０２４-03-07",
            None,
        ]
    ),
}
INTEGER_CASES = {
    " 3 ": 3,
    "+3": 3,
    "-0": 0,
    "0" * 40 + "7": 7,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    **dict.fromkeys(
        [
            "",
            " ",
            "+",
            "3.0",
            "3.",
            "1e1",
            "1_000",
            "2147483648",
            "\t3",
            "3\n",
            "٣",
            None,
        ]
    ),
}
AMOUNT_CASES = {
    "4.98": Decimal("4.98"),
    " -.25 ": Decimal("-0.25"),
    "+7.": Decimal(7),
    "1e1": Decimal(10),
    "7.E-1": Decimal("0.7"),
    "0.0000005": Decimal("0.000001"),
    "-5e-7": Decimal("-0.000001"),
    "0." + "3" * 60: Decimal("0.333333"),
    "0" * 60 + "1.5": Decimal("1.5"),
    "1e-999999999": Decimal(0),
    "0e999999999": Decimal(0),
    "999999999999.999999": Decimal("999999999999.999999"),
    **dict.fromkeys(["999999999999.9999995", "1e12", "1e999999999", "9" * 60]),
    **dict.fromkeys(
        [
            "",
            ".",
            "e1",
            "1e",
            "nan",
            "inf",
            "1d",
            "0x1p3",
            "$4.98",
            "4,98",
            "4.98\n",
            "٣",
            None,
        ]
    ),
}


def evaluate(spark, column_func, values, data_type="string") -> dict:
    df = small_frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.repartition(2).select("value", column_func("value")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "expected"),
    [(as_date, DATE_CASES), (as_integer, INTEGER_CASES), (as_amount, AMOUNT_CASES)],
)
def test_parses_valid_strings_and_returns_null_otherwise(spark, parse, expected, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse, expected) == expected


def test_is_missing_matches_only_null_and_empty_strings(spark):
    expected = {None: True, "": True, " ": False, "NULL": False}
    assert evaluate(spark, is_missing, expected) == expected


def test_to_cents_rounds_half_away_from_zero(spark):
    cases = {"2.675": "2.68", "2.665": "2.67", "-0.005": "-0.01", "0.004999": "0.00"}
    expected = {Decimal(amount): Decimal(rounded) for amount, rounded in cases.items()}
    assert evaluate(spark, to_cents, expected, "decimal(18,6)") == expected


def test_rounded_money_mean_avoids_double_rounding(spark):
    totals = [
        (Decimal("4999999.99"), 10**9),
        (Decimal("10.01"), 2),
        (Decimal("-10.01"), 2),
        (Decimal("2.00"), 3),
    ]
    means_df = small_frame(spark, totals, "total decimal(38,2), sales bigint").select(
        rounded_money_mean("total", "sales")
    )
    assert [str(mean) for (mean,) in means_df.collect()] == [
        "0.00",
        "5.01",
        "-5.01",
        "0.67",
    ]


def test_calendar_columns_match_expected_date_attributes(spark):
    days = [date(2023, 12, 25) + timedelta(n) for n in range(400)]
    calendar_df = small_frame(spark, [(day,) for day in days], "sold date").select(
        *calendar_columns("sold")
    )
    assert collect_sorted(calendar_df) == [make_dim_date_row(day) for day in days]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        (datetime(year, 12, 31, 23, 30, tzinfo=timezone.utc),) for year in (1969, 2023)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates_df = small_frame(spark, timestamps, "arrived timestamp").select(
            utc_date("arrived").alias("day")
        )
        assert collect_sorted(dates_df) == [
            (date(1969, 12, 31),),
            (date(2023, 12, 31),),
        ]
