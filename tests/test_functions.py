"""Unit tests for the column functions. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, ShortType

from cohortlake.functions import classify, dates, formatting, identifiers, numbers, text
from cohortlake.functions.casts import strict_cast
from cohortlake.rules import Rules
from tests.odd_exports import EM_SPACE, NO_BREAK_SPACE
from tests.support import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, settings, request):
    """Assert that a function maps each key of ``cases`` to its value, with and without ANSI mode."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases, input_types="string"):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        input_df = create_df(
            spark,
            ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types.split())),
            inputs,
        )
        results = input_df.select(column_fn(*map(F.col, input_df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_parse_time_handles_all_supported_formats(check):
    check(
        dates.parse_time,
        {
            "2025-01-15": datetime(2025, 1, 15),
            "2025-03-09 02:30:59": datetime(2025, 3, 9, 2, 30, 59),
            "21 Mar 2025 00:39": datetime(2025, 3, 21, 0, 39),
            "9 mAR 2025 02:30": datetime(2025, 3, 9, 2, 30),
            "29 FEB 2024": datetime(2024, 2, 29),
            "1 Dec 1500": datetime(1500, 12, 1),
            "45292": datetime(2024, 1, 1),
            "45292.": datetime(2024, 1, 1),
            "45292.000": datetime(2024, 1, 1),
            "00002": datetime(1900, 1, 1),
            "10": datetime(1900, 1, 9),
            "99998": datetime(2173, 10, 12),
            f"\t{EM_SPACE}2025-01-15{NO_BREAK_SPACE}\n": datetime(2025, 1, 15),
        },
    )


def test_parse_time_returns_null_for_invalid_input(check):
    blanks = [None, "", " ", "nan", "None"]
    invalid_dates = [
        "31 Feb 2025",
        "2025-02-29",
        "2025-01-15 24:00:00",
        "09 Apr 2025 25:10",
        "1 Foo 2025",
        "0000-01-01",
    ]
    unsupported_formats = [
        "2025-07",
        "2025-1-5",
        "14/03/2025",
        "2025-04-09T10:15:00",
        "2025-01-15 10:15",
        "9 March 2025",
    ]
    invalid_serials = [
        "0",
        "1",
        "01.0",
        "99999",
        "100000",
        "45700.5",
        "-45292",
        "٤٥٢٩٢",
    ]
    check(
        dates.parse_time,
        dict.fromkeys(
            [*blanks, *invalid_dates, *unsupported_formats, *invalid_serials]
        ),
    )


def test_whole_days_truncates_toward_zero_and_ignores_daylight_saving(check):
    start = datetime(2025, 3, 8, 12)
    hours_to_days = {0: 0, 23: 0, 24: 1, 47: 1, -23: 0, -25: -1}
    cases = {
        (start, start + timedelta(hours=hours)): days
        for hours, days in hours_to_days.items()
    }
    check(
        dates.whole_days, cases | {(start, None): None}, "timestamp_ntz timestamp_ntz"
    )


def test_months_between_counts_calendar_months(check):
    cases = {
        (date(2024, 11, 30), date(2025, 2, 1)): 3,
        (date(2025, 2, 1), date(2025, 1, 31)): -1,
    }
    check(dates.months_between, cases | {(None, date(2025, 1, 1)): None}, "date date")


def test_week_label_uses_iso_year(check):
    days = [
        date(year, 12, 25) + timedelta(days=offset)
        for year in range(2019, 2028)
        for offset in range(14)
    ]
    check(dates.week_label, {day: day.strftime("%G-W%V") for day in days}, "date")


def test_money_rounds_half_away_from_zero_and_parses_invalid_input_as_zero(check):
    valid_cases = {
        "40": "40",
        " +7.5\t": "7.5",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00" + "4" * 60: "0",
    }
    invalid_cases = dict.fromkeys(
        [None, "", "1,250.00", "$40", "1e3", ".5", "5.", "1234567890"], "0"
    )
    check(
        numbers.money,
        {raw: Decimal(value) for raw, value in (valid_cases | invalid_cases).items()},
    )


def test_whole_number_truncates_toward_zero(check):
    check(
        numbers.whole_number,
        {"2.9": 2, "-2.9": -2, "+3": 3, "0." + "9" * 50: 0, "1 bag": 0, "": 0, None: 0},
    )


def test_rounded_percent_rounds_half_to_even(check):
    cases = {
        (49, 400): Decimal("12.2"),
        (247, 2000): Decimal("12.4"),
        (-1, 2000): Decimal("0.0"),
        (1, 0): None,
    }
    check(numbers.rounded_percent, cases, "bigint bigint")


def test_name_key_uppercases_and_strips_punctuation_but_keeps_accents(check):
    cases = {
        "Jo Doe-Smith": "JODOESMITH",
        "O'Neil, Jr.": "ONEILJR",
        "\tzoë ": "ZOË",
        "a\tb": "A\tB",
        None: "",
    }
    check(text.name_key, cases)


def test_contact_cleaning_replaces_placeholders_and_blanks_with_null(check):
    check(
        lambda col: text.clean_phone(col, Rules().phone_placeholders),
        {" 00 ": None, "000": "000", " ": None},
    )
    check(text.clean_email, {" A@Example.org ": "a@example.org", NO_BREAK_SPACE: None})


def test_store_id_takes_precedence_over_store_name(check):
    cases = {
        ("ST-52883", "Maple"): "Harbor",
        ("41207.0", "harbor by maple"): "Maple Wharf",
        (None, "The HARBOR"): "Harbor",
        ("99999", "Depot"): None,
        (None, None): None,
    }
    check(identifiers.store_std, cases, "string string")


def test_customer_ids_are_zero_padded_without_truncation(check):
    cases = {
        "42": "CC-0042",
        "no. 1234567": "CC-1234567",
        " MW-1 ": "MW-1",
        "mw-7": "CC-0007",
    }
    cases |= {"guest": None, None: None}
    check(identifiers.customer_id_std, cases)


def test_order_ids_are_prefixed_by_store(check):
    cases = {
        ("99", "Harbor"): "H-00099",
        ("1234567", "Maple Wharf"): "M-1234567",
        (" R17", "Harbor"): "R-17",
        ("R-17", "Harbor"): "R-17",
        ("Refund", "Harbor"): "R-efund",
        ("r17", "Harbor"): "H-00017",
        ("H-1", "Maple Wharf"): "H-1",
        ("void", "Harbor"): None,
    }
    check(identifiers.order_id_std, cases, "string string")


def test_classification_uses_first_matching_keyword_group(check):
    payments = {
        "card or CASH": "Cash",
        "Terminal 2": "Terminal",
        "Bank": "Stripe",
        "invoice": "Receivable",
    }
    check(classify.payment_type_std, payments | {"Cheque": "Other", None: "Other"})
    services = {
        "Dry-Clean & Press": "Dry Cleaning",
        "Laundry": "Wash & Press",
        "IRON": "Press Only",
    }
    check(classify.service_type, services | {None: "Other Service"})
    categories = {
        ("Abaya suit", None): "Traditional Wear",
        ("Table cloth", "Top shelf"): "Home Linens",
        ("Laptop bag", ""): "Professional Wear",
        ("Car", "Pet care"): "Extras",
        (None, None): "Others",
    }
    check(classify.item_category, categories, "string string")


def test_routes_one_to_three_are_classified_as_inside(check):
    cases = {
        1: "Inside",
        3: "Inside",
        4: "Outer",
        0: "Other",
        -1: "Other",
        None: "Other",
    }
    check(classify.route_category, cases, "int")


def test_strict_cast_returns_null_for_malformed_or_out_of_range_values(check):
    date_cases = {
        " 2026-02-03": date(2026, 2, 3),
        "2026-02": None,
        "2026-02-30": None,
        "45292": None,
        "": None,
    }
    check(lambda col: strict_cast(col, DateType()), date_cases)
    check(
        lambda col: strict_cast(col, BooleanType()),
        {"Yes": True, "0": False, "F": False, "1.0": None, "": None},
    )
    check(
        lambda col: strict_cast(col, ShortType()),
        {"1.5": 2, "-1.5": -2, "32767.5": None, "hello": None},
    )
    check(
        lambda col: strict_cast(col, LongType()),
        {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )


def test_formats_metrics_signed_values_and_periods(check):
    cases = {
        (1250.5, "currency"): "Dhs 1,250",
        (0.25, "percentage"): "25.0%",
        (4.25, "ratio"): "4.2",
        (3000.0, "count"): "3,000",
    }
    check(
        lambda value, metric_type: formatting.format_metric(value, metric_type, "Dhs"),
        cases,
        "double string",
    )
    check(
        lambda value: formatting.format_signed(value, 0),
        {2.5: "+2", -3.5: "-4", None: None},
        "double",
    )
    check(formatting.format_period, {"2025-02": "Feb 2025", "2026-W07": "26W07"})
