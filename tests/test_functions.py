"""Tests for the column parsers, using hand-calculated cases and plain Python reference results on generated text."""

import itertools
import time
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.functions import identifiers, json_fields, money, text, times
from ledgerspark.periods import Period
from tests.support import python_rupiah

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"cell {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn("cell")).collect()]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_cleaning_removes_unicode_whitespace_and_placeholders(spark):
    cases = {
        " a b\t": "a b",
        "\xa0x\N{IDEOGRAPHIC SPACE}": "x",
        "NA": "NA",
        "--": "--",
        "nana": "nana",
        "a\nb\n": "a\nb",
    }
    assert_cases(
        spark, text.cleaned, cases | dict.fromkeys([None, "", " \xa0", "-", " NaN\n"])
    )


def test_regex_and_trim_strip_the_same_whitespace(spark):
    cells = [f"{character}x{character}" for character in map(chr, range(0x3100))]
    expected = [cell.strip(text.WHITE_SPACE) for cell in cells]
    assert (
        apply(spark, text.trimmed, cells)
        == apply(spark, text.cleaned, cells)
        == expected
    )


def test_name_normalization(spark):
    assert_cases(
        spark,
        text.listed_names,
        {" CAFÉ | |café|b ": ["café", "b"], "": [], None: None},
    )
    assert_cases(spark, text.name_key, {" Kedai \xa0 DUA ": "kedai dua"})
    assert_cases(spark, text.capitalized, {"pAID out": "Paid out", "": "", None: None})


def test_rupiah_parses_amount_formats(spark):
    cases = {
        "12.500": 12500,
        "Rp 1.234.567": 1234567,
        "1.234,56": 1234,
        "1,234.56": 1234,
        "12.500,-": 12500,
    }
    cases |= {
        "0.250": 250,
        "300": 300,
        "12.5": 12,
        "12,50": 12,
        "-12.9": -12,
        "-3.000": -3000,
        "(500)": 500,
    }
    cases |= {"999.999.999.999": 999_999_999_999, "Rp. 500": 500}
    invalid_values = [
        None,
        "",
        "-",
        "nan",
        "abc",
        "1.2.3",
        "500,-",
        "1.000.000.000.000",
        "1000000000000",
        "1-2",
    ]
    assert_cases(spark, money.rupiah, cases | dict.fromkeys(invalid_values, 0))


def test_rupiah_parses_long_malformed_input_in_linear_time(spark):
    start_time = time.monotonic()
    assert apply(
        spark, money.rupiah, [token * 200_000 for token in (".", ",.", "1.,", "1,1.")]
    ) == [0, 0, 1, 11]
    assert time.monotonic() - start_time < 20


def test_rupiah_matches_python_reference_on_short_strings(spark):
    cells = [
        "".join(chars)
        for length in range(9)
        for chars in itertools.product("7.,-", repeat=length)
    ]
    assert apply(spark, money.rupiah, cells) == list(map(python_rupiah, cells))


def test_plain_grouped_and_legacy_number_parsing(spark):
    plain_cases = {
        " -123.455\xa0": Decimal("-123.46"),
        "0.004": Decimal(0),
        "999999999999.999": Decimal(10**12),
    }
    assert_cases(
        spark,
        money.plain_number,
        plain_cases
        | dict.fromkeys(["1,5", ".5", "5.", "+5", "1e3", "1" * 13, "١٢", None]),
    )
    assert_cases(
        spark,
        money.grouped_number,
        {"12.500": 12500, " 1,2.5 ": 125, "-1.000": -1000, "Rp 5": None},
    )
    assert_cases(
        spark,
        money.legacy_rupiah,
        {
            "12.5": 12500,
            "12,500": 12,
            "0.0025": 2,
            "0.0035": 4,
            "1.234.567": 0,
            "-7": -7,
        },
    )


def test_division_and_rupiah_formatting(spark):
    rounding_cases = {Decimal(5): 2, Decimal(7): 4, Decimal(-5): -2, Decimal("5.02"): 3}
    assert_cases(
        spark,
        lambda total: money.rounded_quotient(total, 2),
        rounding_cases,
        money.MONEY_TOTAL_TYPE,
    )
    assert_cases(
        spark,
        lambda total: money.truncated_quotient(total, 2),
        {Decimal("-7.9"): -3},
        money.MONEY_TOTAL_TYPE,
    )
    format_cases = {
        Decimal("1234567.5"): "Rp 1.234.568",
        Decimal("-5000"): "Rp -5.000",
        Decimal("-0.4"): "Rp 0",
    }
    assert_cases(spark, money.rupiah_text, format_cases, money.MONEY_TOTAL_TYPE)


def test_percent_formatting(spark):
    cases = {
        (-17600, 88000): "-20.00%",
        (1, 20000): "0.01%",
        (-1, 90000): "0.00%",
        (5, 0): "0%",
        (None, 0): "0%",
    }
    cases |= {(None, 7): None, (5, None): "0%", (10**12, 1): "100000000000000.00%"}
    decimal_cases = {
        tuple(None if n is None else Decimal(n) for n in pair): label
        for pair, label in cases.items()
    }
    data_type = f"struct<part: {money.MONEY_TYPE}, whole: {money.MONEY_TYPE}>"
    assert_cases(
        spark,
        lambda _: money.format_percent("cell.part", "cell.whole"),
        decimal_cases,
        data_type,
    )


ISO_TIMES = {
    "2026-02-03 09:15": datetime(2026, 2, 3, 9, 15),
    " 2026-02-03 09:15:07\t": datetime(2026, 2, 3, 9, 15, 7),
    "2026-03-08 AT 02:30": datetime(2026, 3, 8, 2, 30),
    **dict.fromkeys(
        [
            None,
            "",
            "2026-02-03",
            "2026-02-30 09:15",
            "2026-02-03 24:00",
            "0000-02-03 09:15",
        ]
    ),
}
LEDGER_TIMES = {
    "3 Feb 2026 9:15 AM": datetime(2026, 2, 3, 9, 15),
    "01 FEB 2026 12:05 am": datetime(2026, 2, 1, 0, 5),
    "29 feb 2028 12:05 PM": datetime(2028, 2, 29, 12, 5),
    **dict.fromkeys(
        [
            "29 Feb 2026 9:15 AM",
            "3 Feb 2026 13:15 PM",
            "3 Feb 2026 0:15 AM",
            "3 Mei 2026 9:15 AM",
        ]
    ),
}
ORDER_TIMES = {
    "07 Mei 2026 23:16": datetime(2026, 5, 7, 23, 16),
    "1 AGT 2026 8:05": datetime(2026, 8, 1, 8, 5),
    "9 Sept 2026 00:00": datetime(2026, 9, 9),
    "7/5/2026 3:16": datetime(2026, 5, 7, 3, 16),
    **dict.fromkeys(
        [
            "31 Februari 2026 10:00",
            "7 May 2026 23:16",
            "7 Janu 2026 23:16",
            "5/13/2026 10:00",
        ]
    ),
}


@pytest.mark.parametrize(
    ("read_time", "read_day", "cases"),
    [
        (times.ledger_time, times.ledger_day, LEDGER_TIMES),
        (times.order_time, times.order_day, ORDER_TIMES),
    ],
)
def test_timestamp_parsing(spark, read_time, read_day, cases):
    cases = cases | ISO_TIMES
    assert_cases(spark, read_time, cases)
    assert_cases(
        spark, read_day, {cell: ts and ts.date() for cell, ts in cases.items()}
    )


@few_large_examples
@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=100, max_size=100))
def test_formatted_timestamps_round_trip(spark, timestamps):
    timestamps = [ts.replace(second=0, microsecond=0, fold=0) for ts in timestamps]
    indonesian = [
        f"{ts.day} {times.INDONESIAN_MONTHS[ts.month - 1]} {ts:%Y %H:%M}"
        for ts in timestamps
    ]
    assert apply(spark, times.order_time, indonesian) == timestamps
    english = [f"{ts:%d %b %Y %I:%M %p}" for ts in timestamps]
    formatted = apply(
        spark,
        lambda cell: times.format_report_time(times.ledger_time(cell), cell),
        english,
    )
    assert formatted == [f"{ts:%Y-%m-%d at %H:%M}" for ts in timestamps]
    assert apply(spark, times.ledger_time, formatted) == timestamps


def test_date_parsing_and_iso_weeks(spark):
    valid_cases = dict.fromkeys(
        ["7-5-2026", "07/05/2026", " 2026-5-7 ", "2026/05/07"], date(2026, 5, 7)
    )
    assert_cases(
        spark,
        times.typed_date,
        valid_cases
        | dict.fromkeys(["7-5/2026", "7-5-26", "31/4/2026", "20260507", None]),
    )
    assert_cases(
        spark,
        times.day_first_date,
        {"7/5/2026": date(2026, 5, 7), "2026/5/7": None, "7-5-2026": None},
    )
    assert_cases(
        spark,
        times.iso_week,
        {date(2027, 1, 1): "2026-W53", date(2025, 12, 29): "2026-W01", None: None},
        "date",
    )


def test_jakarta_day_starts_at_17_utc(spark):
    midnight_ms = 1_769_878_800_000
    cases = {
        midnight_ms: date(2026, 2, 1),
        midnight_ms - 1: date(2026, 1, 31),
        -(2**63): None,
        2**63 - 1: None,
    }
    assert_cases(spark, times.local_day, cases, "bigint")
    assert_cases(spark, times.epoch_millis, {date(2026, 2, 1): midnight_ms}, "date")
    assert_cases(
        spark,
        times.utc_minute,
        {"2026-01-31T17:00:59Z": datetime(2026, 2, 1), "2026-01-31T17:00:59.1Z": None},
    )


def test_identifier_parsing_and_classification(spark):
    assert_cases(
        spark,
        identifiers.order_id,
        {" 123.0 ": "123", "1.0.0": "1.0", "3.0001E+18": "3.0001E+18", ".0": None},
    )
    missing_cases = dict.fromkeys([None, " ", "-", "nan"], False)
    assert_cases(
        spark,
        identifiers.is_plain,
        {" A-1 ": True, "ADS9": True, "A_5": False, "A 1": False} | missing_cases,
    )
    assert_cases(
        spark,
        identifiers.is_punctuated,
        {"A-1": True, " ADS9 ": False, "A_5": True, "é": True} | missing_cases,
    )
    platform_cases = {
        "GO-Grab": "GrabFood",
        "Shopee Go": "ShopeeFood",
        "gojek": "GoFood",
        "x": None,
        None: None,
    }
    assert_cases(spark, identifiers.platform_of, platform_cases)
    assert_cases(
        spark, identifiers.listed_store_ids, {"a, b;-/c\\d| ": ["a", "b", "c", "d"]}
    )


def test_contact_key_normalization(spark):
    # The phone numbers and email address are fictional.
    cases = {
        "+62 800-0000-001": "8000000001",
        "08000000001": "08000000001",
        " A@Example.Test": "a@example.test",
    }
    assert_cases(
        spark, identifiers.contact_key, cases | dict.fromkeys([None, "-", "+62"])
    )


def test_json_fields_return_null_on_type_mismatch(spark):
    payloads = [
        '{"a": "7"}',
        '{"a": 7}',
        '{"a": true}',
        '{"a": null}',
        '{"a": {"b": 7}}',
        '{"A": 7}',
        '{"a": 7',
        '{"a": 7} x',
    ]

    def extract_field(extractor):
        return apply(
            spark,
            lambda cell: extractor(json_fields.try_parse_variant(cell), "a"),
            payloads,
        )

    assert extract_field(json_fields.text_field) == ["7", *[None] * 7]
    assert extract_field(json_fields.number_field) == [None, 7, *[None] * 6]
    assert extract_field(json_fields.id_field) == ["7", "7", *[None] * 6]
    assert extract_field(json_fields.flag_field) == [None, None, True, *[None] * 5]


def test_period_boundaries_and_validation():
    wednesday = date(2026, 6, 17)
    sunday = date(2026, 6, 21)
    assert (
        Period.previous_weeks(wednesday)
        == Period.previous_weeks(sunday)
        == Period(date(2026, 6, 8), date(2026, 6, 14))
    )
    assert Period.brand_week(wednesday).folder == "2026-06-08_to_2026-06-15"
    assert Period.previous_months(date(2026, 2, 1)).months == [
        date(2025, 11, 1),
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]
    with pytest.raises(ValueError, match="after its end"):
        Period(sunday, wednesday)
