"""Tests for the column expressions, checked against hand-computed expected values."""

import csv
import io
import random
import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stridelake.functions import athletes, csv_text, dates, events, performance, text
from stridelake.operators.columns import to_snake_case


@pytest.fixture
def check(spark):
    def assert_expression(expression, expected, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            dict(input_df.select("value", expression(F.col("value"))).collect())
            == expected
        )

    return assert_expression


def test_extracts_event_name_and_host_code(check):
    check(
        lambda label: F.struct(
            events.clean_event_name(label), events.extract_host_code(label)
        ),
        {
            "Coast Ultra (esp)": ("Coast Ultra", "ESP"),
            " Coast  Ultra (Night) (SWE)": ("Coast  Ultra", "NIGHT"),
            "Coast\t( swe )": ("Coast\t", " SWE "),
            "Coast) Ultra (SWE": ("Coast) Ultra", ""),
            "Coast Ultra": ("", ""),
            None: (None, None),
        },
    )


def test_unit_type_uses_highest_priority_substring_match(check):
    expected = {
        "50KM": "km",
        "24h 100km": "km",
        "90min": "mi",
        "Marathon": "h",
        "6d": "d",
        "3 laps": "unknown",
    }
    check(events.unit_type, expected | {None: "unknown"})


def test_parses_distances(check):
    def parse_as_strings(label):
        distance_km = events.parse_distance_km(label, events.unit_type(label))
        return F.struct(
            events.parse_distance_value(label).cast("string"),
            distance_km.cast("string"),
        )

    check(
        parse_as_strings,
        {
            "100km": ("100.0", "100.0"),
            "100mi": ("100.0", "160.9"),
            "50mi": ("50.0", "80.5"),
            "25h": ("25.0", None),
            "42,2km": ("42.0", "42.0"),
            "-3x30km": ("3.0", "3.0"),
            "7.35km": ("7.3", "7.3"),
            "7.25km": ("7.3", "7.3"),
            "900000000mi": ("900000000.0", None),
            "9" * 60 + "km": (None, None),
            "n/a": (None, None),
        },
    )


def test_parses_single_month_date_ranges(check):
    check(
        lambda raw_dates: F.struct(*dates.single_month_range(raw_dates)),
        {
            "08.12.2018": (date(2018, 12, 8), date(2018, 12, 8)),
            "10.-12.09.2021": (date(2021, 9, 10), date(2021, 9, 12)),
            "5.06.2021": (date(2021, 6, 5), date(2021, 6, 5)),
            "105.06.2021": (date(2021, 6, 10), date(2021, 6, 10)),
            "30.04.-02.05.2021": (date(2021, 4, 30), date(2021, 4, 2)),
            "31.12.2020-01.01.2021": (date(2021, 12, 31), date(2021, 12, 1)),
            "28.-30.02.2021": (date(2021, 2, 28), None),
            **dict.fromkeys(
                [
                    "5.6.2021",
                    "2021-06-05",
                    "05.06.2021 ",
                    "05.06.+021",
                    "01.01.0000",
                    None,
                ],
                (None, None),
            ),
        },
    )


def test_parses_cross_period_date_ranges(check):
    check(
        lambda raw_dates: F.struct(*dates.cross_period_range(raw_dates)),
        {
            " 5.6.2021 ": (date(2021, 6, 5), date(2021, 6, 5)),
            "30.04.-02.05.2021": (date(2021, 4, 30), date(2021, 5, 2)),
            "31.12.2020-01.01.2021": (date(2020, 12, 31), date(2021, 1, 1)),
            **dict.fromkeys(
                ["31.12.-01.01.2021", "28.-30.02.2021", "2021-06-05", None],
                (None, None),
            ),
        },
    )


def test_parses_years(check):
    valid_cases = {"1978": 1978, " 1978.9 ": 1978, "1978.": 1978, "-5": -5, "+7": 7}
    check(
        text.read_year,
        valid_cases
        | dict.fromkeys(["19??", "1e3", "2021\n", "\t2021", "1234567890", "", None]),
    )


@pytest.mark.parametrize(
    ("unit", "expected"),
    [
        (
            "km",
            {
                "7:41:09 h": True,
                "1d 02:03:04 h": True,
                "50 km": False,
                "DNF": False,
                None: False,
            },
        ),
        ("h", {"181.2 KM": True, "99.5 mi": True, "24:00:00": False}),
        ("d", {"600 km": False, "7:41:09": False}),
    ],
)
def test_performance_format_must_match_event_unit(check, unit, expected):
    check(
        lambda raw_performance: performance.matches_unit(raw_performance, F.lit(unit)),
        expected,
    )


def test_strips_only_trailing_lowercase_unit(check):
    stripped = {"7:41:09 h": "7:41:09", " 99.5\t mi": "99.5", "12kmkm": "12km", "h": ""}
    check(
        performance.strip_unit,
        stripped
        | {"181.2 KM": "181.2 KM", "7:41:09 h ": "7:41:09 h", "1 h\n": "1 h\n"},
    )


def test_parses_finish_time_to_seconds(check):
    valid_cases = {
        "7:41:09": 27_669,
        "1d 02:03:04": 93_784,
        "100:00:00": 360_000,
        "0:00:01": 1,
    }
    check(
        performance.finish_seconds,
        valid_cases
        | dict.fromkeys(["0:00:00", "0d 0:00:00", "7:61:00", "41:09", None]),
    )


def test_parses_covered_distance_to_km(check):
    valid_cases = {
        "181.250 km": Decimal("181.25"),
        "99.5MI ": Decimal("160.129"),
        "25 mi": Decimal("40.234"),
    }
    check(
        performance.covered_km,
        valid_cases | dict.fromkeys(["0.000 km", "1.2345 km", "181,2 km", "181"]),
    )


def test_speed_rounds_exact_quotient_half_up(check):
    valid_cases = {
        "12:30:00": Decimal("8.00"),
        "32:00:00": Decimal("3.13"),
        "0:600:0": Decimal("10.00"),
    }
    check(
        lambda duration: performance.rounded_speed_kmh(
            F.lit(Decimal("100.0")), performance.parse_duration_seconds(duration)
        ),
        valid_cases | dict.fromkeys(["0:00:00", "1d 02:03:04"]),
    )


def test_standardizes_country_codes(check):
    non_null_cases = {
        " sve ": "SWE",
        "MAD": "MDG",
        "zzz": "ZZZ",
        "  ": "",
        "\tSWE": "\tSWE",
    }
    check(
        athletes.standard_country, non_null_cases | dict.fromkeys(["xxx", " ACT", None])
    )


def test_age_categories_are_named_by_their_upper_bound(check):
    expected = {
        -1: "M23",
        22: "M23",
        23: "M35",
        35: "M40",
        69: "M70",
        80: "M70",
        None: None,
    }
    check(lambda age: athletes.age_category(F.lit("M"), age), expected, "int")


def test_assigns_age_bands(check):
    check(
        athletes.age_band,
        {0: "0-9", 49: "40-49", 99: "90-99"}
        | dict.fromkeys([-1, 100, None], "unknown"),
        "int",
    )


def test_normalizes_column_names(check):
    expected = {
        "Event distance/length": "event_distance_length",
        "Start-Time  (UTC)": "starttime_utc",
        "Maß": "mass",
    }
    check(csv_text.column_name, expected)


def test_column_name_case_folding_matches_python(check):
    characters = map(chr, range(sys.maxunicode + 1))
    headers = [
        f" {char} "
        for char in characters
        if char != char.casefold() or char != char.upper()
    ]
    check(csv_text.column_name, {header: to_snake_case(header) for header in headers})


def test_split_line_round_trips_csv_writer_output(check):
    rng, expected = random.Random(1), {}
    for _ in range(500):
        lengths = rng.choices(range(5), k=rng.randint(1, 6))
        fields = ["".join(rng.choices('a,"" é\\', k=length)) for length in lengths]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    check(
        csv_text.split_line,
        expected | {'"' + 'x,""' * 50_000 + '",': ['x,"' * 50_000, ""]},
    )
