"""Tests for parsing numbers, dates and timestamps from strings. Malformed values are synthetic."""

from __future__ import annotations

import math
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from tallylake.functions.parsing import (
    parse_date,
    parse_double,
    parse_timestamp,
    parse_whole,
)
from tests.support import bag, create_df, settings

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def parse_texts(spark, parser, texts) -> dict:
    df = create_df(spark, "`the text` string", [(text,) for text in texts])
    return dict(list(bag(df.select("the text", parser("the text")))))


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture(
    params=[("true", "UTC"), ("false", "Pacific/Auckland")], ids=["ansi", "legacy"]
)
def session(request, spark):
    ansi, time_zone = request.param
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": time_zone}
    ):
        yield spark


def test_parse_whole_truncates_toward_zero_without_precision_loss(session):
    expected = {
        "1370.0": 1370,
        "-12.9": -12,
        " +007 ": 7,
        "1e3": 1000,
        "-.5": 0,
        "9007199254740993": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "0." + "9" * 60: 0,
        "9" * 60 + "e-59": 9,
        "0" * 60 + "5": 5,
        "." + "9" * 20: 0,
        "9223372036854775807" + "9" * 30 + "e-30": 2**63 - 1,
        "1e-999999999": 0,
        "1e-99999999999": 0,
        "0e99999999999": 0,
    } | dict.fromkeys(
        ["9223372036854775808", "1e19", "1e99999999999", "12x", "7\n", "", None]
    )
    expected |= dict.fromkeys(
        ["1e2147483647", "1 2", "1\t", "1_0", "1٧1", "9" * 100_000]
    )
    assert parse_texts(session, parse_whole, expected) == expected


def test_parse_double_accepts_only_finite_decimal_or_scientific_values(session):
    invalid = [
        "NaN",
        "Infinity",
        "inf",
        "1d",
        "2f",
        "0x1p3",
        "1,234.50",
        "1e400",
        "\t1",
        "",
        None,
    ]
    expected = {
        " 12.345 ": 12.345,
        "7E2": 700.0,
        "1.": 1.0,
        "1e300": 1e300,
    } | dict.fromkeys(invalid)
    assert parse_texts(session, parse_double, expected) == expected
    assert math.copysign(1, parse_texts(session, parse_double, ["-0"])["-0"]) == 1


def test_numeric_parsers_match_python_on_generated_inputs(session):
    rng = Random(0)

    def generate_digits() -> str:
        return "".join(rng.choices("0099123", k=rng.randrange(24)))

    texts = {
        "".join(chars) for size in range(6) for chars in product("-+.e09 ", repeat=size)
    }
    texts |= {
        f"-{generate_digits()}.{generate_digits()}e{rng.randint(-25, 25)}"
        for _ in range(3000)
    }
    integers = parse_texts(session, parse_whole, texts)
    doubles = parse_texts(session, parse_double, texts)

    for text in texts:
        if not NUMBER_PATTERN.fullmatch(text):
            assert (integers[text], doubles[text]) == (None, None), text
            continue
        truncated = int(Decimal(text))
        assert integers[text] == (
            truncated if -(2**63) <= truncated < 2**63 else None
        ), text
        assert doubles[text] == (
            float(text) if math.isfinite(float(text)) else None
        ), text


def test_dates_and_timestamps_are_validated_and_parsed_as_utc(session):
    invalid = [
        "2025-02-30",
        "03/14/2025",
        "2025-1-9",
        "2025",
        "0000-01-01",
        "2025-01-09 25:61:00",
    ]
    invalid += [
        "2025-01-09 23:59:60",
        "2025-01-09T10:00:00Z",
        "2025-01-09 10:00:00.1234567",
        "",
        None,
    ]
    timestamps = {
        " 2024-02-29 ": utc(2024, 2, 29),
        "2025-01-09T23:59:59.25": utc(2025, 1, 9, 23, 59, 59, 250_000),
        "2024-09-29 02:30:00": utc(2024, 9, 29, 2, 30),
        "1582-10-10": utc(1582, 10, 10),
        "9999-12-31 23:59:59.999999": utc(9999, 12, 31, 23, 59, 59, 999_999),
    } | dict.fromkeys(invalid)

    assert parse_texts(session, parse_timestamp, timestamps) == timestamps
    dates = {
        text: timestamp and timestamp.date() for text, timestamp in timestamps.items()
    }
    assert parse_texts(session, parse_date, timestamps) == dates


def test_parse_date_matches_python_on_date_like_strings(spark):
    def parse_iso_date(text: str) -> date | None:
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None

    suffixes = ["".join(chars) for chars in product("013- T", repeat=6)]
    expected = {
        text: parse_iso_date(text)
        for suffix in suffixes
        for text in (f"2025{suffix}", f"2-25{suffix}")
    }
    assert parse_texts(spark, parse_date, expected) == expected


def test_fallback_formats_are_tried_in_order(session):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy"]
    dates = {
        "01/06/2003": date(2003, 1, 6),
        "14/03/2025": date(2025, 3, 14),
        "2025-03-01": date(2025, 3, 1),
        "31/02/2025": None,
    }
    timestamps = {
        text: day and utc(day.year, day.month, day.day) for text, day in dates.items()
    }

    assert (
        parse_texts(session, lambda column: parse_date(column, formats), dates) == dates
    )
    assert (
        parse_texts(session, lambda column: parse_timestamp(column, formats), dates)
        == timestamps
    )
