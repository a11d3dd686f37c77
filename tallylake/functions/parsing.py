"""Parse numbers, dates and timestamps from text. Invalid input yields null and never fails a job.

Spark's own casts are both too lenient (``1d``, ``NaN`` and ``2025-1`` all pass) and too strict
(``1370.0`` is rejected as an integer), so values are validated with a regex before casting. Regex
matching costs several times as much as casting, so common values take a fast path that skips it.
Surrounding spaces are ignored. No result depends on ANSI mode or on the session time zone.

Each public function takes the name of a string column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallylake.functions.text import sql_name, sql_string

_PLAIN_NUMBER = sql_string(r"^ *[+-]?[0-9]++(\.[0-9]*+)? *\z")
_NUMBER = sql_string(r"^ *[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *\z")
_TWENTIETH_DIGIT = sql_string(r"^([^1-9eE]*+(?:[0-9]\.?){19})[0-9]")
_ISO_DATE = sql_string(
    r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)? *\z"
)


def is_number(column: str) -> Column:
    """Check whether the text is a decimal number of any size, with or without an exponent."""
    return expr(f"{sql_name(column)} RLIKE {_NUMBER}")


def parse_whole(column: str) -> Column:
    """Parse a bigint, truncating toward zero; return null on invalid input or 64-bit overflow.

    A double would corrupt ids above 2**53, so the value is truncated as a string. Forms such as
    ``1.25e3`` are parsed as decimals, with the twentieth digit zeroed so that ``0.999...`` does not
    round up to 1.
    """
    text = sql_name(column)
    magnitude = f"abs(try_cast({text} AS double))"
    integer_part = f"""CASE
        WHEN {_is_bare_number(text)} AND NOT contains({text}, '.') THEN {text}
        WHEN {text} RLIKE {_PLAIN_NUMBER} THEN substring_index({text}, '.', 1)
    END"""
    decimal = f"""try_cast(CASE
        WHEN {text} NOT RLIKE {_NUMBER} THEN NULL
        WHEN {magnitude} < 0.5 THEN '0'
        WHEN {magnitude} < 1e19 THEN regexp_replace({text}, {_TWENTIETH_DIGIT}, '$1' || '0')
    END AS decimal(38,19))"""
    return expr(
        f"coalesce(try_cast({integer_part} AS bigint), try_cast({decimal} AS bigint))"
    )


def parse_double(column: str) -> Column:
    """Parse a finite double, normalizing -0.0 to 0.0; return null on invalid input or overflow."""
    text = sql_name(column)
    # Modulo infinity leaves a finite number unchanged and turns an overflow into NaN.
    finite = f"nanvl(try_cast({text} AS double) % double('inf'), NULL)"
    return expr(
        f"CASE WHEN {_is_bare_number(text)} OR {text} RLIKE {_NUMBER} THEN {finite} + 0d END"
    )


def parse_date(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, dropping any time; fall back to ``formats`` in order."""
    text = sql_name(column)
    iso = f"CASE WHEN {_looks_iso(text)} THEN try_cast({text} AS date) END"
    fallbacks = [
        f"date(try_to_timestamp(trim({text}), {sql_string(fmt)}))" for fmt in formats
    ]
    return expr(f"coalesce({', '.join([iso, *fallbacks])})")


def parse_timestamp(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse a UTC timestamp by the rules of :func:`parse_date`. The time defaults to midnight."""
    text = sql_name(column)
    trimmed = f"trim({text})"
    utc_text = f"{trimmed} || if(length({trimmed}) = 10, 'T00:00:00Z', 'Z')"
    iso = f"CASE WHEN {_looks_iso(text)} THEN try_cast({utc_text} AS timestamp) END"
    fallbacks = [
        f"try_to_timestamp({trimmed} || ' Z', {sql_string(fmt + ' X')})"
        for fmt in formats
    ]
    return expr(f"coalesce({', '.join([iso, *fallbacks])})")


def _is_bare_number(text: str) -> str:
    """Build a SQL predicate for text that starts with 1 to 9 and ends in a digit.

    Such text has none of the padding, words, prefixes or suffixes that a cast would wrongly accept.
    """
    return f"({text} >= '1' AND {text} < ':' AND contains('0123456789', substr({text}, -1)))"


def _looks_iso(text: str) -> str:
    """Build a SQL predicate for ISO dates and timestamps. A cast rejects any false positives."""
    has_dashes = f"substr({text}, 5, 1) = '-' AND substr({text}, 8, 1) = '-'"
    is_plain_date = (
        f"octet_length({text}) = 10 AND {has_dashes} AND {_is_bare_number(text)}"
    )
    return f"({is_plain_date} OR {text} RLIKE {_ISO_DATE})"
