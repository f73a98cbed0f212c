"""Strict parsers for raw text. Each returns a typed value, or null if the format is invalid.

Spark's casts are lenient: they accept '2025-2-3' as a date and round 1.005 to two decimal
places. Each parser therefore validates the format first and leaves range checks to `try_cast`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.functions.clock import get_business_timezone
from tillmart.functions.money import AMOUNT_TYPE

# Number, date and timestamp formats used by the feeds.
_INTEGER_PATTERN = r"-?\d+"
_AMOUNT_PATTERN = r"-?\d+(\.\d\d?0*)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_OFFSET_TIMESTAMP_PATTERN = _LOCAL_TIMESTAMP_PATTERN + r" [+-]\d{4}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_integer(text: Column) -> Column:
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("int")


def parse_amount(text: Column) -> Column:
    """Parse an amount that fits two decimal places without rounding."""
    return _null_unless_matches(text, _AMOUNT_PATTERN).try_cast(AMOUNT_TYPE)


def parse_json_amount(number: Column) -> Column:
    """Like `parse_amount`, but for the text of a JSON number, which may have an exponent."""
    digits = F.regexp_replace(number, r"[eE].*|\D", "")
    significant_digits = F.rtrim(digits, F.lit("0"))
    exponent = F.zeroifnull(F.regexp_extract(number, "[eE](.*)", 1).try_cast("double"))
    fraction = F.regexp_extract(number, r"\.(\d+)", 1)
    scale = (
        F.length(fraction)
        - (F.length(digits) - F.length(significant_digits))
        - exponent
    )
    amount = F.when(significant_digits == "", "0").when(scale.between(-16, 2), number)
    return F.when(number.rlike(r"\A[-\d]"), amount).try_cast(AMOUNT_TYPE)


def parse_date(text: Column) -> Column:
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_offset_time(text: Column) -> Column:
    """The instant of a text like '2025-02-03 21:40:05 +0700'."""
    return _null_unless_matches(text, _OFFSET_TIMESTAMP_PATTERN).try_cast(
        "timestamp_ltz"
    )


def parse_local_time(text: Column) -> Column:
    """The instant of a text like '2025-02-03 21:40:05', read on the shop's clock."""
    text_with_zone = F.concat(
        _null_unless_matches(text, _LOCAL_TIMESTAMP_PATTERN),
        F.lit(f" {get_business_timezone()}"),
    )
    return text_with_zone.try_cast("timestamp_ltz")
