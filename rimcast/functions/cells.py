"""Parse table cell text into typed values. Malformed text returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    get,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    try_to_date,
    when,
)

# Spark's built-in cast would also accept "1e3", "NaN" and "7d", which are invalid in a box score.
_NUMBER = r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z"
_YEAR = r"(?!0000)[0-9]{4}"
_SHORT_DATE = (
    rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([A-Za-z]{{3}} [0-9]{{1,2}}, {_YEAR})\z"
)
_LONG_DATE = rf"\A([A-Za-z]+ [0-9]{{1,2}}, {_YEAR})\z"
_LEADING_DATE = rf"\A({_YEAR}[0-9]{{4}})"

# Conversion factors from imperial to metric units.
CM_PER_FOOT = "30.48"
CM_PER_INCH = "2.54"
KG_PER_POUND = "0.453592"


def integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, such as "+7" or "00"."""
    return text.try_cast("int")


def number(text: Column) -> Column:
    """Parse an optionally signed decimal number, such as ".500", as a double."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def clock_minutes(text: Column) -> Column:
    """Parse time played into the game log's minutes.seconds format: "35:12" becomes 35.12."""
    return number(replace(text, lit(":"), lit(".")))


def real_minutes(mp: Column) -> Column:
    """Convert minutes.seconds to decimal minutes for averaging: 35.12 becomes 35.2."""
    seconds = mp % 1
    return mp - seconds + seconds * 100 / 60


def short_date(text: Column) -> Column:
    """A date such as "Tue, Oct 24, 2023". The weekday is not checked against the date."""
    return _parse_date(text, _SHORT_DATE, "MMM d, yyyy")


def long_date(text: Column) -> Column:
    """A date such as "December 5, 1999"."""
    return _parse_date(text, _LONG_DATE, "MMMM d, yyyy")


def leading_date(text: Column) -> Column:
    """Parse the yyyyMMdd date prefix of a game id."""
    return _parse_date(text, _LEADING_DATE, "yyyyMMdd")


def _parse_date(text: Column, pattern: str, fmt: str) -> Column:
    return when(text.rlike(pattern), try_to_date(regexp_extract(text, pattern, 1), fmt))


def first_integer(text: Column) -> Column:
    """Parse the first item of a comma-separated list as an integer: "30, 12" becomes 30."""
    return integer(substring_index(text, ",", 1))


def height_cm(text: Column) -> Column:
    """Convert feet and inches, such as "6-7", to whole centimetres.

    Uses decimal arithmetic because "6-3" is exactly 190.5, which must round half-even to 190.
    """
    feet_cm = integer(before_dash(text)) * _decimal_literal(CM_PER_FOOT)
    inches_cm = integer(after_dash(text)) * _decimal_literal(CM_PER_INCH)
    return bround(feet_cm + inches_cm).try_cast("int")


def weight_kg(text: Column) -> Column:
    """Convert pounds to whole kilograms using half-even rounding."""
    return bround(number(text) * _decimal_literal(KG_PER_POUND)).try_cast("int")


def _decimal_literal(factor: str) -> Column:
    return lit(factor).cast("decimal(8, 6)")


def before_dash(text: Column) -> Column:
    """Return the untrimmed text before the first dash, or all of it if there is no dash."""
    return substring_index(text, "-", 1)


def after_dash(text: Column) -> Column:
    """Return the untrimmed text after the first dash, or null if there is no dash."""
    return get(split(text, "-", 2), 1)
