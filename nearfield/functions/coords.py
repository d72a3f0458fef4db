"""Parsing of coordinate and number text, as column expressions.

One rule is used for every coordinate the service reads (message payloads,
CSV lines, the airport table and its change topic): trim ASCII space, tab,
CR and LF; accept plain decimal syntax only (optional sign, digits with an
optional fraction or a bare fraction, optional exponent); require a finite
value inside the coordinate's range.  Words, ``NaN``, ``Infinity``, degree
notation, decimal commas and full-width digits are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of number text.
NUMBER_TRIM = " \t\r\n"
# Accepted number syntax: sign, digits[.digits] or .digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A reported accuracy: its name, then a number of that syntax.
ACCURACY_PATTERN = "^acc=" + DECIMAL_PATTERN[1:]
# Valid coordinate ranges in decimal degrees.
LAT_LIMIT = 90.0
LNG_LIMIT = 180.0
# Text that counts as blank: empty or only white space.
BLANK_PATTERN = r"^\s*$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trimmed(text) -> Column:
    """Text with ASCII white space removed from both ends."""
    return F.trim(_c(text), F.lit(NUMBER_TRIM))


def is_decimal(text) -> Column:
    """True when the trimmed text has decimal syntax; null for null text."""
    return trimmed(text).rlike(DECIMAL_PATTERN)


def parse_number(text) -> Column:
    """The value of decimal text, or null (no range check; may be ±inf on
    overflow)."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_finite(text) -> Column:
    """The value of decimal text when finite, else null."""
    v = parse_number(text)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_degrees(text, limit: float) -> Column:
    """A coordinate in ``[-limit, limit]`` parsed from text, else null."""
    v = parse_number(text)
    return F.when(F.abs(v) <= F.lit(limit), v)


def parse_lat(text) -> Column:
    return parse_degrees(text, LAT_LIMIT)


def parse_lng(text) -> Column:
    return parse_degrees(text, LNG_LIMIT)


def is_blank(text) -> Column:
    """True for null, empty or white-space-only text."""
    t = _c(text)
    return t.isNull() | t.rlike(BLANK_PATTERN)


def parse_accuracy(text) -> Column:
    """Metres from text such as ``acc=12.5``, or null; the number follows the sign directly."""
    t = trimmed(text)
    metres = F.when(t.rlike(ACCURACY_PATTERN), F.substring(t, F.lit(5), F.length(t)).try_cast("double"))
    return F.when((metres >= 0) & (metres < F.lit(float("inf"))), metres)
