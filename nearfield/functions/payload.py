"""Message payload handling: UTF-8 decoding and comma-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utf8_text(value) -> Column:
    """A binary payload as text, or null when it is null or not valid UTF-8."""
    text = _c(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def split_fields(text) -> Column:
    """All comma-separated fields, keeping empty trailing fields."""
    return F.split(_c(text), ",", -1)


def field(fields, i: int) -> Column:
    """Zero-based field ``i``, null when the payload is shorter."""
    return F.get(_c(fields), i)


def unquote(text) -> Column:
    """Remove one pair of double quotes around the whole text, if present."""
    return F.regexp_replace(_c(text), r'(?s)^"(.*)"$', "$1")
