"""Parsing of delivered text into typed values, as native Spark expressions.

All functions return Columns; none uses a Python UDF, so they stay inside
whole-stage code generation.  Regular expressions use ``\\A`` and ``\\z`` so a
trailing line break never passes as a match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PREFIX_LEN = 6
_DIGITS = r"\A[0-9]+\z"
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DECIMAL_COMMA = r"\A-?[0-9]+([,.][0-9]+)?\z"
_DATETIME = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def key_digits(supply_id) -> Column:
    """The text after the first six characters of a supply id."""
    return F.substring(_c(supply_id), KEY_PREFIX_LEN + 1, 1 << 30)


def supply_key(supply_id) -> Column:
    """Integer supply key: the digits after six characters, or null if not valid.

    The prefix is not checked; the rest must be ASCII digits (leading zeros
    allowed) that fit a signed 64-bit integer.
    """
    rest = key_digits(supply_id)
    return F.when(rest.rlike(_DIGITS), rest.try_cast("long"))


def valid_supply_key(supply_id) -> Column:
    """``supply_key`` of an id known to be valid; the pattern is not matched again."""
    return key_digits(supply_id).try_cast("long")


def blank_to_null(col) -> Column:
    """Empty text becomes null; any other text, spaces included, is kept."""
    c = _c(col)
    return F.when(c != "", c)


def is_missing(col) -> Column:
    """True for null or the empty string."""
    c = _c(col)
    return c.isNull() | (c == "")


def _decimal_point(col) -> Column:
    return F.replace(_c(col), F.lit(","), F.lit("."))


def decimal_comma(col) -> Column:
    """Number written with a decimal comma (``0,125``); null when missing or malformed."""
    norm = _decimal_point(col)
    return F.when(norm.rlike(_NUMBER), norm.try_cast("double"))


def valid_decimal_comma(col) -> Column:
    """``decimal_comma`` of text known to be missing or such a number; the pattern is not matched again."""
    return _decimal_point(col).try_cast("double")


def decimal_comma_malformed(col) -> Column:
    """True when text is present but is not a decimal-comma number."""
    return ~is_missing(col) & ~F.coalesce(_c(col).rlike(_DECIMAL_COMMA), F.lit(False))


def plain_number(col) -> Column:
    """Number written with a decimal point; null when not a plain number."""
    c = _c(col)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def period_year(meas_ym) -> Column:
    return F.substring(_c(meas_ym), 1, 4).try_cast("int")


def period_month(meas_ym) -> Column:
    return F.substring(_c(meas_ym), 5, 2).try_cast("int")


def to_int(col) -> Column:
    return _c(col).try_cast("int")


def parse_timestamp(col) -> Column:
    """Day-first ``d/m/yyyy H:m:s`` text to TIMESTAMP_NTZ; null if malformed or impossible."""
    c = _c(col)
    part = [F.regexp_extract(c, _DATETIME, i).try_cast("int") for i in range(1, 7)]
    d, m, y, hh, mi, ss = part
    ok = c.rlike(_DATETIME) & (ss < 60)
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, hh, mi, ss))


def parse_date_prefix(col) -> Column:
    """Date from the text before the first space, read day-first ``d/m/yyyy``."""
    head = F.substring_index(_c(col), " ", 1)
    part = [F.regexp_extract(head, _DATE, i).try_cast("int") for i in range(1, 4)]
    d, m, y = part
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(head.rlike(_DATE), ts.cast("date"))
