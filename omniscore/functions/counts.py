"""Parsing of the text counts stored in catalog documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, anchored at both ends of the text
# (``\z`` so that a trailing newline does not pass).
CLEAN_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A decimal number, with an exponent or not; spaces around it do no harm.
DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clean_count(c: Column | str) -> Column:
    """True when the text is a sign and ASCII digits that fit a 32-bit integer.

    Null for a null input, false for ``'12.0'``, ``' 3'``, ``'abc'``, ``''`` or
    ``'4000000000'``.
    """
    c = _col(c)
    return c.rlike(CLEAN_INT_PATTERN) & c.try_cast("int").isNotNull()


def clean_count(c: Column | str) -> Column:
    """Lenient integer count: the value of a clean integer text, else 0.

    Null, malformed text and values outside the 32-bit range all count as 0. A plain
    cast would accept padded text such as ``' 3'``, hence the pattern check first.
    """
    c = _col(c)
    return F.coalesce(F.when(c.rlike(CLEAN_INT_PATTERN), c.try_cast("int")), F.lit(0))


def strict_double(c: Column | str) -> Column:
    """Numeric text as a double; null stays null and ``'NaN'`` gives NaN.

    Download and search counts are always numeric text, so this is a plain cast: with
    ANSI mode on, malformed text fails the job instead of scoring silently.
    """
    return _col(c).cast("double")


def lenient_double(c: Column | str) -> Column:
    """Text as a double when it reads as a number, else null (``'NA'``, ``''``, ``'-'``)."""
    return _col(c).try_cast("double")


def decimal_number(c: Column | str) -> Column:
    """Text written as a decimal number as a double, else null.

    Unlike a cast this refuses ``NaN``, ``Infinity`` and type suffixes (``12d``), so one odd
    value cannot spoil a total.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def last_element(a: Column | str) -> Column:
    """Last element of an array; null for a null or empty array."""
    return F.try_element_at(_col(a), F.lit(-1))
