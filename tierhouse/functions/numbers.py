"""Strict parsing of numeric strings.

A plain cast is too permissive: it accepts 'NaN', '1e3' and '7d'. These functions accept plain decimal
notation with optional surrounding spaces, and return null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.text import ColumnOrName, as_column

DIGITS = "[0-9]{1,18}"
INTEGER = f"-?{DIGITS}"
DECIMAL = f"{INTEGER}(?:[.]{DIGITS})?"
_EXACT_DECIMAL_TYPE = "decimal(36,18)"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``, ignoring leading and trailing spaces."""
    return as_column(text).rlike(rf"\A *{pattern} *\z")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(matches(text, pattern), as_column(text).try_cast(data_type))


def natural_number(text: ColumnOrName) -> Column:
    """Parse an unsigned integer as a bigint, so the IDs '031' and ' 31' both become 31."""
    return _cast_if_matches(text, DIGITS, "bigint")


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer with an optional minus sign as a bigint."""
    return _cast_if_matches(text, INTEGER, "bigint")


def real_number(text: ColumnOrName) -> Column:
    """Parse a number with an optional fractional part as a double."""
    return _cast_if_matches(text, DECIMAL, "double")


def exact_number(text: ColumnOrName) -> Column:
    """Parse like :func:`real_number`, but return a decimal to avoid rounding errors in sums and range checks."""
    return _cast_if_matches(text, DECIMAL, _EXACT_DECIMAL_TYPE)


def number_between(
    text: ColumnOrName, low: int, high: int, data_type: str = "double"
) -> Column:
    """Parse a number, returning null outside the inclusive range ``low`` to ``high``. The comparison is exact."""
    text = as_column(text)
    return F.when(exact_number(text).between(low, high), text.try_cast(data_type))
