"""Parse and format calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.evaluation import constant_array
from tierhouse.functions.numbers import matches
from tierhouse.functions.text import ColumnOrName, as_column, folded

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def date_from_parts(
    month: ColumnOrName, day: ColumnOrName, year: ColumnOrName
) -> Column:
    """Build a date from a full English month name, a 1-2 digit day and a four-digit year.

    Return null for any other input. Invalid dates, such as 30 February, never roll over.
    """
    month_no = F.array_position(constant_array(MONTH_NAMES, "string"), folded(month))
    date_str = F.concat(
        F.trim(year), F.lit("-"), month_no.cast("string"), F.lit("-"), F.trim(day)
    )
    return F.when(
        matches(day, "[0-9]{1,2}") & matches(year, "[1-9][0-9]{3}"),
        date_str.try_cast("date"),
    )


def year_month(column: ColumnOrName) -> Column:
    """Format a date or timestamp as 'YYYY-MM'."""
    return F.substring_index(as_column(column).cast("date").cast("string"), "-", 2)
