"""Column expressions for parsing ``YYYYMM`` values and computing month differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months outside these years are treated as data entry errors. The range also caps a client's history
# at 2,400 rows, which keeps per-client windows bounded however often a client appears in the feeds.
FIRST_YEAR = 1900
LAST_YEAR = 2099


def is_yearmonth(yearmonth: Column) -> Column:
    """Check whether a number is a valid ``YYYYMM`` month. Return false for null."""
    in_range = yearmonth.between(FIRST_YEAR * 100 + 1, LAST_YEAR * 100 + 12)
    return yearmonth.isNotNull() & in_range & (yearmonth % 100).between(1, 12)


def month_start(yearmonth: Column) -> Column:
    """Return the first day of the month ``YYYYMM``, or null if the month is invalid."""
    first_day = F.make_date(
        (yearmonth / 100).cast("int"), (yearmonth % 100).cast("int"), F.lit(1)
    )
    return F.when(is_yearmonth(yearmonth), first_day)


def months_diff(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return F.months_between(end, start, roundOff=False).cast("int")
