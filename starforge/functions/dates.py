"""Calendar expressions: date parts, fiscal periods and day flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paydays of the month (the 15th and the month-end days).
PAYDAYS = (15, 28, 29, 30, 31)
# Weekend as ISO weekdays; Friday counts, matching the business calendar in use.
WEEKEND = (5, 6, 7)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(d) -> Column:
    """ISO weekday, Monday = 1 ... Sunday = 7."""
    return F.weekday(_col(d)) + F.lit(1)


def date_key(d) -> Column:
    """The yyyyMMdd integer key of a date."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def fiscal_shift(d, start_month: int = 7) -> Column:
    """Shift a date so that the fiscal year's first month becomes January.

    The fiscal year is named for the calendar year in which it starts.
    """
    return F.add_months(_col(d), -(start_month - 1))


def fiscal_year(d, start_month: int = 7) -> Column:
    return F.year(fiscal_shift(d, start_month))


def fiscal_month(d, start_month: int = 7) -> Column:
    return F.month(fiscal_shift(d, start_month))


def fiscal_quarter(d, start_month: int = 7) -> Column:
    return F.floor((fiscal_month(d, start_month) + 2) / 3)


def is_weekend(d, weekend: Sequence[int] = WEEKEND) -> Column:
    return iso_weekday(d).isin(*weekend)


def is_payday(d, paydays: Sequence[int] = PAYDAYS) -> Column:
    return F.dayofmonth(_col(d)).isin(*paydays)


def tenure_years(start, as_of: str) -> Column:
    """Whole years of 365 days from ``start`` to ``as_of``; null without a start."""
    return F.floor(F.datediff(F.to_date(F.lit(as_of)), _col(start)) / 365).cast("int")


def delay_micros(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (works for timestamps with or without zone)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
