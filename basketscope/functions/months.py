"""Calendar helpers: analysis periods, month numbers and month names.

An analysis period is a start month and the calendar months after it,
running into the next year after December.  Periods are applied as a
half-open date range on the ``month`` column, which Spark pushes down
to the Parquet scan as a pair of range filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January to December, as used in the
# supplier's file names and in report labels.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Months are indexed from this epoch when a numeric month axis is needed
# (trend slopes); January 2021 is 0.
TREND_EPOCH = dt.date(2021, 1, 1)


def validate_start_month(start_month: int) -> int:
    """Accept a month number 1 to 12; anything else is a ValueError."""
    if isinstance(start_month, bool) or not isinstance(start_month, int):
        raise ValueError(f"start month must be an integer from 1 to 12, got {start_month!r}")
    if not 1 <= start_month <= 12:
        raise ValueError(f"start month must be from 1 to 12, got {start_month}")
    return start_month


def add_months(day: dt.date, n: int) -> dt.date:
    """First day of the month n months after the month of ``day``."""
    k = day.year * 12 + (day.month - 1) + n
    return dt.date(k // 12, k % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    """A run of ``length`` consecutive calendar months from ``start``."""

    start: dt.date
    length: int = 3

    @property
    def end(self) -> dt.date:
        """First month after the period (exclusive bound)."""
        return add_months(self.start, self.length)

    @property
    def months(self) -> list[dt.date]:
        return [add_months(self.start, i) for i in range(self.length)]

    def contains(self, col: Column | str = "month") -> Column:
        """Half-open range test, pushed down to Parquet as two filters."""
        c = F.col(col) if isinstance(col, str) else col
        return (c >= F.lit(self.start)) & (c < F.lit(self.end))

    def index(self, col: Column | str = "month") -> Column:
        """1-based position of a month in the period."""
        c = F.col(col) if isinstance(col, str) else col
        return (F.months_between(c, F.lit(self.start)).cast("int") + 1).cast("int")


def period(year: int = 2022, start_month: int = 1, length: int = 3) -> Period:
    """The period of ``length`` months starting at ``start_month``/``year``."""
    validate_start_month(start_month)
    if length < 1:
        raise ValueError("a period needs at least one month")
    return Period(dt.date(year, start_month, 1), length)


def parse_month(value: str | dt.date) -> dt.date:
    """'2022-01' or a date to the first day of that month."""
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, 1)
    year, month = str(value)[:7].split("-")
    return dt.date(int(year), validate_start_month(int(month)), 1)


def month_number(col: Column | str = "month") -> Column:
    """Months since year 0, so that consecutive months differ by 1.

    Used as the ordering of calendar windows: a range frame over this
    number bridges no gaps and counts missing months as missing.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def months_since(epoch: dt.date, col: Column | str = "month") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return month_number(c) - (epoch.year * 12 + epoch.month - 1)


def month_name(col: Column | str = "month") -> Column:
    """English three-letter name of a date's month."""
    c = F.col(col) if isinstance(col, str) else col
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(c))


def month_from_name(col: Column | str) -> Column:
    """Month number 1 to 12 of a three-letter name, NULL when unknown."""
    c = F.col(col) if isinstance(col, str) else col
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    pos = F.array_position(names, F.initcap(c))
    return F.when(pos > 0, pos.cast("int"))


def plain_number(col: Column | str, decimals: int = 2) -> Column:
    """A number rounded to ``decimals`` places, without trailing zeros.

    9.50 is written '9.5' and 3018.00 '3018'.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.format_string(f"%.{decimals}f", F.round(c, decimals))
    if decimals <= 0:
        return text
    no_zeros = F.regexp_replace(text, "0+$", "")
    return F.regexp_replace(no_zeros, r"\.$", "")
