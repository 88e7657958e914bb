"""Calendar windows: previous calendar month, trailing sums, month-to-month trends.

Windows order by a month number (months since year 0) and use *range*
frames, so "the previous month" is the previous calendar month, never
the previous row: a gap leaves the value NULL instead of reaching back
over it.  The windows partition by an area or a district, so each
partition holds at most one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketscope.functions.months import month_number
from basketscope.operators.ranking import COMPARE_DECIMALS, rounded


def calendar_window(group: Sequence[str], start: int, end: int, month_col: str = "month"):
    """A window over months ``start``..``end`` relative to the current one."""
    return Window.partitionBy(*group).orderBy(month_number(month_col)).rangeBetween(start, end)


def previous_month_value(value: str, group: Sequence[str], month_col: str = "month", months: int = 1) -> Column:
    """The value ``months`` calendar months earlier in the same group, or NULL."""
    return F.first(F.col(value)).over(calendar_window(group, -months, -months, month_col))


def direction(delta: Column) -> Column:
    """'increase', 'decrease' or 'flat' by the sign of ``delta``; NULL stays NULL."""
    return (
        F.when(delta > 0, F.lit("increase"))
        .when(delta < 0, F.lit("decrease"))
        .when(delta == 0, F.lit("flat"))
    )


def with_month_trend(df: DataFrame, group: Sequence[str], total: str = "total_weight") -> DataFrame:
    """Add ``delta`` against the previous calendar month's total and its ``direction``.

    Both totals are rounded to six decimals first, so equal totals are
    'flat' whatever the summation order.
    """
    prev = previous_month_value(total, group)
    delta = rounded(total, COMPARE_DECIMALS) - rounded(prev, COMPARE_DECIMALS)
    return df.withColumn("delta", delta).withColumn("direction", direction(F.col("delta")))
