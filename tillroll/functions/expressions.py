"""Column expressions used across operators.

All time expressions work on ``timestamp_ntz`` values and never pass through
the session time zone, so results are the same in every zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,3)"

# English day names, Monday first, indexed by ``weekday()`` (Monday = 0).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (rounded down, end >= start).

    This counts elapsed time, not midnights: 23:30 to 00:10 the next day is 0.
    """
    return F.extract(F.lit("DAY"), col(end) - col(start)).cast("bigint")


def month_label(ts: str | Column) -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.format_string("%04d-%02d", F.year(col(ts)), F.month(col(ts)))


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(F.to_date(col(ts))).cast("int")


def weekday_name(weekday: str | Column) -> Column:
    """Full English day name ('Monday') of a Monday = 0 weekday number."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, col(weekday) + 1)


def day_name(ts: str | Column) -> Column:
    """Full English day name ('Monday') of a date or timestamp."""
    return weekday_name(weekday_monday0(ts))


def starts_with_prefix(c: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test that is false (not null) for a null value."""
    return F.coalesce(col(c).startswith(prefix), F.lit(False))


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum, independent of partitioning and row order."""
    return F.sum(col(c)).cast(MONEY)


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")
