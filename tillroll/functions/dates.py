"""Calendar periods and the date buckets that reports are grouped by."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofweek, expr, trunc, weekofyear

from tillroll.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def through(cls, first: str, last: str) -> Period:
        """Create a period from ``first`` to ``last``, inclusive."""
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @classmethod
    def until(cls, first: str, stop: str) -> Period:
        """Create a period from ``first`` (inclusive) to ``stop`` (exclusive)."""
        return cls(
            date.fromisoformat(first), date.fromisoformat(stop) - timedelta(days=1)
        )

    @classmethod
    def before(cls, stop: date, days: int) -> Period:
        """Create a period of ``days`` days ending the day before ``stop``."""
        return cls(stop - timedelta(days=days), stop - timedelta(days=1))

    @classmethod
    def starting(cls, first: date, days: int) -> Period:
        """Create a period of ``days`` days starting on ``first``."""
        return cls(first, first + timedelta(days=days - 1))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def day_after(self) -> date:
        return self.last + timedelta(days=1)

    def dates(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.days)]

    def iso_weeks(self) -> list[int]:
        """Return the ISO week numbers that the period overlaps, in calendar order."""
        return list(dict.fromkeys(day.isocalendar().week for day in self.dates()))

    def whole_weeks(self) -> Period:
        """Return the period expanded to start on a Monday and end on a Sunday."""
        return Period(
            self.first - timedelta(days=self.first.weekday()),
            self.last + timedelta(days=6 - self.last.weekday()),
        )

    def month_starts(self) -> list[date]:
        """Return the first day of each month that the period overlaps."""
        return sorted({day.replace(day=1) for day in self.dates()})

    def whole_months(self) -> Period:
        """Return the period expanded to full calendar months."""
        return Period(
            self.first.replace(day=1), shift_month(self.last, 1) - timedelta(days=1)
        )

    def holds(self, day: ColumnOrName = "txn_date") -> Column:
        """Check whether ``day`` is in the period. Supports predicate pushdown on a plain column."""
        return as_column(day).between(self.first, self.last)


def shift_month(day: date, months: int) -> date:
    """Add ``months`` months to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def iso_week(day: ColumnOrName = "txn_date") -> Column:
    """Return the ISO week number (1 to 53). Use ``week_start`` for data that spans years."""
    return weekofyear(day).alias("week")


def date_isin(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in ``dates``, using literals to allow predicate pushdown."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({literals})" if literals else "false")


def week_start(day: ColumnOrName = "txn_date") -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week").alias("week_start")


def calendar_month(day: ColumnOrName = "txn_date") -> Column:
    """Return the month number (1 to 12). Use ``month_start`` for data that spans years."""
    return F.month(day).alias("month")


def month_start(day: ColumnOrName = "txn_date") -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month").alias("month")


def month_index(day: ColumnOrName = "txn_date") -> Column:
    """Return a month index that increases by one each month, including across year boundaries."""
    return F.year(day) * 12 + F.month(day)


def day_of_week(day: ColumnOrName = "txn_date") -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(day).alias("weekday")
