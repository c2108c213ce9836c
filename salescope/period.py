"""Report periods and the column predicates that select them.

A period is a start and end month of one year. Reports compare the same
month-of-year range across several years, so predicates are written as one
half-open range per year: that form reaches the Parquet scan as pushed filters,
while ``year(col) = y`` would not.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def first_of_month(d: date) -> date:
    return date(d.year, d.month, 1)


def add_months(d: date, n: int) -> date:
    idx = d.year * 12 + (d.month - 1) + n
    return date(idx // 12, idx % 12 + 1, 1)


def ts_lit(value: date | datetime | str) -> Column:
    """A time-zone-free timestamp literal (strings cast to TIMESTAMP_NTZ need no zone)."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast(TimestampNTZType())


@dataclass(frozen=True)
class Period:
    """Start and end month (first days) of one calendar year."""

    start: date
    end: date

    def __post_init__(self):
        if self.start.day != 1 or self.end.day != 1:
            raise ValueError("period bounds must be first days of months")
        if self.start.year != self.end.year:
            raise ValueError("a period must lie within one calendar year")
        if self.start > self.end:
            raise ValueError("period start is after its end")

    @classmethod
    def from_mmyyyy(cls, start: str, end: str) -> "Period":
        return cls(date(int(start[2:]), int(start[:2]), 1), date(int(end[2:]), int(end[:2]), 1))

    @classmethod
    def year_to_date(cls, end: date) -> "Period":
        return cls(date(end.year, 1, 1), first_of_month(end))

    @classmethod
    def quarter_ending(cls, end: date) -> "Period":
        end = first_of_month(end)
        return cls(add_months(end, -2), end)

    @classmethod
    def month(cls, end: date) -> "Period":
        end = first_of_month(end)
        return cls(end, end)

    @property
    def year(self) -> int:
        return self.end.year

    @property
    def start_month(self) -> int:
        return self.start.month

    @property
    def end_month(self) -> int:
        return self.end.month

    @property
    def label(self) -> str:
        if self.end.month - self.start.month == 2:
            return f"Q{(self.end.month + 2) // 3}/{self.year}"
        return "YTD"

    def cutoff(self) -> datetime:
        """Midnight that starts the month after the end month (inclusive bound)."""
        nxt = add_months(self.end, 1)
        return datetime(nxt.year, nxt.month, 1)

    # -- predicates -----------------------------------------------------------------

    def months(self, year_col: str | Column, month_col: str | Column, years) -> Column:
        """Integer (year, month) columns inside the month range of any given year."""
        y = F.col(year_col) if isinstance(year_col, str) else year_col
        m = F.col(month_col) if isinstance(month_col, str) else month_col
        return y.isin(list(years)) & m.between(self.start.month, self.end.month)

    def timestamps(self, col: str | Column, years) -> Column:
        """Timestamp column inside the month range of any given year."""
        c = F.col(col) if isinstance(col, str) else col
        cond = None
        for y in sorted(set(years)):
            lo = date(y, self.start.month, 1)
            hi = add_months(date(y, self.end.month, 1), 1)
            part = (c >= ts_lit(lo)) & (c < ts_lit(hi))
            cond = part if cond is None else (cond | part)
        return cond

    def dates(self, col: str | Column, years) -> Column:
        """Date column inside the month range of any given year."""
        c = F.col(col) if isinstance(col, str) else col
        cond = None
        for y in sorted(set(years)):
            lo = date(y, self.start.month, 1)
            hi = add_months(date(y, self.end.month, 1), 1)
            part = (c >= F.lit(lo)) & (c < F.lit(hi))
            cond = part if cond is None else (cond | part)
        return cond


def in_year(col: str | Column, year: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(date(year, 1, 1))) & (c < ts_lit(date(year + 1, 1, 1)))


def created_by(col: str | Column, period: Period) -> Column:
    """Rows created up to and including midnight that starts the next month."""
    c = F.col(col) if isinstance(col, str) else col
    return c <= ts_lit(period.cutoff())
