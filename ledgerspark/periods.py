"""Reporting periods and date filters for job runs."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs never read the system clock, so runs are reproducible. These defaults apply when no run date is given;
# the CLI passes the current date.
DEFAULT_RUN_DATE = date(2026, 5, 13)
DEFAULT_RUN_TIME = datetime.combine(DEFAULT_RUN_DATE, time.min)

# Default split point for jobs that load historical data in two runs.
DEFAULT_CUTOFF = datetime(2026, 4, 1)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the month containing ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range with inclusive bounds."""

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def between(cls, start: date | None, end: date | None) -> "Period | None":
        """Build a period from optional bounds, or return None if both are missing."""
        return cls(start or date.min, end or date.max) if start or end else None

    @classmethod
    def previous_months(cls, run_date: date, count: int = 3) -> "Period":
        """Return the ``count`` full calendar months before the month of ``run_date``."""
        return cls(
            month_start(run_date, -count), month_start(run_date) - timedelta(days=1)
        )

    @classmethod
    def previous_weeks(cls, run_date: date, count: int = 1) -> "Period":
        """Return the last ``count`` full weeks (Monday to Sunday) that ended before ``run_date``."""
        monday = run_date - timedelta(days=run_date.weekday())
        return cls(monday - timedelta(weeks=count), monday - timedelta(days=1))

    @classmethod
    def brand_week(cls, run_date: date) -> "Period":
        """Return the virtual-brand reporting period: the last full week plus the following Monday."""
        week = cls.previous_weeks(run_date)
        return cls(week.start, week.end + timedelta(days=1))

    def overridden(self, start: date | None, end: date | None) -> "Period":
        """Return a copy of this period with its bounds overridden by ``start`` and ``end``, where given."""
        return Period(start or self.start, end or self.end)

    def preceding(self, days: int) -> "Period":
        return Period(self.start - timedelta(days=days), self.start - timedelta(days=1))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def months(self) -> list[date]:
        """The first day of each calendar month that overlaps the period."""
        month_count = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        return [month_start(self.start, offset) for offset in range(month_count)]

    @property
    def folder(self) -> str:
        """The folder name for this period's reports."""
        return f"{self.start}_to_{self.end}"

    def covers(self, day: Column) -> Column:
        return day.between(self.start.isoformat(), self.end.isoformat())

    def overlaps_range(self) -> Column:
        """Return a predicate for rows whose ``range_start`` to ``range_end`` overlaps this period."""
        return (F.col("range_end") >= self.start.isoformat()) & (
            F.col("range_start") <= self.end.isoformat()
        )

    def as_range(self) -> dict[str, Column]:
        """Return the bounds as literal ``range_start`` and ``range_end`` columns."""
        return {
            "range_start": F.expr(f"DATE '{self.start}'"),
            "range_end": F.expr(f"DATE '{self.end}'"),
        }


@dataclass(frozen=True)
class Scope:
    """A run's input filter: all data, one exact ``download`` range, or the rows dated within ``days``.

    A scheduled run processes the downloads for its range in full, including any late-arriving lines. A run with
    explicit dates filters on each line's own date instead, regardless of which download contains it.
    """

    download: Period | None = None
    days: Period | None = None

    @classmethod
    def of(
        cls, start: date | None, end: date | None, scheduled_on: date | None = None
    ) -> "Scope":
        """Build a scope for the last full week's downloads if scheduled, otherwise for the optional date bounds."""
        if scheduled_on and (start or end):
            raise ValueError("a run is either scheduled or for chosen dates")
        return cls(
            scheduled_on and Period.previous_weeks(scheduled_on),
            Period.between(start, end),
        )

    def takes_range(self) -> Column:
        """Return a predicate for rows whose ``range_start`` to ``range_end`` is in scope."""
        if self.download:
            start_matches, end_matches = (
                F.col(name) == bound for name, bound in self.download.as_range().items()
            )
            return start_matches & end_matches
        return self.days.overlaps_range() if self.days else F.lit(True)

    def takes_day(self, day: Column) -> Column:
        return self.days.covers(day) if self.days else F.lit(True)
