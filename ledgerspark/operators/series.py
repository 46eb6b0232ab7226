"""Per-key time series operators: date filtering, gap filling and even allocation of totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import zero_if_null, truncated_quotient
from ledgerspark.operators.columns import union_by_name
from ledgerspark.periods import Period


def filter_date_range(
    df: DataFrame, day: Column, start: date | None, end: date | None
) -> DataFrame:
    """Keep rows whose ``day`` is non-null and within the optional, inclusive bounds."""
    period = Period.between(start, end)
    return df.filter(period.covers(day) if period else day.isNotNull())


def days_in_range() -> Column:
    return F.datediff("range_end", "range_start") + 1


def explode_days(ranges: DataFrame) -> DataFrame:
    """Explode into one row per ``day`` from ``range_start`` to ``range_end``, dropping reversed ranges."""
    valid_ranges = ranges.filter("range_start <= range_end")
    return valid_ranges.withColumn(
        "day", F.explode(F.sequence("range_start", "range_end"))
    )


def explode_periods(df: DataFrame, grain: str, start: date, end: date) -> DataFrame:
    """Explode into one row per ``day`` or ``month`` from ``start`` to ``end``, in a column named after ``grain``."""
    periods = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL 1 {grain}"))
    return df.withColumn(grain, F.explode(periods))


def sum_over_calendar(
    facts: DataFrame, calendar: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures in ``facts`` for each row of ``calendar``, filling gaps with 0.

    Every fact must match a calendar row. The calendar is unioned into the aggregation to fill gaps without a join.
    """
    totals = [zero_if_null(F.sum(measure)).alias(measure) for measure in measures]
    return union_by_name([facts, calendar]).groupBy(*calendar.columns).agg(*totals)


def allocate_evenly_by_day(total_col: str) -> Column:
    """Split an integer total over its date range into ``(day, value)`` structs. The earliest days get the remainder."""
    n_days = days_in_range()

    def allocate_day(day: Column, index: Column) -> Column:
        value = truncated_quotient(total_col, n_days) + (
            index < F.col(total_col) % n_days
        ).cast("int")
        return F.struct(day.alias("day"), value.alias("value"))

    return F.when(
        n_days > 0, F.transform(F.sequence("range_start", "range_end"), allocate_day)
    )
