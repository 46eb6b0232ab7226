"""Reshape monthly sales and orders into wide format.

The input is always one row per key and ``month`` with ``sales`` and ``orders``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import zero_if_null

MEASURES = ("sales", "orders")


def month_columns(n_months: int) -> list[str]:
    """Return the pivoted column names: ``sales_1``, ``orders_1``, ``sales_2`` and so on."""
    return [
        f"{measure}_{number}"
        for number in range(1, n_months + 1)
        for measure in MEASURES
    ]


def pivot_months(monthly: DataFrame, key: str, months: Sequence[date]) -> DataFrame:
    """Pivot to one row per key, with a zero-filled column pair for each of ``months`` and total ``sales`` and ``orders``."""
    month_aggs = [
        F.expr(
            f"coalesce(sum({measure}) FILTER (WHERE month = DATE '{month}'), 0) AS {measure}_{number}"
        )
        for number, month in enumerate(months, start=1)
        for measure in MEASURES
    ]
    return monthly.groupBy(key).agg(
        *month_aggs,
        *(zero_if_null(F.sum(measure)).alias(measure) for measure in MEASURES),
    )


def collect_monthly_arrays(monthly: DataFrame, key: str) -> DataFrame:
    """Collect each key's rows into ``months``, ``sales`` and ``orders`` arrays in month order, without filling gaps."""
    history = F.sort_array(F.collect_list(F.struct("month", *MEASURES))).alias(
        "history"
    )
    history_df = monthly.groupBy(key).agg(history)
    return history_df.selectExpr(
        key, "history.month AS months", "history.sales", "history.orders"
    )


def flatten_monthly_arrays(n_months: int, absent: int | None = None) -> list[Column]:
    """Flatten the arrays from :func:`collect_monthly_arrays` into sales columns followed by order columns."""
    return [
        F.coalesce(F.get(measure, index), F.lit(absent)).alias(f"{measure}_{index + 1}")
        for measure in MEASURES
        for index in range(n_months)
    ]
