"""Filtering and classification of GoFood booking events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import is_filled
from ledgerspark.functions.times import MS_PER_DAY, epoch_millis, local_day
from ledgerspark.periods import Period

# Reason codes for cancellations attributed to the merchant.
MERCHANT_CANCEL_REASONS = (
    "PORTAL_MERCHANT_OUT_OF_STOCK",
    "PORTAL_MERCHANT_CLOSED",
    "PORTAL_MERCHANT_WRONG_PRICE",
    "CCU_PORTAL_MERCHANT_OUT_OF_STOCK",
    "CCU_PORTAL_MERCHANT_CLOSED",
    "CCU_PORTAL_MERCHANT_WRONG_PRICE",
    "DCU_PORTAL_MERCHANT_OUT_OF_STOCK",
    "DCU_PORTAL_MERCHANT_CLOSED",
    "DCU_PORTAL_MERCHANT_WRONG_PRICE",
    "MCU_PORTAL_MERCHANT_OUT_OF_STOCK",
    "MCU_PORTAL_MERCHANT_CLOSED",
    "MCU_PORTAL_MERCHANT_WRONG_PRICE",
    "PORTAL_MERCHANT_UNCONTACTABLE",
    "CCU_PORTAL_MERCHANT_UNCONTACTABLE",
    "DCU_PORTAL_MERCHANT_UNCONTACTABLE",
    "HIGH_DEMAND",
    "MERCHANT_HIGH_DEMAND",
    "CUSTOMER_OUT_OF_STOCK",
    "DRIVER_OUT_OF_STOCK",
    "ITEMS_OUT_OF_STOCK",
    "MERCHANT_ITEMS_OUT_OF_STOCK",
    "RESTAURANT_CLOSED",
    "MERCHANT_RESTAURANT_CLOSED",
    "MERCHANT_ACCEPTANCE_TIMEOUT",
    "MERCHANT_OTHERS",
    "CUSTOMER_STORE_IS_CLOSED",
    "DRIVER_RESTAURANT_MART_CLOSED",
)

COUNT_COLUMNS = ("bookings", "completed", "merchant_cancelled")


def filter_valid_bookings(
    bookings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Keep bookings with a timestamp, a store and an ID that doesn't start with ``FP``, and add ``day``.

    The period filter uses the raw epoch column so that it can be pushed down to the scan.
    """
    is_valid = (
        F.isnotnull("time_ms")
        & is_filled("store_id")
        & ~F.col("booking_id").startswith("FP")
    )
    if period:
        end_ms = epoch_millis(F.lit(period.end)) + (MS_PER_DAY - 1)
        is_valid &= F.col("time_ms").between(epoch_millis(F.lit(period.start)), end_ms)
    return bookings.filter(is_valid).withColumn("day", local_day("time_ms"))


def is_completed() -> Column:
    return F.col("detail.status") == "COMPLETED"


def is_accepted() -> Column:
    return F.isnotnull("detail.restaurant_accepted_timestamp")


def is_merchant_cancelled() -> Column:
    return F.col("detail.cancel_reason_code").isin(*MERCHANT_CANCEL_REASONS)


def booking_counts() -> list[Column]:
    """Return the aggregate expressions for ``COUNT_COLUMNS``."""
    counts = (
        F.count("*"),
        F.count_if(is_completed()),
        F.count_if(is_merchant_cancelled()),
    )
    return [count.alias(name) for name, count in zip(COUNT_COLUMNS, counts)]
