"""Streaming aggregations of GoFood booking events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.times import JAKARTA_UTC_OFFSET_HOURS, local_day
from ledgerspark.sinks.tables import StoredTable, month_partition
from ledgerspark.sources.bookings import (
    COUNT_COLUMNS,
    booking_counts,
    filter_valid_bookings,
)
from ledgerspark.sources.tables import stream_table
from ledgerspark.streaming.runner import for_each_batch
from ledgerspark.workspace import resolve_output_folder

_WINDOW_HOURS = {"day": 24, "week": 7 * 24}

# Windows are aligned to the Unix epoch, a Thursday. A four-day offset starts them on Monday.
_MONDAY_OFFSET_HOURS = 4 * 24


def count_bookings_by_period(
    bookings: DataFrame, grain: str, lateness: str | None = None
) -> DataFrame:
    """Count bookings per store and Jakarta ``day`` or ``week`` (starting Monday). ``grain`` names the period column.

    Accepts batch or streaming input. A ``lateness`` such as ``14 days`` sets a watermark, so a stream evicts older
    windows and drops their late events. Otherwise it counts every event and keeps one small state row per store
    and period.
    """
    hours = _WINDOW_HOURS[grain]
    events = (
        filter_valid_bookings(bookings)
        .filter("day IS NOT NULL")
        .withColumn("instant", F.timestamp_millis("time_ms"))
    )
    if lateness:
        events = events.withWatermark("instant", lateness)
    window = F.window(
        "instant",
        f"{hours} hours",
        startTime=f"{(_MONDAY_OFFSET_HOURS - JAKARTA_UTC_OFFSET_HOURS) % hours} hours",
    )
    counts = events.groupBy("store_id", window).agg(*booking_counts())
    return counts.select(
        "store_id",
        local_day(F.unix_millis("window.start")).alias(grain),
        *COUNT_COLUMNS,
    )


def stream_daily_store_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert daily booking, completion and cancellation counts per store into ``orders_per_day``."""
    return _stream_counts_to_table(
        spark, data_dir, "day", lateness, files_per_batch, output
    )


def stream_store_week_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert weekly booking, completion and cancellation counts per store into ``orders_per_week``."""
    return _stream_counts_to_table(
        spark, data_dir, "week", lateness, files_per_batch, output
    )


def _stream_counts_to_table(
    spark: SparkSession,
    data_dir: str,
    grain: str,
    lateness: str | None,
    files_per_batch: int | None,
    output: str | None,
) -> DataFrame:
    root = resolve_output_folder(spark, output)
    table_name = f"orders_per_{grain}"
    table = StoredTable(
        spark, f"{root}/{table_name}", month_partition(grain), follows_key=True
    )
    counts = count_bookings_by_period(
        stream_table(spark, data_dir, "gofood_bookings", files_per_batch),
        grain,
        lateness,
    )
    # Each micro-batch holds the full updated totals for the changed periods, so the upsert is idempotent.
    for_each_batch(
        counts,
        lambda batch: table.merge(batch, ["store_id", grain]),
        f"{root}/progress/{table_name}",
        table,
        "update",
    )
    return table.read()
