"""GoFood store performance reports, built from ingested analytics responses or raw booking events.

Every report is gap-filled: a day or month with no activity is zero-filled and included in the averages. Jobs that
read responses write the unusable ones to ``gofood/failed_responses``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import (
    zero_if_null,
    rounded_quotient,
    truncated_quotient,
)
from ledgerspark.functions.text import empty_if_null
from ledgerspark.functions.times import truncate_to_month, month_text
from ledgerspark.operators.series import (
    days_in_range,
    explode_days,
    explode_periods,
    sum_over_calendar,
)
from ledgerspark.periods import DEFAULT_RUN_DATE, Period, Scope
from ledgerspark.plans.inputs import Run
from ledgerspark.sinks.reports import write_json_arrays, write_masters, write_report
from ledgerspark.sinks.tables import StoredTable, month_partition
from ledgerspark.sources import analytics, bookings
from ledgerspark.sources.analytics import METRICS, STORE_RANGE_KEY
from ledgerspark.sources.roster import with_gofood_outlet
from ledgerspark.sources.tables import read_table
from ledgerspark.workspace import (
    checkpoint_frame,
    measured,
    resolve_output_folder,
    repartition_small_scan,
    run_concurrently,
)

BOOKING_WEEKS = 16

FEED_METRICS = ("gross", "commission", "ads", "orders", "cancelled")
_REPORT_COLUMNS = (
    "gross",
    "net",
    "commission",
    "ads",
    "deduction",
    "orders",
    "cancelled",
)


def extract_daily_metrics(
    run: Run, responses: DataFrame, folder: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Extract daily metrics for the run's scope. Only in-scope response bodies are read, and each is parsed once.

    Writes a report of failed responses to ``folder``.
    """
    scoped_responses = responses.filter(
        run.scope.takes_range() & F.col("metric").isin(*metrics)
    )
    parsed_responses = measured(analytics.parse_response_days(scoped_responses))
    write_report(
        analytics.get_failed_responses(parsed_responses), folder, "failed_responses"
    )
    return analytics.pivot_daily_metrics(parsed_responses, metrics).filter(
        run.scope.takes_day(F.col("day"))
    )


def build_daily_store_report(run: Run, output: str) -> DataFrame:
    """Build the daily report, with one row per store, fetched range and day within the run's scope."""
    responses = run.responses()
    store_ranges = (
        responses.filter(run.scope.takes_range()).select(*STORE_RANGE_KEY).distinct()
    )
    calendar = explode_days(store_ranges).filter(run.scope.takes_day(F.col("day")))
    totals = sum_over_calendar(
        extract_daily_metrics(run, responses, f"{output}/gofood"), calendar, METRICS
    )
    return with_gofood_outlet(finalise_amounts(totals), run.roster()).selectExpr(
        *STORE_RANGE_KEY,
        "day",
        "outlet_name",
        *_REPORT_COLUMNS,
        "orders + cancelled AS total_orders",
        "order_value",
    )


def clip_range_to_scope(df: DataFrame, scope: Scope) -> DataFrame:
    """Clip each fetched range to the scope's date range, if it has one."""
    if not scope.days:
        return df
    start, end = scope.days.as_range().values()
    return df.withColumns(
        {
            "range_start": F.greatest("range_start", start),
            "range_end": F.least("range_end", end),
        }
    )


def write_daily_master(run: Run, output: str) -> DataFrame:
    report = build_daily_store_report(run, output).repartition(
        *(["store_id"] if run.scope.days else STORE_RANGE_KEY)
    )
    return write_masters(
        report, f"{output}/gofood", ["store_id", "day"], run.master_name, run.scope.days
    )


def publish_active_days(days: DataFrame, output: str) -> DataFrame:
    """Upsert daily report rows with any non-zero feed metric into the shared table and export them as JSON."""
    spark = days.sparkSession
    folder = f"{output}/shared"
    merge_key = [*STORE_RANGE_KEY, "day"]
    active_days = days.filter(" OR ".join(f"{metric} <> 0" for metric in FEED_METRICS))
    feed = checkpoint_frame(
        active_days.select(
            *merge_key, empty_if_null("outlet_name").alias("outlet_name"), *FEED_METRICS
        )
    )
    records = feed.select("day", "outlet_name", "store_id", *FEED_METRICS)
    run_concurrently(
        spark,
        lambda: StoredTable(
            spark, f"{folder}/gofood_daily", month_partition("day"), follows_key=True
        ).merge(feed, merge_key),
        lambda: write_json_arrays(records, folder, "gofood_daily_records"),
    )
    return feed


def finalise_amounts(totals: DataFrame) -> DataFrame:
    """Derive the platform's ``deduction`` and the mean ``order_value``, then truncate all amounts toward zero."""
    return totals.withColumns(
        {
            **{metric: F.col(metric).cast("bigint") for metric in METRICS},
            "deduction": (F.col("gross") - F.col("net")).cast("bigint"),
            "order_value": zero_if_null(
                truncated_quotient("gross", F.nullifzero("orders"))
            ),
        }
    )


def analytics_buckets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the daily buckets of all ingested analytics responses, including superseded ones, as a typed table.

    Writes failed responses to ``gofood/failed_responses``.
    """
    parsed_responses = analytics.parse_responses(
        repartition_small_scan(
            read_table(spark, data_dir, "gofood_responses"), "response_id"
        )
    )
    write_report(
        analytics.get_failed_responses(parsed_responses),
        f"{resolve_output_folder(spark, output)}/gofood",
        "failed_responses",
    )
    return analytics.explode_day_buckets(parsed_responses).select(
        "response_id",
        "position",
        "store_id",
        "metric",
        "key_ms",
        "day",
        month_text("day").alias("month"),
        "value",
    )


def gofood_daily_master(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    scheduled_on: date | None = None,
    outlets: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report daily sales, fees, orders and cancellations per GoFood store and fetched range.

    Covers all ranges, those for the last full week before ``scheduled_on``, or an explicit date range, which
    produces a single master. ``outlets`` filters by outlet name substring. Writes each master to ``gofood/<range>``.
    """
    run = Run(spark, data_dir, Scope.of(start, end, scheduled_on), outlets)
    return write_daily_master(run, resolve_output_folder(spark, output))


def gofood_daily_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    scheduled_on: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Send the days on which a GoFood store was active to ``shared/gofood_daily``, and as JSON arrays.

    Takes its range like the master does. A day that was sent before is replaced, so running again doubles nothing.
    """
    output = resolve_output_folder(spark, output)
    return publish_active_days(
        build_daily_store_report(
            Run(spark, data_dir, Scope.of(start, end, scheduled_on)), output
        ),
        output,
    )


def gofood_monthly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Report monthly sales, fees, orders and cancellations per GoFood store.

    Covers the last three full months by default. Writes ``gofood/<range>/monthly_report``.
    """
    period = Period.previous_months(run_date).overridden(start, end)
    run = Run(spark, data_dir, Scope(days=period))
    output = resolve_output_folder(spark, output)
    responses = run.responses()
    daily_metrics = extract_daily_metrics(run, responses, f"{output}/gofood")
    calendar = explode_periods(
        responses.select("store_id").distinct(), "month", period.months[0], period.end
    )
    totals = sum_over_calendar(
        daily_metrics.withColumn("month", truncate_to_month("day")), calendar, METRICS
    )
    report = finalise_amounts(totals).select(
        "store_id", "month", *_REPORT_COLUMNS, "order_value"
    )
    return write_report(report, f"{output}/gofood/{period.folder}", "monthly_report")


def gofood_store_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    scheduled_on: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute totals and daily averages per GoFood store and fetched range, including days with no activity.

    Date arguments work as in ``gofood_daily_master``. If explicit dates are given, fetched ranges are clipped to them.
    """
    run = Run(spark, data_dir, Scope.of(start, end, scheduled_on))
    responses = (
        run.responses()
        .filter(run.scope.takes_range())
        .filter("range_start <= range_end")
    )
    metrics = [metric for metric in METRICS if metric != "ads"]
    daily_metrics = extract_daily_metrics(
        run, responses, f"{resolve_output_folder(spark, output)}/gofood", metrics
    )
    daily_metrics, store_ranges = (
        clip_range_to_scope(df, run.scope)
        for df in (daily_metrics, responses.select(*STORE_RANGE_KEY))
    )
    totals = sum_over_calendar(daily_metrics, store_ranges, metrics)
    amount_columns = ("gross", "net", "commission", "deduction")
    return totals.withColumns(
        {"days": days_in_range(), "deduction": F.col("gross") - F.col("net")}
    ).select(
        *STORE_RANGE_KEY,
        "days",
        *(
            F.col(name).cast("bigint")
            for name in (*amount_columns, "orders", "cancelled")
        ),
        *(
            truncated_quotient(name, "days").alias(f"avg_{name}")
            for name in amount_columns
        ),
        rounded_quotient("orders", "days").alias("avg_orders"),
        rounded_quotient("cancelled", "days", places=2).alias("avg_cancelled"),
    )


def store_daily_bookings(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Count daily bookings, completed orders and merchant-caused cancellations per store from booking events.

    Covers the last 16 full weeks by default. Writes ``gofood/<range>/daily_bookings``.
    """
    period = Period.previous_weeks(run_date, BOOKING_WEEKS).overridden(start, end)
    events = bookings.filter_valid_bookings(
        read_table(spark, data_dir, "gofood_bookings"), period
    )
    daily_counts = checkpoint_frame(
        events.groupBy("store_id", "day").agg(*bookings.booking_counts())
    )
    calendar = explode_periods(
        daily_counts.select("store_id").distinct(), "day", period.start, period.end
    )
    report = sum_over_calendar(daily_counts, calendar, bookings.COUNT_COLUMNS)
    return write_report(
        report,
        f"{resolve_output_folder(spark, output)}/gofood/{period.folder}",
        "daily_bookings",
    )


def prior_window_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    prior_days: int = 10,
) -> DataFrame:
    """Count bookings, acceptances and merchant-caused cancellations per store for a period and its prior window."""
    period = Period.previous_months(run_date).overridden(start, end)
    prior_period = period.preceding(prior_days)
    events = bookings.filter_valid_bookings(
        read_table(spark, data_dir, "gofood_bookings"),
        Period(prior_period.start, period.end),
    )
    metric_filters = {
        "bookings": F.lit(True),
        "accepted": bookings.is_accepted(),
        "cancelled": bookings.is_merchant_cancelled(),
    }
    window_filters = {
        "": F.col("day") >= period.start,
        "prior_": F.col("day") < period.start,
    }
    return events.groupBy("store_id").agg(
        *(
            F.count_if(window_filter & metric_filter).alias(prefix + metric)
            for prefix, window_filter in window_filters.items()
            for metric, metric_filter in metric_filters.items()
        )
    )
