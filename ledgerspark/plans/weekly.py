"""Scheduled weekly job that processes all platforms concurrently."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import GOFOOD, GRABFOOD, SHOPEEFOOD
from ledgerspark.functions.money import money_sum, plain_number
from ledgerspark.operators.columns import union_by_name
from ledgerspark.periods import DEFAULT_RUN_DATE, Period, Scope
from ledgerspark.plans.inputs import Run
from ledgerspark.plans.masters import write_ledger_master, write_order_master
from ledgerspark.plans.publishing import publish_ledger, publish_orders
from ledgerspark.plans.store_performance import publish_active_days, write_daily_master
from ledgerspark.sinks.reports import write_report
from ledgerspark.sources.exports import RANGE_COLUMNS
from ledgerspark.sources.requests import PLATFORM_FEEDS
from ledgerspark.workspace import measured, resolve_output_folder, run_concurrently

_log = logging.getLogger(__name__)


def scheduled_week_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    start: date | None = None,
    end: date | None = None,
    platforms: Sequence[str] | None = None,
    outlets: Sequence[str] | None = None,
    branches: Sequence[str] | None = None,
    loose_status: bool = False,
    publish: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build last week's masters for all platforms, update the shared daily table, and return totals per source.

    A single Monday-to-Sunday week uses that week's downloads in full; any other range filters rows by date. With
    ``publish``, the Grab and Shopee masters also overwrite the shared tables. A failure on one platform does not stop
    the others. Outcomes are written to ``runs/<range>/outcomes``, and the job fails only if every platform fails.
    """
    period, output = Period.previous_weeks(run_date).overridden(
        start, end
    ), resolve_output_folder(spark, output)
    is_calendar_week = period == Period.previous_weeks(
        period.start + timedelta(weeks=1)
    )
    scope = Scope(download=period) if is_calendar_week else Scope(days=period)
    run = Run(spark, data_dir, scope, outlets, branches, loose_status=loose_status)

    def try_run_platform(platform: str) -> DataFrame | Exception:
        try:
            return measured(
                _PLATFORM_RUNS[platform](run, output, publish).withColumn(
                    "platform", F.lit(platform)
                )
            )
        except Exception as exc:
            _log.exception("The run of %s for %s failed.", platform, period.folder)
            return exc

    selected_platforms = _resolve_platforms(platforms)
    results = run_concurrently(
        spark, *(partial(try_run_platform, platform) for platform in selected_platforms)
    )
    outcomes = [
        (platform, *_summarise_result(result))
        for platform, result in zip(selected_platforms, results)
    ]
    schema = "platform string, outcome string, master_rows bigint, error string"
    write_report(
        spark.createDataFrame(outcomes, schema).repartition(1),
        f"{output}/runs/{period.folder}",
        "outcomes",
    )

    successful_results = [result for result in results if isinstance(result, DataFrame)]
    if not successful_results:
        raise results[0]
    totals = union_by_name(successful_results).withColumns(period.as_range())
    return totals.select(
        "platform",
        "source",
        *RANGE_COLUMNS,
        "master_rows",
        "sales",
        "payout",
        "fed_rows",
    )


def _run_grab(run: Run, output: str, publish: bool) -> DataFrame:
    master = write_ledger_master(run, output)
    if publish:
        publish_ledger(run, master, output)
    return _aggregate_source_totals(
        master, "merchant", plain_number("net_sales"), plain_number("total")
    )


def _run_shopee(run: Run, output: str, publish: bool) -> DataFrame:
    master = write_order_master(run, output)
    if publish:
        publish_orders(run, master, output)
    return _aggregate_source_totals(
        master, "merchant", F.col("transaction_amount"), F.col("revenue")
    )


def _run_gofood(run: Run, output: str, _: bool) -> DataFrame:
    master = write_daily_master(run, output)
    published_counts = (
        publish_active_days(master, output)
        .groupBy("store_id")
        .count()
        .toDF("source", "fed_rows")
    )
    totals = _aggregate_source_totals(
        master, "store_id", F.col("gross"), F.col("net")
    ).drop("fed_rows")
    return totals.join(published_counts, "source", "left").fillna({"fed_rows": 0})


_PLATFORM_RUNS: dict[str, Callable[[Run, str, bool], DataFrame]] = {
    GRABFOOD: _run_grab,
    SHOPEEFOOD: _run_shopee,
    GOFOOD: _run_gofood,
}


def _aggregate_source_totals(
    master: DataFrame, source_column: str, sales: Column, payout: Column
) -> DataFrame:
    return master.groupBy(F.col(source_column).alias("source")).agg(
        F.count("*").alias("master_rows"),
        money_sum(sales).alias("sales"),
        money_sum(payout).alias("payout"),
        F.lit(0).cast("bigint").alias("fed_rows"),
    )


def _resolve_platforms(names: Sequence[str] | None) -> list[str]:
    """Resolve aliases such as ``grab`` or ``GrabFood`` to canonical platform names, defaulting to all platforms."""
    platform_by_alias = {
        name.lower(): platform
        for platform, feed in PLATFORM_FEEDS.items()
        for name in (platform, feed)
    }
    if unknown := [
        name for name in names or () if name.lower() not in platform_by_alias
    ]:
        raise ValueError(
            f"unknown platforms {unknown}; choose from {', '.join(PLATFORM_FEEDS.values())}"
        )
    return list(
        dict.fromkeys(
            platform_by_alias[name.lower()] for name in names or PLATFORM_FEEDS
        )
    )


def _summarise_result(result: DataFrame | Exception) -> tuple[str, int, str | None]:
    if isinstance(result, Exception):
        return "failed", 0, f"{type(result).__name__}: {result}"
    master_rows = result.agg(F.sum("master_rows")).first()[0] or 0
    return "delivered" if master_rows else "no_data", master_rows, None
