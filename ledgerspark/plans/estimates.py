"""Approximate aggregates and fitted models: distinct orders, order value percentiles, commission rates and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import GRABFOOD, SHOPEEFOOD
from ledgerspark.functions.money import MONEY_TYPE, zero_if_null, plain_number, rupiah
from ledgerspark.functions.text import cleaned
from ledgerspark.functions.times import month_text
from ledgerspark.operators import forecast
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.periods import DEFAULT_RUN_DATE, Period
from ledgerspark.sinks.reports import write_report
from ledgerspark.sources import bookings
from ledgerspark.sources.ledger import (
    is_not_cancelled,
    is_payment_or_adjustment,
    is_payment,
    with_account_month,
    parse_required_columns,
)
from ledgerspark.sources.orders import is_cancelled
from ledgerspark.sources.tables import read_table
from ledgerspark.workspace import checkpoint_frame, resolve_output_folder

# Each HyperLogLog sketch has 2 ** 14 registers, for a standard error of 0.8%. Sketches of small groups stay sparse.
SKETCH_BITS = 14

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_orders_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders per Grab account and month, with subtotals for each and a grand total.

    HyperLogLog sketches are built once per account and month, then merged for the subtotals.
    """
    payments = read_table(spark, data_dir, "grab_ledger").filter(
        is_payment_or_adjustment()
    )
    lines = with_account_month(parse_required_columns(payments, "long_order_id"))
    sketches = lines.groupBy("account", "month").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("long_order_id", SKETCH_BITS).alias("orders"),
    )
    levels = F.lit(["account_month", "account", "month", "all"])
    totals = (
        sketches.withColumn("month", month_text("month"))
        .cube("account", "month")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("distinct_orders"),
        )
    )
    return totals.select(
        "level", "account", "month", "lines", "distinct_orders"
    ).fillna("")


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per platform and store, which are robust to outliers such as catering orders."""
    payments = read_table(spark, data_dir, "grab_ledger").filter(
        is_payment() & ~is_cancelled()
    )
    orders = read_table(spark, data_dir, "shopee_orders").filter(~is_cancelled())
    grab = with_columns_no_pushdown(
        payments, store_id=cleaned("store_id"), value=plain_number("net_sales")
    )
    shopee = with_columns_no_pushdown(
        orders,
        store_id=cleaned("store_id"),
        value=rupiah("transaction_amount").cast(MONEY_TYPE),
    )
    order_values = grab.select(
        F.lit(GRABFOOD).alias("platform"), "store_id", "value"
    ).unionByName(
        shopee.select(F.lit(SHOPEEFOOD).alias("platform"), "store_id", "value")
    )
    store_stats = (
        order_values.filter("store_id IS NOT NULL AND value > 0")
        .groupBy("platform", "store_id")
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx(
                "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("values"),
        )
    )
    return store_stats.withColumns(
        {name: F.get("values", index) for index, name in enumerate(PERCENTILES)}
    ).drop("values")


def commission_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each Grab store's effective commission rate by least squares through the origin, with uncentered R-squared."""
    payments = read_table(spark, data_dir, "grab_ledger").filter(
        is_payment() & is_not_cancelled()
    )
    lines = parse_required_columns(
        payments, "store_id", "net_sales", "order_commission"
    ).filter("net_sales > 0")
    points = lines.selectExpr(
        "store_id", "double(net_sales) AS x", "-double(order_commission) AS y"
    )
    sums = points.groupBy("store_id").agg(
        F.count("*").alias("lines"),
        F.expr("sum(x * x) AS xx"),
        F.expr("sum(x * y) AS xy"),
        F.expr("sum(y * y) AS yy"),
    )
    return sums.selectExpr(
        "store_id",
        "lines",
        "xy / xx AS rate",
        "try_divide(xy / xx * xy, yy) AS explained",
    )


def store_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    training_weeks: int = 14,
    forecast_weeks: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Forecast each GoFood store's daily completed orders and compare them with actuals and a mean baseline.

    The last full weeks before the run are held out, and the model is trained on the preceding weeks. Writes the model,
    the forecasts and the sum of squared errors of both methods to ``forecast/<range>``.
    """
    horizon = Period.previous_weeks(run_date, forecast_weeks)
    training = horizon.preceding(7 * training_weeks)
    output_dir = f"{resolve_output_folder(spark, output)}/forecast/{horizon.folder}"
    events = bookings.filter_valid_bookings(
        read_table(spark, data_dir, "gofood_bookings"),
        Period(training.start, horizon.end),
    )
    daily_orders = checkpoint_frame(
        events.filter(bookings.is_completed())
        .groupBy("store_id", "day")
        .agg(F.count("*").alias("orders"))
    )

    model = write_report(
        forecast.fit(daily_orders, "store_id", training), output_dir, "model"
    )
    comparison = forecast.predict(model, horizon).join(
        daily_orders, ["store_id", "day"], "left"
    )
    comparison = comparison.select(
        "store_id",
        "day",
        zero_if_null("orders").alias("actual"),
        "flat_mean",
        "forecast",
    )
    forecasts = write_report(comparison, output_dir, "forecasts")
    error_aggs = [
        F.expr(f"sum(pow({method} - actual, 2)) AS {method}_squared_error")
        for method in ("forecast", "flat_mean")
    ]
    write_report(forecasts.agg(*error_aggs), output_dir, "errors")
    return forecasts
