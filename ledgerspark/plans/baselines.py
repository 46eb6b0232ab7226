"""Baselines: average monthly sales for each merchant, per platform and in total.

The averaging period differs by platform. Grab and Shopee average over the months in which any merchant
had transactions; GoFood averages over every calendar month in the date range.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import (
    GOFOOD,
    GRABFOOD,
    SHOPEEFOOD,
    is_plain,
    order_id,
    platform_of,
)
from ledgerspark.functions.money import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    rounded_quotient,
    rupiah,
    rupiah_text,
    truncated_quotient,
)
from ledgerspark.functions.text import cleaned, folded
from ledgerspark.functions.times import INDONESIAN_MONTHS, truncate_to_month, order_day
from ledgerspark.operators.columns import (
    with_columns_no_pushdown,
    conform_to_schema,
    distinct_values,
    union_by_name,
)
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.months import MEASURES, month_columns, pivot_months
from ledgerspark.periods import DEFAULT_RUN_DATE, Period, Scope
from ledgerspark.plans.inputs import Run
from ledgerspark.plans.store_performance import extract_daily_metrics
from ledgerspark.sinks.reports import write_json_objects, write_report
from ledgerspark.sources import exports
from ledgerspark.sources.ledger import (
    BASELINE,
    apply_order_rule,
    parse_food_insights,
    aggregate_monthly_totals,
)
from ledgerspark.sources.managers import get_managed_merchants
from ledgerspark.sources.orders import is_cancelled
from ledgerspark.sources.roster import (
    get_first_row_per_key,
    is_live,
    login,
    filter_by_names,
    with_gofood_outlet,
)
from ledgerspark.sources.tables import read_table
from ledgerspark.workspace import (
    checkpoint_frame,
    resolve_output_folder,
    run_concurrently,
)

REPORT = "BASELINE_MASTER"
FILTERED_REPORT = "BASELINE_CUSTOM"

# Platform labels used in the per-platform baseline reports.
APP_LABELS = {GRABFOOD: "Grab", SHOPEEFOOD: "Shopee", GOFOOD: GOFOOD}

_SCORECARD_PREFIXES = {GRABFOOD: "grab", SHOPEEFOOD: "shopee", GOFOOD: "gofood"}


def aggregate_grab_monthly(
    ledger: DataFrame, insights: DataFrame, period: Period
) -> DataFrame:
    """Aggregate sales and orders by Grab account (``merchant``) and month from both ledger lines and insights."""
    insight_totals = parse_food_insights(insights).select(
        cleaned("account").alias("account"),
        "day",
        F.col("net_sales").alias("sales"),
        F.col("transactions").alias("orders"),
    )
    orders = apply_order_rule(ledger, BASELINE).unionByName(
        insight_totals.dropna(subset="account")
    )
    return aggregate_monthly_totals(
        orders.filter(period.covers(F.col("day"))), "account"
    ).withColumnRenamed("account", "merchant")


def aggregate_shopee_monthly(
    orders: DataFrame, accepted_files: DataFrame, period: Period
) -> DataFrame:
    """Aggregate net sales and orders by Shopee merchant and month, pre-aggregating per file before the join."""
    lines = with_columns_no_pushdown(
        orders.filter(~is_cancelled()),
        id=order_id("transaction_id"),
        day=order_day("complete_time"),
    )
    valid_lines = lines.filter(is_plain("id") & period.covers(F.col("day")))
    net_sales = (
        rupiah("food_original_price")
        - rupiah("item_discounts")
        - rupiah("flash_sale_discount")
    )
    file_totals = aggregate_monthly_totals(
        valid_lines.withColumns({"sales": net_sales, "orders": F.lit(1)}), "file_id"
    )
    return (
        exports.join_lines_to_files(file_totals, accepted_files, "merchant")
        .groupBy("merchant", "month")
        .agg(
            F.sum("sales").cast("bigint").alias("sales"),
            F.sum("orders").alias("orders"),
        )
    )


def build_merchant_baseline(
    monthly_totals: DataFrame,
    platform: str,
    period: Period,
    calendar_months: bool = False,
) -> DataFrame:
    """Pivot to one row per merchant with monthly sales and orders columns and their averages.

    By default, only months in which any merchant had transactions are included. With ``calendar_months``, every
    month in the period is included, so month N is the same on all platforms.
    """
    months = period.months
    if not calendar_months:
        monthly_totals = checkpoint_frame(monthly_totals)
        months = distinct_values(monthly_totals, "month")
    return pivot_months(monthly_totals, "merchant", months).select(
        "merchant",
        F.lit(platform).alias("platform"),
        *month_columns(len(months)),
        (F.col("sales").cast("double") / len(months)).alias("avg_sales"),
        rounded_quotient("orders", len(months)).alias("avg_orders"),
    )


def build_store_baseline(
    daily_metrics: DataFrame,
    stores: DataFrame,
    roster: DataFrame,
    period: Period,
    measure: str,
) -> DataFrame:
    """Pivot to one row per GoFood store with whole-rupiah sales and orders per calendar month and their averages."""
    metrics_with_month = daily_metrics.select(
        "store_id",
        truncate_to_month("day").alias("month"),
        F.col(measure).alias("sales"),
        "orders",
    )
    months = period.months
    return with_gofood_outlet(
        pivot_months(union_by_name([metrics_with_month, stores]), "store_id", months),
        roster,
    ).select(
        "store_id",
        F.col("outlet_name").alias("merchant"),
        F.lit(GOFOOD).alias("platform"),
        *(F.col(name).cast("bigint") for name in month_columns(len(months))),
        truncated_quotient("sales", len(months)).alias("avg_sales"),
        rounded_quotient("orders", len(months)).alias("avg_orders"),
    )


def with_month_count(
    baseline: DataFrame, month_count: int, sales_type: str
) -> DataFrame:
    """Conform a baseline to ``month_count`` pairs of sales and orders columns, padding missing months with nulls."""
    month_cols = month_columns(month_count)
    avg_cols = ["avg_sales", "avg_orders"]
    dimension_cols = [
        name for name in baseline.columns if name not in month_cols + avg_cols
    ]
    padded = conform_to_schema(
        baseline, {name: name for name in dimension_cols + month_cols + avg_cols}
    )
    cast_exprs = [
        f"CAST({name} AS {data_type})"
        for name, data_type in zip(month_cols, [sales_type, "bigint"] * month_count)
    ]
    return padded.selectExpr(*dimension_cols, *cast_exprs, *avg_cols)


def combine_baselines(
    baselines: Mapping[str, DataFrame], roster: DataFrame, month_count: int
) -> DataFrame:
    """Union the platform baselines and join them to the roster's live outlets. Months are aligned by position."""
    source_key = (
        F.when(F.col("platform") == GRABFOOD, login())
        .when(F.col("platform") == SHOPEEFOOD, cleaned("merchant_name"))
        .otherwise(cleaned("store_id"))
    )
    live_outlets = roster.filter(is_live()).withColumn(
        "platform", platform_of("app_label")
    )
    outlet_keys = live_outlets.select(
        F.lower(cleaned("outlet_name")).alias("outlet"),
        "platform",
        source_key.alias("source"),
    )
    baseline_rows = union_by_name(
        with_month_count(baseline, month_count, MONEY_TOTAL_TYPE).selectExpr(
            f"'{platform}' AS platform",
            f"{'store_id' if platform == GOFOOD else 'merchant'} AS source",
            "merchant",
            "platform AS app_label",
            *month_columns(month_count),
            "double(avg_sales)",
            "avg_orders",
        )
        for platform, baseline in baselines.items()
    )
    combined = join_lookup(
        outlet_keys.filter("outlet IS NOT NULL").distinct(),
        baseline_rows,
        ["platform", "source"],
    )
    return combined.select("outlet", *baseline_rows.columns)


def last_month_with_sales(month_count: int) -> Column:
    """Return the 1-based index of the last month with non-null sales in a baseline row."""
    return F.coalesce(
        *(
            F.when(F.isnotnull(f"sales_{month_no}"), month_no)
            for month_no in range(month_count, 0, -1)
        )
    )


def scorecards(
    combined: DataFrame, roster: DataFrame, month_count: int, run_date: date
) -> DataFrame:
    """Aggregate a combined baseline by outlet, with its owner and monthly averages per platform and in total."""
    month_numbers = range(1, month_count + 1)
    sum_exprs = {}
    for measure in MEASURES:
        row_total = " + ".join(
            f"coalesce({measure}_{month_no}, 0)" for month_no in month_numbers
        )
        for platform, prefix in _SCORECARD_PREFIXES.items():
            sum_exprs[f"{prefix}_{measure}"] = (
                f"sum({row_total}) FILTER (WHERE platform = '{platform}')"
            )
        sum_exprs[f"total_{measure}"] = f"sum({row_total})"
    outlet_totals = combined.groupBy("outlet").agg(
        F.max(last_month_with_sales(month_count)).alias("months"),
        *(
            zero_if_null(F.expr(sum_expr)).alias(name)
            for name, sum_expr in sum_exprs.items()
        ),
    )

    avg_cols = []
    for prefix in (*_SCORECARD_PREFIXES.values(), "total"):
        avg_cols.append(
            rupiah_text(truncated_quotient(f"{prefix}_sales", "months")).alias(
                f"{prefix}_sales"
            )
        )
        avg_cols.append(
            rounded_quotient(f"{prefix}_orders", "months").alias(f"{prefix}_orders")
        )
    owners = get_first_row_per_key(roster, "outlet", folded("outlet_name")).select(
        "outlet", "owner_name"
    )
    report_date = (
        f"{run_date.day} {INDONESIAN_MONTHS[run_date.month - 1]} {run_date.year}"
    )
    return outlet_totals.join(owners, "outlet", "left").select(
        "outlet",
        F.coalesce(cleaned("owner_name"), F.lit("-")).alias("owner"),
        F.lit(report_date).alias("report_date"),
        "months",
        *avg_cols,
    )


def grab_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    accounts: Sequence[str] | None = None,
    calendar_months: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Compute each Grab account's sales and orders, pivoted by month, with monthly averages.

    The date range defaults to the three full months before the run. Writes to ``grab_baseline/<range>`` unless
    there are no qualifying lines.
    """
    period = Period.previous_months(run_date).overridden(start, end)
    folder = f"{resolve_output_folder(spark, output)}/grab_baseline/{period.folder}"
    ledger, insights = (
        filter_by_names(
            read_table(spark, data_dir, name, optional=True), "account", accounts
        )
        for name in ("grab_ledger", "grab_insights")
    )
    baseline = build_merchant_baseline(
        aggregate_grab_monthly(ledger, insights, period),
        APP_LABELS[GRABFOOD],
        period,
        calendar_months,
    )
    report = _write_if_has_months(
        baseline, folder, FILTERED_REPORT if accounts else REPORT
    )
    return with_month_count(report, len(period.months), MONEY_TOTAL_TYPE)


def shopee_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    merchants: Sequence[str] | None = None,
    managers: Sequence[str] | None = None,
    calendar_months: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Compute each Shopee merchant's net sales and orders, pivoted by month, with monthly averages.

    Optionally filters by ``merchants`` and account ``managers``. Writes the report, and a list of skipped files
    with reasons, to ``shopee_baseline/<range>``.
    """
    period = Period.previous_months(run_date).overridden(start, end)
    folder = f"{resolve_output_folder(spark, output)}/shopee_baseline/{period.folder}"
    export_files, orders = (
        read_table(spark, data_dir, name, optional=True)
        for name in ("export_files", "shopee_orders")
    )
    roster = read_table(spark, data_dir, "outlet_roster")
    files = exports.validate_order_files(export_files, roster)
    selected_files = filter_by_names(
        exports.accepted(files), "merchant", merchants, match="merchant"
    )
    if managers:
        managed_merchants = get_managed_merchants(
            managers, read_table(spark, data_dir, "portal_logins"), roster
        )
        selected_files = selected_files.join(managed_merchants, "merchant", "left_semi")

    def write_baseline() -> DataFrame:
        monthly_totals = aggregate_shopee_monthly(orders, selected_files, period)
        baseline = build_merchant_baseline(
            monthly_totals, APP_LABELS[SHOPEEFOOD], period, calendar_months
        )
        return _write_if_has_months(
            baseline, folder, FILTERED_REPORT if merchants or managers else REPORT
        )

    report, _ = run_concurrently(
        spark,
        write_baseline,
        lambda: write_report(exports.get_skipped_files(files), folder, "skipped_files"),
    )
    return with_month_count(report, len(period.months), "bigint")


def gofood_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    measure: str = "gross",
    output: str | None = None,
) -> DataFrame:
    """Compute each GoFood store's sales and orders for every calendar month in the range, with monthly averages.

    ``measure`` must be ``gross`` or ``net``. Writes the report and any failed responses to
    ``gofood_baseline/<range>``.
    """
    if measure not in ("gross", "net"):
        raise ValueError(f"sales are gross or net, not {measure}")
    period = Period.previous_months(run_date).overridden(start, end)
    run = Run(spark, data_dir, Scope(days=period))
    folder = f"{resolve_output_folder(spark, output)}/gofood_baseline"
    responses = run.responses(optional=True)
    daily_metrics = extract_daily_metrics(
        run, responses, f"{folder}/{period.folder}", [measure, "orders"]
    )
    baseline = build_store_baseline(
        daily_metrics, responses.select("store_id"), run.roster(), period, measure
    )
    return write_report(baseline, f"{folder}/{period.folder}", REPORT)


def outlet_baselines(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    outlets: Sequence[str] | None,
    calendar_months: bool,
    output: str,
) -> DataFrame:
    """Write the three platform baselines and return their rows joined to the matching outlets."""
    job_options = {"start": period.start, "end": period.end, "output": output}
    grab, shopee, gofood = run_concurrently(
        spark,
        lambda: grab_baseline(
            spark, data_dir, calendar_months=calendar_months, **job_options
        ),
        lambda: shopee_baseline(
            spark, data_dir, calendar_months=calendar_months, **job_options
        ),
        lambda: gofood_baseline(spark, data_dir, **job_options),
    )
    roster = filter_by_names(
        read_table(spark, data_dir, "outlet_roster"), "outlet_name", outlets
    )
    return combine_baselines(
        {GRABFOOD: grab, SHOPEEFOOD: shopee, GOFOOD: gofood}, roster, len(period.months)
    )


def combined_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    outlets: Sequence[str] | None = None,
    calendar_months: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Combine the baseline rows for each outlet's accounts, merchants and stores across all three platforms.

    Writes the three platform baselines and ``baseline/<range>``. A platform without data adds no rows.
    """
    period = Period.previous_months(run_date).overridden(start, end)
    output = resolve_output_folder(spark, output)
    combined = outlet_baselines(
        spark, data_dir, period, outlets, calendar_months, output
    )
    report_name = "BASELINE_CUSTOM_COMBINED" if outlets else "BASELINE_COMBINED"
    return write_report(
        combined.drop("merchant", "app_label"),
        f"{output}/baseline/{period.folder}",
        report_name,
    )


def baseline_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    outlets: Sequence[str] | None = None,
    calendar_months: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build a scorecard per outlet from raw exports, with its owner and monthly averages per platform and in total.

    Writes the :func:`combined_baseline` outputs, plus one JSON record per outlet next to the combined report.
    """
    period = Period.previous_months(run_date).overridden(start, end)
    output = resolve_output_folder(spark, output)
    combined = combined_baseline(
        spark,
        data_dir,
        start=period.start,
        end=period.end,
        outlets=outlets,
        calendar_months=calendar_months,
        output=output,
    )
    outlet_scorecards = checkpoint_frame(
        scorecards(
            combined,
            read_table(spark, data_dir, "outlet_roster"),
            len(period.months),
            run_date,
        )
    )
    write_json_objects(
        outlet_scorecards, f"{output}/baseline/{period.folder}", "scorecards"
    )
    return outlet_scorecards


def _write_if_has_months(
    baseline: DataFrame, folder: str, report_name: str
) -> DataFrame:
    """Write a baseline unless it has no month columns, which means there were no qualifying lines."""
    return (
        write_report(baseline, folder, report_name)
        if "sales_1" in baseline.columns
        else baseline
    )
