"""Monthly metrics per Grab account, covering only the months in which that account has ledger lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import GRABFOOD
from ledgerspark.functions.money import rupiah_text
from ledgerspark.functions.times import month_text
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.months import flatten_monthly_arrays, collect_monthly_arrays
from ledgerspark.operators.series import filter_date_range
from ledgerspark.sinks.reports import write_report
from ledgerspark.sinks.tables import StoredTable
from ledgerspark.sources.exports import RANGE_COLUMNS
from ledgerspark.sources.ledger import (
    AD_HOC_BASELINE,
    STRICT,
    UNFILTERED,
    apply_order_rule,
    aggregate_monthly_totals,
)
from ledgerspark.sources.requests import (
    has_name_filter,
    join_requests_to_roster,
    with_validated_range,
)
from ledgerspark.sources.roster import login, filter_by_names, filter_by_platform
from ledgerspark.sources.tables import read_table
from ledgerspark.workspace import (
    checkpoint_frame,
    measured,
    resolve_output_folder,
    run_concurrently,
)

SCORECARD_MONTHS = 3


def account_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    accounts: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate monthly orders and net sales per Grab account from non-cancelled payments and adjustments."""
    ledger = filter_by_names(
        read_table(spark, data_dir, "grab_ledger"), "account", accounts
    )
    orders = filter_date_range(
        apply_order_rule(ledger, STRICT), F.col("day"), start, end
    )
    return aggregate_monthly_totals(orders, "account").select(
        "account",
        "month",
        "orders",
        F.col("sales").alias("net_sales"),
        rupiah_text("sales", "Rp").alias("sales_text"),
    )


def account_wide_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build one row per Grab account with sales and orders for each of its active months, using all ledger lines.

    Returns the monthly values as arrays and writes them as numbered columns to ``grab/account_summary``.
    """
    accounts = checkpoint_frame(
        _collect_account_months(read_table(spark, data_dir, "grab_ledger"))
    )
    max_months = accounts.agg(F.max(F.size("months"))).first()[0] or 0
    write_report(
        accounts.select("account", *flatten_monthly_arrays(max_months)),
        f"{resolve_output_folder(spark, output)}/grab",
        "account_summary",
    )
    return accounts.withColumn("months", F.transform("months", month_text))


def update_first_rows(sheet: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each update to the first sheet row with the same ``username`` and record the ``outcome``.

    Unmatched updates are returned with outcome ``unknown`` and a null ``roster_row``.
    """
    first_rows = sheet.groupBy("username").agg(F.min("roster_row").alias("roster_row"))
    keyed_updates = checkpoint_frame(updates.join(first_rows, "username", "left"))
    outcome = F.when(F.isnull("roster_row"), "unknown").otherwise("updated")
    unchanged_rows = sheet.join(keyed_updates, "roster_row", "left_anti").withColumn(
        "outcome", F.lit("untouched")
    )
    return unchanged_rows.unionByName(
        keyed_updates.withColumn("outcome", outcome), allowMissingColumns=True
    )


def scorecard_sheet_update(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each Grab account's first three months to its row in the shared scorecard sheet.

    The sheet contains the roster's GrabFood rows and is stored as ``shared/scorecard``. Unmatched accounts
    are reported in ``shared/unknown_accounts`` and never inserted.
    """
    folder = f"{resolve_output_folder(spark, output)}/shared"
    roster = filter_by_platform(read_table(spark, data_dir, "outlet_roster"), GRABFOOD)
    updates = _collect_account_months(
        read_table(spark, data_dir, "grab_ledger")
    ).select(
        F.col("account").alias("username"),
        *flatten_monthly_arrays(SCORECARD_MONTHS, absent=0),
    )
    outcomes = update_first_rows(
        roster.select("roster_row", login().alias("username")), updates
    )
    sheet = StoredTable(spark, f"{folder}/scorecard")
    _, unknown_accounts = run_concurrently(
        spark,
        lambda: sheet.replace(outcomes.filter("outcome <> 'unknown'")),
        lambda: write_report(
            outcomes.filter("outcome = 'unknown'"), folder, "unknown_accounts"
        ),
    )
    return sheet.read().unionByName(unknown_accounts)


def aggregate_requested_months(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sum orders and sales by request, account and month, given ``accounts`` with a ``request_id`` and date range.

    The ledger is pre-aggregated by account and day, so each request joins to at most one row per account per day
    regardless of transaction volume.
    """
    daily_totals = (
        apply_order_rule(ledger, AD_HOC_BASELINE)
        .groupBy("account", "day")
        .agg(F.sum("sales").alias("sales"), F.sum("orders").alias("orders"))
    )
    totals_in_range = join_lookup(accounts, daily_totals, "account").filter(
        "day BETWEEN range_start AND range_end"
    )
    monthly_totals = checkpoint_frame(
        aggregate_monthly_totals(totals_in_range, "request_id", "account")
    )
    month_no = F.row_number().over(Window.partitionBy("request_id").orderBy("month"))
    month_numbers = (
        monthly_totals.select("request_id", "month")
        .distinct()
        .withColumn("month_no", month_no)
    )
    numbered_totals = join_lookup(
        monthly_totals, month_numbers, ["request_id", "month"]
    )
    return numbered_totals.select(
        "request_id", "account", "month", "month_no", "orders", "sales"
    )


def custom_baseline_runs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Process all ad-hoc Grab baseline requests in one pass, each with its own outlets, branch and date range.

    Writes the results, and any requests that are invalid or match no account, to ``grab_baseline/custom``.
    Nothing is published.
    """
    folder = f"{resolve_output_folder(spark, output)}/grab_baseline/custom"
    ledger, roster = (
        read_table(spark, data_dir, name) for name in ("grab_ledger", "outlet_roster")
    )
    requests = with_validated_range(
        read_table(spark, data_dir, "run_requests").filter("feed = 'grab'")
    )
    is_valid = F.col("verdict") == "valid"
    roster_matches = join_requests_to_roster(
        requests.filter(is_valid), roster, ["login"]
    )
    accounts = measured(
        roster_matches.selectExpr("request_id", *RANGE_COLUMNS, "login AS account")
        .dropna()
        .distinct()
    )
    reason = F.when(is_valid, "no_account").otherwise(F.col("verdict"))
    rejected_requests = (
        requests.filter(~is_valid | has_name_filter())
        .join(accounts, "request_id", "left_anti")
        .select(
            "request_id",
            "outlet_names",
            "branch_name",
            "start_text",
            "end_text",
            reason.alias("reason"),
        )
    )
    results, _ = run_concurrently(
        spark,
        lambda: write_report(
            aggregate_requested_months(accounts, ledger), folder, "BASELINE_CUSTOM_RUNS"
        ),
        lambda: write_report(rejected_requests, folder, "unanswered_requests"),
    )
    return results


def _collect_account_months(ledger: DataFrame) -> DataFrame:
    return collect_monthly_arrays(
        aggregate_monthly_totals(apply_order_rule(ledger, UNFILTERED), "account"),
        "account",
    )
