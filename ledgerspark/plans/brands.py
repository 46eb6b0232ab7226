"""Jobs for virtual brands: delivery-only restaurants, each with its own Grab or Shopee portal."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import order_id, sanitize_file_name
from ledgerspark.functions.money import MONEY_TYPE, rupiah
from ledgerspark.functions.text import cleaned
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.matching import match_longest_prefix
from ledgerspark.operators.ranking import add_global_row_number
from ledgerspark.periods import Period, Scope
from ledgerspark.plans.inputs import Lines
from ledgerspark.plans.masters import report_undated_lines
from ledgerspark.sinks.reports import (
    FILTERED_MASTER_NAME,
    MASTER,
    next_available_path,
    write_masters,
    write_report,
)
from ledgerspark.sources import exports, orders, wallets
from ledgerspark.sources.exports import RANGE_COLUMNS
from ledgerspark.sources.ledger import BRAND_MASTER, LINE_KEY, line_day, transaction_key
from ledgerspark.sources.roster import (
    get_eligible_brand_portals,
    filter_logins_by_sheet,
    filter_by_names,
)
from ledgerspark.sources.tables import read_table
from ledgerspark.sources.uploads import UPLOAD_KEY, cell, read_uploads
from ledgerspark.sources.workbooks import rejected_workbooks, parse_workbook_sheets
from ledgerspark.workspace import measured, resolve_output_folder, run_concurrently


def brand_portal_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the eligible virtual-brand portals with their sort position and a flag for each platform."""
    eligible_logins = get_eligible_brand_portals(
        read_table(spark, data_dir, "portal_logins")
    )
    portals = (
        eligible_logins.select(cleaned("portal").alias("portal"), "sheet")
        .dropna()
        .groupBy("portal")
        .agg(
            F.expr("any(sheet = 'grab_vb') AS on_grab"),
            F.expr("any(sheet = 'shopee_vb') AS on_shopee"),
        )
    )
    return add_global_row_number(portals, [F.lower("portal"), "portal"]).select(
        "portal", "position", "on_grab", "on_shopee"
    )


def brand_ledger_master(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    scheduled_on: date | None = None,
    portals: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the valid orders from each virtual-brand portal's latest Grab ledger into one master per date range.

    Processes every downloaded range by default, or the last full week plus the following Monday if ``scheduled_on``
    is set. With explicit dates, builds a single master from the lines created on those dates, deduplicating Mondays
    that appear in two overlapping downloads. Writes each master to ``grab_vb/<range>``.
    """
    scope = (
        Scope(Period.brand_week(scheduled_on)) if scheduled_on else Scope.of(start, end)
    )
    folder = f"{resolve_output_folder(spark, output)}/grab_vb"
    eligible_logins = filter_logins_by_sheet(
        get_eligible_brand_portals(read_table(spark, data_dir, "portal_logins")),
        "grab_vb",
    )
    selected_logins = filter_by_names(eligible_logins, "portal", portals).filter(
        cleaned("username").isNotNull()
    )
    portal_names = selected_logins.select(cleaned("portal").alias("portal")).distinct()
    base_names = portal_names.withColumn(
        "base", F.concat(sanitize_file_name("portal"), F.lit("_"))
    )

    export_files = exports.filter_by_scope(
        exports.filter_by_feeds(read_table(spark, data_dir, "export_files"), "grab_vb"),
        scope,
    )
    readable_files = export_files.filter(
        F.isnotnull("header_cells") & ~exports.is_generated_file()
    )
    portal_files = join_lookup(
        readable_files.withColumns(
            {"base": exports.base(), "file_stem": exports.stem()}
        ),
        base_names,
        "base",
    )
    latest_files = measured(
        exports.get_latest_files(portal_files, ["portal", *RANGE_COLUMNS]).select(
            "file_id", "portal", *RANGE_COLUMNS, "file_stem"
        )
    )

    valid_orders = read_table(spark, data_dir, "grab_ledger").filter(
        BRAND_MASTER.fits()
    )
    lines = Lines.of(valid_orders, latest_files, line_day(), scope)
    report_undated_lines(lines, folder)
    master_lines = _keep_first_downloads(lines.dated()) if scope.days else lines.rows
    master_lines = master_lines.withColumn("long_order_id", cleaned("long_order_id"))
    master = write_masters(
        master_lines,
        folder,
        ["portal", *LINE_KEY],
        FILTERED_MASTER_NAME if portals else MASTER,
        scope.days,
    )
    output_cols = [
        "store_id",
        "transaction_id",
        "long_order_id",
        "category",
        "status",
        "created_on",
        "net_sales",
        "total",
    ]
    return master.select("portal", *LINE_KEY, *RANGE_COLUMNS, "file_stem", *output_cols)


def read_brand_statements(
    spark: SparkSession,
    data_dir: str,
    portals: Sequence[str] | None,
    folder: str | None,
    report_folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the brands' parsed wallet statement sheets and each upload's ``merchant``, matched by file name prefix."""
    eligible_logins = filter_logins_by_sheet(
        get_eligible_brand_portals(read_table(spark, data_dir, "portal_logins")),
        "shopee_vb",
    )
    merchant = F.coalesce(cleaned("merchant_name"), cleaned("portal"))
    logins_by_prefix = filter_by_names(eligible_logins, "portal", portals).groupBy(
        exports.file_prefix(merchant).alias("prefix")
    )
    uploads = _read_statement_uploads(spark, data_dir, folder, report_folder)
    prefixes = logins_by_prefix.agg(F.min(merchant).alias("merchant"))
    upload_merchants = measured(
        match_longest_prefix(
            uploads.select(*UPLOAD_KEY), "upload_id", "file_name", prefixes
        )
    )
    # Few uploads are unmatched, so an anti join against them usually avoids shuffling the file contents.
    matched_uploads = uploads.join(
        measured(upload_merchants.filter("merchant IS NULL")), "upload_id", "left_anti"
    )
    return measured(
        parse_workbook_sheets(matched_uploads, list(wallets.MONEY_COLUMNS))
    ), upload_merchants.select("upload_id", "merchant")


def brand_wallet_master(
    spark: SparkSession,
    data_dir: str,
    *,
    portals: Sequence[str] | None = None,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the four wallet statement sheets across all virtual brands and normalize the monetary values.

    Reads from the inbox, or from ``folder`` if given. Writes a master with one table per sheet, and a list of
    unreadable workbooks, to ``shopee_vb``. Returns one row per statement row and money column.
    """
    report_folder = f"{resolve_output_folder(spark, output)}/shopee_vb"
    sheets, _ = read_brand_statements(spark, data_dir, portals, folder, report_folder)
    master_path = next_available_path(
        spark, report_folder, FILTERED_MASTER_NAME if portals else MASTER
    )

    def write_sheet(sheet_name: str) -> None:
        write_report(
            wallets.parse_wallet_sheet(sheets, sheet_name), master_path, sheet_name
        )

    run_concurrently(
        spark,
        *(partial(write_sheet, sheet_name) for sheet_name in wallets.MONEY_COLUMNS),
        lambda: write_report(
            rejected_workbooks(sheets), report_folder, "unreadable_workbooks"
        ),
    )
    return wallets.amounts(wallets.statement_rows(sheets))


def wallet_order_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: Decimal = orders.COMMISSION_RATE,
    tolerance: int = 1,
) -> DataFrame:
    """Reconcile each order's wallet statement payout against the expected revenue used in reports."""
    details = wallets.statement_rows(
        parse_workbook_sheets(
            _read_statement_uploads(spark, data_dir), [wallets.DETAILS_SHEET]
        )
    )
    payouts = (
        details.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("statement_rows"),
            F.min_by(cell("Net Income"), F.struct("upload_id", "row_no")).alias("paid"),
        )
    )
    first_order_lines = (
        read_table(spark, data_dir, "shopee_orders")
        .groupBy(order_id("transaction_id").alias("order_id"))
        .agg(F.min(F.struct(*LINE_KEY, "transaction_amount")).alias("line"))
    )
    amount_cols = {
        "paid": rupiah("paid"),
        "amount": F.when(F.isnotnull("line"), rupiah("line.transaction_amount")),
    }
    reconciliation = (
        payouts.join(first_order_lines, "order_id", "left")
        .withColumns(amount_cols)
        .withColumn("expected", orders.revenue("amount", rate))
    )
    difference = (F.col("paid") - F.col("expected")).cast(MONEY_TYPE)
    status = (
        F.when(F.isnull("expected"), "no_order")
        .when(difference < -tolerance, "underpaid")
        .when(difference > tolerance, "overpaid")
        .otherwise("match")
    )
    return reconciliation.select(
        "order_id",
        "statement_rows",
        "paid",
        "expected",
        difference.alias("difference"),
        status.alias("verdict"),
    )


def _keep_first_downloads(lines: DataFrame) -> DataFrame:
    """Deduplicate each portal's transactions across downloads, keeping the earliest. Duplicates within it are retained."""
    keyed_lines = lines.withColumns(
        {"_transaction": transaction_key(), "_download": F.struct(*RANGE_COLUMNS)}
    )
    first_downloads = keyed_lines.groupBy("portal", "_transaction").agg(
        F.min("_download").alias("_download")
    )
    return join_lookup(
        keyed_lines, first_downloads, first_downloads.columns, "left_semi"
    ).drop("_transaction", "_download")


def _read_statement_uploads(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    return read_uploads(spark, data_dir, "wallet_xlsx", folder, report_folder).filter(
        ~exports.is_generated_file()
    )
