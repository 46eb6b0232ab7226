"""Master tables of all outlets' cleaned transactions per date range, and the exports derived from them."""

from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import GRABFOOD, SHOPEEFOOD
from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.functions.text import cleaned, folded, empty_if_null
from ledgerspark.functions.times import ledger_time, format_report_time
from ledgerspark.operators.columns import quoted, union_by_name
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.ranking import keep_first_per_key, add_global_row_number
from ledgerspark.periods import Scope
from ledgerspark.plans.inputs import Lines, Run
from ledgerspark.sinks.reports import write_keyed_report, write_masters, write_report
from ledgerspark.sinks.workbooks import (
    ROWS_PER_SHEET,
    write_workbooks,
    extract_cell_text,
    read_workbook_rows,
)
from ledgerspark.sources import exports, orders
from ledgerspark.sources.exports import RANGE_COLUMNS
from ledgerspark.sources.ledger import LINE_KEY, TIME_COLUMNS, transaction_key
from ledgerspark.sources.lines import (
    fetch_lines,
    join_by_line,
    pack_columns,
    text_columns,
    unpack_columns,
)
from ledgerspark.sources.roster import get_grab_outlets
from ledgerspark.sources.tables import read_table
from ledgerspark.workspace import resolve_output_folder


def build_ledger_master(
    lines: DataFrame,
    collapse_unidentified: bool = False,
    source_table: DataFrame | None = None,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate ledger lines by transaction within each date range and format their timestamps for reports.

    Keeps the first line in file name order. Deduplication runs on a narrow projection, and ``enrich`` may then join
    more columns by file and row number. If ``lines`` is the result of a join, pass its ``source_table`` to fetch the
    payload columns from there and keep them out of that join.
    """
    source_table = (
        lines.drop(*RANGE_COLUMNS, "file_name")
        if source_table is None
        else source_table
    )
    dedup_key = transaction_key(collapse_unidentified)
    line_keys = lines.withColumn("_key", dedup_key).drop(
        *source_table.drop(*LINE_KEY).columns
    )
    deduplicated = fetch_lines(
        source_table,
        keep_first_per_key(
            line_keys, ["_key", *RANGE_COLUMNS], ["file_name", *LINE_KEY]
        ),
        dedup_key,
    )
    enriched = enrich(deduplicated) if enrich else deduplicated
    extra_columns = [
        name for name in enriched.columns if name not in deduplicated.columns
    ]
    master = unpack_columns(enriched, "_cells", text_columns(source_table)).select(
        *map(quoted, [*lines.columns, *extra_columns])
    )
    return master.withColumns(
        {name: format_report_time(ledger_time(name), name) for name in TIME_COLUMNS}
    )


def build_order_master(
    lines: DataFrame, rate: Decimal = orders.COMMISSION_RATE
) -> DataFrame:
    """Clean order lines and add the platform's commission and fees and the merchant's revenue."""
    revenue = orders.revenue("transaction_amount", rate)
    return orders.with_completed_at(
        orders.clean_amounts_and_order_id(lines)
    ).withColumns(
        {
            "complete_time": format_report_time("completed_at", "complete_time"),
            "status": empty_if_null(folded("status")),
            "commission": orders.commission("transaction_amount", rate),
            "ofd_fees": (F.col("food_original_price") - revenue).cast(MONEY_TYPE),
            "revenue": revenue,
        }
    )


def build_full_ledger_master(
    run: Run, collapse_unidentified: bool = False
) -> DataFrame:
    """Build a run's Grab master with all source columns. ``merchant`` is the outlet name taken from the file name."""
    bounds = run.ledger_lines.bounds

    def with_extra_columns(lines: DataFrame) -> DataFrame:
        extras = run.ledger_extras(bounds)
        extra_columns = text_columns(extras)
        lines = join_by_line(
            lines,
            extras.select(*LINE_KEY, pack_columns(extra_columns).alias("_extras")),
        )
        return run.with_other_cells(
            unpack_columns(
                lines.withColumn("merchant", exports.stem()), "_extras", extra_columns
            ),
            bounds,
        )

    source_table = run.table("grab_ledger").filter(bounds)
    return build_ledger_master(
        run.ledger_lines.covered(),
        collapse_unidentified,
        source_table,
        with_extra_columns,
    )


def write_ledger_master(
    run: Run, output: str, collapse_unidentified: bool = False
) -> DataFrame:
    master = build_full_ledger_master(run, collapse_unidentified)
    report_undated_lines(run.ledger_lines, f"{output}/grab")
    return write_masters(
        master, f"{output}/grab", ["file_name", *LINE_KEY], run.master_name
    )


def write_order_master(
    run: Run, output: str, rate: Decimal = orders.COMMISSION_RATE
) -> DataFrame:
    lines = run.order_lines
    master = run.with_other_cells(
        build_order_master(lines.covered(), rate), lines.bounds
    )
    earnings_columns = ["commission", "ofd_fees", "revenue"]
    master = master.select(
        *RANGE_COLUMNS,
        *LINE_KEY,
        "merchant",
        *orders.HEADERS,
        *earnings_columns,
        "other_cells",
    )
    report_undated_lines(lines, f"{output}/shopee")
    return write_masters(
        master, f"{output}/shopee", ["merchant", *LINE_KEY], run.master_name
    )


def report_undated_lines(lines: Lines, output_dir: str) -> None:
    """For a run with explicit dates, write the lines excluded for having no parseable date next to the master."""
    if lines.scope.days:
        write_report(
            lines.undated(), f"{output_dir}/{lines.scope.days.folder}", "undated_lines"
        )


def grab_ledger_master(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    scheduled_on: date | None = None,
    outlets: Sequence[str] | None = None,
    branches: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    loose_status: bool = False,
    collapse_unidentified: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Merge the Grab ledgers of all outlets per date range, deduplicating transactions and keeping all columns.

    Covers every downloaded range, or the last full week before ``scheduled_on``. With explicit dates, builds one master
    of the lines created on those days, regardless of source file. Writes each master to ``grab/<range>``.
    """
    scope = Scope.of(start, end, scheduled_on)
    run = Run(
        spark, data_dir, scope, outlets, branches, accounts, loose_status=loose_status
    )
    return write_ledger_master(
        run, resolve_output_folder(spark, output), collapse_unidentified
    )


def shopee_order_master(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    scheduled_on: date | None = None,
    merchants: Sequence[str] | None = None,
    loose_status: bool = False,
    rate: Decimal = orders.COMMISSION_RATE,
    output: str | None = None,
) -> DataFrame:
    """Merge and clean the Shopee exports of all merchants per date range, adding commission, fees and revenue.

    Filters dates like :func:`grab_ledger_master`, using completion time. Writes each master to ``shopee/<range>``.
    """
    run = Run(
        spark,
        data_dir,
        Scope.of(start, end, scheduled_on),
        merchants=merchants,
        loose_status=loose_status,
    )
    return write_order_master(run, resolve_output_folder(spark, output), rate)


def master_run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    scheduled_on: date | None = None,
) -> DataFrame:
    """Count each master's files, merchants, lines read and duplicates removed, per platform and date range."""
    run = Run(spark, data_dir, Scope.of(start, end, scheduled_on))
    ledger = run.ledger_lines.covered().withColumns(
        {"platform": F.lit(GRABFOOD), "merchant": cleaned("merchant_name")}
    )
    shopee = run.order_lines.covered().withColumn("platform", F.lit(SHOPEEFOOD))
    master_key = ["platform", *RANGE_COLUMNS]
    file_counts = union_by_name(
        lines.groupBy(*master_key, "file_id", "merchant").count()
        for lines in (ledger, shopee)
    )
    input_counts = file_counts.groupBy(*master_key).agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("merchant").alias("merchants"),
        F.sum("count").alias("lines_read"),
    )
    transaction_counts = ledger.groupBy(*master_key).agg(
        F.count_distinct(transaction_key()).alias("master_rows")
    )
    summary = input_counts.join(transaction_counts, master_key, "left").withColumn(
        "master_rows", F.coalesce("master_rows", "lines_read")
    )
    return summary.withColumn(
        "repeats_removed", F.col("lines_read") - F.col("master_rows")
    )


def merged_order_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge all accepted Shopee exports into one report, numbered by merchant and order time.

    Writes ``shopee/Merged_Report``. Reading its files in name order preserves that row order.
    """
    lines = orders.with_completed_at(Run(spark, data_dir).order_lines.covered())
    numbered = add_global_row_number(
        lines, ["merchant", F.asc_nulls_last("completed_at"), *LINE_KEY]
    )
    report = write_report(
        orders.clean_amounts_and_order_id(numbered),
        f"{resolve_output_folder(spark, output)}/shopee",
        "Merged_Report",
    )
    return report.selectExpr(
        "position",
        "merchant",
        "completed_at",
        *LINE_KEY,
        "transaction_id AS order_id",
        "transaction_amount",
    )


def merchant_workbook_export(
    spark: SparkSession,
    data_dir: str,
    *,
    merchants: Sequence[str] | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
    output: str | None = None,
) -> DataFrame:
    """Write one workbook of cleaned orders per Shopee merchant to ``shopee/workbooks``.

    Returns a manifest with control totals read back from the written files.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/shopee"
    files = Run(spark, data_dir, merchants=merchants).order_files.selectExpr(
        "file_id", "merchant AS book", "'Orders' AS sheet"
    )
    sheets = (
        files.select("book", "sheet")
        .distinct()
        .withColumn("headers", F.lit(list(orders.HEADERS.values())))
    )
    lines = orders.clean_amounts_and_order_id(
        exports.join_lines_to_files(
            read_table(spark, data_dir, "shopee_orders"), files, "book", "sheet"
        )
    )
    cells = F.array(*(F.col(name).cast("string") for name in orders.HEADERS))
    numeric_flags = F.lit([name in orders.MONEY_COLUMNS for name in orders.HEADERS])
    rows = lines.select(
        "book", "sheet", *LINE_KEY, cells.alias("cells"), numeric_flags.alias("numeric")
    )
    return _read_control_totals(
        write_workbooks(sheets, rows, LINE_KEY, output_dir, "workbooks", rows_per_sheet)
    )


def account_fan_out(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fan out each Grab account's ledger lines to every outlet that shares the account.

    Writes them to ``grab/outlet_lines``, keyed by label, so that
    :func:`~ledgerspark.sinks.reports.read_keyed_report` can read one outlet's export without scanning the others.
    """
    outlets = (
        get_grab_outlets(read_table(spark, data_dir, "outlet_roster"))
        .select("account", "label")
        .distinct()
    )
    ledger = read_table(spark, data_dir, "grab_ledger").withColumn(
        "account", cleaned("account")
    )
    lines = join_lookup(ledger, outlets, "account")
    report = write_keyed_report(
        lines,
        f"{resolve_output_folder(spark, output)}/grab",
        "outlet_lines",
        "label",
        LINE_KEY,
    )
    return report.select(
        *LINE_KEY, "label", "account", "store_id", "transaction_id", "net_sales"
    )


def _read_control_totals(manifest: DataFrame) -> DataFrame:
    """Compute control totals for each merchant's workbook from the written file."""
    order_id, amount = (
        extract_cell_text(list(orders.HEADERS).index(name))
        for name in ("transaction_id", "transaction_amount")
    )
    totals = (
        read_workbook_rows(manifest)
        .groupBy("book")
        .agg(
            F.count("*").alias("order_rows"),
            F.count_distinct(order_id).alias("distinct_orders"),
            F.sum(amount.cast("bigint")).alias("transaction_amount"),
        )
    )
    return (
        manifest.drop("sheets")
        .join(totals, "book", "left")
        .fillna(0)
        .withColumnRenamed("book", "merchant")
    )
