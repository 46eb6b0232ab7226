"""Jobs that export one workbook per outlet, store or brand. Each job returns data read back from its workbooks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import MONEY_TOTAL_TYPE, rupiah
from ledgerspark.functions.times import format_range_folder
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.months import month_columns
from ledgerspark.operators.ranking import add_group_row_number
from ledgerspark.periods import DEFAULT_RUN_DATE, Period, Scope
from ledgerspark.plans import saved_baselines as saved
from ledgerspark.plans.baselines import (
    APP_LABELS,
    last_month_with_sales,
    outlet_baselines,
)
from ledgerspark.plans.brands import read_brand_statements
from ledgerspark.plans.inputs import Run
from ledgerspark.plans.store_performance import (
    FEED_METRICS,
    build_daily_store_report,
    clip_range_to_scope,
)
from ledgerspark.sinks.reports import write_report
from ledgerspark.sinks.workbooks import (
    ROWS_PER_SHEET,
    CopyNumbering,
    add_workbooks,
    file_stem,
    write_workbooks,
    extract_cell_text,
    read_workbook_rows,
)
from ledgerspark.sources import wallets
from ledgerspark.sources.analytics import STORE_RANGE_KEY
from ledgerspark.sources.uploads import disambiguate_headers
from ledgerspark.sources.workbooks import rejected_workbooks
from ledgerspark.workspace import measured, resolve_output_folder, run_concurrently

BASELINE_PREFIX = "BASELINE_GABUNGAN_"

# Maps each column of the daily store report to its workbook header.
STORE_HEADERS = {
    "day": "Tanggal",
    "outlet_name": "Outlet Name",
    "store_id": "Store ID",
    "gross": "Penjualan Kotor",
    "commission": "Biaya Komisi",
    "ads": "Pengeluaran Iklan & Diskon",
    "orders": "Order Sukses",
    "cancelled": "Order Batal",
}

# Wallet workbook headers: the source file column, and the column to sum in each sheet.
WALLET_FILE_HEADER = "Merchant Filter Name"
WALLET_TOTAL_HEADERS = {
    sheet: headers[-1] for sheet, headers in wallets.MONEY_COLUMNS.items()
}


def outlet_baseline_workbooks(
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
    """Write each outlet's combined baseline as a workbook that can be edited and then recalculated.

    The workbooks go to ``baseline/<range>/workbooks``, in the layout that ``saved_baseline_recalculation`` reads.
    """
    period = Period.previous_months(run_date).overridden(start, end)
    output = resolve_output_folder(spark, output)
    num_months = len(period.months)
    month_cols = month_columns(len(period.months))
    baselines = measured(
        outlet_baselines(spark, data_dir, period, outlets, calendar_months, output)
    )
    books = baselines.groupBy("outlet").agg(
        F.max(last_month_with_sales(num_months)).alias("months")
    )
    books = books.withColumns(
        {
            "book": F.concat(F.lit(BASELINE_PREFIX), "outlet"),
            "sheet": F.lit(saved.SUMMARY_SHEET_NAME),
        }
    )

    def build_row(labels: Column, months: Column, averages: Column) -> Column:
        return F.concat(labels, F.slice(months, 1, 2 * F.col("months")), averages)

    month_headers = [
        f"{prefix}{n}"
        for n in range(1, num_months + 1)
        for prefix in (saved.MONTH_SALES_PREFIX, saved.MONTH_ORDERS_PREFIX)
    ]
    headers = build_row(
        *map(
            F.lit,
            ([saved.MERCHANT, saved.APP], month_headers, list(saved.AVERAGE_HEADERS)),
        )
    )
    cells = build_row(
        _texts("merchant", "app_label"),
        _texts(*month_cols),
        _texts("avg_sales", "avg_orders"),
    )
    order_by = [F.array_position(F.lit(list(APP_LABELS)), F.col("platform")), "source"]
    rows = join_lookup(
        add_group_row_number(baselines, ["outlet"], order_by, "row_no"), books, "outlet"
    ).withColumn("cells", cells)
    rows = measured(
        rows.withColumn("numeric", F.transform("cells", lambda _, index: index >= 2))
    )
    sheets = books.withColumn("headers", headers)
    manifest = write_workbooks(
        sheets, rows, ["row_no"], f"{output}/baseline/{period.folder}", "workbooks"
    )

    def parse_month_cell(index: int, name: str) -> Column:
        cell = F.when(F.col("months") > index // 2, extract_cell_text(2 + index))
        return cell.cast("bigint" if index % 2 else MONEY_TOTAL_TYPE).alias(name)

    workbook_rows = read_workbook_rows(manifest).join(
        rows.select("book", "row_no", "outlet", "source", "months"), ["book", "row_no"]
    )
    return join_lookup(workbook_rows, manifest, "book").select(
        "outlet",
        "row_no",
        "path",
        "source",
        extract_cell_text(0).alias("merchant"),
        extract_cell_text(1).alias("app_label"),
        "months",
        *(parse_month_cell(index, name) for index, name in enumerate(month_cols)),
        extract_cell_text(2 * F.col("months") + 2).cast("double").alias("avg_sales"),
        extract_cell_text(2 * F.col("months") + 3).cast("bigint").alias("avg_orders"),
    )


def gofood_store_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    scheduled_on: date | None = None,
    outlets: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write one daily report workbook per GoFood store and fetched date range to ``gofood/<range>``.

    If dates are given, each range is clipped to them. Existing workbooks are preserved, and new ones get the suffix
    ``_v1``, ``_v2`` and so on.
    """
    run = Run(spark, data_dir, Scope.of(start, end, scheduled_on), outlets)
    output = resolve_output_folder(spark, output)
    key_cols = {
        "book": F.concat_ws("/", format_range_folder(), "store_id"),
        "sheet": F.lit("Daily Report"),
    }
    daily_report = measured(
        clip_range_to_scope(
            build_daily_store_report(run, output), run.scope
        ).withColumns(key_cols)
    )
    books = measured(
        daily_report.select(*key_cols, *STORE_RANGE_KEY, "outlet_name").distinct()
    )
    stem = file_stem(
        F.concat_ws("_", F.substring("outlet_name", 1, 60), "store_id"),
        F.col("store_id"),
    )
    sheets = books.withColumns(
        {
            "folder": format_range_folder(),
            "stem": stem,
            "headers": F.lit(list(STORE_HEADERS.values())),
        }
    )
    numeric_flags = F.lit([name in FEED_METRICS for name in STORE_HEADERS])
    rows = daily_report.withColumns(
        {"cells": _texts(*STORE_HEADERS), "numeric": numeric_flags}
    )
    manifest = add_workbooks(
        sheets,
        rows,
        ["day", "cells"],
        f"{output}/gofood",
        CopyNumbering("_v", first=1, digits=1),
    )

    metric_sums = [
        F.sum(extract_cell_text(list(STORE_HEADERS).index(name)).cast("bigint")).alias(
            name
        )
        for name in FEED_METRICS
    ]
    totals = (
        read_workbook_rows(manifest)
        .groupBy("book")
        .agg(F.count("*").alias("day_rows"), *metric_sums)
    )
    summary = books.join(manifest, "book").join(totals, "book")
    return summary.select(
        *STORE_RANGE_KEY, "path", "outlet_name", "day_rows", *FEED_METRICS
    )


def brand_wallet_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    portals: Sequence[str] | None = None,
    folder: str | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
    output: str | None = None,
) -> DataFrame:
    """Merge each virtual brand's wallet statements into one four-sheet workbook in ``shopee_vb/workbooks``.

    Reads the inbox, or the workbooks in ``folder``, and reports the unreadable ones. Existing workbooks are preserved,
    and new ones get the suffix ``-02``, ``-03`` and so on. Returns each sheet's row count, source file count and total.
    """
    target = f"{resolve_output_folder(spark, output)}/shopee_vb"
    sheet_keys = ["book", "sheet"]
    decoded, upload_merchants = read_brand_statements(
        spark, data_dir, portals, folder, target
    )
    statements = join_lookup(
        decoded.filter("sheet IS NOT NULL"),
        upload_merchants.withColumnRenamed("merchant", "book"),
        "upload_id",
    )
    statements = with_columns_no_pushdown(
        statements, own_keys=disambiguate_headers("header_keys")
    )
    layouts, _ = run_concurrently(
        spark,
        lambda: measured(_build_wallet_layouts(statements)),
        lambda: write_report(
            rejected_workbooks(decoded), target, "unreadable_workbooks"
        ),
    )

    def get_normalized_cell(source_index: Column, is_money: Column) -> Column:
        text = F.get("cells", source_index)
        return F.when(
            is_money & (source_index >= 0), rupiah(text).cast("string")
        ).otherwise(text)

    source_indices = F.transform(
        "column_keys", lambda key: (F.array_position("own_keys", key) - 1).cast("int")
    )
    indexed = join_lookup(
        statements, layouts.select(*sheet_keys, "column_keys", "is_money"), sheet_keys
    ).withColumn("places", source_indices)
    order_by = ["file_name", "upload_id", "row_no"]
    rows = wallets.statement_rows(indexed).select(
        *sheet_keys,
        *order_by,
        F.array_prepend(
            F.zip_with("places", "is_money", get_normalized_cell), F.col("file_name")
        ).alias("cells"),
        F.array_prepend("is_money", False).alias("numeric"),
    )
    sheets = layouts.withColumns(
        {"folder": F.lit("workbooks"), "stem": file_stem(F.col("book"))}
    )
    manifest = add_workbooks(
        sheets,
        rows,
        order_by,
        target,
        CopyNumbering("-", first=2, digits=2),
        rows_per_sheet,
    )

    workbook_rows = join_lookup(
        read_workbook_rows(manifest),
        layouts.select(*sheet_keys, "total_place"),
        sheet_keys,
    )
    totals = workbook_rows.groupBy(*sheet_keys).agg(
        F.count("*").alias("data_rows"),
        F.count_distinct(extract_cell_text(0)).alias("files"),
        F.sum(
            F.when(
                F.col("total_place") > 0, extract_cell_text(F.col("total_place"))
            ).cast("bigint")
        ).alias("amount"),
    )
    all_sheets = layouts.select(*sheet_keys).join(
        manifest.select("book", "path"), "book"
    )
    return (
        all_sheets.join(totals, sheet_keys, "left")
        .fillna(0)
        .withColumnRenamed("book", "merchant")
    )


def _build_wallet_layouts(statements: DataFrame) -> DataFrame:
    """Build the four sheet layouts for every brand with at least one row.

    Each layout is the union of that sheet's columns across the brand's uploads, in order of first appearance.
    A sheet missing from every upload defaults to its money columns.
    """
    columns = statements.select("*", F.posexplode("own_keys").alias("place", "key"))
    occurrence = F.struct(
        "file_name",
        "upload_id",
        "place",
        "key",
        F.get("headers", F.col("place")).alias("header"),
    )
    first_occurrences = columns.groupBy("book", "sheet", "key").agg(
        F.min(occurrence).alias("seen")
    )
    uploaded_columns = first_occurrences.groupBy("book", "sheet").agg(
        F.sort_array(F.collect_list("seen")).alias("seen")
    )

    sheet_specs = [
        F.struct(*map(F.lit, (name, money_headers, WALLET_TOTAL_HEADERS[name])))
        for name, money_headers in wallets.MONEY_COLUMNS.items()
    ]
    books = wallets.statement_rows(statements).select("book").distinct()
    sheets = books.select("book", F.posexplode(F.array(*sheet_specs))).select(
        "book", "pos", "col.*"
    )
    sheets = sheets.toDF("book", "sheet_no", "sheet", "money", "total").join(
        uploaded_columns, ["book", "sheet"], "left"
    )
    money_keys = F.transform("money", lambda header: F.lower(header))
    column_keys = F.coalesce("seen.key", money_keys)
    return sheets.select(
        "book",
        "sheet",
        "sheet_no",
        F.array_prepend(F.coalesce("seen.header", "money"), WALLET_FILE_HEADER).alias(
            "headers"
        ),
        column_keys.alias("column_keys"),
        F.transform(column_keys, lambda key: F.array_contains(money_keys, key)).alias(
            "is_money"
        ),
        F.array_position(column_keys, F.lower("total")).alias("total_place"),
    )


def _texts(*columns: str) -> Column:
    return F.array(*(F.col(name).cast("string") for name in columns))
