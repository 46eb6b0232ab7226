"""Recalculate and summarise saved baseline workbooks whose averages are stale after manual edits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import PLATFORMS, platform_of
from ledgerspark.functions.money import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    plain_number,
    rounded_quotient,
    rupiah_text,
    truncated_quotient,
)
from ledgerspark.operators.series import sum_over_calendar
from ledgerspark.sinks.reports import write_report
from ledgerspark.sinks.workbooks import write_workbooks
from ledgerspark.sources.uploads import UPLOAD_KEY, cell, matching_indexes, read_uploads
from ledgerspark.sources.workbooks import (
    rejected_workbooks,
    explode_sheet_rows,
    parse_workbook_sheets,
)
from ledgerspark.workspace import (
    checkpoint_frame,
    resolve_output_folder,
    run_concurrently,
)

# Sheet name and column headers of a saved baseline. Monthly headers end with the month number.
SUMMARY_SHEET_NAME = "Baseline Summary"
MERCHANT, APP = "Merchant", "Aplikasi"
MONTH_SALES_PREFIX = "Omzet Bulan ke-"
MONTH_ORDERS_PREFIX = "Order Bulan ke-"
AVERAGE_HEADERS = ("Rata-rata Omzet", "Rata-rata Order")


def parse_baseline_sheets(uploads: DataFrame) -> DataFrame:
    """Parse each upload's summary sheet and add a ``months`` count, which is 0 if the sheet is unusable."""
    month_count = zero_if_null(
        F.array_size(_header_indexes_with_prefix(MONTH_ORDERS_PREFIX))
    )
    return parse_workbook_sheets(uploads, [SUMMARY_SHEET_NAME]).withColumn(
        "months", month_count
    )


def get_rejected_baselines(sheets: DataFrame) -> DataFrame:
    reason = F.when(F.isnull("sheet"), "no_summary_sheet").when(
        F.col("months") == 0, "no_month_columns"
    )
    return rejected_workbooks(sheets, reason)


def recalculate_averages(sheets: DataFrame) -> DataFrame:
    """Return each data row with its total ``sales`` and ``orders`` and recalculated monthly averages."""
    rows = explode_sheet_rows(sheets.filter("months > 0")).withColumns(
        {
            "merchant": cell(MERCHANT),
            "app_label": cell(APP),
            "sales": _sum_columns_with_prefix(MONTH_SALES_PREFIX),
            "orders": _sum_columns_with_prefix(MONTH_ORDERS_PREFIX),
        }
    )
    return rows.withColumns(
        {
            "avg_sales": truncated_quotient("sales", "months"),
            "avg_orders": rounded_quotient("orders", "months"),
        }
    )


def summarise_platforms(sheets: DataFrame) -> DataFrame:
    """Return the row count and monthly averages for each of the three platforms, per valid workbook."""
    group_keys = [*UPLOAD_KEY, "months"]
    rows = recalculate_averages(sheets).select(
        *group_keys,
        platform_of("app_label").alias("platform"),
        F.lit(1).alias("portals"),
        "sales",
        "orders",
    )
    workbook_platforms = sheets.filter("months > 0").select(
        *group_keys, F.explode(F.lit(list(PLATFORMS))).alias("platform")
    )
    totals = sum_over_calendar(
        rows.filter("platform IS NOT NULL"),
        workbook_platforms,
        ["portals", "sales", "orders"],
    )
    return totals.select(
        "upload_id",
        "platform",
        "portals",
        rounded_quotient("sales", "months").alias("avg_sales"),
        rounded_quotient("orders", "months").alias("avg_orders"),
    ).withColumn("sales_text", rupiah_text("avg_sales"))


def saved_baseline_recalculation(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    dry_run: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Recalculate the averages in saved baseline workbooks from their monthly columns.

    Reads the inbox, or the workbooks in ``folder``. Unless ``dry_run`` is set, writes the updated workbooks
    and a report of rejected workbooks, with reasons, to ``saved_baselines``.
    """
    output_dir = (
        f"{resolve_output_folder(spark, None if dry_run else output)}/saved_baselines"
    )
    sheets = parse_baseline_sheets(
        read_uploads(spark, data_dir, "baseline_xlsx", folder, output_dir)
    )
    if not dry_run:
        sheets = checkpoint_frame(sheets)
        run_concurrently(
            spark,
            lambda: _write_recalculated(sheets, output_dir),
            lambda: write_report(
                get_rejected_baselines(sheets), output_dir, "rejected_workbooks"
            ),
        )
    columns = [
        "upload_id",
        "row_no",
        "merchant",
        "app_label",
        "months",
        "avg_sales",
        "avg_orders",
    ]
    return recalculate_averages(sheets).select(*columns)


def saved_baseline_platforms(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Summarise each saved baseline workbook per platform: portal count and average monthly sales and orders.

    Reads the inbox, or the workbooks in ``folder``. Writes ``saved_baselines/platform_summary``.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/saved_baselines"
    sheets = checkpoint_frame(
        parse_baseline_sheets(
            read_uploads(spark, data_dir, "baseline_xlsx", folder, output_dir)
        )
    )
    return write_report(summarise_platforms(sheets), output_dir, "platform_summary")


def _header_indexes_with_prefix(prefix: str) -> Column:
    return matching_indexes(
        F.transform("header_keys", lambda key: key.startswith(prefix.lower()))
    )


def _sum_columns_with_prefix(prefix: str) -> Column:
    def add_cell_value(total: Column, index: Column) -> Column:
        return (total + zero_if_null(plain_number(F.get("cells", index)))).cast(
            MONEY_TOTAL_TYPE
        )

    return F.aggregate(
        _header_indexes_with_prefix(prefix),
        F.lit(0).cast(MONEY_TOTAL_TYPE),
        add_cell_value,
    )


def _write_recalculated(sheets: DataFrame, folder: str) -> DataFrame:
    """Write each sheet with its original columns, the parsed monthly values and the recalculated averages."""
    average_keys = [header.lower() for header in AVERAGE_HEADERS]
    sheets = sheets.filter("months > 0").withColumns(
        {
            "book": F.concat_ws(
                "_", F.regexp_replace("file_name", r"\.xlsx\z", ""), "upload_id"
            ),
            "kept": matching_indexes(
                F.transform("header_keys", lambda key: ~key.isin(average_keys))
            ),
        }
    )

    def is_month_column(index: Column) -> Column:
        return F.get("header_keys", index).rlike(
            f"(?i)^(?:{MONTH_SALES_PREFIX}|{MONTH_ORDERS_PREFIX})"
        )

    def format_cell(index: Column) -> Column:
        text = F.get("cells", index)
        return F.when(
            is_month_column(index), zero_if_null(plain_number(text)).cast("string")
        ).otherwise(text)

    headers = F.concat(
        F.transform("kept", lambda index: F.get("headers", index)),
        F.lit(list(AVERAGE_HEADERS)),
    )
    cells = F.concat(
        F.transform("kept", format_cell),
        F.array("avg_sales", "avg_orders").cast("array<string>"),
    )
    numeric_flags = F.concat(F.transform("kept", is_month_column), F.lit([True, True]))
    layouts = sheets.select("book", "sheet", headers.alias("headers")).distinct()
    rows = recalculate_averages(sheets.withColumn("numeric", numeric_flags)).withColumn(
        "cells", cells
    )
    return write_workbooks(layouts, rows, ["row_no"], folder, "recalculated")
