"""Ingest raw uploads into tables.

Each file-based job reads the inbox or, if ``folder`` is given, the files in that folder. Any files it skips there
are reported in ``ingest/unread_files``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.sinks.reports import write_report
from ledgerspark.sources import ledger, orders
from ledgerspark.sources.delimited import (
    parse_csv_files,
    explode_csv_rows,
    parse_and_repair_rows,
)
from ledgerspark.sources.exports import REQUIRED_LEDGER_HEADERS, find_missing_headers
from ledgerspark.sources.roster_files import roster_rows
from ledgerspark.sources.tables import read_table
from ledgerspark.sources.uploads import (
    UPLOAD_KEY,
    cell,
    other_cells,
    read_uploads,
    with_other_headers,
)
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

LEDGER_COLUMNS = (
    "store_id",
    "store_name",
    "created_on",
    "updated_on",
    "category",
    "status",
    "transaction_id",
    "long_order_id",
    "amount",
    "net_sales",
    "total",
    "description",
)

ROSTER_COLUMNS = [
    "app_label",
    "outlet_name",
    "branch_name",
    "store_id",
    "status",
    "username",
    "second_username",
]

# Maps a sheet's column count to the 1-based position of the free-text column that may contain unquoted commas.
FREE_TEXT_POSITION_BY_WIDTH = {9: 6, 4: 4}

_ORDER_RESULT_COLUMNS = (
    "store_id",
    "store_name",
    "transaction_type",
    "transaction_id",
    "complete_time",
    "status",
    "food_original_price",
    "item_discounts",
    "transaction_amount",
    "notes",
)


def ledger_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load raw ledger CSV files, in any column order, into the typed table ``ingest/ledger``.

    Files that lack required columns are reported in ``ingest/rejected_ledger_files`` with the missing headers.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/ingest"
    files = parse_csv_files(
        read_uploads(spark, data_dir, "ledger_csv", folder, output_dir)
    )
    files = with_columns_no_pushdown(
        files,
        missing_headers=find_missing_headers(
            F.coalesce("headers", F.array()), REQUIRED_LEDGER_HEADERS
        ),
    )
    rejected = files.filter("size(missing_headers) > 0").selectExpr(
        *UPLOAD_KEY,
        "if(headers IS NULL, 'empty', 'missing_columns') AS reason",
        "missing_headers",
    )
    columns = [cell(ledger.HEADERS[name]).alias(name) for name in LEDGER_COLUMNS]
    lines = explode_csv_rows(files.filter("size(missing_headers) = 0")).select(
        "upload_id", "row_no", *columns
    )
    table, _ = run_concurrently(
        spark,
        lambda: write_report(
            lines.select("upload_id", "row_no", *ledger.parse_columns(*LEDGER_COLUMNS)),
            output_dir,
            "ledger",
        ),
        lambda: write_report(rejected, output_dir, "rejected_ledger_files"),
    )
    return table


def insights_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse Grab's pre-aggregated daily food-delivery sales into the typed table ``ingest/insights``."""
    insights = ledger.parse_food_insights(read_table(spark, data_dir, "grab_insights"))
    return write_report(
        insights, f"{resolve_output_folder(spark, output)}/ingest", "insights"
    )


def ragged_sheet_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Repair hand-edited CSV files with unquoted commas or short rows so every row matches the header's column count."""
    uploads = read_uploads(
        spark,
        data_dir,
        "ragged_csv",
        folder,
        f"{resolve_output_folder(spark, output)}/ingest",
    )
    rows = parse_and_repair_rows(uploads, FREE_TEXT_POSITION_BY_WIDTH)
    return rows.selectExpr(
        "upload_id", "row_no", "header_keys AS headers", "cells", "repair"
    )


def roster_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read roster downloads into one schema, handling duplicate headers, extra whitespace and header aliases."""
    uploads = read_uploads(
        spark,
        data_dir,
        "roster_csv",
        folder,
        f"{resolve_output_folder(spark, output)}/ingest",
    )
    rows = roster_rows(uploads, ROSTER_COLUMNS)
    return rows.select(
        "upload_id",
        "row_no",
        *ROSTER_COLUMNS,
        F.coalesce("second_username", "username").alias("login"),
    )


def order_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the first sheet of each Shopee order workbook as raw strings and return the main columns.

    Writes the known columns, plus an ``other_cells`` map of the rest, to ``ingest/orders``. Empty and unreadable
    files are reported in ``ingest/rejected_order_files``.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/ingest"
    sheets = checkpoint_frame(
        parse_workbook_sheets(
            read_uploads(spark, data_dir, "orders_xlsx", folder, output_dir)
        )
    )
    lineage_columns = ["upload_id", "row_no", "file_name"]

    def write_orders() -> DataFrame:
        known_columns = [
            cell(header).alias(name) for name, header in orders.HEADERS.items()
        ]
        rows = explode_sheet_rows(with_other_headers(sheets, orders.HEADERS.values()))
        return write_report(
            rows.select(*lineage_columns, *known_columns, other_cells()),
            output_dir,
            "orders",
        )

    rejected = rejected_workbooks(sheets, F.when(F.isnull(F.get("rows", 0)), "empty"))
    table, _ = run_concurrently(
        spark,
        write_orders,
        lambda: write_report(rejected, output_dir, "rejected_order_files"),
    )
    return table.select(*lineage_columns, *_ORDER_RESULT_COLUMNS)
