"""Parse Shopee wallet statements: workbooks with four sheets, each with its own schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import is_plain
from ledgerspark.functions.money import rupiah
from ledgerspark.functions.text import cleaned
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.sources.uploads import (
    UPLOAD_KEY,
    cell,
    has_header,
    other_cells,
    with_other_headers,
)
from ledgerspark.sources.workbooks import explode_sheet_rows

DETAILS_SHEET = "Order_Payment_Details"

# Money column headers by statement sheet.
MONEY_COLUMNS = {
    "Overall": ["Amount"],
    DETAILS_SHEET: [
        "Order Amount",
        "Merchant Service Charge",
        "PB1",
        "Merchant Surcharge Fee",
        "Merchant Prepaid Subsidy",
        "Platform Flash Sale Subsidy",
        "Merchant Shipping Fee Voucher Subsidy",
        "Food Direct Discount",
        "Merchant Food Voucher Subsidy",
        "Subtotal",
        "Total",
        "Commission",
        "Net Income",
    ],
    "Adjustment": ["Wallet Adjustment Amount"],
    "Ads_Deduction": ["Ads Bill Amount", "Actual Ads Deduction Amount"],
}

# Order ID headers in Indonesian and English statements.
_INDONESIAN_ID = "No. Pesanan"
_ENGLISH_ID = "Order ID"


def statement_rows(sheets: DataFrame) -> DataFrame:
    """Explode statement sheets into rows with ``order_id``, ``money_columns`` and ``amounts``.

    Payment detail rows with an invalid order ID, such as totals, are dropped. An amount is null if its column
    is missing from the sheet.
    """
    money_columns = F.coalesce(
        *(
            F.when(F.col("sheet") == sheet, F.lit(headers))
            for sheet, headers in MONEY_COLUMNS.items()
        )
    )
    id_header = F.when(has_header(_INDONESIAN_ID), _INDONESIAN_ID).when(
        has_header(_ENGLISH_ID), _ENGLISH_ID
    )
    sheets = sheets.withColumns(
        {
            "money_columns": money_columns,
            "id_header": F.when(F.col("sheet") == DETAILS_SHEET, id_header),
        }
    )
    rows = with_columns_no_pushdown(
        explode_sheet_rows(sheets), order_id=cleaned(cell(F.col("id_header")))
    )
    valid_rows = rows.filter(F.isnull("id_header") | is_plain("order_id"))
    return valid_rows.withColumn(
        "amounts",
        F.transform(
            "money_columns",
            lambda header: F.when(has_header(header), rupiah(cell(header))),
        ),
    )


def amounts(rows: DataFrame) -> DataFrame:
    """Unpivot amounts to one row per statement row and money column present in its sheet."""
    unpivoted = rows.select(
        "*",
        F.inline(F.arrays_zip("money_columns", "amounts")).alias(
            "money_column", "amount"
        ),
    )
    return unpivoted.filter("amount IS NOT NULL").select(
        "upload_id",
        "sheet",
        "row_no",
        "money_column",
        "file_name",
        "order_id",
        "amount",
    )


def parse_wallet_sheet(sheets: DataFrame, sheet_name: str) -> DataFrame:
    """Parse the named sheet of every statement into rows with all its money columns and an ``other_cells`` map."""
    money_columns = MONEY_COLUMNS[sheet_name]
    return statement_rows(
        with_other_headers(sheets.filter(F.col("sheet") == sheet_name), money_columns)
    ).select(
        *UPLOAD_KEY,
        "row_no",
        *(["order_id"] if sheet_name == DETAILS_SHEET else []),
        *(
            F.get("amounts", index).alias(header)
            for index, header in enumerate(money_columns)
        ),
        other_cells(),
    )
