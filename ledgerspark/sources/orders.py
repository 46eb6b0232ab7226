"""Shopee order exports: column parsing and revenue calculations."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import order_id
from ledgerspark.functions.money import MONEY_TYPE, rupiah
from ledgerspark.functions.text import contains_any
from ledgerspark.functions.times import order_time

# Platform commission assumed by reports, as a fraction of an order's transaction amount.
COMMISSION_RATE = Decimal("0.25")

# Column names mapped to their source headers, in export order.
HEADERS = {
    "store_id": "Store ID",
    "store_name": "Nama Toko",
    "transaction_type": "Tipe Transaksi",
    "transaction_id": "No. Pesanan",
    "complete_time": "Waktu Penyelesaian",
    "status": "Status",
    "food_original_price": "Harga Makanan",
    "item_discounts": "Diskon",
    "flash_sale_discount": "Diskon Flash Sale",
    "surcharge_fee": "Biaya Tambahan",
    "merchant_voucher_subsidy": "Subsidi Merchant untuk Voucher Deals",
    "platform_flash_sale_subsidy": "Subsidi Platform untuk Flash Sale",
    "food_voucher_subsidy": "Subsidi Voucher Makanan",
    "food_direct_discount": "Diskon Langsung",
    "transaction_amount": "Nilai Transaksi",
    "checkout_murah_price": "Harga Checkout Murah",
    "notes": "Notes",
}
TEXT_COLUMNS = (
    "store_id",
    "store_name",
    "transaction_type",
    "transaction_id",
    "complete_time",
    "status",
    "notes",
)
MONEY_COLUMNS = tuple(name for name in HEADERS if name not in TEXT_COLUMNS)


def is_cancelled() -> Column:
    """Return whether the status indicates a cancellation, in Indonesian or English."""
    return contains_any("status", "batal", "cancel")


def parse_money_columns(orders: DataFrame, money_type: str = "bigint") -> DataFrame:
    """Parse the money columns as whole rupiah."""
    # Ten copies of the expression would generate a method too long for the JVM to compile, doubling the cost.
    parsed_df = orders.withColumn(
        "_amounts", F.transform(F.array(*MONEY_COLUMNS), rupiah)
    )
    amounts = {
        name: F.expr(f"CAST(_amounts[{index}] AS {money_type})")
        for index, name in enumerate(MONEY_COLUMNS)
    }
    return parsed_df.withColumns(amounts).drop("_amounts")


def clean_amounts_and_order_id(orders: DataFrame) -> DataFrame:
    """Parse the money columns as whole rupiah and normalize the order ID."""
    return parse_money_columns(orders).withColumn(
        "transaction_id", order_id("transaction_id")
    )


def with_completed_at(orders: DataFrame) -> DataFrame:
    """Add ``completed_at``, parsed from ``complete_time``. Unparseable values become null."""
    return orders.withColumn("completed_at", order_time("complete_time"))


def net_sales() -> Column:
    """Return the food price minus item discounts. Expects parsed columns."""
    return F.col("food_original_price") - F.col("item_discounts")


def commission(amount_col: str, rate: Decimal = COMMISSION_RATE) -> Column:
    return (F.col(amount_col) * rate).cast(MONEY_TYPE)


def revenue(amount_col: str, rate: Decimal = COMMISSION_RATE) -> Column:
    """Return the merchant's revenue: the amount minus commission."""
    return (F.col(amount_col) - commission(amount_col, rate)).cast(MONEY_TYPE)
