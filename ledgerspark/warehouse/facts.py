"""The fact table: one row per platform and order, with a common schema across platforms."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import GRABFOOD, SHOPEEFOOD
from ledgerspark.functions.money import MONEY_TYPE, format_percent
from ledgerspark.functions.times import iso_week, month_name, timestamp_ntz_lit
from ledgerspark.operators.columns import union_by_name
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.upsert import ALWAYS_UPDATE
from ledgerspark.sources import ledger, orders

FACT_KEY = ("platform", "external_id")
UNKNOWN = "UNKNOWN"

# Only these columns are updated on merge. Merchant attributes and other amounts keep their original values.
FACT_UPDATE_CONDITIONS = {
    "status": ALWAYS_UPDATE,
    "revenue": ALWAYS_UPDATE,
    "updated_at": "NOT (batch.status <=> stored.status AND batch.revenue <=> stored.revenue)",
}

AMOUNT_COLUMNS = (
    "gross_amount",
    "discounts",
    "delivery_discount",
    "net_sales",
    "marketing_fee",
    "commission",
    "ofd_fees",
    "revenue",
)


def build_fact_rows(
    staged: Mapping[str, DataFrame], dimension: DataFrame, run_time: datetime
) -> DataFrame:
    """Build fact rows from each platform's staged orders, adding merchant attributes, date parts and percentages."""
    normalisers = {
        GRABFOOD: _normalise_grab_orders,
        SHOPEEFOOD: _normalise_shopee_orders,
    }
    all_orders = union_by_name(
        normalisers[platform](df).withColumn("platform", F.lit(platform))
        for platform, df in staged.items()
    )
    stores = dimension.select(
        "store_id",
        F.struct("merchant_id", "group_code", "outlet_name", "branch_name").alias(
            "store"
        ),
    )
    unknown = F.lit(UNKNOWN)
    return join_lookup(all_orders, stores, "store_id", "left").select(
        *FACT_KEY,
        "created_on",
        F.to_date("created_on").alias("transaction_date"),
        F.year("created_on").alias("year"),
        month_name("created_on").alias("month"),
        iso_week("created_on").alias("week"),
        F.hour("created_on").alias("hour"),
        F.coalesce("own_merchant_id", "store.merchant_id", unknown).alias(
            "merchant_id"
        ),
        F.coalesce("store.group_code", unknown).alias("group_code"),
        F.coalesce("store.outlet_name", "own_outlet_name").alias("outlet_name"),
        F.coalesce("store.branch_name", unknown).alias("branch_name"),
        "store_name",
        "status",
        *AMOUNT_COLUMNS,
        format_percent("commission", "net_sales").alias("gmv_vs_ofd_commission"),
        format_percent("ofd_fees", "net_sales").alias("gmv_vs_ofd_fees"),
        format_percent("revenue", "net_sales").alias("gmv_vs_revenue"),
        timestamp_ntz_lit(run_time).alias("updated_at"),
    )


def _normalise_grab_orders(staged: DataFrame) -> DataFrame:
    itemised = staged.withColumns(
        {"net_sales": ledger.itemised_net_sales(), "ofd_fees": ledger.itemised_fees()}
    )
    return itemised.selectExpr(
        "long_order_id AS external_id",
        "created_on",
        "store_id",
        "merchant_id AS own_merchant_id",
        "merchant_name AS own_outlet_name",
        "store_name",
        "status",
        "amount AS gross_amount",
        "discount_merchant_funded AS discounts",
        "delivery_fee_discount_merchant_funded AS delivery_discount",
        "net_sales",
        "marketing_success_fee AS marketing_fee",
        "order_commission AS commission",
        "ofd_fees",
        f"CAST(net_sales - ofd_fees AS {MONEY_TYPE}) AS revenue",
    )


def _normalise_shopee_orders(staged: DataFrame) -> DataFrame:
    # Staged revenue reflects corrections, but fact revenue is based on the originally reported amount.
    with_original_revenue = staged.withColumn(
        "revenue", orders.revenue("transaction_amount")
    )
    discounts_sql = "item_discounts + flash_sale_discount + merchant_voucher_subsidy + food_voucher_subsidy"
    return with_original_revenue.selectExpr(
        "transaction_id AS external_id",
        "complete_time AS created_on",
        "store_id",
        "CAST(NULL AS string) AS own_merchant_id",
        "store_name AS own_outlet_name",
        "store_name",
        "status",
        "food_original_price AS gross_amount",
        f"CAST({discounts_sql} AS {MONEY_TYPE}) AS discounts",
        f"CAST(NULL AS {MONEY_TYPE}) AS delivery_discount",
        "net_sales",
        f"CAST(NULL AS {MONEY_TYPE}) AS marketing_fee",
        "commission",
        "commission AS ofd_fees",
        "revenue",
    )
