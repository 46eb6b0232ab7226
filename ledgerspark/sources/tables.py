"""Input table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sinks.layouts import GRAB_EXTRA_HEADERS
from ledgerspark.sinks.tables import StoredTable
from ledgerspark.storage import Location, read_parquet

SCHEMAS = {
    "export_files": """
        file_id bigint, feed string, range_start date, range_end date, file_name string,
        modified_at timestamp_ntz, header_cells array<string>""",
    "grab_ledger": """
        file_id bigint, row_no bigint, account string, merchant_name string, merchant_id string,
        store_name string, store_id string, updated_on string, created_on string, category string,
        status string, transaction_id string, long_order_id string, short_order_id string, order_type string,
        payment_method string, transfer_date string, amount string, discount_merchant_funded string,
        delivery_fee_discount_merchant_funded string, net_sales string, marketing_success_fee string,
        order_commission string, step_up_commission string, total string, cancellation_reason string,
        description string""",
    "grab_ledger_extras": "file_id bigint, row_no bigint, "
    + ", ".join(f"{name} string" for name in GRAB_EXTRA_HEADERS),
    "grab_insights": """
        file_id bigint, row_no bigint, account string, report_date string, merchant string,
        grab_service string, net_sales_rp string, number_of_transactions string""",
    "shopee_orders": """
        file_id bigint, row_no bigint, store_id string, store_name string, transaction_type string,
        transaction_id string, complete_time string, status string, food_original_price string,
        item_discounts string, flash_sale_discount string, surcharge_fee string,
        merchant_voucher_subsidy string, platform_flash_sale_subsidy string, food_voucher_subsidy string,
        food_direct_discount string, transaction_amount string, checkout_murah_price string, notes string""",
    "other_cells": "file_id bigint, row_no bigint, other_cells map<string, string>",
    "gofood_bookings": """
        booking_id string, time_ms bigint, store_id string,
        detail struct<status: string, cancel_reason_code: string, restaurant_accepted_timestamp: bigint>""",
    "gofood_responses": """
        response_id bigint, store_id string, metric string, range_start date, range_end date,
        fetched_at timestamp_ntz, body string""",
    "portal_pages": """
        page_id bigint, endpoint string, account string, store_id string, page_no int,
        fetched_at timestamp_ntz, body string""",
    "outlet_roster": """
        roster_row bigint, app_label string, outlet_name string, branch_name string, group_code string,
        owner_name string, store_id string, merchant_id string, merchant_name string, status string,
        manager string, username string, second_username string, email string, second_email string,
        phone string""",
    "portal_logins": """
        login_row bigint, sheet string, portal string, portal_role string, merchant_name string,
        username string, phone string, notes string, manager string""",
    "dim_merchants": """
        store_id string, platform string, outlet_name string, branch_name string, group_code string,
        owner_name string, merchant_id string, merchant_name string, username string, status string,
        is_active boolean, updated_at timestamp_ntz""",
    "run_requests": """
        request_id bigint, feed string, outlet_names string, branch_name string, manager_names string,
        account string, start_text string, end_text string, requested_at timestamp_ntz, saved_file string""",
    "inbox_files": """
        upload_id bigint, kind string, file_name string, modified_at timestamp_ntz, file_bytes binary""",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table, falling back to the ``StoredTable`` of the same name.

    A missing ``optional`` table is returned as an empty DataFrame, provided that ``data_dir`` exists.
    """
    path = f"{data_dir}/{name}.parquet"
    if not Location(spark, path).exists():
        stored_table = StoredTable(spark, f"{data_dir}/{name}")
        if stored_table.version():
            return stored_table.read()
        if not (optional and Location(spark, str(data_dir)).exists()):
            raise FileNotFoundError(f"there is no table {name} in {data_dir}")
        return read_parquet(spark, SCHEMAS[name], [])
    return read_parquet(spark, SCHEMAS[name], [path])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # By default, Spark skips files modified more than a week before the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path)
