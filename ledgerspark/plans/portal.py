"""Parse landed portal responses into tables and match listed exports to requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.json_fields import (
    elements,
    flag_field,
    id_field,
    number_field,
    text_field,
)
from ledgerspark.functions.money import MONEY_TYPE, zero_if_null
from ledgerspark.functions.text import capitalized, is_filled
from ledgerspark.functions.times import (
    epoch_millis,
    epoch_ms_to_local_time,
    format_compact_range,
    utc_minute,
)
from ledgerspark.operators.columns import union_by_name
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.ranking import keep_first_per_key, add_group_row_number
from ledgerspark.sinks.reports import write_csv, write_report
from ledgerspark.sources import ledger, pages
from ledgerspark.sources.requests import filter_valid_requests
from ledgerspark.sources.tables import read_table
from ledgerspark.workspace import (
    checkpoint_frame,
    resolve_output_folder,
    run_concurrently,
)

FOOD_TRANSACTION_TYPES = ("grabfood", "grabfood for one")
RECORD_ENDPOINTS = (
    "merchants",
    "stores",
    "transactions",
    "wallet_logs",
    "option_groups",
    "reviews",
)

# The portal's status codes for exports that can be downloaded.
READY_ORDER_STATUSES = (2, 3)
READY_WALLET_STATUS = 3

# Menu prices are scaled integers, with this many units per rupiah.
PRICE_UNITS = 100_000

_SECONDS_PER_DAY = 86_400


def to_ledger_rows(records: DataFrame) -> DataFrame:
    """Convert non-canceled food transactions to ledger rows, filling missing fields with defaults."""
    status = text_field("record", "transaction_status")
    is_food = F.lower(text_field("record", "transaction_type")).isin(
        *FOOD_TRANSACTION_TYPES
    )
    placeholder_id = F.concat(F.lit("DUMMY-"), id_field("record", "transaction_id"))
    return records.filter(is_food & ~status.eqNullSafe("canceled")).select(
        "page_id",
        "position",
        "account",
        F.coalesce(id_field("record", "long_order_id"), placeholder_id).alias(
            "long_order_id"
        ),
        capitalized(
            F.coalesce(text_field("record", "transaction_category"), F.lit("Payment"))
        ).alias("category"),
        capitalized(F.coalesce(status, F.lit("Settled"))).alias("status"),
        utc_minute(text_field("record", "created_at")).alias("created_on"),
        utc_minute(text_field("record", "updated_at")).alias("updated_on"),
        zero_if_null(number_field("record", "net_total", MONEY_TYPE)).alias(
            "net_sales"
        ),
    )


def transaction_json_to_ledger(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert landed transaction JSON to ledger rows, as a fallback for accounts whose CSV export failed.

    Writes the rows as ledger CSV to ``grab/ledger_from_json``, and invalid pages to ``grab/bad_pages``.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/grab"
    parsed_pages = pages.parse_pages(
        read_table(spark, data_dir, "portal_pages"), "grab_transactions"
    )

    def write_ledger() -> DataFrame:
        rows = checkpoint_frame(
            to_ledger_rows(
                pages.explode_page_records(pages.filter_valid_pages(parsed_pages))
            )
        )
        write_csv(
            rows.withColumnsRenamed(ledger.HEADERS), output_dir, "ledger_from_json"
        )
        return rows

    return run_concurrently(
        spark,
        write_ledger,
        lambda: write_report(pages.bad_pages(parsed_pages), output_dir, "bad_pages"),
    )[0]


def export_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the portal's order and wallet export listings into a common schema."""
    raw_pages = read_table(spark, data_dir, "portal_pages")
    wallet_exports = (
        pages.wallet_exports(raw_pages)
        .drop("last_modified")
        .withColumn("create_time", F.lit(0))
    )
    return union_by_name([pages.order_exports(raw_pages), wallet_exports])


def portal_page_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract records from paginated portal responses, numbered across pages per endpoint, account and store.

    Reports error responses and truncated pages in ``portal/bad_pages``.
    """
    parsed_pages = checkpoint_frame(
        pages.parse_pages(
            read_table(spark, data_dir, "portal_pages"), *RECORD_ENDPOINTS
        )
    )
    listing_key = ["endpoint", "account", "store_id"]
    records = pages.explode_page_records(pages.filter_valid_pages(parsed_pages))
    numbered, _ = run_concurrently(
        spark,
        lambda: add_group_row_number(
            records, listing_key, ["page_no", "page_id", "position"], "sequence_no"
        ),
        lambda: write_report(
            pages.bad_pages(parsed_pages),
            f"{resolve_output_folder(spark, output)}/portal",
            "bad_pages",
        ),
    )
    is_merchant = F.col("endpoint") == "merchants"
    record_id = F.when(is_merchant, id_field("record", "merchantId")).otherwise(
        id_field("record", "id")
    )
    record_name = F.when(is_merchant, text_field("record", "merchantName")).otherwise(
        text_field("record", "name")
    )
    fields = {
        "record_id": record_id,
        "record_name": record_name,
        "record_json": F.to_json("record"),
    }
    return numbered.withColumns(fields).select(
        "page_id", "position", *listing_key, "sequence_no", *fields
    )


def menu_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes on each store's latest menu, with prices in rupiah."""
    raw_pages = read_table(spark, data_dir, "portal_pages").filter(
        is_filled("store_id")
    )
    menus = pages.get_latest_pages(
        pages.filter_valid_pages(pages.parse_pages(raw_pages, "menus")), "store_id"
    )
    catalogs = pages.explode_with_position(
        menus, "records", "catalog_no", "catalog"
    ).withColumn("catalog_name", text_field("catalog", "name"))
    price = number_field("dish", "price", "decimal(28,5)") / PRICE_UNITS
    return pages.explode_with_position(
        catalogs, elements("catalog", "dishes"), "dish_no", "dish"
    ).select(
        "store_id",
        "catalog_no",
        "dish_no",
        "page_id",
        "catalog_name",
        id_field("dish", "id").alias("dish_id"),
        text_field("dish", "name").alias("dish_name"),
        price.try_cast("decimal(20,5)").alias("price"),
        flag_field("dish", "available").alias("available"),
    )


def ready_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Shopee request to its account's ready exports created at or after the request time.

    If an export is listed more than once, uses the latest listing that meets that condition.
    """
    listings = pages.order_exports(
        read_table(spark, data_dir, "portal_pages").filter(is_filled("account"))
    )
    ready = listings.filter(
        F.col("status").isin(*READY_ORDER_STATUSES)
        & is_filled("url")
        & F.isnotnull("export_id")
    )
    ready = ready.withColumn(
        "created_at", epoch_ms_to_local_time(F.try_multiply("create_time", F.lit(1000)))
    )

    # Precompute the interval of request times each listing matches, to avoid ranking the pairs after the join.
    export_key = ["account", "export_id"]
    latest_first = [F.desc("page_id"), F.desc("position")]
    later_listings = (
        Window.partitionBy(*export_key)
        .orderBy(*latest_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = checkpoint_frame(
        keep_first_per_key(ready, [*export_key, "created_at"], latest_first).select(
            *export_key,
            "export_name",
            "url",
            "created_at",
            F.to_date("created_at").alias("created_day"),
            F.max("created_at").over(later_listings).alias("superseded_until"),
        )
    )

    # Join on account and day to reduce skew from high-volume accounts and prune the days before each request.
    requests = read_table(spark, data_dir, "run_requests").filter("feed = 'shopee'")
    request_days = join_lookup(
        requests, candidates.select("account", "created_day").distinct(), "account"
    )
    pairs = request_days.filter("created_day >= to_date(requested_at)").join(
        candidates, ["account", "created_day"]
    )
    matches = pairs.filter(
        "created_at >= requested_at AND (superseded_until IS NULL OR superseded_until < requested_at)"
    )
    return matches.select("request_id", "export_id", "export_name", "url", "created_at")


def reusable_wallet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each wallet request to a completed export of its date range generated after the range ended, if any."""
    listings = pages.wallet_exports(
        read_table(spark, data_dir, "portal_pages").filter(is_filled("account"))
    )
    # Extract the date ranges from the export name as join keys, turning a substring match into an equi-join.
    range_keys = F.array_distinct(
        F.regexp_extract_all("export_name", F.lit(r"(?=(\d{8}_\d{8}))"))
    )
    ready = listings.filter(F.col("status") == READY_WALLET_STATUS).withColumn(
        "stamp", F.explode(range_keys)
    )
    last_day = F.try_to_date(F.substring("stamp", 10, 8), "yyyyMMdd")
    last_second = epoch_millis(last_day) / 1000 + (_SECONDS_PER_DAY - 1)
    is_fresh = is_filled("url") & (F.col("last_modified") >= last_second)
    flagged = ready.withColumn("is_fresh", is_fresh.eqNullSafe(True))
    candidates = flagged.groupBy("account", "stamp").agg(
        F.min(
            F.when(
                F.col("is_fresh"), F.struct("page_id", "position", "export_id", "url")
            )
        ).alias("fresh"),
        F.count_if(~F.col("is_fresh")).alias("stale_records"),
    )
    requests = filter_valid_requests(
        read_table(spark, data_dir, "run_requests"), "shopee_vb"
    )
    requests = requests.withColumn(
        "stamp", format_compact_range("range_start", "range_end")
    )
    return join_lookup(requests, candidates, ["account", "stamp"], "left").selectExpr(
        "request_id",
        "if(fresh IS NULL, 'export', 'reuse') AS action",
        "fresh.export_id AS task_id",
        "fresh.url",
        "coalesce(stale_records, 0) AS stale_records",
    )
