"""Parsing of JSON pages landed from the merchant portals."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.json_fields import (
    as_number,
    elements,
    field,
    id_field,
    is_null_variant,
    number_field,
    try_parse_variant,
    text_field,
)
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.ranking import keep_first_per_key

# JSON path to the records array for each endpoint.
RECORD_PATHS = {
    "grab_transactions": "data.results",
    "gofood_stores": "hits",
    "order_exports": "data.reportInfoList",
    "wallet_exports": "data.task_list",
    "menus": "data.catalogs",
    "merchants": "data.selectMerchant.merchantList",
    "stores": "data.stores",
    "transactions": "data.list",
    "wallet_logs": "data.transaction_logs",
    "option_groups": "data.option_groups",
    "reviews": "data.reviews",
}

# Error code fields used by the portals; 0 means success.
STATUS_FIELDS = ("code", "errorCode", "error")


def parse_pages(pages: DataFrame, *endpoints: str) -> DataFrame:
    """Parse the pages of the given endpoints into ``records`` and a ``problem`` (null for valid pages)."""
    pages = pages.filter(F.col("endpoint").isin(*endpoints))
    pages = pages.withColumn(
        "_page", F.when(F.col("body").rlike(r"^\s*\{"), try_parse_variant("body"))
    )
    statuses = [field("_page", name) for name in STATUS_FIELDS]
    is_success = reduce(
        and_,
        (
            is_null_variant(status) | as_number(status, "double").eqNullSafe(0)
            for status in statuses
        ),
    )
    records = [
        F.when(F.col("endpoint") == name, elements("_page", RECORD_PATHS[name]))
        for name in endpoints
    ]
    failure_reason = F.when(F.isnull("_page"), "unreadable").when(~is_success, "error")
    return with_columns_no_pushdown(
        pages, problem=failure_reason, records=F.coalesce(*records)
    ).drop("body", "_page")


def filter_valid_pages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("problem IS NULL").drop("problem")


def bad_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that are unparseable or report an error, with the reason in ``problem``."""
    return parsed_df.filter("problem IS NOT NULL").drop("records")


def get_latest_pages(valid_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently fetched page for each key."""
    return keep_first_per_key(
        valid_df, [key], [F.desc("fetched_at"), F.desc("page_id")]
    )


def explode_page_records(valid_df: DataFrame) -> DataFrame:
    """Return one row per ``record`` (a variant), with its 1-based ``position`` in the page."""
    return explode_with_position(valid_df, "records", "position", "record").drop(
        "records"
    )


def explode_with_position(
    df: DataFrame, array_col: Column | str, position_col: str, element_col: str
) -> DataFrame:
    """Explode ``array_col`` into ``element_col``, with each element's 1-based position in ``position_col``."""
    return df.select(
        "*", F.posexplode(array_col).alias(position_col, element_col)
    ).withColumn(position_col, F.col(position_col) + 1)


def order_exports(pages: DataFrame) -> DataFrame:
    """Return the order exports listed by the portal. Timestamps are in epoch seconds."""
    records = explode_page_records(
        filter_valid_pages(parse_pages(pages, "order_exports"))
    )
    records = records.withColumn(
        "asked_for", try_parse_variant(text_field("record", "filterData"))
    )

    def get_time_bound(name: str) -> Column:
        return F.coalesce(
            F.nullifzero(number_field("asked_for", name)), number_field("record", name)
        )

    return records.select(
        "page_id",
        "position",
        "endpoint",
        "account",
        id_field("record", "reportId").alias("export_id"),
        text_field("record", "reportName").alias("export_name"),
        number_field("record", "reportStatus", "int").alias("status"),
        text_field("record", "downLoadUrl").alias("url"),
        number_field("record", "createTime").alias("create_time"),
        get_time_bound("startTime").alias("start_time"),
        get_time_bound("endTime").alias("end_time"),
    )


def wallet_exports(pages: DataFrame) -> DataFrame:
    """Return the wallet exports listed by the portal. ``last_modified`` is in epoch seconds."""
    return explode_page_records(
        filter_valid_pages(parse_pages(pages, "wallet_exports"))
    ).select(
        "page_id",
        "position",
        "endpoint",
        "account",
        id_field("record", "task_id").alias("export_id"),
        text_field("record", "task_name").alias("export_name"),
        number_field("record", "task_status", "int").alias("status"),
        text_field("record", "file_url").alias("url"),
        number_field("record", "last_modified").alias("last_modified"),
    )
