"""Completeness checks on landed files, used to identify downloads that must be retried."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import zero_if_null
from ledgerspark.functions.text import cleaned, is_filled
from ledgerspark.functions.times import format_compact_range
from ledgerspark.operators.columns import union_by_name
from ledgerspark.operators.joins import cross_join_axis, join_lookup
from ledgerspark.operators.ranking import add_group_row_number
from ledgerspark.sources import exports
from ledgerspark.sources.exports import RANGE_COLUMNS
from ledgerspark.sources.requests import filter_valid_requests
from ledgerspark.sources.roster import get_grab_outlets
from ledgerspark.sources.tables import read_table
from ledgerspark.sources.uploads import read_uploads

_FOLDER_KEYS = ["feed", *RANGE_COLUMNS]


def input_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each folder's input files in read order, excluding generated files, and flag each export's latest copy."""
    input_files = read_table(spark, data_dir, "export_files").filter(
        ~exports.is_generated_file()
    )
    input_files = input_files.drop("header_cells").withColumn("base", exports.base())
    copy_stats = input_files.groupBy(*_FOLDER_KEYS, "base").agg(
        F.count("*").alias("copies"),
        F.max(F.struct("modified_at", "file_id")).alias("latest"),
    )
    numbered_files = add_group_row_number(
        input_files, _FOLDER_KEYS, ["file_name", "file_id"]
    )
    return join_lookup(numbered_files, copy_stats, [*_FOLDER_KEYS, "base"]).selectExpr(
        "file_id",
        *_FOLDER_KEYS,
        "file_name",
        "position",
        "base",
        "copies",
        "file_id = latest.file_id AS is_latest",
    )


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's validation status, merchant, line count and missing headers."""
    files = exports.with_header_check(read_table(spark, data_dir, "export_files"))
    is_shopee = F.col("feed") == "shopee"
    files_with_merchant = exports.with_merchant(
        files.filter(is_shopee), read_table(spark, data_dir, "outlet_roster")
    )
    lines = union_by_name(
        read_table(spark, data_dir, name).select("file_id")
        for name in ("grab_ledger", "grab_insights", "shopee_orders")
    )
    files_with_counts = _with_line_counts(
        union_by_name([files_with_merchant, files.filter(~is_shopee)]), lines
    )
    status = exports.verdict(
        has_owner=~is_shopee | F.isnotnull("merchant"), has_lines=F.col("lines") > 0
    )
    return files_with_counts.select(
        "file_id", "merchant", "lines", "missing_headers", status.alias("verdict")
    )


def pending_grab_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per date range, the Grab accounts to download again because an outlet's export is missing."""
    outlets = (
        get_grab_outlets(read_table(spark, data_dir, "outlet_roster"))
        .select("account", "label")
        .distinct()
    )
    files = exports.filter_by_feeds(read_table(spark, data_dir, "export_files"), "grab")
    expected_exports = cross_join_axis(outlets, files.select(*RANGE_COLUMNS).distinct())
    received_exports = (
        exports.explode_candidate_labels(files)
        .select(*RANGE_COLUMNS, "label")
        .distinct()
    )
    missing_exports = join_lookup(
        expected_exports, received_exports, [*RANGE_COLUMNS, "label"], "left_anti"
    )
    pending_accounts = missing_exports.groupBy(*RANGE_COLUMNS, "account").agg(
        F.sort_array(F.collect_list("label")).alias("missing_labels")
    )
    label_counts = outlets.groupBy("account").agg(F.count("*").alias("expected_labels"))
    return pending_accounts.join(label_counts, "account").select(
        *RANGE_COLUMNS, "account", "expected_labels", "missing_labels"
    )


def pending_wallet_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallet statements pending download. A past download is complete only if its file still exists."""
    request_history = filter_valid_requests(
        read_table(spark, data_dir, "run_requests"), "shopee_vb"
    )
    request_history = request_history.withColumn("account", cleaned("account")).dropna(
        subset="account"
    )
    existing_files = (
        read_uploads(spark, data_dir, "wallet_xlsx")
        .selectExpr("file_name AS saved_file", "true AS landed")
        .distinct()
    )
    statements = (
        join_lookup(request_history, existing_files, "saved_file", "left")
        .groupBy("account", *RANGE_COLUMNS)
        .agg(
            F.count("*").alias("requests"),
            F.count("landed").alias("landed"),
            F.bool_or(is_filled("saved_file")).alias("was_saved"),
        )
    )
    return statements.filter("landed = 0").select(
        "account",
        *RANGE_COLUMNS,
        F.concat_ws("::", "account", format_compact_range(*RANGE_COLUMNS)).alias(
            "history_key"
        ),
        "requests",
        F.when(F.col("was_saved"), "file_gone")
        .otherwise("never_saved")
        .alias("reason"),
    )


def merchant_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of received and expected export date ranges for each live Shopee merchant."""
    roster = read_table(spark, data_dir, "outlet_roster")
    files = exports.filter_by_feeds(
        read_table(spark, data_dir, "export_files"), "shopee"
    )
    files_with_merchant = exports.with_merchant(
        files.filter(~exports.is_generated_file()), roster
    )
    delivery_counts = (
        _with_line_counts(
            files_with_merchant, read_table(spark, data_dir, "shopee_orders")
        )
        .groupBy("merchant")
        .agg(
            F.count_distinct(*RANGE_COLUMNS).alias("received"),
            F.count("*").alias("files"),
            F.sum("lines").alias("lines"),
        )
    )
    expected_range_count = files.agg(F.count_distinct(*RANGE_COLUMNS)).scalar()
    merchants = exports.get_live_merchants(roster).select("merchant").distinct()
    summary = (
        merchants.join(delivery_counts, "merchant", "left")
        .fillna(0)
        .withColumn("expected", expected_range_count)
    )
    return summary.selectExpr(
        "merchant",
        "expected",
        "received",
        "files",
        "lines",
        "received < expected AS failed",
    )


def _with_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("lines"))
    return files.join(line_counts, "file_id", "left").withColumn(
        "lines", zero_if_null("lines")
    )
