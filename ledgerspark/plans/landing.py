"""Load downloaded files into the input tables that all other jobs read. Those jobs use ``output`` as ``data_dir``."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.functions.identifiers import platform_of
from ledgerspark.functions.text import cleaned, null_if_empty
from ledgerspark.functions.times import (
    default_periods,
    epoch_ms_to_local_time,
    typed_date,
)
from ledgerspark.operators.columns import conform_to_schema, union_by_name
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.ranking import add_global_row_number
from ledgerspark.sinks.layouts import GRAB_EXTRA_HEADERS
from ledgerspark.sinks.reports import write_report
from ledgerspark.sinks.tables import StoredTable
from ledgerspark.sources import exports, ledger, orders
from ledgerspark.sources.delimited import parse_csv_files, explode_csv_rows
from ledgerspark.sources.exports import LEDGER_FEEDS, RANGE_COLUMNS
from ledgerspark.sources.roster import get_first_row_per_key, get_grab_outlets
from ledgerspark.sources.roster_files import roster_rows
from ledgerspark.sources.tables import SCHEMAS, read_table
from ledgerspark.sources.uploads import (
    cell,
    read_folder_files,
    other_cells,
    read_uploads,
    unread_files,
    with_other_headers,
)
from ledgerspark.sources.workbooks import explode_sheet_rows, parse_workbook_sheets
from ledgerspark.storage import Location
from ledgerspark.workspace import (
    checkpoint_frame,
    measured,
    resolve_output_folder,
    run_concurrently,
)

# Maps each line table to its source feeds and its column-to-header mapping.
LINE_TABLES = {
    "grab_ledger": (LEDGER_FEEDS, ledger.HEADERS),
    "grab_ledger_extras": (LEDGER_FEEDS, GRAB_EXTRA_HEADERS),
    "grab_insights": (("grab_insights",), ledger.INSIGHT_HEADERS),
    "shopee_orders": (("shopee",), orders.HEADERS),
}

_FILE_LISTING_COLUMNS = ["feed", *RANGE_COLUMNS, "file_name", "modified_at"]
_EXTENSIONS = ("csv", "xlsx")


def export_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load new CSV and XLSX exports into ``export_files`` and the line tables.

    Reads ``folder/<feed>/<start>_to_<end>/*`` or, by default, the inbox's ledgers and orders, each assigned to the
    week before it arrived. Returns the full file listing. An interrupted run is safe to retry.
    Values of unknown columns go to the ``other_cells`` table. Skipped files in the folder are reported
    in ``unread_files`` with a reason, and are loaded once the problem is fixed.
    """
    output_dir = resolve_output_folder(spark, output)
    Location(spark, output_dir).make_folder()
    processed = read_table(spark, output_dir, "export_files", optional=True)
    new_files = (
        _read_new_folder_exports(spark, folder, output_dir, processed)
        if folder
        else _read_new_inbox_exports(spark, data_dir, processed)
    )

    uploads = new_files.selectExpr("file_id AS upload_id", "file_name", "file_bytes")
    is_workbook = F.col("file_name").rlike(r"(?i)\.xlsx\z")
    csv_files, sheets = run_concurrently(
        spark,
        lambda: checkpoint_frame(
            parse_csv_files(uploads.filter(~is_workbook)).withColumnRenamed(
                "upload_id", "file_id"
            )
        ),
        lambda: checkpoint_frame(
            parse_workbook_sheets(uploads.filter(is_workbook)).withColumnRenamed(
                "upload_id", "file_id"
            )
        ),
    )
    headers = (
        union_by_name([csv_files, sheets])
        .selectExpr("file_id", "headers AS header_cells")
        .distinct()
    )
    roster = read_table(spark, data_dir, "outlet_roster", optional=True)
    listing = measured(
        _with_account(new_files.select("file_id", *_FILE_LISTING_COLUMNS), roster).join(
            headers, "file_id"
        )
    )

    def explode_file_rows(
        files: DataFrame, unknown_headers_only: bool = False
    ) -> DataFrame:
        inputs = files.filter(~exports.is_generated_file())
        parsed = [
            exports.join_lines_to_files(df, inputs, "feed", "account")
            for df in (csv_files, sheets)
        ]
        if unknown_headers_only:
            parsed = [
                with_other_headers(df, _known_headers()).filter(
                    "size(other_places) > 0"
                )
                for df in parsed
            ]
        return union_by_name(
            [explode_csv_rows(parsed[0]), explode_sheet_rows(parsed[1])]
        )

    def append_new_files(table_name: str, df: DataFrame) -> None:
        loaded_ids = (
            read_table(spark, output_dir, table_name, optional=True)
            .select("file_id")
            .distinct()
        )
        join_lookup(df, loaded_ids, "file_id", "left_anti").write.mode(
            "append"
        ).parquet(f"{output_dir}/{table_name}.parquet")

    def append_lines(table_name: str) -> None:
        feeds, columns = LINE_TABLES[table_name]
        cells = {column: _raw_cell_text(header) for column, header in columns.items()}
        lines = explode_file_rows(exports.filter_by_feeds(listing, *feeds)).withColumns(
            cells
        )
        append_new_files(
            table_name, lines.select(*StructType.fromDDL(SCHEMAS[table_name]).names)
        )

    def append_other_cells() -> None:
        rows = explode_file_rows(listing, unknown_headers_only=True).select(
            *ledger.LINE_KEY, other_cells()
        )
        append_new_files("other_cells", rows.filter("size(other_cells) > 0"))

    run_concurrently(
        spark,
        append_other_cells,
        *(partial(append_lines, table_name) for table_name in LINE_TABLES),
    )
    # Write the listing last, because it marks a file as processed.
    append_new_files(
        "export_files",
        listing.select("file_id", *_FILE_LISTING_COLUMNS, "header_cells"),
    )
    return read_table(spark, output_dir, "export_files")


def roster_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the roster downloads from the inbox, or from ``folder``, into the ``outlet_roster`` table.

    For each branch and platform, keeps the rows of the latest download that lists it, so later closures take
    effect. Newer downloads sort first, so they take precedence wherever the first row per key is used.
    """
    output_dir = resolve_output_folder(spark, output)
    outlet_name = F.coalesce(
        *map(cleaned, ("outlet_name", "merchant_name", "store_id"))
    )
    branch_key = F.struct(
        platform_of("app_label"), F.lower(outlet_name), F.lower(cleaned("branch_name"))
    )
    rows = roster_rows(read_uploads(spark, data_dir, "roster_csv", folder, output_dir))
    rows = measured(
        rows.withColumns(
            {"_branch": branch_key, "_download": F.struct("modified_at", "upload_id")}
        )
    )
    latest_downloads = rows.groupBy("_branch").agg(
        F.max("_download").alias("_download")
    )
    current = join_lookup(rows, latest_downloads, ["_branch", "_download"], "left_semi")
    numbered = add_global_row_number(
        current, [F.desc("_download"), "row_no"], "roster_row"
    )
    columns = StructType.fromDDL(SCHEMAS["outlet_roster"]).names
    table = StoredTable(spark, f"{output_dir}/outlet_roster")
    return table.replace(conform_to_schema(numbered, {name: name for name in columns}))


def _read_new_inbox_exports(
    spark: SparkSession, data_dir: str, processed: DataFrame
) -> DataFrame:
    uploads = read_table(spark, data_dir, "inbox_files").filter(
        "kind IN ('ledger_csv', 'orders_xlsx')"
    )
    week = dict(zip(RANGE_COLUMNS, default_periods(F.to_date("modified_at"))["week"]))
    feed = F.when(F.col("kind") == "ledger_csv", "grab").otherwise("shopee")
    return uploads.withColumns(
        {"file_id": F.col("upload_id"), "feed": feed, **week}
    ).join(processed, "file_id", "left_anti")


def _read_new_folder_exports(
    spark: SparkSession, folder: str, output_dir: str, processed: DataFrame
) -> DataFrame:
    """Read the files under ``folder`` that aren't in ``processed``. Each file version gets a stable, sequential id."""
    feed_pattern = "|".join(
        dict.fromkeys(feed for feeds, _ in LINE_TABLES.values() for feed in feeds)
    )
    path_pattern = f"(?:^|/)(?:{feed_pattern})/[^/]+/[^/]+$"
    feed, range_dir, file_name = (
        F.split_part("path", F.lit("/"), F.lit(index)) for index in (-3, -2, -1)
    )
    bounds = {
        bound: typed_date(F.regexp_extract(range_dir, "(.*)_to_(.*)", group))
        for group, bound in enumerate(RANGE_COLUMNS, 1)
    }
    files = read_folder_files(spark, folder, *_EXTENSIONS).filter(
        F.col("path").rlike(path_pattern)
    )
    files = files.withColumns(bounds).dropna(subset=RANGE_COLUMNS)
    is_in_feed = F.concat(F.lit(f"{folder.rstrip('/')}/"), "relative_path").rlike(
        path_pattern
    )
    skip_reason = F.when(is_in_feed, "unreadable_range").otherwise("no_feed_folder")
    write_report(
        unread_files(files, folder, _EXTENSIONS, skip_reason),
        output_dir,
        "unread_files",
    )

    version_key = ["modificationTime", "path"]
    id_table = StoredTable(spark, f"{output_dir}/file_ids")
    new_versions = files.select(*version_key)
    max_id = 0
    if id_table.version():
        new_versions = new_versions.join(id_table.read(), version_key, "left_anti")
        max_id = id_table.read().count()
    id_table.append(
        add_global_row_number(new_versions, version_key).select(
            *version_key, (F.col("position") + max_id).alias("file_id")
        )
    )

    # Filter on modification time so the scan doesn't open files from earlier runs.
    pending = measured(id_table.read().join(processed, "file_id", "left_anti"))
    min_modified_micros = pending.agg(F.unix_micros(F.min("modificationTime"))).first()[
        0
    ]
    recent_files = files.filter(
        F.col("modificationTime")
        >= F.timestamp_micros(F.lit(min_modified_micros).cast("bigint"))
    )
    return recent_files.join(pending, version_key).select(
        "file_id",
        feed.alias("feed"),
        *RANGE_COLUMNS,
        file_name.alias("file_name"),
        epoch_ms_to_local_time(F.unix_millis("modificationTime")).alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def _known_headers() -> Column:
    """Return the headers that map to a column in any line table for a file's ``feed``."""
    feed = F.col("feed")
    headers_per_table = (
        F.when(feed.isin(*feeds), F.lit(list(headers.values())))
        for feeds, headers in LINE_TABLES.values()
    )
    return F.flatten(F.array_compact(F.array(*headers_per_table)))


def _raw_cell_text(header: str) -> Column:
    candidate_headers = filter(None, [header, ledger.HEADER_ALIASES.get(header)])
    return null_if_empty(F.coalesce(*map(cell, candidate_headers)))


def _with_account(files: DataFrame, roster: DataFrame) -> DataFrame:
    """Add each file's Grab ``account``. A file is named after either the account or one of its outlets."""
    accounts = get_first_row_per_key(
        get_grab_outlets(roster), "base", F.col("label")
    ).select("base", "account")
    joined = join_lookup(
        files.withColumn("base", exports.base()), accounts, "base", "left"
    )
    return joined.withColumn("account", F.coalesce("account", "base"))
