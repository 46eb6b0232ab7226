"""Read raw uploaded files and look up cell values by header.

Files of the same kind can have different columns, so headers are resolved per file. The CSV and workbook sources
both produce rows with ``headers``, ``header_keys`` (normalized headers), ``row_no`` and ``cells``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import folded, empty_if_null, trimmed
from ledgerspark.functions.times import epoch_ms_to_local_time
from ledgerspark.sinks.reports import write_report
from ledgerspark.sources.tables import read_table
from ledgerspark.storage import Location, list_files
from ledgerspark.workspace import resolve_output_folder

UPLOAD_KEY = ["upload_id", "file_name"]


def read_folder_files(spark: SparkSession, folder: str, *extensions: str) -> DataFrame:
    """Recursively load files visible to Spark as binary, matching ``extensions`` case-insensitively."""
    patterns = ",".join(
        "".join(f"[{letter}{letter.upper()}]" for letter in extension)
        for extension in extensions
    )
    return spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*.{{{patterns}}}",
        recursiveFileLookup=True,
    )


def unread_files(
    loaded_files: DataFrame,
    folder: str,
    extensions: Sequence[str],
    default_reason: Column,
) -> DataFrame:
    """List the files under ``folder`` that are not in ``loaded_files``, with the ``reason`` each was skipped."""
    spark = loaded_files.sparkSession
    root = Location(spark, folder)
    if root.is_file():
        root, names = Location(spark, root.qualified().rpartition("/")[0]), root.names()
    else:
        names = root.names()
    all_files = list_files(
        root, spark.createDataFrame([(name,) for name in names], "entry string")
    )
    relative_path = F.substr(
        F.regexp_replace("path", "^file:", ""), F.lit(len(root.qualified()) + 2)
    )
    path = F.col("relative_path")
    reason = (
        F.when(~path.rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z"), "other_extension")
        .when(F.col("size") == 0, "empty")
        .when(path.rlike("(?:^|/)[_.]"), "hidden_name")
        .otherwise(default_reason)
    )
    skipped = all_files.join(
        loaded_files.select(relative_path.alias("relative_path")),
        "relative_path",
        "left_anti",
    )
    return skipped.select("relative_path", reason.alias("reason"))


def read_uploads(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    folder: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Read uploads of one ``kind`` from the inbox or, if ``folder`` is given, from files with that kind's extension.

    For files in a folder, ``upload_id`` is a hash of the path. Skipped files, including those not visible to
    Spark, are reported in ``<reports_dir>/unread_files``.
    """
    if folder is None:
        inbox = read_table(spark, data_dir, "inbox_files")
        return inbox.filter(F.col("kind") == kind).drop("kind")
    extension = kind.rpartition("_")[2]
    files = read_folder_files(spark, folder, extension)
    skipped = unread_files(files, folder, [extension], F.lit("landed_meanwhile"))
    write_report(skipped, resolve_output_folder(spark, reports_dir), "unread_files")
    return files.select(
        F.xxhash64("path").alias("upload_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        epoch_ms_to_local_time(F.unix_millis("modificationTime")).alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def with_headers(df: DataFrame, header_row: Column | str) -> DataFrame:
    """Add ``headers`` and ``header_keys`` from the cells of a sheet's first row."""
    df = df.withColumn(
        "headers",
        F.transform(header_row, lambda header: trimmed(empty_if_null(header))),
    )
    return df.withColumn("header_keys", F.transform("headers", folded))


def has_header(header: str | Column) -> Column:
    return F.array_contains("header_keys", _key(header))


def cell(header: str | Column) -> Column:
    """Return the value in the first column matching ``header``, or null if the sheet has no such column."""
    return F.get(
        "cells", (F.array_position("header_keys", _key(header)) - 1).cast("int")
    )


def disambiguate_headers(headers_col: str) -> Column:
    """Make ``headers`` or ``header_keys`` unique by suffixing duplicates with `` (2)``, `` (3)`` and so on.

    If the result collides with an existing header, append a space. Headers are trimmed, so this cannot collide.
    """

    def make_unique(name: Column, index: Column) -> Column:
        key = F.get("header_keys", index)
        occurrence = F.size(
            F.filter(
                F.slice("header_keys", 1, index + 1), lambda other_key: other_key == key
            )
        )
        suffix = F.format_string(" (%d)", occurrence)
        has_collision = F.array_contains("header_keys", F.concat(key, suffix))
        return F.when(occurrence == 1, name).otherwise(
            F.concat(name, suffix, F.when(has_collision, " ").otherwise(""))
        )

    return F.transform(headers_col, make_unique)


def with_other_headers(
    sheets: DataFrame, known_headers: Iterable[str] | Column
) -> DataFrame:
    """Precompute each sheet's unmapped columns: those that :func:`cell` resolves for none of ``known_headers``."""
    keys = F.transform(
        (
            known_headers
            if isinstance(known_headers, Column)
            else F.lit(list(known_headers))
        ),
        lambda header: F.lower(header),
    )
    is_unmapped = F.transform(
        disambiguate_headers("header_keys"), lambda key: ~F.array_contains(keys, key)
    )
    return sheets.withColumns(
        {
            "other_places": matching_indexes(is_unmapped),
            "header_names": disambiguate_headers("headers"),
        }
    )


def other_cells() -> Column:
    """Collect a row's non-empty unmapped cells into a map by header, so unexpected headers cannot alter the schema."""
    non_empty = F.filter("other_places", lambda index: F.get("cells", index) != "")
    entries = F.transform(
        non_empty,
        lambda index: F.struct(F.get("header_names", index), F.get("cells", index)),
    )
    return F.map_from_entries(entries).alias("other_cells")


def matching_indexes(mask: Column) -> Column:
    """Return the indexes of the true elements in ``mask``, a boolean array with one element per header."""
    return F.array_compact(
        F.transform(mask, lambda is_match, index: F.when(is_match, index))
    )


def header_occurrence_index(header: str, occurrence: int) -> Column:
    """Return the column index of the given 1-based ``occurrence`` of ``header``, or null if there is none."""
    return F.get(
        matching_indexes(F.transform("header_keys", lambda key: key == header.lower())),
        occurrence - 1,
    )


def header_index_by_keywords(keywords: Sequence[str], occurrence: int = 1) -> Column:
    """Return the index of the ``occurrence``-th header containing a keyword, trying ``keywords`` in order."""

    def find_index(keyword: Column) -> Column:
        return F.get(
            matching_indexes(
                F.transform("header_keys", lambda key: key.contains(keyword))
            ),
            occurrence - 1,
        )

    return F.get(F.array_compact(F.transform(F.lit(list(keywords)), find_index)), 0)


def _key(header: str | Column) -> str | Column:
    return header.lower() if isinstance(header, str) else F.lower(header)
