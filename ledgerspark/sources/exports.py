"""Selection, merchant attribution and validation of landed export files.

A *folder* is a feed and a date range. All checks run on the file listing, before any lines are read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import SHOPEEFOOD
from ledgerspark.functions.text import Cell, cleaned, folded, is_one_of
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.matching import match_longest_prefix
from ledgerspark.operators.ranking import keep_first_per_key
from ledgerspark.periods import Scope
from ledgerspark.sources.roster import get_first_row_per_key, filter_live_rows

RANGE_COLUMNS = ["range_start", "range_end"]
LEDGER_FEEDS = ("grab", "grab_vb")

# Exports missing any of these headers are rejected.
REQUIRED_LEDGER_HEADERS = ("Created On", "Long Order ID", "Net Sales", "Category")
REQUIRED_ORDER_HEADERS = ("Harga Makanan", "Nilai Transaksi")

# File name patterns for the outputs of earlier runs, which are stored in the same folders as the exports.
GENERATED_FILE_PREFIXES = (
    "0Master",
    "MASTER",
    "Master_",
    "CUSTOM_",
    "BASELINE_CUSTOM_",
    "Merged_",
)
GENERATED_FILE_SUFFIX = "_Analyzed"


def stem() -> Column:
    """Return the file name without its extension."""
    return F.regexp_replace("file_name", r"\.[^.]*\z", "")


def base() -> Column:
    """Return the name shared by all copies of an export: the stem without a re-download suffix such as ``-02``."""
    return F.regexp_replace(stem(), r"-\d\d\z", "")


def is_generated_file() -> Column:
    return F.col("file_name").rlike(
        f"^(?:{'|'.join(GENERATED_FILE_PREFIXES)})"
    ) | stem().endswith(GENERATED_FILE_SUFFIX)


def find_missing_headers(headers: Cell, required: Sequence[str]) -> Column:
    """Return the sorted ``required`` headers that are missing from ``headers``, comparing normalized names."""
    canonical_names = F.create_map(
        *(F.lit(text) for header in required for text in (header.lower(), header))
    )
    matched_headers = F.filter(headers, lambda header: is_one_of(header, *required))
    return F.array_except(
        F.lit(sorted(required)),
        F.transform(matched_headers, lambda header: canonical_names[folded(header)]),
    )


def filter_by_feeds(files: DataFrame, *feeds: str) -> DataFrame:
    return files.filter(F.col("feed").isin(*feeds))


def filter_by_scope(files: DataFrame, scope: Scope) -> DataFrame:
    """Keep files that may contain in-scope lines. Day scopes include all later files to catch late-arriving data."""
    if scope.days:
        return files.filter(
            F.greatest("range_end", F.to_date("modified_at"))
            >= scope.days.start.isoformat()
        )
    return files.filter(scope.takes_range())


def explode_candidate_labels(files: DataFrame) -> DataFrame:
    """Return one row per ledger export and candidate outlet ``label`` derived from its file name.

    A label can itself end in what looks like a copy suffix, so both the stem and the base name are candidates.
    """
    return files.withColumn(
        "label", F.explode(F.array_distinct(F.array(stem(), base())))
    )


def get_latest_files(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently modified file for each key."""
    return keep_first_per_key(files, keys, [F.desc("modified_at"), F.desc("file_id")])


def get_live_merchants(roster: DataFrame) -> DataFrame:
    """Return the live ShopeeFood roster rows with a non-null ``merchant``."""
    return (
        filter_live_rows(roster, SHOPEEFOOD)
        .select("roster_row", cleaned("merchant_name").alias("merchant"))
        .dropna()
    )


def with_merchant(files: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the ``merchant`` matching each Shopee export's file name prefix, or null if there is no match.

    Uses the longest matching prefix so that ``Kedai Dua`` files are not attributed to ``Kedai``.
    """
    prefixes = get_first_row_per_key(
        get_live_merchants(roster), "prefix", file_prefix("merchant")
    ).select("prefix", "merchant")
    return match_longest_prefix(files, "file_id", "file_name", prefixes)


def file_prefix(merchant: Cell) -> Column:
    """Return the file name prefix for a merchant's exports."""
    return F.concat(F.translate(merchant, " ", "_"), F.lit("_"))


def with_header_check(files: DataFrame) -> DataFrame:
    """Replace ``header_cells`` with ``opens`` (whether the file is readable) and ``missing_headers``."""
    missing_headers = F.coalesce(
        F.when(
            F.col("feed").isin(*LEDGER_FEEDS),
            find_missing_headers("header_cells", REQUIRED_LEDGER_HEADERS),
        ),
        F.when(
            F.col("feed") == "shopee",
            find_missing_headers("header_cells", REQUIRED_ORDER_HEADERS),
        ),
        F.array(),
    )
    checks = {"opens": F.isnotnull("header_cells"), "missing_headers": missing_headers}
    return files.withColumns(checks).drop("header_cells")


def verdict(has_owner: Column | None = None, has_lines: Column | None = None) -> Column:
    """Return the skip reason for a header-checked file, or ``included``. Omitted checks pass by default."""
    always_true = F.lit(True)
    return (
        F.when(is_generated_file(), "leftover")
        .when(~(always_true if has_owner is None else has_owner), "no_merchant")
        .when(~F.col("opens"), "unreadable")
        .when(~(always_true if has_lines is None else has_lines), "empty")
        .when(F.size("missing_headers") > 0, "missing_columns")
        .otherwise("included")
    )


def validate_ledger_files(
    files: DataFrame, feeds: Sequence[str] = LEDGER_FEEDS
) -> DataFrame:
    """Return the Grab ledger exports with their validation ``verdict``."""
    return with_header_check(filter_by_feeds(files, *feeds)).withColumn(
        "verdict", verdict()
    )


def validate_order_files(files: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the Shopee order exports with their ``merchant`` and validation ``verdict``."""
    attributed_df = with_merchant(
        with_header_check(filter_by_feeds(files, "shopee")), roster
    )
    return attributed_df.withColumn(
        "verdict", verdict(has_owner=F.isnotnull("merchant"))
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("verdict = 'included'")


def get_skipped_files(validated_df: DataFrame) -> DataFrame:
    """Return the files excluded from a run, with their skip reasons."""
    skipped_df = validated_df.filter("verdict <> 'included'")
    return skipped_df.selectExpr(
        "file_id", "file_name", *RANGE_COLUMNS, "verdict AS reason", "missing_headers"
    )


def join_lines_to_files(
    lines: DataFrame, files: DataFrame, *file_columns: Column | str
) -> DataFrame:
    """Keep the lines that belong to ``files`` and add the given file columns, joining on ``file_id``."""
    return join_lookup(lines, files.select("file_id", *file_columns), "file_id")


def file_id_range_predicate(files: DataFrame) -> Column:
    """Build a ``file_id`` range predicate that covers all lines of the given files.

    Files that land together have nearby IDs, so a run that covers a small part of the history can use
    Parquet min/max statistics to skip the data of other weeks.
    """
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    return F.col("file_id").between(min_id, max_id)
