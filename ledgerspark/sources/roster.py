"""Manually maintained sheets: the outlet roster and the lists of brand portals and staff.

Duplicate and conflicting rows are resolved by sheet order: the lowest row number takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import (
    GOFOOD,
    GRABFOOD,
    contact_key,
    sanitize_file_name,
    platform_of,
)
from ledgerspark.functions.text import (
    WHITE_SPACE,
    Cell,
    cleaned,
    folded,
    is_one_of,
    contains_any,
    empty_if_null,
    trimmed,
    null_if_empty,
    strip_trailing_underscores,
)
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.ranking import keep_first_per_key


def is_live() -> Column:
    return is_one_of("status", "live")


def with_loose_status(roster: DataFrame) -> DataFrame:
    """Treat any status containing ``live`` as live. This matches ``Live (new menu)``, but also ``Not Live``."""
    return roster.withColumn(
        "status",
        F.when(contains_any("status", "live"), "Live").otherwise(F.col("status")),
    )


def login() -> Column:
    """Return the row's login account, preferring ``second_username`` over ``username``."""
    return F.coalesce(cleaned("second_username"), cleaned("username"))


def contact_join_key() -> Column:
    """Build the contact join key from the row's email address, falling back to its phone number."""
    return contact_key(
        F.when(F.col("email").contains("@"), F.col("email")).otherwise(F.col("phone"))
    )


def label() -> Column:
    """Return the row's export file label, e.g. ``Outlet_Branch``, or null if the outlet name is missing."""
    branch_suffix = F.concat(F.lit("_"), null_if_empty(trimmed("branch_name")))
    return sanitize_file_name(
        F.concat(cleaned("outlet_name"), empty_if_null(branch_suffix))
    )


def filter_by_platform(roster: DataFrame, platform: str) -> DataFrame:
    return roster.filter(platform_of("app_label") == platform)


def filter_live_rows(roster: DataFrame, platform: str) -> DataFrame:
    return filter_by_platform(roster, platform).filter(is_live())


def get_first_row_per_key(roster: DataFrame, key_name: str, key: Column) -> DataFrame:
    """Add ``key`` as the column ``key_name`` and return the first row for each non-null value."""
    return keep_first_per_key(
        roster.withColumn(key_name, key).dropna(subset=key_name),
        [key_name],
        ["roster_row"],
    )


def get_grab_outlets(roster: DataFrame) -> DataFrame:
    """Return live GrabFood rows with the ``account`` and ``label`` needed to fetch them, dropping incomplete rows."""
    outlets = filter_live_rows(roster, GRABFOOD).withColumns(
        {"account": login(), "label": label()}
    )
    return outlets.dropna(subset=["account", "label"])


def with_gofood_outlet(stores: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``outlet_name`` from the first GoFood roster row for each ``store_id``, or null if unmatched."""
    outlets = get_first_row_per_key(
        filter_by_platform(roster, GOFOOD), "store_id", trimmed("store_id")
    )
    outlets = outlets.select("store_id", cleaned("outlet_name").alias("outlet_name"))
    return join_lookup(stores, outlets, "store_id", "left")


def filter_logins_by_sheet(logins: DataFrame, sheet: str) -> DataFrame:
    return logins.filter(F.col("sheet") == sheet)


def get_eligible_brand_portals(logins: DataFrame) -> DataFrame:
    """Return unrestricted virtual-brand logins. Shopee logins must also have the owner role."""
    is_grab = F.col("sheet") == "grab_vb"
    is_shopee_owner = (F.col("sheet") == "shopee_vb") & is_one_of(
        "portal_role", "owner"
    )
    return logins.filter(
        (is_grab | is_shopee_owner) & ~contains_any("notes", "restricted")
    )


def filter_by_names(
    df: DataFrame, column: Cell, names: Sequence[str] | None, match: str = "exact"
) -> DataFrame:
    """Keep rows where ``column`` matches any of ``names``, ignoring case. Keep all rows if no names are given.

    ``match`` is ``exact``, ``merchant`` (which also ignores trailing underscores) or ``substring``.
    """
    if not names:
        return df
    normalized_names = [name.strip(WHITE_SPACE).lower() for name in names]
    if match == "exact":
        return df.filter(folded(column).isin(normalized_names))
    if match == "merchant":
        return df.filter(
            strip_trailing_underscores(folded(column)).isin(
                [n.rstrip("_") for n in normalized_names]
            )
        )
    if match == "substring":
        return df.filter(
            F.exists(
                F.lit(normalized_names), lambda name: folded(column).contains(name)
            )
        )
    raise ValueError(f"unknown kind of match: {match}")
