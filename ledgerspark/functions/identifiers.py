"""Normalization of order ids, contacts, platform labels and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import (
    NOT_PLACEHOLDER_PATTERN,
    Cell,
    cleaned,
    column,
    folded,
    is_full_match,
    contains_any,
    null_if_empty,
)

GRABFOOD = "GrabFood"
SHOPEEFOOD = "ShopeeFood"
GOFOOD = "GoFood"
PLATFORMS = (GRABFOOD, SHOPEEFOOD, GOFOOD)


def order_id(cell: Cell) -> Column:
    """Clean an order id and strip the trailing ``.0`` that spreadsheets add when they treat it as a number."""
    return null_if_empty(F.regexp_replace(cleaned(cell), r"\.0\z", ""))


def is_plain(identifier: Cell) -> Column:
    """Check whether the cleaned id contains only letters, digits and hyphens. Never null."""
    return is_full_match(identifier, rf"{NOT_PLACEHOLDER_PATTERN}[A-Za-z0-9-]++")


def is_punctuated(identifier: Cell) -> Column:
    """Check the cleaned id for non-alphanumeric characters, which order ids have and ad bill ids lack. Never null."""
    return ~is_full_match(identifier, "-|[A-Za-z0-9]*+")


def platform_of(app_label: Cell) -> Column:
    """Map a free-text app name to its canonical platform name; null if unrecognized."""
    return (
        F.when(contains_any(app_label, "grab"), GRABFOOD)
        .when(contains_any(app_label, "shopee"), SHOPEEFOOD)
        .when(contains_any(app_label, "go"), GOFOOD)
    )


def contact_key(contact: Cell) -> Column:
    """Normalize a contact to a trimmed, lowercase email or to phone digits without country code 62; null if empty."""
    digits = F.regexp_replace(F.regexp_replace(contact, r"\D", ""), "^62", "")
    return F.when(column(contact).contains("@"), folded(contact)).otherwise(
        null_if_empty(digits)
    )


def listed_store_ids(cell: Cell) -> Column:
    """Split a delimited string into an array of cleaned store ids, preserving their order."""
    return F.array_compact(F.transform(F.split(cell, r"[,;/\\|]"), cleaned))


def sanitize_file_name(name: Cell) -> Column:
    """Replace slashes and backslashes with ``_``, matching how export files are named."""
    return F.translate(name, "/\\", "__")
