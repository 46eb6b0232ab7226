"""Parse roster CSV exports, handling duplicate headers, extra whitespace and header aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import cleaned
from ledgerspark.sources.delimited import parse_csv_files, explode_csv_rows
from ledgerspark.sources.uploads import (
    header_index_by_keywords,
    header_occurrence_index,
)

# Columns matched by header substring, with keywords in priority order.
HEADER_KEYWORDS = {
    "app_label": ["aplikasi"],
    "outlet_name": ["nama outlet"],
    "branch_name": ["cabang", "brand"],
    "store_id": ["store id", "store_id", "merchant id"],
    "status": ["status"],
    "group_code": ["group code"],
    "merchant_id": ["merchant id"],
    "merchant_name": ["merchant name"],
    "email": ["email"],
    "phone": ["nomor hp", "phone"],
}

# Columns matched by full header, as (header, 1-based occurrence).
EXACT_HEADERS = {
    "username": ("Nama Pengguna", 1),
    "second_username": ("Nama Pengguna", 2),
    "owner_name": ("Owner", 1),
    "manager": ("BD", 1),
}


def roster_rows(uploads: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parse roster exports into rows of cleaned ``columns`` (all by default). Headers are resolved per file."""
    all_indexes = {
        name: header_index_by_keywords(keywords)
        for name, keywords in HEADER_KEYWORDS.items()
    }
    all_indexes["second_email"] = header_index_by_keywords(
        HEADER_KEYWORDS["email"], occurrence=2
    )
    all_indexes |= {
        name: header_occurrence_index(*header_spec)
        for name, header_spec in EXACT_HEADERS.items()
    }
    selected_indexes = {name: all_indexes[name] for name in columns or all_indexes}
    rows = explode_csv_rows(parse_csv_files(uploads).withColumns(selected_indexes))
    return rows.withColumns(
        {name: cleaned(F.get("cells", F.col(name))) for name in selected_indexes}
    ).drop("headers", "header_keys", "cells")
