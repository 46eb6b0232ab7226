"""Parse workbook uploads. Python tasks only extract cell text; Spark handles headers, filtering and casting."""

import io
from collections.abc import Iterable, Iterator, Sequence
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerspark.sources.uploads import UPLOAD_KEY, with_headers
from ledgerspark.sources.xlsx import (
    CORRUPT_WORKBOOK_ERRORS,
    iter_non_empty_rows,
    shared_strings,
    get_sheet_parts,
)

# Split large sheets into chunks of this many rows so that no single value grows with the file size.
_ROWS_PER_CHUNK = 2_000

_CELLS_TYPE = pa.list_(pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "upload_id": pa.int64(),
        "file_name": pa.string(),
        "damage": pa.string(),
        "sheet": pa.string(),
        "headers": _CELLS_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int64(), "cells": _CELLS_TYPE})),
    }
)


def parse_workbook_sheets(
    uploads: DataFrame, sheet_names: Sequence[str] | None = None
) -> DataFrame:
    """Decode each upload's named sheets (the first sheet by default) into chunks with headers and ``rows``.

    Every upload produces at least one chunk. Its ``sheet`` is null if the workbook has none of the requested
    sheets or is unreadable. For unreadable workbooks, ``damage`` holds the error message.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, row_count = [], 0
        for batch in batches:
            for upload in batch.to_pylist():
                for chunk in _pieces(upload.pop("file_bytes"), sheet_names):
                    chunks.append(upload | chunk)
                    row_count += 1 + len(chunk.get("rows", ()))
                    if row_count >= _ROWS_PER_CHUNK:
                        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)
                        chunks, row_count = [], 0
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)

    decoded = uploads.select(*UPLOAD_KEY, "file_bytes").mapInArrow(
        decode_batches, from_arrow_schema(_CHUNK_SCHEMA)
    )
    return with_headers(decoded, "headers")


def explode_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Explode chunks into non-empty data rows with ``cells`` and ``row_no``, the offset from the header row."""
    return sheets.select("*", F.inline("rows")).drop("rows")


def rejected_workbooks(sheets: DataFrame, reason: Column | None = None) -> DataFrame:
    """Return the uploads that are unreadable or have a non-null rejection ``reason``."""
    reason = F.when(F.isnotnull("damage"), "unreadable").otherwise(reason)
    return (
        sheets.select(*UPLOAD_KEY, reason.alias("reason"), "damage")
        .where("reason IS NOT NULL")
        .distinct()
    )


def _pieces(content: bytes, sheet_names: Sequence[str] | None) -> list[dict]:
    """Parse one workbook into chunks. Corruption in any requested sheet rejects the whole workbook."""
    chunks = []
    try:
        with ZipFile(io.BytesIO(content)) as workbook:
            parts = get_sheet_parts(workbook)
            strings = shared_strings(workbook)
            for sheet in (
                list(parts)[:1]
                if sheet_names is None
                else [name for name in sheet_names if name in parts]
            ):
                rows = iter_non_empty_rows(workbook, parts[sheet], strings)
                header_row_number, headers = next(rows, (0, []))
                data_rows = [
                    (row_number - header_row_number, cells)
                    for row_number, cells in rows
                ]
                for start in range(0, len(data_rows) or 1, _ROWS_PER_CHUNK):
                    chunks.append(
                        {
                            "sheet": sheet,
                            "headers": headers,
                            "rows": data_rows[start : start + _ROWS_PER_CHUNK],
                        }
                    )
    except CORRUPT_WORKBOOK_ERRORS as error:
        return [{"damage": f"{type(error).__name__}: {error}"}]
    return chunks or [{}]
