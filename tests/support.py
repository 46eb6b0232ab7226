"""Helpers that build small input tables and compare results."""

import gzip
import io
import itertools
import json
import math
import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark.sources import xlsx
from ledgerspark.sources.exports import REQUIRED_LEDGER_HEADERS, REQUIRED_ORDER_HEADERS
from ledgerspark.sources.tables import SCHEMAS

MONDAY = date(2026, 2, 2)
SUNDAY = date(2026, 2, 8)
DAY_MS = 86_400_000
MONDAY_MS = 1_769_965_200_000
LANDED_AT = datetime(2026, 2, 9, 6)

# Each table's sequence column, and defaults for its other non-nullable columns.
_SEQUENCE_COLUMNS = {
    "export_files": "file_id",
    "grab_ledger": "row_no",
    "grab_ledger_extras": "row_no",
    "grab_insights": "row_no",
    "shopee_orders": "row_no",
    "gofood_responses": "response_id",
    "portal_pages": "page_id",
    "outlet_roster": "roster_row",
    "portal_logins": "login_row",
    "run_requests": "request_id",
    "inbox_files": "upload_id",
}
_DEFAULTS = {
    "export_files": {
        "feed": "grab",
        "range_start": MONDAY,
        "range_end": SUNDAY,
        "file_name": "Kedai.csv",
        "modified_at": LANDED_AT,
        "header_cells": [*REQUIRED_LEDGER_HEADERS, *REQUIRED_ORDER_HEADERS],
    },
    "grab_ledger": {"file_id": 1},
    "grab_ledger_extras": {"file_id": 1},
    "grab_insights": {"file_id": 1},
    "shopee_orders": {"file_id": 1},
    "gofood_bookings": {"booking_id": "F-1"},
    "gofood_responses": {
        "store_id": "G1",
        "range_start": MONDAY,
        "range_end": SUNDAY,
        "fetched_at": LANDED_AT,
    },
    "portal_pages": {"page_no": 1, "fetched_at": LANDED_AT},
    "run_requests": {"requested_at": LANDED_AT},
    "inbox_files": {"file_name": "upload", "modified_at": LANDED_AT},
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows, numbering them from 1 and filling in defaults and nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    numbered_rows = (
        {_SEQUENCE_COLUMNS.get(name): row_number} | _DEFAULTS.get(name, {}) | row
        for row_number, row in enumerate(rows, 1)
    )
    return pa.Table.from_pylist(list(numbered_rows), schema)


def records(columns: str, *row_values: tuple, **shared_values) -> list[dict]:
    """Build row dicts from space-separated column names, one tuple per row, and values shared by all rows."""
    return [
        shared_values | dict(zip(columns.split(), values, strict=True))
        for values in row_values
    ]


def write_input_file(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to an input table's directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = (frame.selectExpr(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def list_folder(folder: Path) -> list[str]:
    """List a folder's entries by name, skipping hidden files such as local file system checksums."""
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith(".")
    )


def read_json_lines(folder: Path | str) -> list:
    parts = sorted(Path(folder).glob("part-*"))
    contents = (
        (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        )
        for part in parts
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(frame: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    assert frame.columns == expected.columns
    actual_counts, expected_counts = (
        Counter(map(_normalise_for_comparison, result))
        for result in (frame.collect(), expected.fetchall())
    )
    unexpected, missing = (
        sorted(difference, key=str)[:3]
        for difference in (
            actual_counts - expected_counts,
            expected_counts - actual_counts,
        )
    )
    assert not (unexpected or missing), f"\nsurplus: {unexpected}\nmissing: {missing}"


def workbook(sheets: dict[str, list[list]], shared_strings: bool = True) -> bytes:
    """Build an XLSX file from rows of strings, numbers and None, independently of the library's writer."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    column_letters = [*alphabet, *map("".join, itertools.product(alphabet, repeat=2))]
    strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{strings[-1]}</is></c>'

    buffer = io.BytesIO()
    sheets_xml = ""
    rels_xml = ""
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for index, (name, table) in enumerate(sheets.items()):
            rows_xml = ""
            for row_number, row in enumerate(table, 1):
                cells_xml = "".join(
                    render_cell(f"{letter}{row_number}", value)
                    for letter, value in zip(column_letters, row)
                )
                rows_xml += f'<row r="{row_number}">{cells_xml}</row>'
            archive.writestr(
                f"xl/tab{index}.xml",
                f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
            sheets_xml += f'<sheet name="{name}" r:id="tab{index}"/>'
            rels_xml += f'<Relationship Id="tab{index}" Type="{rels_ns}/worksheet" Target="/xl/tab{index}.xml"/>'
        if shared_strings:
            archive.writestr(
                "xl/strings.xml",
                f'<sst xmlns="{main_ns}">{"".join(f"<si>{s}</si>" for s in strings)}</sst>',
            )
            rels_xml += f'<Relationship Id="strings" Type="{rels_ns}/sharedStrings" Target="strings.xml"/>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
    return buffer.getvalue()


def read_stored_workbook(path: Path | str) -> dict[str, list[list]]:
    """Read the non-empty rows of each sheet in a workbook written by the library."""
    with ZipFile(path) as archive:
        assert archive.testzip() is None
        parts = xlsx.get_sheet_parts(archive)
        return {
            name: [cells for _, cells in xlsx.iter_non_empty_rows(archive, part, [])]
            for name, part in parts.items()
        }


def make_analytics_response(
    metric: str, values_by_day: dict[int, float], total: int = 0
) -> dict:
    """Build an analytics response from values keyed by day offset from ``MONDAY``."""
    buckets = [
        {"key": MONDAY_MS + day * DAY_MS, "doc_count": n, "1": {"value": n}}
        for day, n in values_by_day.items()
    ]
    response = {
        "status": 200,
        "hits": {"total": {"value": total}},
        "aggregations": {"2": {"buckets": buckets}},
    }
    placeholders = [{}] * 4 if metric == "cancelled" else []
    return {
        "metric": metric,
        "body": json.dumps({"responses": [*placeholders, response]}),
    }


def page(endpoint: str, data, **columns) -> dict:
    """Build a portal page row with a successful response for account ``a``."""
    return {
        "endpoint": endpoint,
        "account": "a",
        "body": json.dumps({"code": 0, "error": None, "data": data}),
    } | columns


def python_rupiah(cell: str | None) -> int:
    """Parse text into whole rupiah (pure-Python reference implementation)."""
    text = re.sub(r"[^0-9.,-]", "", cell or "")
    separators = re.findall("[.,]", text)
    if len(set(separators)) == 2:
        text = re.sub("[.,]", "", text.partition(separators[-1])[0])
    elif separators:
        text = text.replace(
            separators[0], "" if len(text.rpartition(separators[0])[2]) == 3 else "."
        )
    match = re.fullmatch(r"(-?\d{1,12})(\.\d*)?", text)
    return int(match[1]) if match else 0


def _normalise_for_comparison(value):
    """Return a hashable form of the value, rounding floats to ignore differences caused by summation order."""
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalise_for_comparison, value))
    if isinstance(value, float):
        mantissa, exponent = math.frexp(value)
        return math.ldexp(round(mantissa * 2**32), exponent - 32)
    return value
