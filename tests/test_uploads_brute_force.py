"""Compare the upload ingestion jobs with row-by-row Python reference implementations on the sample inbox."""

import csv
import html
import io
import re
from collections import defaultdict
from fractions import Fraction
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from ledgerspark.plans import brands, ingest, saved_baselines
from ledgerspark.sources import orders, roster_files, wallets
from tests.support import python_rupiah, rows


@pytest.fixture(scope="module")
def data(sample_data):
    return str(sample_data / "sf0.1")


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_uploads_by_kind(data_dir, kind):
    return [
        upload for upload in table(data_dir, "inbox_files") if upload["kind"] == kind
    ]


def clean_cell(cell):
    return None if (cell or "").strip().lower() in ("", "-", "nan") else cell.strip()


def parse_sheets(upload):
    """Map each sheet name to its normalized headers and row dicts keyed by row number. Return {} for a corrupt file."""
    try:
        archive = ZipFile(io.BytesIO(upload["file_bytes"]))
    except BadZipFile:
        return {}
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )
    shared_strings = re.findall("<si>(.*?)</si>", parts["xl/sharedStrings.xml"], re.S)
    targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    sheets = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        cells_by_row = defaultdict(dict)
        for column, row_no, attributes, content in re.findall(
            r'<c r="(\D+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{targets[rel_id]}"], re.S
        ):
            content = (
                shared_strings[int(re.sub(r"\D", "", content))]
                if 't="s"' in attributes
                else content
            )
            if text := html.unescape(re.sub("<.*?>", "", content)):
                cells_by_row[int(row_no) - 1][column] = text
        headers = {
            column: text.strip().lower()
            for column, text in cells_by_row.pop(0, {}).items()
        }
        data_rows = {
            row_no: {headers[column]: cells.get(column) for column in reversed(headers)}
            for row_no, cells in cells_by_row.items()
        }
        sheets[name] = list(headers.values()), data_rows
    return sheets


def statement_rows(data_dir):
    for upload in get_uploads_by_kind(data_dir, "wallet_xlsx"):
        if re.match(
            r"0Master|MASTER|Master_|(BASELINE_)?CUSTOM_|Merged_|.*_Analyzed\.xlsx",
            upload["file_name"],
        ):
            continue
        for sheet, (_, data_rows) in parse_sheets(upload).items():
            for row_no, row in data_rows.items():
                order_ids = [
                    clean_cell(row[name])
                    for name in ("no. pesanan", "order id")
                    if name in row and sheet == wallets.DETAILS_SHEET
                ]
                if not order_ids or re.fullmatch("[A-Za-z0-9-]+", order_ids[0] or ""):
                    yield upload, sheet, row_no, row, (
                        order_ids[0] if order_ids else None
                    )


def test_order_workbooks(spark, data):
    actual_df = ingest.order_workbook_ingest(spark, data)
    assert rows(actual_df) == sorted(
        (
            upload["upload_id"],
            row_no,
            upload["file_name"],
            *(row.get(orders.HEADERS[name].lower()) for name in actual_df.columns[3:]),
        )
        for upload in get_uploads_by_kind(data, "orders_xlsx")
        for _, data_rows in list(parse_sheets(upload).values())[:1]
        for row_no, row in data_rows.items()
    )


def test_wallet_master(spark, data):
    prefixes = tuple(
        f"{name.replace(' ', '_')}_"
        for login in table(data, "portal_logins")
        if login["sheet"] == "shopee_vb"
        and "restricted" not in (login["notes"] or "").lower()
        if (login["portal_role"] or "").strip().lower() == "owner"
        if (name := clean_cell(login["merchant_name"]) or clean_cell(login["portal"]))
    )
    assert rows(brands.brand_wallet_master(spark, data)) == sorted(
        (
            upload["upload_id"],
            sheet,
            row_no,
            header,
            upload["file_name"],
            order_id,
            python_rupiah(row[header.lower()]),
        )
        for upload, sheet, row_no, row, order_id in statement_rows(data)
        for header in wallets.MONEY_COLUMNS[sheet]
        if upload["file_name"].startswith(prefixes) and header.lower() in row
    )


def test_wallet_reconciliation(spark, data):
    payouts_by_order = defaultdict(list)
    revenue_by_order = {}
    for upload, _, row_no, row, order_id in statement_rows(data):
        payouts_by_order[order_id].append(
            (upload["upload_id"], row_no, python_rupiah(row.get("net income")))
        )
    for line in sorted(
        table(data, "shopee_orders"), key=lambda line: (line["file_id"], line["row_no"])
    ):
        order_id = (clean_cell(line["transaction_id"]) or "").removesuffix(".0")
        revenue_by_order.setdefault(
            order_id, 0.75 * python_rupiah(line["transaction_amount"])
        )
    expected = [
        (order_id, len(payouts), min(payouts)[2], revenue_by_order.get(order_id))
        for order_id, payouts in payouts_by_order.items()
        if order_id
    ]
    assert rows(
        brands.wallet_order_reconciliation(spark, data).drop("difference", "verdict")
    ) == sorted(expected)


def test_saved_baselines(spark, data):
    def monthly_average(cells, prefix, months):
        values = [cell for header, cell in cells if header.startswith(prefix)]
        return sum(
            Fraction(cell) / months
            for cell in values
            if re.fullmatch(r"\s*-?\d+(\.\d+)?\s*", cell or "")
        )

    def detect_platform(row):
        platforms = {"grab": "GrabFood", "shopee": "ShopeeFood", "go": "GoFood"}
        return next(
            (
                name
                for keyword, name in platforms.items()
                if keyword in (row.get("aplikasi") or "").lower()
            ),
            None,
        )

    recalculated, summaries = [], []
    for upload in get_uploads_by_kind(data, "baseline_xlsx"):
        headers, data_rows = parse_sheets(upload).get("Baseline Summary", ([], {}))
        if months := sum(header.startswith("order bulan ke-") for header in headers):
            for row_no, row in data_rows.items():
                avg_sales, avg_orders = (
                    monthly_average(row.items(), f"{measure} bulan ke-", months)
                    for measure in ("omzet", "order")
                )
                recalculated.append(
                    (
                        upload["upload_id"],
                        row_no,
                        row["merchant"],
                        row["aplikasi"],
                        months,
                        int(avg_sales),
                        round(avg_orders),
                    )
                )
            for platform in ("GrabFood", "ShopeeFood", "GoFood"):
                platform_rows = [
                    row
                    for row in data_rows.values()
                    if detect_platform(row) == platform
                ]
                cells = [cell for row in platform_rows for cell in row.items()]
                averages = (
                    round(monthly_average(cells, f"{measure} bulan ke-", months))
                    for measure in ("omzet", "order")
                )
                summaries.append(
                    (upload["upload_id"], platform, len(platform_rows), *averages)
                )
    assert rows(
        saved_baselines.saved_baseline_recalculation(spark, data, dry_run=True)
    ) == sorted(recalculated)
    assert rows(
        saved_baselines.saved_baseline_platforms(spark, data).drop("sales_text")
    ) == sorted(summaries)


def test_ragged_sheets(spark, data):
    expected = []
    for upload in get_uploads_by_kind(data, "ragged_csv"):
        lines = [
            line
            for line in re.split("\r?\n", upload["file_bytes"].decode())
            if line.strip()
        ]
        records = [next(csv.reader([line], skipinitialspace=True)) for line in lines]
        for row_no, cells in enumerate(records[1:], 1):
            column_count = len(records[0])
            while len(cells) > column_count and (
                merge_index := {9: 5, 4: 3}.get(column_count)
            ):
                cells[merge_index] += ", " + cells.pop(merge_index + 1)
            expected.append(
                (
                    upload["upload_id"],
                    row_no,
                    (cells + [""] * column_count)[:column_count],
                )
            )
    assert rows(
        ingest.ragged_sheet_repair(spark, data), "upload_id", "row_no", "cells"
    ) == sorted(expected)


def test_rosters(spark, data):
    expected = []
    for upload in get_uploads_by_kind(data, "roster_csv"):
        records = list(
            csv.reader(
                io.StringIO(upload["file_bytes"].decode("utf-8-sig"), newline="")
            )
        )
        for row_no, record in enumerate(records[1:], 1):
            cells = [
                (header.strip().lower(), clean_cell(cell))
                for header, cell in zip(records[0], record)
            ]
            values = [
                next(
                    (
                        cell
                        for keyword in keywords
                        for header, cell in cells
                        if keyword in header
                    ),
                    None,
                )
                for keywords in map(
                    roster_files.HEADER_KEYWORDS.get, ingest.ROSTER_COLUMNS[:5]
                )
            ]
            first_username, second_username, *_ = [
                cell for header, cell in cells if header == "nama pengguna"
            ] + [None, None]
            expected.append(
                (
                    upload["upload_id"],
                    row_no,
                    *values,
                    first_username,
                    second_username,
                    second_username or first_username,
                )
            )
    assert rows(ingest.roster_csv_ingest(spark, data)) == sorted(expected)
