"""Tests for ingesting uploads into tables. The corrupt files and edge-case cell values are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest

from ledgerspark.plans import ingest
from ledgerspark.sources.delimited import parse_csv_files, explode_csv_rows
from ledgerspark.sources.uploads import read_uploads
from ledgerspark.sources.workbooks import explode_sheet_rows, parse_workbook_sheets
from tests.support import rows, workbook


def build_upload_rows(kind, *contents):
    return [
        {
            "kind": kind,
            "file_bytes": content.encode() if isinstance(content, str) else content,
        }
        for content in contents
    ]


def parse_with_csv_reader(content: bytes) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if record
    ]


def test_csv_parsing_matches_csv_module_on_random_text(spark, tables):
    rng = random.Random(4)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "a", " ", "é🌶", "\\"]
    files = build_upload_rows(
        "ledger_csv",
        *("".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(400)),
    )
    actual_df = explode_csv_rows(
        parse_csv_files(read_uploads(spark, tables(inbox_files=files), "ledger_csv"))
    )
    assert rows(actual_df, "upload_id", "row_no", "cells") == [
        (upload_id, row_no, record)
        for upload_id, file in enumerate(files, 1)
        for row_no, record in enumerate(
            parse_with_csv_reader(file["file_bytes"])[1:], 1
        )
    ]


def test_long_csv_fields_are_not_truncated(spark, tables):
    field = 'say ""hi"",\n' * 50_000
    data_dir = tables(
        inbox_files=build_upload_rows("ledger_csv", f'a,b\n"{field}",{"x," * 5_000}')
    )
    [cells] = (
        explode_csv_rows(parse_csv_files(read_uploads(spark, data_dir, "ledger_csv")))
        .select("cells")
        .first()
    )
    assert cells == [field.replace('""', '"'), *["x"] * 5_000, ""]


def test_ledger_ingest_matches_csv_module_on_sample_uploads(spark, sample_data):
    expected = []
    for upload in pq.read_table(
        sample_data / "sf0.01" / "inbox_files.parquet"
    ).to_pylist():
        if upload["kind"] == "ledger_csv" and (
            records := parse_with_csv_reader(upload["file_bytes"])
        ):
            headers = [header.strip().lower() for header in records[0]]
            if {"created on", "long order id", "net sales", "category"} <= set(headers):
                for row_no, record in enumerate(records[1:], 1):
                    cells = [
                        dict(zip(headers, record)).get(name, "").strip()
                        for name in ("long order id", "description")
                    ]
                    expected.append(
                        (
                            upload["upload_id"],
                            row_no,
                            *(
                                None if c.lower() in ("", "-", "nan") else c
                                for c in cells
                            ),
                        )
                    )
    actual_df = ingest.ledger_csv_ingest(spark, str(sample_data / "sf0.01"))
    assert (
        expected
        and rows(actual_df, "upload_id", "row_no", "long_order_id", "description")
        == expected
    )


def test_ledger_columns_are_mapped_by_header_per_file(spark, tmp_path, output):
    contents = {
        "a.csv": '\N{BYTE ORDER MARK}"Net Sales", CATEGORY ,Long Order ID,Created On,Description,Category\r\n'
        '12.345,NA,A-1,3 Feb 2026 9:15 PM,"two\r\nlines, ""quoted""",second\r\nabc,-\r\n',
        "b.csv": "Created On,Category\nx,y\n",
        "c.csv": "\n",
        "notes.txt": "not a ledger",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    ledger_df = ingest.ledger_csv_ingest(
        spark, "unused", folder=str(tmp_path), output=str(output)
    )
    assert rows(
        ledger_df,
        "row_no",
        "net_sales",
        "category",
        "created_on",
        "description",
        "store_id",
    ) == [
        (
            1,
            Decimal("12.35"),
            "NA",
            datetime(2026, 2, 3, 21, 15),
            'two\r\nlines, "quoted"',
            None,
        ),
        (2, None, None, None, None, None),
    ]
    assert rows(
        spark.read.parquet(f"{output}/ingest/rejected_ledger_files").drop("upload_id")
    ) == [
        ("b.csv", "missing_columns", ["Long Order ID", "Net Sales"]),
        ("c.csv", "empty", ["Category", "Created On", "Long Order ID", "Net Sales"]),
    ]


def test_every_file_in_folder_is_ingested_or_reported(spark, tmp_path, output):
    folder = tmp_path / "new files"
    ledger = b"Created On,Long Order ID,Net Sales,Category\n,A-1,,\n"
    contents = {
        "Kedai.csv": ledger,
        "sub/Upper.CSV": ledger,
        "_Warung.csv": ledger,
        "None.csv": b"",
        "a.txt": ledger,
    }
    (folder / "sub").mkdir(parents=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    assert (
        ingest.ledger_csv_ingest(
            spark, "unused", folder=str(folder), output=str(output)
        ).count()
        == 2
    )
    assert rows(spark.read.parquet(f"{output}/ingest/unread_files")) == [
        ("None.csv", "empty"),
        ("_Warung.csv", "hidden_name"),
        ("a.txt", "other_extension"),
    ]


def test_ragged_rows_are_repaired_to_header_width(spark, tables):
    files = build_upload_rows(
        "ragged_csv",
        "a,b,c,d,e,f,g,h, I \r\n1,2,3,4,5,Jl. A, Lt. 2,,7,8,9\r\n \r\n1\r\n",
        '\n\nA,B,C,D\n1, "x,""y""" ,3,4\n1,2,3,4,5\n"open,2\n',
        "a,b\n1,2,3",
        "",
    )
    repaired_df = ingest.ragged_sheet_repair(spark, tables(inbox_files=files))
    assert rows(repaired_df, "upload_id", "row_no", "cells", "repair") == [
        (1, 1, [*"12345", "Jl. A, Lt. 2, ", *"789"], "joined"),
        (1, 2, ["1", *[""] * 8], "padded"),
        (2, 1, ["1", 'x,"y" ', "3", "4"], "none"),
        (2, 2, ["1", "2", "3", "4, 5"], "joined"),
        (2, 3, ["open,2", "", "", ""], "padded"),
        (3, 1, ["1", "2"], "cut"),
    ]
    assert repaired_df.filter("upload_id = 1").first().headers == list("abcdefghi")


def test_roster_columns_are_resolved_by_priority_per_file(spark, tables):
    files = build_upload_rows(
        "roster_csv",
        "Merchant ID,Brand, Nama Cabang,STORE_ID,Nama Pengguna,Nama Pengguna Lama,nama pengguna \nm,b,,s,one,old,two\n",
        "Merchant ID,Brand,Nama Pengguna\nm,b, one \n",
    )
    roster_df = ingest.roster_csv_ingest(spark, tables(inbox_files=files))
    assert rows(
        roster_df,
        "upload_id",
        "store_id",
        "branch_name",
        "second_username",
        "login",
        "status",
    ) == [
        (1, "s", None, "two", "two", None),
        (2, "m", "b", None, "one", None),
    ]


@pytest.mark.parametrize("shared_strings", [True, False])
def test_workbook_cells_round_trip(spark, tables, shared_strings):
    rng = random.Random(5)
    values = [None, None, "", " ", "12.500", 3000241214070011433, 1.5, "<a> & 面馆\n"]
    data_rows = [rng.choices(values, k=rng.randrange(30)) for _ in range(2_500)]
    data_dir = tables(
        inbox_files=build_upload_rows(
            "orders_xlsx", workbook({"S": [[], ["h"], *data_rows]}, shared_strings)
        )
    )
    expected = []
    for row_no, row in enumerate(data_rows, 1):
        cells = [str(value) if value else None for value in row]
        while cells and cells[-1] is None:
            cells.pop()
        if cells:
            expected.append((row_no, cells))
    assert (
        rows(
            explode_sheet_rows(
                parse_workbook_sheets(read_uploads(spark, data_dir, "orders_xlsx"))
            ),
            "row_no",
            "cells",
        )
        == expected
    )


def test_parses_rich_text_and_cells_without_references(spark, tables):
    buffer = io.BytesIO()
    with ZipFile(io.BytesIO(workbook({"S": [["h"]]}))) as source_zip, ZipFile(
        buffer, "w"
    ) as target_zip:
        row_xml = b'<row><c/><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>guide</t></rPh></is></c></row>'
        for name in source_zip.namelist():
            target_zip.writestr(
                name,
                source_zip.read(name).replace(
                    b"</sheetData>", row_xml + b"</sheetData>"
                ),
            )
    data_dir = tables(inbox_files=build_upload_rows("orders_xlsx", buffer.getvalue()))
    actual_df = explode_sheet_rows(
        parse_workbook_sheets(read_uploads(spark, data_dir, "orders_xlsx"))
    )
    assert rows(actual_df, "row_no", "cells") == [(1, [None, "ab"])]


def test_corrupt_workbooks_do_not_fail_the_job(spark, tables):
    valid_bytes = workbook({"S": [["Status"], ["Selesai"]]})
    corrupt_files = [
        valid_bytes[:offset]
        + bytes([valid_bytes[offset] ^ mask])
        + valid_bytes[offset + 1 :]
        for offset in range(len(valid_bytes))
        for mask in (4, 255)
    ]
    sheets_df = parse_workbook_sheets(
        read_uploads(
            spark,
            tables(inbox_files=build_upload_rows("orders_xlsx", *corrupt_files)),
            "orders_xlsx",
        )
    )
    assert sheets_df.count() == len(corrupt_files)


def test_order_ingest_preserves_unknown_columns_and_reports_rejected_files(
    spark, tables, output
):
    valid_sheets = {
        "Transaksi": [
            ["Kurir", "no. pesanan ", "Status", "Status"],
            ["x", 3000241214070011433, None, "b"],
        ],
        "Other": [],
    }
    contents = [
        workbook(valid_sheets),
        workbook({"S": [["Status"]]}),
        workbook(valid_sheets)[:200],
        b"<html>",
        workbook({"S": []}),
    ]
    orders_df = ingest.order_workbook_ingest(
        spark,
        tables(inbox_files=build_upload_rows("orders_xlsx", *contents)),
        output=str(output),
    )
    assert rows(
        orders_df, "upload_id", "row_no", "transaction_id", "status", "notes"
    ) == [(1, 1, "3000241214070011433", None, None)]
    assert rows(spark.read.parquet(f"{output}/ingest/orders"), "other_cells") == [
        ({"Kurir": "x", "Status (2)": "b"},)
    ]
    rejected_df = spark.read.parquet(f"{output}/ingest/rejected_order_files")
    assert rows(rejected_df, "upload_id", "reason") == [
        (2, "empty"),
        (3, "unreadable"),
        (4, "unreadable"),
        (5, "empty"),
    ]
