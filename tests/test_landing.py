"""End-to-end tests from downloaded files to reports, using only the library.

All people, accounts and outlets are fictional.
"""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from ledgerspark.plans import baselines, deliveries, ingest, landing, roster
from ledgerspark.sources import exports, ledger
from ledgerspark.sources.tables import read_table
from tests.support import rows, workbook

WEEK = "2026-02-02_to_2026-02-08"
LEDGER_CSV = b"Created On,Long Order ID,Net Sales,Category\n3 Feb 2026 9:15 AM,A-1,10000,Payment\n"
ORDER_ROWS = [
    ["No. Pesanan", "Waktu Penyelesaian", "Harga Makanan", "Nilai Transaksi"],
    [7, "3 Feb 2026 9:00", "5.000"],
]
ROSTER_CSV = b"""Aplikasi,Nama Outlet,Status,Nama Pengguna,Merchant Name,Owner
GrabFood,Kedai Dua,Live,kedai.resto,,Sari
ShopeeFood,Kedai Dua,Live,,Kedai Dua,Sari
"""


@pytest.fixture
def download(tmp_path):
    def write_file(path: str, content: bytes) -> None:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)

    return write_file


def test_builds_scorecard_from_downloaded_files(spark, download, tmp_path, output):
    download("roster/roster.csv", ROSTER_CSV)
    download(f"grab/{WEEK}/Kedai Dua.csv", LEDGER_CSV)
    download(
        f"grab_insights/{WEEK}/kedai.resto.csv",
        b"Date,Grab Service,Net Sales (Rp)\n4/2/2026,GrabFood,2.000\n",
    )
    download(f"shopee/{WEEK}/Kedai_Dua_1.xlsx", workbook({"Transaksi": ORDER_ROWS}))
    download(f"shopee/{WEEK}/Kedai_Dua_2.xlsx", b"<html>")
    data_dir = str(output)
    landing.roster_landing(
        spark, data_dir, folder=f"{tmp_path}/roster", output=data_dir
    )
    landing.export_landing(spark, data_dir, folder=str(tmp_path), output=data_dir)

    assert rows(deliveries.input_file_audit(spark, data_dir), "verdict", "lines") == [
        *[("included", 1)] * 3,
        ("unreadable", 0),
    ]
    scorecards_df = baselines.baseline_scorecard(spark, data_dir)
    assert rows(scorecards_df, "outlet", "owner", "grab_sales", "shopee_sales") == [
        ("kedai dua", "Sari", "Rp 12.000", "Rp 5.000")
    ]


def test_export_landing_reports_skipped_files(spark, download, tmp_path, output):
    expected = {
        f"grab/{WEEK}/None.csv": "empty",
        f"grab/{WEEK}/_Warung.csv": "hidden_name",
        "grab/2026-02-30_to_soon/Kedai.csv": "unreadable_range",
        f"other/{WEEK}/Kedai.csv": "no_feed_folder",
    }
    for path in [*expected, f"grab/{WEEK}/Upper.CSV"]:
        download(f"in/{path}", b"" if expected.get(path) == "empty" else LEDGER_CSV)
    landed_df = landing.export_landing(
        spark, str(output), folder=f"{tmp_path}/in", output=str(output)
    )
    assert rows(landed_df, "file_name") == [("Upper.CSV",)]
    assert dict(rows(spark.read.parquet(f"{output}/unread_files"))) == expected


def test_roster_landing_uses_latest_download_per_branch(spark, tables, output):
    header = "Aplikasi,Nama Outlet,Status,Nama Pengguna,Email Utama,Email Lain\n"
    old_body = "Grab,Kedai,Live,k,,\nGrab,Warung,Live,w,w@example.com,w@example.org\n"
    new_body = "GrabFood, KEDAI,Closed,k,,\nGrab,Sate,Live soon,s,,\n"
    downloads = [
        {
            "kind": "roster_csv",
            "file_bytes": (header + body).encode(),
            "modified_at": datetime(2026, month, 1),
        }
        for body, month in [(new_body, 3), (old_body, 2)]
    ]
    landed_df = landing.roster_landing(
        spark, tables(inbox_files=downloads), output=str(output)
    )
    assert rows(landed_df, "roster_row", "status", "second_email") == [
        (1, "Closed", None),
        (2, "Live soon", None),
        (3, "Live", "w@example.org"),
    ]
    assert set(rows(roster.eligible_outlets(spark, str(output)), "outlet")) == {
        ("Warung",)
    }
    assert rows(
        roster.account_outlets(spark, str(output), loose_status=True), "account"
    ) == [("s",), ("w",)]


def test_export_landing_maps_alternate_headers_and_skips_rows_of_leftover_files(
    spark, download, tmp_path, output
):
    download(
        f"grab/{WEEK}/Kedai.csv",
        b"Update Time,Main Category\n2026-02-03 09:15,Payment\n",
    )
    download(f"grab/{WEEK}/0Master.csv", LEDGER_CSV)
    assert (
        landing.export_landing(
            spark, str(output), folder=str(tmp_path), output=str(output)
        ).count()
        == 2
    )
    lines_df = read_table(spark, str(output), "grab_ledger")
    assert rows(lines_df, "updated_on", "category") == [("2026-02-03 09:15", "Payment")]


def test_export_landing_is_idempotent_after_partial_failure(
    spark, download, tmp_path, output, monkeypatch
):
    def run_landing():
        return landing.export_landing(
            spark, str(output), folder=str(tmp_path), output=str(output)
        )

    def fail_export_files_write(writer, path, original_write=DataFrameWriter.parquet):
        if path.endswith("export_files.parquet"):
            raise ConnectionError("stopped midway")
        original_write(writer, path)

    download(f"grab/{WEEK}/Kedai.csv", LEDGER_CSV)
    run_landing()
    download("grab_vb/2026-02-09_to_2026-02-16/Kedai_.csv", LEDGER_CSV)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", fail_export_files_write)
        run_landing()
    assert rows(run_landing(), "file_id", "feed", "range_end") == [
        (1, "grab", date(2026, 2, 8)),
        (2, "grab_vb", date(2026, 2, 16)),
    ]
    assert rows(
        read_table(spark, str(output), "grab_ledger"), "file_id", "account"
    ) == [(1, "Kedai"), (2, "Kedai_")]


def test_landed_inbox_matches_direct_ingest(spark, sample_data, output):
    data_dir = str(sample_data / "sf0.01")
    files_df = exports.accepted(
        exports.validate_ledger_files(
            landing.export_landing(spark, data_dir, output=str(output))
        )
    )
    lines_df = exports.join_lines_to_files(
        read_table(spark, str(output), "grab_ledger"), files_df
    )
    landed_df = lines_df.select(
        *ledger.LINE_KEY, *ledger.parse_columns(*ingest.LEDGER_COLUMNS)
    )
    assert rows(landed_df) == rows(ingest.ledger_csv_ingest(spark, data_dir)) != []
