"""Tests for master reports, shared tables and the exports derived from them."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerspark.plans import brands, masters
from ledgerspark.sinks.reports import read_keyed_report
from ledgerspark.sql_checks import build_check_statements
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    list_folder,
    records,
    rows,
    read_stored_workbook,
    workbook,
)

WEEK = "2026-02-02_to_2026-02-08"
NEXT_WEEK = {"range_start": date(2026, 2, 9), "range_end": date(2026, 2, 15)}


@pytest.fixture
def grab_data(tables):
    ids = [
        ("t1", "a"),
        ("t1", "b"),
        (None, "a"),
        ("nan", " a"),
        (None, None),
        (" ", None),
    ]
    lines = [
        {"transaction_id": txn_id, "long_order_id": order_id, "account": "resto"}
        for txn_id, order_id in ids
    ]
    lines[0] |= {
        "created_on": "01 Feb 2026 12:05 AM",
        "updated_on": "soon",
        "step_up_commission": "0",
    }
    outlet = {"app_label": "GrabFood", "status": "Live", "username": "resto"}
    return tables(
        export_files=[{}, {"file_name": "Warung_Pusat-02.csv"}, NEXT_WEEK],
        grab_ledger=[
            *lines,
            *({"file_id": file_id, "transaction_id": "t1"} for file_id in (2, 3)),
        ],
        outlet_roster=[
            outlet | {"outlet_name": "Kedai"},
            outlet | {"outlet_name": "Warung", "branch_name": "Pusat"},
        ],
    )


@pytest.fixture
def shopee_data(tables):
    order = {
        "transaction_id": "3000241214070011433.0",
        "food_original_price": "50.000",
        "transaction_amount": "43.001",
    }
    return tables(
        export_files=[
            {"feed": "shopee", "file_name": name}
            for name in ("Kedai_Dua_1.xlsx", "Kedai__1.xlsx")
        ],
        shopee_orders=[
            order | {"complete_time": "07 Mei 2026 23:16", "item_discounts": "5.000"},
            order,
        ],
        outlet_roster=[
            {"app_label": "Shopee", "status": "Live", "merchant_name": name}
            for name in ("Kedai_", "Kedai Dua")
        ],
    )


def test_ledger_master_deduplicates_transactions_per_date_range(
    spark, grab_data, output
):
    master_df = masters.grab_ledger_master(spark, grab_data, output=str(output))
    assert rows(master_df, "row_no") == [(1,), (3,), (5,), (6,), (8,)]
    assert rows(master_df.filter("row_no = 1"), "created_on", "updated_on") == [
        ("2026-02-01 at 00:05", "soon")
    ]
    scheduled_df = masters.grab_ledger_master(
        spark,
        grab_data,
        scheduled_on=date(2026, 2, 9),
        collapse_unidentified=True,
        output=str(output),
    )
    assert rows(scheduled_df, "row_no") == [(1,), (3,), (5,)]
    assert rows(
        masters.grab_ledger_master(
            spark, grab_data, branches=["pusat"], output=str(output)
        ),
        "row_no",
    ) == [(7,)]
    assert list_folder(output / "grab" / WEEK) == [
        "0Master",
        "0Master-02",
        "CUSTOM_Master",
    ]


# (transaction ID, file ID, date) for weeks that cross February's boundaries. Includes late-arriving, duplicate and undated rows.
CROSS_WEEK_ROWS = [
    ("a", 1, "31 Jan"),
    ("b", 1, "1 Feb"),
    ("c", 2, "3 Feb"),
    ("d", 2, "6 Feb"),
    ("e", 2, "soon"),
    ("f", 3, "28 Feb"),
    ("g", 3, "1 Mar"),
    ("h", 4, "5 Feb"),
    ("c", 4, "3 Feb"),
    ("i", 4, "soon"),
]
WEEKS = [
    (monday, monday + timedelta(6))
    for monday in (date(2026, 1, 26) + timedelta(weeks=n) for n in (0, 1, 4, 7))
]


@pytest.mark.parametrize(
    ("first", "last", "expected"), [(1, 28, "bcdfh"), (3, 5, "ch")]
)
def test_masters_filter_lines_by_date_range(
    spark, tables, output, first, last, expected
):
    def build_files(feed, file_name):
        return records("range_start range_end", *WEEKS, feed=feed, file_name=file_name)

    def build_lines(file_id_offset, time_column, time_of_day):
        return [
            {
                "file_id": file_id + file_id_offset,
                "transaction_id": txn_id,
                time_column: f"{day} 2026 {time_of_day}",
            }
            for txn_id, file_id, day in CROSS_WEEK_ROWS
        ]

    data_dir = tables(
        export_files=[
            *build_files("grab", "K.csv"),
            *build_files("grab_vb", "K_.csv"),
            *build_files("shopee", "K_1.xlsx"),
        ],
        grab_ledger=[
            line | {"long_order_id": "A-1"}
            for offset in (0, 4)
            for line in build_lines(offset, "created_on", "11:59 PM")
        ],
        shopee_orders=build_lines(8, "complete_time", "0:00"),
        outlet_roster=[{"app_label": "Shopee", "status": "Live", "merchant_name": "K"}],
        portal_logins=[{"sheet": "grab_vb", "portal": "K", "username": "brand"}],
    )
    date_range = {"start": date(2026, 2, first), "end": date(2026, 2, last)}
    for feed, job, duplicate_ids in [
        ("grab", masters.grab_ledger_master, ""),
        ("grab_vb", brands.brand_ledger_master, ""),
        ("shopee", masters.shopee_order_master, "c"),
    ]:
        master_df = job(spark, data_dir, output=str(output), **date_range)
        assert rows(master_df, "transaction_id") == sorted(
            zip(expected + duplicate_ids)
        )
        [folder] = (output / feed / name for name in list_folder(output / feed))
        assert folder.name == "{start}_to_{end}".format(**date_range) and list_folder(
            folder
        ) == ["0Master", "undated_lines"]
        assert rows(
            spark.read.parquet(f"{folder}/undated_lines"), "transaction_id"
        ) == [("e",)]


def test_account_lines_fan_out_to_every_outlet(spark, grab_data, output):
    assert masters.account_fan_out(spark, grab_data, output=str(output)).count() == 12
    assert (
        read_keyed_report(
            spark, f"{output}/grab/outlet_lines", "label", "Warung_Pusat"
        ).count()
        == 6
    )


def test_order_master_applies_commission_rate(spark, shopee_data):
    def get_earnings(**options):
        return rows(
            masters.shopee_order_master(spark, shopee_data, **options),
            "commission",
            "revenue",
            "ofd_fees",
        )[0]

    assert get_earnings() == (
        Decimal("10750.25"),
        Decimal("32250.75"),
        Decimal("17749.25"),
    )
    assert get_earnings(rate=Decimal("0.205")) == (
        Decimal("8815.21"),
        Decimal("34185.79"),
        Decimal("15814.21"),
    )


@pytest.mark.parametrize("most_files", [3, 100_000])
def test_merged_report_is_sorted_across_part_files(
    spark, sample_data, configure, monkeypatch, output, most_files
):
    monkeypatch.setattr("ledgerspark.operators.ranking.MOST_SLICES", most_files)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report_df = masters.merged_order_report(
        spark, str(sample_data / "sf0.01"), output=str(output)
    )
    part_files = sorted(output.glob("shopee/Merged_Report/part-*"))
    positions = [
        position
        for file in part_files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert 1 < len(part_files) <= most_files and positions == list(
        range(1, report_df.count() + 1)
    )


def test_exports_header_only_workbook_for_merchant_without_orders(spark, shopee_data):
    manifest_df = masters.merchant_workbook_export(spark, shopee_data)
    assert rows(manifest_df.drop("path")) == [
        ("Kedai Dua", 2, 1, 86002),
        ("Kedai_", 0, 0, 0),
    ]
    populated, header_only = (
        read_stored_workbook(path)["Orders"]
        for _, path in rows(manifest_df, "merchant", "path")
    )
    assert (
        header_only == populated[:1]
        and dict(zip(*populated[:2]))["No. Pesanan"] == "3000241214070011433"
    )


def test_workbook_manifest_totals_match_merged_report(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    expected = connect_duckdb(data_dir).sql(
        "SELECT merchant, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,"
        f" sum(transaction_amount) AS transaction_amount FROM ({build_check_statements()['merged_order_report']}) GROUP BY 1"
    )
    manifest_df = masters.merchant_workbook_export(
        spark, str(data_dir), rows_per_sheet=100
    )
    assert_same_rows(manifest_df.filter("order_rows > 0").drop("path"), expected)


def test_brand_master_uses_latest_export_for_scheduled_range(spark, tables, output):
    export = {"feed": "grab_vb", "range_end": date(2026, 2, 9)}
    data_dir = tables(
        portal_logins=[{"sheet": "grab_vb", "portal": "A/B", "username": "brand"}],
        export_files=[
            export | {"file_name": "A_B_-02.csv", "modified_at": datetime(2026, 3, 1)},
            export | {"file_name": "A_B_.csv"},
            export | {"file_name": "A_B_.csv"} | NEXT_WEEK,
        ],
        grab_ledger=[
            {"file_id": file_id, "long_order_id": order_id}
            for file_id in (1, 2, 3)
            for order_id in ("A-1", "ADS9")
        ],
    )
    master_df = brands.brand_ledger_master(
        spark, data_dir, scheduled_on=date(2026, 2, 10), output=str(output)
    )
    assert rows(master_df, "portal", "file_stem", "long_order_id") == [
        ("A/B", "A_B_-02", "A-1")
    ]
    assert (
        "description"
        in spark.read.parquet(
            f"{output}/grab_vb/2026-02-02_to_2026-02-09/0Master"
        ).columns
    )
    assert brands.brand_ledger_master(spark, data_dir, portals=["other"]).isEmpty()


@pytest.fixture
def wallet_data(tables):
    details = [
        ["Order ID", "Net Income", "Store"],
        [" 7 ", "Rp 7.501", "x"],
        ["TOTAL:", 9],
        ["8", None],
        ["8", 1],
        ["9", 5],
    ]
    statements = {
        "Dapur_Satu_1.xlsx": workbook(
            {
                "Overall": [["Item", "Amount"], ["Sales", "1.234,56"]],
                "Order_Payment_Details": details,
            }
        ),
        "Dapur_Satu_2.xlsx": workbook(
            {"Order_Payment_Details": [["pb1"], [3]], "Adjustment": [["Reason"]]}
        ),
        "Dapur_Satu_3.xlsx": b"",
        "Dapur_Satu_1_Analyzed.xlsx": workbook({"Order_Payment_Details": details}),
        "Dapur_Dua_1.xlsx": workbook({"Overall": [["Amount"], [1]]}),
    }
    portal = {"sheet": "shopee_vb", "portal_role": "Owner"}
    return tables(
        inbox_files=[
            {"kind": "wallet_xlsx", "file_name": name, "file_bytes": content}
            for name, content in statements.items()
        ],
        portal_logins=[portal | {"portal": "Dapur Satu"}] * 2
        + [portal | {"merchant_name": "Dapur Dua", "notes": "RESTRICTED"}],
        shopee_orders=[
            {"transaction_id": order_id, "transaction_amount": amount}
            for order_id, amount in [("7.0", "10.000"), ("7", "1"), ("8", "3")]
        ],
    )


def test_wallet_statements_are_merged_by_sheet(spark, wallet_data, output):
    assert rows(
        brands.brand_wallet_master(spark, wallet_data, output=str(output)).drop(
            "file_name"
        )
    ) == [
        (1, "Order_Payment_Details", 1, "Net Income", "7", 7501),
        (1, "Order_Payment_Details", 3, "Net Income", "8", 0),
        (1, "Order_Payment_Details", 4, "Net Income", "8", 1),
        (1, "Order_Payment_Details", 5, "Net Income", "9", 5),
        (1, "Overall", 1, "Amount", None, 1234),
        (2, "Order_Payment_Details", 1, "PB1", None, 3),
    ]
    master_dir = output / "shopee_vb" / "0Master"
    assert list_folder(master_dir) == [
        "Adjustment",
        "Ads_Deduction",
        "Order_Payment_Details",
        "Overall",
    ]
    assert rows(
        spark.read.parquet(f"{master_dir}/Overall"),
        "file_name",
        "other_cells.Item",
        "Amount",
    ) == [("Dapur_Satu_1.xlsx", "Sales", 1234)]
    assert spark.read.parquet(f"{master_dir}/Adjustment").columns[-2:] == [
        "Wallet Adjustment Amount",
        "other_cells",
    ]
    assert rows(
        spark.read.parquet(f"{output}/shopee_vb/unreadable_workbooks"), "upload_id"
    ) == [(3,)]


def test_payouts_are_reconciled_against_first_line_per_order(spark, wallet_data):
    assert rows(brands.wallet_order_reconciliation(spark, wallet_data)) == [
        ("7", 1, 7501, 7500, 1, "match"),
        ("8", 2, 0, Decimal("2.25"), Decimal("-2.25"), "underpaid"),
        ("9", 1, 5, None, None, "no_order"),
    ]
