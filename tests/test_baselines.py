"""Tests for baselines, account summaries and their outputs, using hand-calculated expected values.

All people, accounts and outlets are fictional.
"""

from datetime import date
from decimal import Decimal

import pytest

from ledgerspark.plans import account_summaries, baselines, saved_baselines
from ledgerspark.sinks.tables import StoredTable
from tests.support import (
    read_json_lines,
    write_input_file,
    list_folder,
    make_analytics_response,
    rows,
    read_stored_workbook,
    workbook,
)

RANGE_FOLDER = "2026-02-01_to_2026-04-30"

LEDGER = [
    dict(
        zip(
            [
                "account",
                "updated_on",
                "long_order_id",
                "category",
                "status",
                "net_sales",
            ],
            line,
        )
    )
    for line in [
        ("A", "03 Feb 2026 9:15 AM", "A-1", "Payment", "Transferred", "10000"),
        ("A", "28 Feb 2026 11:59 PM", "A-2", "Payment", None, "20000"),
        ("A", "01 Apr 2026 12:00 AM", "A-2", "Adjustment", "Transferred", "-5000"),
        ("A", "02 Apr 2026 1:00 PM", "A-3", "Payment", "CANCELLED", "7000"),
        ("A", "03 Apr 2026 1:00 PM", "ADS9", "Advertisement", "Transferred", "-1000"),
        ("A", "30 Apr 2026 11:59 PM", "A-4", "Payment", "Transferred", "abc"),
        ("A", "10 Apr 2026 8:00 AM", "A_5", "Voucher", "Transferred", "3000"),
        ("B", "15 Apr 2026 7:30 PM", "B-1", "Payment", "Completed", "9001"),
        ("B", "01 May 2026 12:00 AM", "B-2", "Payment", "Transferred", "4000"),
        ("B", None, "B-3", "Payment", "Transferred", "6000"),
        ("B", "20 Apr 2026 10:00 AM", None, "Adjustment", "Transferred", "500"),
    ]
]
ROSTER = [
    {
        "app_label": "GrabFood",
        "status": "Live",
        "outlet_name": "Kedai",
        "username": "A",
        "owner_name": "Sari",
    },
    {
        "app_label": "grab",
        "status": "LIVE ",
        "outlet_name": " KEDAI",
        "username": "x",
        "second_username": "B",
    },
    {"app_label": "GoFood", "status": "Live", "outlet_name": "Kedai", "store_id": "G1"},
    {
        "app_label": "GrabFood",
        "status": "Live",
        "outlet_name": "Warung",
        "username": "B",
    },
    {
        "app_label": "GrabFood",
        "status": "Not Live",
        "outlet_name": "Tutup",
        "username": "A",
    },
]


def test_baseline_skips_months_without_transactions(spark, tables, output):
    baseline_df = baselines.grab_baseline(
        spark, tables(grab_ledger=LEDGER), output=str(output)
    )
    assert rows(baseline_df) == [
        ("A", "Grab", 30000, 2, -2000, 3, None, None, 14000.0, 2),
        ("B", "Grab", 0, 0, 9001, 1, None, None, 4500.5, 0),
    ]
    written_df = spark.read.parquet(
        f"{output}/grab_baseline/{RANGE_FOLDER}/BASELINE_MASTER"
    )
    assert written_df.columns == baseline_df.drop("sales_3", "orders_3").columns


def test_baseline_supports_calendar_months_and_validates_date_range(spark, tables):
    data_dir = tables(grab_ledger=LEDGER)
    baseline_df = baselines.grab_baseline(
        spark, data_dir, end=date(2026, 5, 31), calendar_months=True
    )
    assert rows(baseline_df, "merchant", "sales_2", "sales_4", "avg_sales") == [
        ("A", 0, 0, 7000.0),
        ("B", 0, 4000, 3250.25),
    ]
    with pytest.raises(ValueError, match="after its end"):
        baselines.grab_baseline(spark, data_dir, start=date(2026, 6, 1))


def test_baseline_writes_nothing_without_eligible_lines(spark, tables, output):
    assert baselines.grab_baseline(
        spark, tables(grab_ledger=LEDGER[3:5]), output=str(output)
    ).isEmpty()
    assert not output.exists()


def test_shopee_baseline_reports_skipped_files(spark, tables, output):
    file_names = [
        "Kedai_1.xlsx",
        "Kedai_1_Analyzed.xlsx",
        "Lain_1.xlsx",
        "Kedai_2.xlsx",
        "Kedai_3.xlsx",
    ]
    files = [{"feed": "shopee", "file_name": name} for name in file_names]
    files[3]["header_cells"], files[4]["header_cells"] = None, [None, " HARGA MAKANAN"]
    order = {
        "transaction_id": "1.0",
        "complete_time": "7 Maret 2026 9:00",
        "food_original_price": "50.000",
    }
    data_dir = tables(
        export_files=files,
        shopee_orders=[
            order | {"file_id": file_id, "flash_sale_discount": "Rp 2.000"}
            for file_id in range(1, 7)
        ],
        outlet_roster=[
            {"app_label": "ShopeeFood", "status": "Live", "merchant_name": "Kedai"}
        ],
    )
    baseline_df = baselines.shopee_baseline(spark, data_dir, output=str(output))
    assert rows(baseline_df, "merchant", "sales_1", "orders_1", "sales_2") == [
        ("Kedai", 48000, 1, None)
    ]
    skipped_df = spark.read.parquet(
        f"{output}/shopee_baseline/{RANGE_FOLDER}/skipped_files"
    )
    assert rows(skipped_df, "file_id", "reason") == [
        (2, "leftover"),
        (3, "no_merchant"),
        (4, "unreadable"),
        (5, "missing_columns"),
    ]


def test_scorecard_totals_are_summed_before_rounding(spark, tables, output):
    responses = [
        make_analytics_response("gross", {0: 100.5}),
        make_analytics_response("orders", {0: 2}),
    ]
    data_dir = tables(
        grab_ledger=LEDGER, outlet_roster=ROSTER, gofood_responses=responses
    )
    scorecards_df = baselines.baseline_scorecard(spark, data_dir, output=str(output))
    assert rows(scorecards_df) == [
        (
            "kedai",
            "Sari",
            "13 Mei 2026",
            3,
            "Rp 12.333",
            2,
            "Rp 0",
            0,
            "Rp 33",
            1,
            "Rp 12.367",
            3,
        ),
        (
            "warung",
            "-",
            "13 Mei 2026",
            2,
            "Rp 4.500",
            0,
            "Rp 0",
            0,
            "Rp 0",
            0,
            "Rp 4.500",
            0,
        ),
    ]
    assert list_folder(output) == [
        "baseline",
        "gofood_baseline",
        "grab_baseline",
        "shopee_baseline",
    ]
    records = read_json_lines(output / "baseline" / RANGE_FOLDER / "scorecards")
    assert sorted(tuple(record.values()) for record in records) == rows(scorecards_df)


def test_combined_baseline_tolerates_missing_platform_tables(spark, tmp_path):
    write_input_file(tmp_path, "grab_ledger", LEDGER)
    write_input_file(tmp_path, "outlet_roster", ROSTER)
    combined_df = baselines.combined_baseline(spark, str(tmp_path), outlets=[" WARUNG"])
    assert rows(combined_df, "outlet", "platform", "source") == [
        ("warung", "GrabFood", "B")
    ]


def test_account_summaries_determine_months_per_account(spark, tables, output):
    data_dir = tables(grab_ledger=LEDGER)
    april_df = account_summaries.account_monthly_summary(
        spark, data_dir, start=date(2026, 4, 1), accounts=["a"]
    )
    assert rows(april_df) == [("A", date(2026, 4, 1), 2, Decimal(-5000), "Rp-5.000")]
    account_summaries.account_wide_summary(
        spark, tables(grab_ledger=[LEDGER[0] | {"account": "C"}]), output=str(output)
    )
    assert rows(spark.read.parquet(f"{output}/grab/account_summary")) == [
        ("A", 30000, 4000, 2, 5),
        ("B", 9501, 4000, 2, 1),
        ("C", 10000, None, 1, None),
    ]


def test_scorecard_sheet_update_does_not_insert_rows(spark, tables, output):
    data_dir = tables(grab_ledger=LEDGER, outlet_roster=[ROSTER[0], ROSTER[4]])
    sheet_df = account_summaries.scorecard_sheet_update(
        spark, data_dir, output=str(output)
    )
    assert rows(
        sheet_df, "roster_row", "username", "outcome", "orders_1", "orders_3"
    ) == [
        (None, "B", "unknown", 2, 0),
        (1, "A", "updated", 2, 0),
        (2, "A", "untouched", None, None),
    ]
    assert rows(
        StoredTable(spark, f"{output}/shared/scorecard").read(), "roster_row"
    ) == [(1,), (2,)]


def test_custom_baseline_runs_report_unanswered_requests(spark, tables, output):
    base_request = {
        "feed": "grab",
        "outlet_names": "kedai|warung",
        "start_text": "1/2/2026",
        "end_text": "2026-4-15",
    }
    overrides = [
        {},
        {"outlet_names": " | "},
        {"outlet_names": "Tutup"},
        {"end_text": "soon"},
        {"end_text": "1/1/2026"},
    ]
    data_dir = tables(
        grab_ledger=LEDGER,
        outlet_roster=ROSTER,
        run_requests=[base_request | override for override in overrides],
    )
    results_df = account_summaries.custom_baseline_runs(
        spark, data_dir, output=str(output)
    )
    assert rows(results_df, "request_id", "account", "month_no", "orders") == [
        (1, "A", 1, 2),
        (1, "A", 2, 2),
        (1, "B", 2, 1),
    ]
    unanswered_df = spark.read.parquet(
        f"{output}/grab_baseline/custom/unanswered_requests"
    )
    assert rows(unanswered_df, "request_id", "reason") == [
        (3, "no_account"),
        (4, "unreadable"),
        (5, "reversed"),
    ]


SAVED_BASELINE_ROWS = [
    [
        "Merchant",
        "Aplikasi",
        "Omzet Bulan ke-1",
        "Order Bulan ke-1",
        "omzet bulan ke-2",
        "Order Bulan ke-2",
        "Rata-rata Omzet",
    ],
    ["A", "Grab", 30000, 2, -2000, 3, 1],
    ["B", "grabfood", "n/a", None, 9001, "1", 1],
    ["Total", None, 5, 5, 6, 2],
]


@pytest.fixture
def saved_workbooks(tables):
    sheets = [
        {"Baseline Summary": SAVED_BASELINE_ROWS},
        {"Baseline Summary": SAVED_BASELINE_ROWS[:1]},
        {"Other": SAVED_BASELINE_ROWS},
        {"Baseline Summary": [["Merchant"], ["A"]]},
    ]
    return tables(
        inbox_files=[
            {"kind": "baseline_xlsx", "file_bytes": content}
            for content in [*map(workbook, sheets), b""]
        ]
    )


def test_saved_baselines_are_rewritten_with_recalculated_averages(
    spark, saved_workbooks, output
):
    expected = [
        (1, 1, "A", "Grab", 2, 14000, 2),
        (1, 2, "B", "grabfood", 2, 4500, 0),
        (1, 3, "Total", None, 2, 5, 4),
    ]
    dry_run_df = saved_baselines.saved_baseline_recalculation(
        spark, saved_workbooks, dry_run=True, output=str(output)
    )
    assert rows(dry_run_df) == expected and not output.exists()

    assert (
        rows(
            saved_baselines.saved_baseline_recalculation(
                spark, saved_workbooks, output=str(output)
            )
        )
        == expected
    )
    populated, header_only = (
        read_stored_workbook(path)
        for path in sorted(output.glob("saved_baselines/recalculated/*.xlsx"))
    )
    assert header_only["Baseline Summary"] == [
        [*SAVED_BASELINE_ROWS[0], "Rata-rata Order"]
    ]
    assert populated["Baseline Summary"][2] == [
        "B",
        "grabfood",
        "0.00",
        "0.00",
        "9001.00",
        "1.00",
        "4500",
        "0",
    ]
    rejected_df = spark.read.parquet(f"{output}/saved_baselines/rejected_workbooks")
    assert rows(rejected_df, "upload_id", "reason") == [
        (3, "no_summary_sheet"),
        (4, "no_month_columns"),
        (5, "unreadable"),
    ]


def test_saved_baseline_summary_includes_all_three_platforms(spark, saved_workbooks):
    summary_df = saved_baselines.saved_baseline_platforms(spark, saved_workbooks)
    assert rows(summary_df.groupBy("upload_id").count()) == [(1, 3), (2, 3)]
    assert rows(summary_df.filter("portals > 0")) == [
        (1, "GrabFood", 2, 18500, 3, "Rp 18.500")
    ]


def test_shopee_baseline_filters_by_manager(spark, tables, output):
    manager_by_merchant = {"Kedai": "BD Sari", "Warung": "Budi"}
    data_dir = tables(
        export_files=[
            {"feed": "shopee", "file_name": f"{name}_1.xlsx"}
            for name in manager_by_merchant
        ],
        shopee_orders=[
            {"file_id": n, "transaction_id": "1", "complete_time": "7/3/2026 9:00"}
            for n in (1, 2)
        ],
        outlet_roster=[
            {
                "app_label": "Shopee",
                "status": "Live",
                "merchant_name": name,
                "manager": manager,
            }
            for name, manager in manager_by_merchant.items()
        ],
        portal_logins=[
            {"sheet": "staff", "username": "staf.sari", "manager": "bd sari"}
        ],
    )
    assert rows(
        baselines.shopee_baseline(
            spark, data_dir, managers=[" Staf.Sari"], output=str(output)
        ),
        "merchant",
    ) == [("Kedai",)]
    assert list_folder(output / "shopee_baseline" / RANGE_FOLDER) == [
        "BASELINE_CUSTOM",
        "skipped_files",
    ]
