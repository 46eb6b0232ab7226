"""Tests for raw record and delivery audits against hand-computed values. All names are fictional."""

from datetime import date

import pytest

from ledgerspark.plans import deliveries, estimates, ingest, masters
from tests.support import MONDAY, SUNDAY, records, rows

NEXT_WEEK = {"range_start": date(2026, 2, 9), "range_end": date(2026, 2, 15)}


def test_commission_rate_is_fitted_without_intercept(spark, tables):
    ledger_rows = records(
        "store_id net_sales order_commission status",
        ("s", "10", "-2", None),
        ("s", "20", "-6", "Completed"),
        ("s", "0", "-9", None),
        ("s", "30", None, None),
        ("s", "30", "-30", " Cancelled"),
        ("free", "10", "0", None),
        category="Payment",
    )
    assert rows(
        estimates.commission_rate_fit(spark, tables(grab_ledger=ledger_rows))
    ) == [
        ("free", 1, 0, None),
        ("s", 2, pytest.approx(0.28), pytest.approx(0.98)),
    ]


def test_insights_ingest_keeps_food_services_even_with_invalid_date(spark, tables):
    insight_rows = records(
        "grab_service report_date net_sales_rp number_of_transactions",
        ("GRABFOOD for one", "1/02/2026", "12.500", "1,200"),
        ("GrabFood", "29/2/2026", "Rp 5", None),
        ("GrabMart", "1/2/2026", "1", "1"),
        (None, "1/2/2026", "1", "1"),
    )
    result_df = ingest.insights_ingest(spark, tables(grab_insights=insight_rows))
    assert [row[5:] for row in rows(result_df)] == [
        (date(2026, 2, 1), "February", 12500, 1200),
        (None, None, 0, 0),
    ]


def test_wallet_download_is_pending_unless_saved_file_exists(spark, tables):
    requests = records(
        "account start_text saved_file",
        ("done", "1-2-2026", "kept.xlsx"),
        ("done", "2026/2/1", None),
        (" gone", "01/02/2026", "Kept.xlsx"),
        ("gone", "2026-2-1", " "),
        ("never", "28-2-2026", " "),
        ("reversed", "1-3-2026", None),
        ("-", "1-2-2026", None),
        feed="shopee_vb",
        end_text="28-2-2026",
    )
    data = tables(
        run_requests=requests,
        inbox_files=[
            {"kind": "wallet_xlsx", "file_name": "kept.xlsx", "file_bytes": b""}
        ],
    )
    assert rows(
        deliveries.pending_wallet_downloads(spark, data),
        "history_key",
        "requests",
        "reason",
    ) == [
        ("gone::20260201_20260228", 2, "file_gone"),
        ("never::20260228_20260228", 1, "never_saved"),
    ]


@pytest.fixture
def delivered(tables):
    shopee_files = records(
        "file_name",
        ["Kedai_1.xlsx"],
        ["Kedai_1-02.xlsx"],
        ["Kedai_1_Analyzed.xlsx"],
        feed="shopee",
    )
    unreadable_file = {
        "feed": "shopee",
        "file_name": "Kedai_2.xlsx",
        "header_cells": None,
    } | NEXT_WEEK
    return tables(
        export_files=[*shopee_files, unreadable_file, {}, {}, NEXT_WEEK],
        shopee_orders=records("file_id", [1], [1], [2], [3]),
        grab_ledger=records(
            "file_id transaction_id merchant_name",
            (5, "t", "K"),
            (6, "t", " K"),
            (6, None, None),
            (7, "t", "K"),
        ),
        outlet_roster=records(
            "merchant_name",
            ["Kedai"],
            [" Kedai"],
            ["kedai"],
            ["-"],
            app_label="Shopee",
            status="Live",
        ),
    )


def test_merchant_is_marked_failed_when_date_range_has_no_file(spark, delivered):
    assert rows(deliveries.merchant_delivery_summary(spark, delivered)) == [
        ("Kedai", 2, 2, 3, 3, False),
        ("kedai", 2, 0, 0, 0, True),
    ]


def test_run_summary_counts_duplicates_within_date_range(spark, delivered):
    assert rows(
        masters.master_run_summary(spark, delivered, scheduled_on=date(2026, 2, 15))
    ) == [
        ("GrabFood", MONDAY, SUNDAY, 2, 1, 3, 2, 1),
        ("ShopeeFood", MONDAY, SUNDAY, 2, 1, 3, 3, 0),
    ]
