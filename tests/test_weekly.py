"""Tests for the scheduled weekly run, which writes each platform's master table independently of the others."""

from datetime import date
from pathlib import Path

import pytest

from ledgerspark.plans.weekly import scheduled_week_run
from ledgerspark.sinks.tables import StoredTable
from tests.support import (
    MONDAY,
    SUNDAY,
    list_folder,
    records,
    make_analytics_response,
    rows,
)

WEEK = "2026-02-02_to_2026-02-08"
TOTALS_COLUMNS = ["source", "master_rows", "sales", "payout", "fed_rows"]


@pytest.fixture
def data(tables):
    partial_week = {"range_end": date(2026, 2, 4)}
    return tables(
        export_files=[
            {},
            {"file_name": "Sate.csv"},
            partial_week,
            {"feed": "shopee", "file_name": "Dapur_1.xlsx"},
        ],
        grab_ledger=records(
            "file_id transaction_id net_sales total",
            (1, "a", "10.5", "x"),
            (2, "a", "1", "1"),
            (2, "b", "2", "3"),
            (3, "c", "9", "9"),
        ),
        grab_ledger_extras=[{"withholding_tax": "7"}],
        shopee_orders=[
            {
                "file_id": 4,
                "transaction_amount": "1.000",
                "complete_time": "3 Feb 2026 9:00",
            }
        ],
        gofood_responses=[
            make_analytics_response("gross", {0: 5.9, 1: 5.9}),
            make_analytics_response("net", {2: 4}),
            make_analytics_response("ads", {2: 1}) | partial_week,
        ],
        outlet_roster=records(
            "app_label status",
            ("Grab", "Live (new)"),
            ("Shopee", "Live"),
            ("GoFood", "Live"),
            outlet_name="Kedai",
            username="resto",
            merchant_name="Dapur",
            store_id="G1",
        ),
    )


def test_run_writes_only_target_week_without_publishing(spark, data, output):
    totals_df = scheduled_week_run(
        spark, data, run_date=date(2026, 2, 15), output=str(output)
    )
    assert rows(totals_df, *TOTALS_COLUMNS) == [
        ("Dapur", 1, 1000, 750, 0),
        ("G1", 7, 10, 4, 2),
        ("Kedai", 1, 10.5, 0, 0),
        ("Sate", 1, 2, 3, 0),
    ]
    master_paths = sorted(
        str(path.relative_to(output)) for path in output.glob("*/*/0Master*")
    )
    assert master_paths == [
        f"{feed}/{WEEK}/0Master" for feed in ("gofood", "grab", "shopee")
    ]
    assert rows(
        spark.read.parquet(f"{output}/{master_paths[1]}"), "withholding_tax"
    ) == [(None,), ("7",)]
    assert list_folder(output / "shared") == ["gofood_daily", "gofood_daily_records"]


def test_outlet_filter_applies_to_all_platforms_and_loose_status_is_opt_in(spark, data):
    def get_sources(**options):
        return [
            source
            for (source,) in rows(
                scheduled_week_run(spark, data, start=MONDAY, end=SUNDAY, **options),
                "source",
            )
        ]

    assert get_sources(outlets=["kedai"]) == ["Dapur", "G1"]
    assert get_sources(
        outlets=["kedai"], platforms=["GrabFood"], loose_status=True
    ) == ["Kedai"]
    with pytest.raises(ValueError, match="unknown platforms"):
        get_sources(platforms=["other"])


def test_failed_or_empty_platform_does_not_block_other_platforms(spark, tables, output):
    data_dir = tables(
        export_files=[{"feed": "shopee", "file_name": "Dapur_1.xlsx"}],
        shopee_orders=[{"complete_time": "3 Feb 2026 9:00"}],
        outlet_roster=[
            {"app_label": "Shopee", "status": "Live", "merchant_name": "Dapur"}
        ],
    )
    # Simulate a corrupt Parquet file in one platform's table.
    (Path(data_dir) / "gofood_responses.parquet" / "part-999.parquet").write_bytes(
        b"no Parquet at all"
    )
    totals_df = scheduled_week_run(
        spark, data_dir, start=MONDAY, end=SUNDAY, publish=True, output=str(output)
    )
    assert rows(totals_df, "source") == [("Dapur",)]
    assert rows(
        spark.read.parquet(f"{output}/runs/{WEEK}/outcomes"),
        "platform",
        "outcome",
        "isnotnull(error)",
    ) == [
        ("GoFood", "failed", True),
        ("GrabFood", "no_data", False),
        ("ShopeeFood", "delivered", False),
    ]
    assert rows(StoredTable(spark, f"{output}/shared/shopee").read(), "month") == [
        ("2026-02",)
    ]
