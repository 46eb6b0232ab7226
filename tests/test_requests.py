"""Test user-entered requests and portal listings against hand-computed values. People and accounts are fictional."""

from datetime import date, datetime
from decimal import Decimal

from ledgerspark.plans import portal, requests
from tests.support import DAY_MS, MONDAY, MONDAY_MS, page, records, rows


def test_validates_date_ranges_and_builds_report_names(spark, tables):
    raw_requests = records(
        "start_text end_text outlet_names branch_name",
        ("2-2-2026", " 2026/02/2", " ", None),
        ("2-2-2026", "2-2-2026", "A b|c/d" + "x" * 25, " P"),
        ("2-2-2026", "2-2-2026", "x" * 34, None),
        ("3-2-2026", "2-2-2026", None, None),
        ("29-2-2026", None, None, None),
        feed="grab",
    )
    single_day_range = (
        MONDAY,
        MONDAY,
        "valid",
        MONDAY_MS,
        MONDAY_MS + DAY_MS - 1,
        "2026-02-02_to_2026-02-02",
    )
    assert rows(
        requests.request_range_validation(spark, tables(run_requests=raw_requests))
    ) == [
        (1, *single_day_range, "BASELINE_MASTER"),
        (2, *single_day_range, f"BASELINE_CUSTOM_A_b_c_d{'x' * 25}_P"),
        (3, *single_day_range, "BASELINE_CUSTOM_MULTIPLE_OUTLETS"),
        (4, date(2026, 2, 3), MONDAY, "reversed", *[None] * 4),
        (5, None, None, "unreadable", *[None] * 4),
    ]


def test_reporting_periods_use_previous_full_week_on_sunday(spark, tables):
    data_dir = tables(
        run_requests=[{"feed": "grab", "requested_at": datetime(2026, 3, 1, 23, 59)}]
    )
    periods = rows(
        requests.reporting_periods(spark, data_dir),
        "period",
        "string(start_date)",
        "string(end_date)",
    )
    assert periods == [
        ("brand_week", "2026-02-16", "2026-02-23"),
        ("last_120", "2025-11-01", "2026-03-01"),
        ("last_7", "2026-02-23", "2026-03-01"),
        ("last_90", "2025-12-01", "2026-03-01"),
        ("month_1", "2026-02-01", "2026-02-28"),
        ("month_2", "2026-01-01", "2026-01-31"),
        ("month_3", "2025-12-01", "2025-12-31"),
        ("three_months", "2025-12-01", "2026-02-28"),
        ("week", "2026-02-16", "2026-02-22"),
    ]


def test_roster_selection_filters_by_live_status_and_platform(spark, tables):
    data_dir = tables(
        run_requests=records(
            "feed outlet_names branch_name",
            ("grab", "KEDAI |x", " pusat"),
            ("shopee", "m|m_", "other"),
            ("grab", "|", None),
        ),
        outlet_roster=records(
            "app_label status branch_name merchant_name",
            ("Grab", "Live", "Pusat", None),
            ("Grab", "Live", None, None),
            ("Grab", "Not Live", "Pusat", None),
            ("Shopee", " LIVE", None, "M__"),
            outlet_name="Kedai",
            username="resto",
        ),
    )
    assert rows(requests.request_roster_selection(spark, data_dir)) == [
        (1, 1, "Kedai_Pusat", "resto"),
        (2, 4, "Kedai", "resto"),
    ]


def test_merchant_resolution_falls_back_from_branch_to_outlet_to_requested_name(
    spark, tables
):
    data_dir = tables(
        run_requests=records(
            "outlet_names branch_name",
            ("Kedai|Lain", "Pusat"),
            ("Kedai", "Timur"),
            feed="shopee",
        ),
        outlet_roster=records(
            "branch_name merchant_name",
            ("Timur", "-"),
            ("pusat", "Zaitun _"),
            ("Pusat", "Anggur"),
            ("Timur", "Zaitun"),
            app_label="Shopee",
            status="Live",
            outlet_name="Kedai",
        ),
    )
    assert rows(requests.merchant_name_resolution(spark, data_dir)) == [
        (1, "kedai", "Zaitun", "branch"),
        (1, "lain", "lain", "fallback"),
        (2, "kedai", "Zaitun|Anggur", "outlet"),
    ]


def test_owner_lookup_prefers_exact_match_over_earlier_substring_match(spark, tables):
    data_dir = tables(
        run_requests=[{"feed": "grab", "outlet_names": "Kedai|dua|k.dai"}],
        outlet_roster=records(
            "outlet_name owner_name",
            ("Kedai Dua", "Sari"),
            (" KEDAI", None),
            ("Kedai", "Budi"),
        ),
    )
    assert rows(requests.outlet_owner_lookup(spark, data_dir)) == [
        ("dua", "contains", 1, "Sari"),
        ("k.dai", "none", None, "-"),
        ("kedai", "exact", 2, "-"),
    ]


def test_manager_portfolio_matches_by_username_or_manager_name(spark, tables):
    data_dir = tables(
        run_requests=[{"feed": "shopee", "manager_names": "Sari| budi |"}],
        portal_logins=[{"sheet": "staff", "manager": "BD Sari", "username": "staff1"}],
        outlet_roster=records(
            "username manager",
            ("STAFF1", "bd sari"),
            (None, "Sari"),
            ("staff1", " "),
            ("budi", None),
            ("sari", None),
            app_label="Shopee",
        ),
    )
    assert rows(requests.manager_portfolio(spark, data_dir)) == [
        ("budi", 4, "username"),
        ("sari", 1, "both"),
        ("sari", 2, "manager"),
        ("sari", 3, "username"),
    ]


def test_order_and_wallet_exports_are_normalized_to_one_schema(spark, tables):
    base_export = {"reportId": 7, "startTime": 1, "endTime": 2}
    orders = [
        base_export
        | {"filterData": '{"startTime": 0, "endTime": 20}', "downLoadUrl": ""},
        base_export | {"filterData": "{"},
    ]
    pages = [
        page("order_exports", {"reportInfoList": orders}),
        page("wallet_exports", {"task_list": [{"task_status": 3}]}),
    ]
    exports_df = portal.export_listing(spark, tables(portal_pages=pages)).drop(
        "endpoint", "account", "export_name"
    )
    assert rows(exports_df) == [
        (1, 1, "7", None, "", None, 1, 20),
        (1, 2, "7", None, None, None, 1, 2),
        (2, 1, None, 3, None, 0, None, None),
    ]


def test_menu_prices_use_latest_valid_menu(spark, tables):
    dishes = [{"id": 5, "name": "Sate", "price": 1_250_000_001, "available": False}, {}]
    menus = [
        {"catalogs": [{"dishes": [{"name": "old"}]}]},
        {"catalogs": [{"name": "Kosong"}, {"dishes": dishes}]},
    ]
    pages = [
        *(page("menus", menu, store_id="s") for menu in menus),
        page("menus", None, store_id="s", body="{"),
    ]
    assert rows(portal.menu_prices(spark, tables(portal_pages=pages))) == [
        ("s", 2, 1, 2, None, "5", "Sate", Decimal("12500.00001"), False),
        ("s", 2, 2, 2, *[None] * 5),
    ]


def test_wallet_export_is_reusable_if_modified_at_or_after_range_end(spark, tables):
    range_end_seconds = (MONDAY_MS + DAY_MS) // 1000 - 1
    tasks = records(
        "task_id last_modified file_url",
        (1, range_end_seconds - 1, "u"),
        (2, None, "u"),
        (3, range_end_seconds, " "),
        (4, range_end_seconds, "u4"),
        (5, range_end_seconds + 9, "u5"),
        task_status=3,
        task_name="wallet_20260201_20260202",
    )
    data_dir = tables(
        portal_pages=[page("wallet_exports", {"task_list": tasks})],
        run_requests=records(
            "account",
            ["a"],
            [None],
            feed="shopee_vb",
            start_text="1-2-2026",
            end_text="2-2-2026",
        ),
    )
    assert rows(portal.reusable_wallet_exports(spark, data_dir)) == [
        (1, "reuse", "4", "u4", 3),
        (2, "export", None, None, 0),
    ]
