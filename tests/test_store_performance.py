"""Test GoFood reports built from analytics responses and portal pages. The malformed JSON is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerspark.plans import baselines, ingest, portal, store_performance
from ledgerspark.sinks.tables import StoredTable
from tests.support import (
    DAY_MS,
    MONDAY,
    MONDAY_MS,
    SUNDAY,
    read_json_lines,
    list_folder,
    page,
    records,
    make_analytics_response,
    rows,
)


def test_buckets_are_parsed_at_any_depth_in_document_order(spark, tables, output):
    buckets = [
        {
            "key": MONDAY_MS,
            "label": '{"value": 9}',
            "z": {"value": 12345678.9},
            "a": {"value": 2},
        },
        {"key": 0, "a": {"value": 3}},
        7,
        {"key": str(MONDAY_MS), "a": {"value": 4}},
        {"key": MONDAY_MS - 1, "z": {}, "a": {"value": 5}},
        {"a": {"key": 1, "value": "6"}, "key": MONDAY_MS + DAY_MS},
    ]
    response = {
        "note": '{"buckets":[]}',
        "x": {"buckets": {}},
        "y": [{"deep": {"buckets": buckets}}],
        "error": None,
        "status": 200,
    }
    payload = json.dumps({"responses": [response]}, indent=1)
    bodies = [
        payload,
        payload[:-2],
        None,
        payload.replace("200\n", '"200"\n'),
        payload.replace("null", '"busy"'),
    ]
    data_dir = tables(
        gofood_responses=[{"metric": "gross", "body": body} for body in bodies]
    )
    assert rows(
        store_performance.analytics_buckets(spark, data_dir, output=str(output)),
        "response_id",
        "position",
        "day",
        "value",
    ) == [
        (1, 1, MONDAY, 12345678.9),
        (1, 5, date(2026, 2, 1), 0.0),
        (1, 6, date(2026, 2, 3), 0.0),
    ]
    failed_df = spark.read.parquet(f"{output}/gofood/failed_responses")
    assert rows(failed_df, "response_id", "failure") == [
        (2, "unreadable"),
        (3, "unreadable"),
        (4, "status"),
        (5, "error"),
    ]


@pytest.fixture
def responses(tables):
    return tables(
        gofood_responses=[
            make_analytics_response("gross", {0: 999}),
            make_analytics_response("gross", {0: 100.75, 7: 50}),
            make_analytics_response("net", {0: 80.9}),
            make_analytics_response("orders", {0: 3}),
            make_analytics_response("cancelled", {}, total=2),
            make_analytics_response("ads", {3: 10}),
            {"metric": "ads", "body": "<html>502</html>"},
        ]
    )


def test_daily_master_fills_missing_days_and_uses_latest_response(
    spark, responses, output
):
    master_df = store_performance.gofood_daily_master(
        spark, responses, output=str(output)
    )
    daily_metrics = [
        row[1:]
        for row in rows(
            master_df,
            "day",
            "gross",
            "deduction",
            "ads",
            "cancelled",
            "total_orders",
            "order_value",
        )
    ]
    assert daily_metrics == [
        (100, 19, 0, 1, 4, 33),
        (0, 0, 0, 1, 1, 0),
        *[(0,) * 6] * 5,
    ]
    assert list_folder(output / "gofood") == [
        "2026-02-02_to_2026-02-08",
        "failed_responses",
    ]
    assert rows(
        spark.read.parquet(f"{output}/gofood/failed_responses"), "response_id"
    ) == [(7,)]


def test_daily_feed_writes_active_days_idempotently(spark, responses, output):
    for _ in range(2):
        store_performance.gofood_daily_feed(spark, responses, output=str(output))
    assert StoredTable(spark, f"{output}/shared/gofood_daily").read().count() == 2
    assert sorted(read_json_lines(output / "shared" / "gofood_daily_records")) == [
        ["2026-02-02", "", "G1", 100, 0, 0, 3, 1],
        ["2026-02-03", "", "G1", 0, 0, 0, 0, 1],
    ]


def test_sums_are_exact_and_out_of_range_values_are_reported(spark, tables, output):
    data_dir = tables(
        gofood_responses=[
            make_analytics_response("gross", {0: 2e15, 1: 12499.999999999998, 2: 1e30})
        ]
    )
    master_df = store_performance.gofood_daily_master(
        spark, data_dir, output=str(output)
    )
    assert [gross for _, gross in rows(master_df, "day", "gross")][:3] == [
        2 * 10**15,
        12499,
        0,
    ]
    assert rows(spark.read.parquet(f"{output}/gofood/failed_responses"), "failure") == [
        ("value_out_of_range",)
    ]


@pytest.fixture
def two_weeks(tables):
    previous_week = {"range_start": date(2026, 1, 26), "range_end": date(2026, 2, 1)}
    return tables(
        gofood_responses=[
            make_analytics_response("gross", {-2: 1_000, -1: 10.5}) | previous_week,
            make_analytics_response("gross", {0: 20.75, 6: 40}),
            make_analytics_response("net", {0: 80.5}),
            make_analytics_response("orders", {0: 1, 1: 4}),
            make_analytics_response("cancelled", {}, total=9) | previous_week,
            {
                "store_id": "G2",
                "metric": "gross",
                "range_start": date(2025, 1, 2),
                "range_end": date(2025, 1, 1),
            },
        ]
    )


def test_weekly_run_writes_one_master_and_limits_feed_to_reporting_week(
    spark, two_weeks, output
):
    job_options = {"scheduled_on": date(2026, 2, 11), "output": str(output)}
    assert (
        store_performance.gofood_daily_master(spark, two_weeks, **job_options).count()
        == 7
    )
    assert list_folder(output / "gofood") == [
        "2026-02-02_to_2026-02-08",
        "failed_responses",
    ]
    assert rows(
        store_performance.gofood_daily_feed(spark, two_weeks, **job_options), "gross"
    ) == [(0,), (20,), (40,)]


def test_custom_date_range_spans_multiple_fetched_ranges(spark, two_weeks, output):
    date_range = {"start": date(2026, 2, 1), "end": date(2026, 2, 3)}
    master_df = store_performance.gofood_daily_master(
        spark, two_weeks, output=str(output), **date_range
    )
    assert rows(master_df, "day(day)", "gross", "cancelled") == [
        (1, 10, 1),
        (2, 20, 0),
        (3, 0, 0),
    ]
    assert list_folder(output / "gofood" / "2026-02-01_to_2026-02-03") == ["0Master"]
    summary_df = store_performance.gofood_store_summary(spark, two_weeks, **date_range)
    assert rows(summary_df, "days", "gross", "orders", "avg_orders") == [
        (1, 10, 0, 0),
        (2, 20, 5, 2),
    ]


def test_date_filter_is_pushed_down_to_single_response_scan(
    spark, two_weeks, monkeypatch, capsys
):
    def explain_and_materialize(df, materialize=store_performance.measured):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(store_performance, "measured", explain_and_materialize)
    assert rows(baselines.gofood_baseline(spark, two_weeks), "store_id", "sales_1") == [
        ("G1", 71),
        ("G2", 0),
    ]
    [pushed_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "GreaterThanOrEqual(range_end,2026-02-01)" in pushed_filters
        and "LessThanOrEqual(range_start,2026-04-30)" in pushed_filters
    )


def test_monthly_report_sums_before_rounding_and_includes_all_months_per_store(
    spark, two_weeks
):
    report_df = store_performance.gofood_monthly_report(spark, two_weeks)
    february_row, *other_rows = rows(report_df)
    assert february_row == ("G1", date(2026, 2, 1), 71, 80, 0, 0, -9, 5, 1, 14)
    assert [row[2:] for row in other_rows] == [(0,) * 8] * 5


def test_store_summary_averages_over_all_days_and_skips_reversed_ranges(
    spark, two_weeks
):
    assert [
        row[3:]
        for row in rows(store_performance.gofood_store_summary(spark, two_weeks))
    ] == [
        (7, 1010, 0, 0, 1010, 0, 9, 144, 0, 0, 144, 0, Decimal("1.29")),
        (7, 60, 80, 0, -19, 5, 0, 8, 11, 0, -2, 1, 0),
    ]


def test_prior_window_covers_ten_days_before_range(spark, tables):
    range_start_ms = MONDAY_MS - DAY_MS
    accepted_and_cancelled = {
        "restaurant_accepted_timestamp": 0,
        "cancel_reason_code": "HIGH_DEMAND",
    }
    events = records(
        "booking_id time_ms detail",
        ("F-1", range_start_ms - 10 * DAY_MS - 1, accepted_and_cancelled),
        ("F-1", range_start_ms - 10 * DAY_MS, None),
        ("F-1", range_start_ms - 1, {"cancel_reason_code": "high_demand"}),
        ("F-1", range_start_ms, accepted_and_cancelled),
        ("FP-1", range_start_ms, accepted_and_cancelled),
        ("F-1", None, accepted_and_cancelled),
        ("F-1", range_start_ms + 89 * DAY_MS, accepted_and_cancelled),
        store_id="G1",
    )
    comparison_df = store_performance.prior_window_comparison(
        spark, tables(gofood_bookings=events)
    )
    assert rows(comparison_df) == [("G1", 1, 1, 1, 2, 0, 0)]


def test_daily_bookings_use_jakarta_time_zone(spark, tables):
    timestamps_ms = [
        MONDAY_MS - 1,
        MONDAY_MS,
        MONDAY_MS + 7 * DAY_MS - 1,
        MONDAY_MS + 7 * DAY_MS,
        2**63 - 1,
    ]
    data_dir = tables(
        gofood_bookings=[
            {"store_id": "G1", "time_ms": time_ms} for time_ms in timestamps_ms
        ]
    )
    report_df = store_performance.store_daily_bookings(
        spark, data_dir, start=MONDAY, end=SUNDAY
    )
    assert [count for _, count in rows(report_df, "day", "bookings")] == [
        1,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    with pytest.raises(ValueError, match="after its end"):
        store_performance.store_daily_bookings(
            spark, data_dir, start=SUNDAY, end=MONDAY
        )


def test_records_are_numbered_sequentially_across_valid_pages(spark, tables, output):
    stores = [
        {"id": 3000241214070011433123, "name": 5, "more": {"é": [1.5, None]}},
        {"name": "Kedai"},
    ]
    pages = [
        page("stores", {"stores": stores}, page_no=2),
        page("stores", {"stores": [{"id": "first"}]}),
        page("stores", {"stores": {"id": "no list"}}),
        page(
            "merchants",
            {
                "selectMerchant": {
                    "merchantList": [{"id": 1, "merchantId": 2, "merchantName": "M"}]
                }
            },
        ),
        *(
            page("stores", None, body=body)
            for body in (
                '{"error": "0", "data": {"stores": [{}]}}',
                "[]",
                '{"data": {"sto',
            )
        ),
    ]
    records_df = portal.portal_page_records(
        spark, tables(portal_pages=pages), output=str(output)
    )
    assert rows(records_df, "endpoint", "sequence_no", "record_id", "record_name") == [
        ("merchants", 1, "2", "M"),
        ("stores", 1, "first", None),
        ("stores", 2, "3000241214070011433123", None),
        ("stores", 3, None, "Kedai"),
    ]
    assert [
        json.loads(text)
        for _, text in rows(records_df.filter("page_id = 1"), "position", "record_json")
    ] == stores
    bad_pages_df = spark.read.parquet(f"{output}/portal/bad_pages")
    assert rows(bad_pages_df, "page_id", "problem") == [
        (5, "error"),
        (6, "unreadable"),
        (7, "unreadable"),
    ]


def test_ledger_csv_from_json_round_trips_through_ingest(spark, sample_data, output):
    written_df = portal.transaction_json_to_ledger(
        spark, str(sample_data / "sf0.01"), output=str(output)
    )
    ingested_df = ingest.ledger_csv_ingest(
        spark, "unused", folder=f"{output}/grab/ledger_from_json"
    )
    columns = ["created_on", "updated_on", "net_sales", "category"]
    assert rows(ingested_df, *columns) == rows(written_df, *columns) != []


def test_selects_last_listed_export_created_at_or_after_each_request(spark, tables):
    def make_export_page(name, day_offset):
        export = {
            "reportId": 1,
            "reportName": name,
            "reportStatus": 2,
            "downLoadUrl": "u",
        }
        return page(
            "order_exports",
            {
                "reportInfoList": [
                    export | {"createTime": (MONDAY_MS + day_offset * DAY_MS) // 1000}
                ]
            },
        )

    request_times = [
        datetime(2026, 2, 1),
        datetime(2026, 2, 3),
        datetime(2026, 2, 3, 0, 0, 0, 1),
        datetime(2026, 2, 6),
    ]
    data_dir = tables(
        portal_pages=[
            make_export_page("old", 0),
            make_export_page("made later", 3),
            make_export_page("listed later", 1),
        ],
        run_requests=[
            {"feed": "shopee", "account": "a", "requested_at": timestamp}
            for timestamp in request_times
        ],
    )
    ready_df = portal.ready_order_exports(spark, data_dir)
    assert rows(ready_df, "request_id", "export_name") == [
        (1, "listed later"),
        (2, "listed later"),
        (3, "made later"),
    ]
