"""Tests for outlet, store and brand workbooks: cell contents, file names and round-trip reads."""

from datetime import date
from pathlib import Path

from pyspark import TaskContext

from ledgerspark.plans import brands, saved_baselines, workbooks
from ledgerspark.sinks import workbooks as sink
from ledgerspark.sinks.xlsx import column_letters
from ledgerspark.sql_checks import build_check_statements
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    list_folder,
    records,
    make_analytics_response,
    rows,
    read_stored_workbook,
    workbook,
)


def test_column_letters_match_in_spark_and_python(spark):
    indices_df = spark.range(16_384).selectExpr("int(id)")
    assert rows(
        indices_df.withColumn("letters", sink._column_letters(indices_df.id))
    ) == [(index, column_letters(index)) for index in range(16_384)]


def test_large_result_is_split_into_numbered_workbooks_across_tasks(
    spark, output, monkeypatch, configure
):
    writer_task_count = spark.sparkContext.accumulator(0)

    def assemble_and_count(folders, batches, assemble=sink._assemble):
        manifests = list(assemble(folders, batches))
        writer_task_count.add(bool(manifests))
        yield from manifests

    monkeypatch.setattr(sink, "_assemble", assemble_and_count)
    # AQE would otherwise coalesce these small workbooks into a single task.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = spark.range(32).orderBy("id", ascending=False)
    assert sink.write_workbook(
        result_df, str(output), "books", rows_per_book=3
    ).endswith(f"{output}/books")
    expected_rows = [[str(number)] for number in reversed(range(32))]
    assert [
        read_stored_workbook(str(path)) for path in sorted(output.glob("books/*.xlsx"))
    ] == [
        {"Report": [["id"], *expected_rows[start : start + 3]]}
        for start in range(0, 32, 3)
    ]
    assert writer_task_count.value > 1


def test_baseline_workbooks_match_combined_baseline(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    expected = connect_duckdb(data_dir).sql(
        "SELECT outlet, row_number() OVER (PARTITION BY outlet"
        " ORDER BY list_position(['GrabFood', 'ShopeeFood', 'GoFood'], platform), source) AS row_no,"
        f" * EXCLUDE (outlet, platform) FROM ({build_check_statements()['combined_baseline']})"
    )
    actual_df = workbooks.outlet_baseline_workbooks(spark, str(data_dir))
    assert_same_rows(
        actual_df.drop("path", "merchant", "app_label", "months"), expected
    )


def test_baseline_workbook_can_be_recalculated(spark, tables, output):
    # Synthetic account name that requires escaping in XML.
    account = "a&b <_x0007_>\x07"
    ledger_row = {
        "account": account,
        "long_order_id": "A-1",
        "updated_on": "2026-02-03 09:15",
        "net_sales": "12345678.50",
    }
    data_dir = tables(
        grab_ledger=[ledger_row],
        gofood_responses=[make_analytics_response("gross", {0: 100})],
        outlet_roster=records(
            "app_label outlet_name username store_id",
            ("GoFood", "Kedai/Dua", None, "G1"),
            ("Grab", "kedai/dua", account, None),
            ("Grab", "Sate", account, None),
            status="Live",
        ),
    )
    actual_df = workbooks.outlet_baseline_workbooks(
        spark, data_dir, end=date(2026, 3, 31), output=str(output)
    )
    assert rows(actual_df.drop("path")) == [
        (
            "kedai/dua",
            1,
            account,
            account,
            "Grab",
            2,
            12345678.5,
            1,
            None,
            None,
            12345678.5,
            1,
        ),
        ("kedai/dua", 2, "G1", "Kedai/Dua", "GoFood", 2, 100, 0, 0, 0, 50, 0),
        (
            "sate",
            1,
            account,
            account,
            "Grab",
            1,
            12345678.5,
            1,
            None,
            None,
            12345678.5,
            1,
        ),
    ]
    path = Path(actual_df.filter("outlet = 'sate'").first().path)
    assert path.name.startswith("BASELINE_GABUNGAN_sate") and path.parts[-4:-2] == (
        "baseline",
        "2026-02-01_to_2026-03-31",
    )
    assert read_stored_workbook(path)["Baseline Summary"][0] == [
        "Merchant",
        "Aplikasi",
        "Omzet Bulan ke-1",
        "Order Bulan ke-1",
        "Rata-rata Omzet",
        "Rata-rata Order",
    ]
    recalculated_df = saved_baselines.saved_baseline_recalculation(
        spark, data_dir, folder=str(path.parent), dry_run=True
    )
    assert rows(recalculated_df, "months", "avg_sales") == [
        (1, 12345678),
        (2, 50),
        (2, 6172839),
    ]


def test_store_workbooks_match_daily_master(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    expected = connect_duckdb(data_dir).sql(
        "SELECT store_id, range_start, range_end, outlet_name, count(*) AS day_rows,"
        " sum(COLUMNS(['gross', 'commission', 'ads', 'orders', 'cancelled']))"
        f" FROM ({build_check_statements()['gofood_daily_master']}) GROUP BY ALL"
    )
    assert_same_rows(
        workbooks.gofood_store_workbooks(spark, str(data_dir)).drop("path"), expected
    )


def test_each_run_adds_one_versioned_workbook_despite_task_retry(
    spark, tables, output, monkeypatch
):
    def fail_first_attempt(folders, batches, assemble=sink._assemble):
        yield from assemble(folders, batches)
        assert TaskContext.get().attemptNumber() > 0, "executor lost"

    monkeypatch.setattr(sink, "_assemble", fail_first_attempt)
    data_dir = tables(
        gofood_responses=[
            make_analytics_response("gross", {0: 1.9, 1: 1.9}) | {"store_id": "007"}
        ],
        outlet_roster=[
            {"app_label": "GoFood", "store_id": "007", "outlet_name": "Kedai Dua"}
        ],
    )
    manifests = [
        workbooks.gofood_store_workbooks(spark, data_dir, output=str(output)).first()
        for _ in range(3)
    ]
    first, second, third = file_names = list_folder(
        output / "gofood" / "2026-02-02_to_2026-02-08"
    )
    assert file_names == [
        Path(manifest.path).name for manifest in manifests
    ] and first.startswith("Kedai_Dua_007")
    assert [second, third] == [
        first.replace(".xlsx", f"_v{version}.xlsx") for version in (1, 2)
    ]
    [sheet] = read_stored_workbook(manifests[2].path).values()
    assert sheet[1] == [
        "2026-02-02",
        "Kedai Dua",
        "007",
        "1",
        "0",
        "0",
        "0",
        "0",
    ] and manifests[2][5:7] == (7, 2)


def test_wallet_columns_align_by_header_and_totals_include_overflow_sheets(
    spark, tables, output
):
    order_id = "3000241214070011433"
    statements = {
        "Dapur_Satu_2.xlsx": workbook(
            {
                "Order_Payment_Details": [
                    ["NET INCOME", "Note", "Order ID"],
                    [None, "x", "8"],
                ]
            }
        ),
        "Dapur_Satu_1.xlsx": workbook(
            {
                "Order_Payment_Details": [
                    ["Order ID", "Net Income"],
                    [order_id, "Rp 7.500"],
                    ["TOTAL:", 9],
                    ["9", "1"],
                ]
            }
        ),
        "Dapur_Satu_3.xlsx": b"",
        "Dapur_1.xlsx": workbook({"Overall": [["Amount"]]}),
    }
    data_dir = tables(
        inbox_files=records(
            "file_name file_bytes", *statements.items(), kind="wallet_xlsx"
        ),
        portal_logins=records(
            "portal",
            ["Dapur"],
            ["Dapur_Satu"],
            ["Dapur Satu"],
            sheet="shopee_vb",
            portal_role="owner",
        ),
    )
    for _ in range(2):
        manifest_df = workbooks.brand_wallet_workbooks(
            spark, data_dir, rows_per_sheet=2, output=str(output)
        )
    assert rows(manifest_df.drop("path")) == [
        ("Dapur Satu", "Adjustment", 0, 0, 0),
        ("Dapur Satu", "Ads_Deduction", 0, 0, 0),
        ("Dapur Satu", "Order_Payment_Details", 3, 2, 7501),
        ("Dapur Satu", "Overall", 0, 0, 0),
    ]
    path = manifest_df.first().path
    header = ["Merchant Filter Name", "Order ID", "Net Income", "Note"]
    assert path.endswith("-02.xlsx") and list(read_stored_workbook(path).items())[
        :3
    ] == [
        ("Overall", [["Merchant Filter Name", "Amount"]]),
        (
            "Order_Payment_Details",
            [
                header,
                ["Dapur_Satu_1.xlsx", order_id, "7500"],
                ["Dapur_Satu_1.xlsx", "9", "1"],
            ],
        ),
        ("Order_Payment_Details 2", [header, ["Dapur_Satu_2.xlsx", "8", "0", "x"]]),
    ]
    assert rows(
        spark.read.parquet(f"{output}/shopee_vb/unreadable_workbooks"), "upload_id"
    ) == [(3,)]


def test_wallet_workbook_totals_match_wallet_master(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    master_df = brands.brand_wallet_master(spark, data_dir)
    expected_df = (
        master_df.filter(
            master_df.money_column.isin(*workbooks.WALLET_TOTAL_HEADERS.values())
        )
        .groupBy("sheet")
        .sum("amount")
    )
    assert (
        rows(
            workbooks.brand_wallet_workbooks(spark, data_dir)
            .groupBy("sheet")
            .sum("amount")
        )
        == rows(expected_df)
        != []
    )
