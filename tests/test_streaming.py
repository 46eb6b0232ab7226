"""Test that streaming jobs match their batch equivalents regardless of file arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark.sinks.tables import StoredTable
from ledgerspark.sql_checks import build_check_statements
from ledgerspark.streaming.bookings import (
    stream_daily_store_orders,
    stream_store_week_orders,
)
from ledgerspark.streaming.ledger import (
    stream_ledger_ingest,
    stream_transaction_dedup,
    stream_warehouse_corrections,
)
from tests.support import (
    DAY_MS,
    MONDAY_MS,
    assert_same_rows,
    connect_duckdb,
    write_input_file,
    rows,
)


def split_into_random_batches(sample_data, table_name):
    """Randomly order the rows of a sample table and split them into three batches."""
    records = pq.read_table(
        sample_data / "sf0.001" / f"{table_name}.parquet"
    ).to_pylist()
    random.Random(6).shuffle(records)
    return [records[start::3] for start in range(3)]


@pytest.fixture
def stop_after_a_commit(monkeypatch):
    """Return a function that injects a failure after the next stored table commit, forcing a micro-batch replay."""

    def inject_failure():
        original_replace = StoredTable.replace

        def replace_then_fail(self, *args, **kwargs):
            monkeypatch.undo()
            original_replace(self, *args, **kwargs)
            raise ConnectionError("stopped midway")

        monkeypatch.setattr(StoredTable, "replace", replace_then_fail)
        return pytest.raises(StreamingQueryException, match="stopped midway")

    return inject_failure


def test_restart_ingests_only_new_files(spark, sample_data, tables, output):
    data_dir = tables()
    for batch in [*split_into_random_batches(sample_data, "grab_ledger"), []]:
        write_input_file(data_dir, "grab_ledger", batch)
        ledger_df = stream_ledger_ingest(spark, data_dir, output=str(output))
    assert_same_rows(
        ledger_df,
        connect_duckdb(data_dir).sql(build_check_statements()["stream_ledger_ingest"]),
    )


def test_deduplicates_transactions_across_restarts(
    spark, sample_data, tables, output, stop_after_a_commit
):
    def get_dedup_key(row):
        for prefix, column in [("T", "transaction_id"), ("O", "long_order_id")]:
            if (value := (row[column] or "").strip()).lower() not in ("", "-", "nan"):
                return f"{prefix}:{value}"
        return f"L:{row['file_id']}:{row['row_no']}"

    first_batch, second_batch, third_batch = split_into_random_batches(
        sample_data, "grab_ledger"
    )
    data_dir = tables(grab_ledger=first_batch)
    stream_transaction_dedup(spark, data_dir, output=str(output))
    write_input_file(data_dir, "grab_ledger", second_batch)
    with stop_after_a_commit():
        stream_transaction_dedup(spark, data_dir, output=str(output))
    write_input_file(data_dir, "grab_ledger", third_batch)
    deduped_df = stream_transaction_dedup(spark, data_dir, output=str(output))

    input_rows = {
        (get_dedup_key(row), *(row[column] for column in deduped_df.columns[1:]))
        for row in first_batch + second_batch + third_batch
    }
    assert set(rows(deduped_df)) <= input_rows
    assert rows(deduped_df, "dedup_key") == sorted({row[:1] for row in input_rows})


def test_daily_bookings_merge_reads_only_affected_month_and_cleans_up_temp_files(
    spark, tables, output, monkeypatch
):
    def ingest_day(day_offset):
        data_dir = tables(
            gofood_bookings=[
                {"store_id": "G1", "time_ms": MONDAY_MS + day_offset * DAY_MS}
            ]
        )
        stream_daily_store_orders(spark, data_dir, output=str(output))

    def spy_on_read(table, partitions=None, original_read=StoredTable.read):
        partition_reads.append(partitions)
        return original_read(table, partitions)

    ingest_day(0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    partition_reads = []
    paths_before = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(StoredTable, "read", spy_on_read)
    ingest_day(30)
    *merge_reads, _ = partition_reads
    assert (
        set().union(*merge_reads) == {"2026-03"}
        and set(checkpoint_dir.iterdir()) == paths_before
    )


@pytest.mark.parametrize(("lateness", "counted"), [(None, 2), ("14 days", 1)])
def test_late_bookings_are_dropped_only_with_watermark(
    spark, tables, output, lateness, counted
):
    for day_offset in (0, 30, 0):
        data_dir = tables(
            gofood_bookings=[
                {"store_id": "G1", "time_ms": MONDAY_MS + day_offset * DAY_MS}
            ]
        )
        counts_df = stream_daily_store_orders(
            spark, data_dir, lateness=lateness, output=str(output)
        )
    assert [bookings for _, bookings in rows(counts_df, "day", "bookings")] == [
        counted,
        1,
    ]


@pytest.mark.parametrize(
    "job", [stream_ledger_ingest, stream_transaction_dedup, stream_daily_store_orders]
)
def test_empty_landing_folder_produces_empty_table(spark, tmp_path, job):
    for table_name in ("grab_ledger", "gofood_bookings"):
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()
