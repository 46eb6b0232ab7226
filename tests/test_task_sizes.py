"""Task count scales with input size while task size stays bounded. Large cells are synthetic random text."""

from contextlib import ExitStack
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ledgerspark import workspace
from ledgerspark.streaming.ledger import stream_warehouse_corrections
from tests.support import rows
from tests.test_shuffle_volume import generate_large_cell

ORDER_COUNT = 120
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def outgrown(spark, configure, monkeypatch):
    """Configure Spark to put all orders in one task, and lower the task size limits so that only a few fit."""
    monkeypatch.setattr(workspace, "TASK_LINES", 10, raising=False)
    monkeypatch.setattr(workspace, "TASK_BYTES", 40_000, raising=False)
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def data(tables):
    """Create one export file per order, plus a late-arriving file that cancels the first order."""
    ledger_rows = [
        {
            "file_id": i,
            "long_order_id": f"A-{i}",
            "store_id": f"s{i}",
            "store_name": generate_large_cell(i),
        }
        for i in range(ORDER_COUNT)
    ]
    late_file = {"file_id": ORDER_COUNT, "modified_at": datetime(2026, 4, 6)}
    return tables(
        export_files=[*({"file_id": i} for i in range(ORDER_COUNT)), late_file],
        grab_ledger=[
            *ledger_rows,
            {"file_id": ORDER_COUNT, "long_order_id": "A-0", "status": "Cancelled"},
        ],
    )


def get_max_rows_per_task(table_path):
    """Return the largest row count of any file. All orders share one table partition, so each task writes one file."""
    return max(
        pq.read_metadata(file).num_rows for file in table_path.rglob("*.parquet")
    )


def test_backlog_is_streamed_and_read_with_bounded_task_sizes(
    spark, data, output, outgrown, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stream_warehouse_corrections(spark, data, warehouse=str(output)).write.parquet(
        f"{output}/result"
    )
    orders_df = spark.read.parquet(f"{output}/result")
    assert orders_df.count() == ORDER_COUNT and rows(
        orders_df.filter("status = 'Cancelled'"), "external_id"
    ) == [("A-0",)]
    for table in ("stg_grab_orders", "fact_transactions", "result"):
        assert get_max_rows_per_task(output / table) <= ORDER_COUNT / 4


def test_bounded_tasks_keeps_smaller_limits_and_restores_config_on_failure(
    spark, configure, outgrown
):
    configure({SPLIT_SIZE: "8KB"})
    original_conf = spark.conf.getAll
    with pytest.raises(ConnectionError), workspace.bounded_tasks(
        spark.range(ORDER_COUNT)
    ):
        assert (spark.conf.get(SPLIT_SIZE), spark.conf.get(SHUFFLE_SIZE)) == (
            "8KB",
            "40000",
        )
        raise ConnectionError("stopped midway")
    assert spark.conf.getAll == original_conf


def test_bounded_tasks_restores_config_only_after_last_overlapping_load(
    spark, outgrown
):
    original_conf = spark.conf.getAll
    with ExitStack() as stack:
        with workspace.bounded_tasks(spark.range(ORDER_COUNT)):
            stack.enter_context(workspace.bounded_tasks(spark.range(2 * ORDER_COUNT)))
        assert spark.conf.get(SPLIT_SIZE) == "40000"
    assert spark.conf.getAll == original_conf
