"""Incremental processing of Grab ledger exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import folded, empty_if_null
from ledgerspark.operators.ranking import keep_first_per_key
from ledgerspark.periods import DEFAULT_RUN_TIME
from ledgerspark.sinks.tables import StoredTable
from ledgerspark.sources.ledger import LINE_KEY, transaction_key, parse_columns
from ledgerspark.sources.tables import read_table, stream_table
from ledgerspark.streaming.runner import run_available_now, for_each_batch
from ledgerspark.warehouse.staging import GRAB, staged_rows
from ledgerspark.warehouse.store import Warehouse
from ledgerspark.workspace import (
    bounded_tasks,
    resolve_output_folder,
    estimate_task_count,
    run_concurrently,
)


def parse_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Parse the main ledger columns and normalize category and status. Accepts batch or streaming input."""
    return ledger.select(
        *LINE_KEY,
        *parse_columns("account", "store_id", "transaction_id", "long_order_id"),
        *(empty_if_null(folded(name)).alias(name) for name in ("category", "status")),
        *parse_columns("created_on", "updated_on", "net_sales", "total"),
    )


def stream_ledger_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append new ledger exports to ``typed_ledger`` with exactly-once semantics across restarts."""
    root = resolve_output_folder(spark, output)
    lines = parse_ledger_lines(
        stream_table(spark, data_dir, "grab_ledger", files_per_batch)
    )
    run_available_now(
        lines.writeStream.format("parquet").option("path", f"{root}/typed_ledger"),
        f"{root}/progress/typed_ledger",
    )
    return spark.read.schema(lines.schema).parquet(f"{root}/typed_ledger")


def stream_transaction_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate transactions across deliveries and append the new ones to ``unique_transactions``.

    Duplicates arrive weeks apart, so no watermark could safely expire a key. The target table serves as the state:
    each micro-batch is deduplicated by key and then checked against the stored keys.
    """
    root = resolve_output_folder(spark, output)
    table = StoredTable(spark, f"{root}/unique_transactions")
    lines = stream_table(spark, data_dir, "grab_ledger", files_per_batch).withColumn(
        "dedup_key", transaction_key()
    )

    def append_new_transactions(batch: DataFrame) -> None:
        table.append_new(
            keep_first_per_key(batch, ["dedup_key"], LINE_KEY), ["dedup_key"]
        )

    for_each_batch(
        lines, append_new_transactions, f"{root}/progress/unique_transactions", table
    )
    return table.read().select("dedup_key", *LINE_KEY, "status", "net_sales", "total")


def stream_warehouse_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert new ledger exports into the staging and fact tables, applying corrections of any age by order ID.

    Exports, including those loaded by batch jobs, are ordered by ``file_id`` rather than arrival. A late-arriving older
    export changes an order's earliest version, so its facts are rebuilt from staging rather than updated in place.
    """
    dwh = Warehouse(spark, warehouse)
    dimension = dwh.current_dimension(data_dir)
    lines = stream_table(spark, data_dir, "grab_ledger", files_per_batch)
    lines = lines.withColumn("modified_at", F.lit(None).cast("timestamp_ntz"))

    def upsert_batch(batch: DataFrame) -> None:
        staged = dwh.stage(GRAB, staged_rows(GRAB, batch, run_time))
        dwh.refresh_facts({GRAB: staged}, dimension, run_time, updates=None)

    def process_batch(batch: DataFrame) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: upsert_batch(batch),
            lambda: dwh.set_aside(GRAB, batch),
        )

    # A single micro-batch may contain all available input, and a streaming query's configuration is fixed at startup.
    with bounded_tasks(read_table(spark, data_dir, "grab_ledger")):
        for_each_batch(
            lines, process_batch, f"{dwh.root}/progress/corrections", dwh.facts
        )
    staged = (
        dwh.staging(GRAB)
        .read()
        .selectExpr("long_order_id AS external_id", "last_file_id", "store_id", "total")
    )
    facts = dwh.facts.read().filter(F.col("platform") == GRAB.platform)
    # This join is evaluated lazily, when the caller reads the result, so set its partition count explicitly.
    num_partitions = estimate_task_count(staged.count())
    facts, staged = (
        df.repartition(num_partitions, "external_id") for df in (facts, staged)
    )
    return facts.join(staged, "external_id").select(
        "external_id",
        "last_file_id",
        "store_id",
        "group_code",
        "created_on",
        "status",
        "total",
        "net_sales",
        "revenue",
    )
