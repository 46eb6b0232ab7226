"""Test how much data jobs shuffle. The large cell values are synthetic random text."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerspark.operators.joins import split_by_bloom_filter
from ledgerspark.plans.inputs import Run
from ledgerspark.plans.masters import build_full_ledger_master
from ledgerspark.sinks.tables import StoredTable
from ledgerspark.sources.lines import (
    unpack_non_null_cells,
    pack_columns,
    unpack_columns,
)
from ledgerspark.streaming.ledger import stream_warehouse_corrections
from tests.support import rows

LINES, CELL_BYTES = 200, 4_000
TOTAL_CELL_BYTES = LINES * CELL_BYTES


def generate_large_cell(seed):
    return random.Random(seed).randbytes(CELL_BYTES // 2).hex()


def measure_shuffle_write_bytes(df):
    """Execute the DataFrame and return the total shuffle bytes written."""

    def collect_shuffle_metrics(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_shuffle_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_shuffle_metrics(node.plan())
        if node.nodeName() == "ReusedExchange":
            return collect_shuffle_metrics(node.child())
        bytes_by_metric_id = {}
        if node.nodeName() == "Exchange":
            metric = node.metrics().apply("shuffleBytesWritten")
            bytes_by_metric_id[metric.id()] = metric.value()
        for i in range(node.children().size()):
            bytes_by_metric_id |= collect_shuffle_metrics(node.children().apply(i))
        return bytes_by_metric_id

    df.collect()
    return sum(
        collect_shuffle_metrics(df._jdf.queryExecution().executedPlan()).values()
    )


@pytest.fixture
def shuffled(configure, monkeypatch):
    """Track shuffle bytes for writes to each stored table, with automatic broadcast joins disabled."""
    bytes_by_table = {}
    original_write = StoredTable._write

    def write_with_metrics(table, df, version):
        table_name = Path(table.root.path).name
        bytes_by_table[table_name] = bytes_by_table.get(
            table_name, 0
        ) + measure_shuffle_write_bytes(df)
        return original_write(table, df, version)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(StoredTable, "_write", write_with_metrics)
    return bytes_by_table


@pytest.fixture
def data(tables):
    ids = [*(f"A-{i}" for i in range(LINES)), "A-0", None]
    return tables(
        export_files=[{}],
        grab_ledger=[
            {"long_order_id": order_id, "description": generate_large_cell(i)}
            for i, order_id in enumerate(ids)
        ],
        grab_ledger_extras=[{"booking_id": "B-1"}],
    )


def test_pack_and_unpack_columns_round_trip(spark):
    # Synthetic values containing the delimiter and escape characters used for packing.
    texts = [None, "", "\x1f", "\x1b", "\x1bs", "\x1be\x1f\x1b", "面馆 🌶"]
    source_df = spark.createDataFrame(
        [(a, b) for a in texts for b in texts], "a string, b string"
    )
    packed_df = source_df.select(pack_columns(["a", "b"]).alias("cells"))
    assert rows(unpack_columns(packed_df, "cells", ["a", "b"])) == rows(source_df)
    assert rows(
        packed_df.select(unpack_non_null_cells("cells", ["a", "b"]).alias("filled")),
        "filled.a",
        "filled.b",
    ) == rows(source_df)


@pytest.mark.parametrize("words", [1, 64])
def test_bloom_filter_split_preserves_rows_and_matches_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr("ledgerspark.operators.joins.SIEVE_WORDS", words)
    candidates, unmatched = map(
        rows,
        split_by_bloom_filter(
            spark.range(900).selectExpr("int(id) AS id"), spark.range(0, 900, 3), ["id"]
        ),
    )
    assert sorted(candidates + unmatched) == rows(spark.range(900)) and all(
        key % 3 for (key,) in unmatched
    )


def test_merge_shuffles_only_matching_rows(spark, output, shuffled):
    def make_batch(keys, seed):
        return spark.createDataFrame(
            [(key, generate_large_cell(seed + key)) for key in keys],
            "id int, cell string",
        )

    table = StoredTable(spark, str(output))
    first_df = make_batch(range(100), 0)
    second_df = make_batch(range(99, LINES), 1_000)
    table.merge(first_df, ["id"])
    assert rows(table.merge(second_df, ["id"])) == rows(second_df)
    assert rows(table.read()) == rows(first_df)[:-1] + rows(second_df)
    assert shuffled[output.name] < TOTAL_CELL_BYTES / 10
    assert {
        pq.read_metadata(file).row_group(0).column(1).compression
        for file in output.rglob("*.parquet")
    } == {"ZSTD"}


def test_streaming_corrections_shuffle_full_rows_once(spark, data, shuffled):
    assert stream_warehouse_corrections(spark, data).count() == LINES
    assert sum(shuffled.values()) < 1.5 * TOTAL_CELL_BYTES


def test_ledger_master_shuffles_full_rows_once(spark, data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    master_df = build_full_ledger_master(Run(spark, data))
    assert measure_shuffle_write_bytes(master_df) < 1.5 * TOTAL_CELL_BYTES
    assert rows(
        master_df.filter("long_order_id = 'A-0'"), "description", "booking_id"
    ) == [(generate_large_cell(0), "B-1")]
