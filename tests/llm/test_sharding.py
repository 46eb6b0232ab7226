"""Tests that jump hashing matches the published algorithm and that slots are contiguous for any key distribution."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.positions import permute_index
from ledgerspark.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from tests.llm.brute_force import jump_consistent_hash
from tests.support import plan, rows


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 16, 17, 1_000, 2**31 - 1]
    keys = sorted(
        [
            0,
            1,
            -1,
            2**63 - 1,
            -(2**63),
            *(rng.getrandbits(64) - 2**63 for _ in range(300)),
        ]
    )
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    result_df = keys_df.select(
        "key", *(jump_hash(F.col("key"), num_shards) for num_shards in shard_counts)
    )
    assert rows(result_df) == [
        (
            key,
            *(
                jump_consistent_hash(key % 2**64, num_shards)
                for num_shards in shard_counts
            ),
        )
        for key in keys
    ]
    with pytest.raises(ValueError, match="number of shards"):
        jump_hash(F.col("key"), 0)


def test_adding_shard_rebalances_keys_only_to_new_shard(spark):
    assignments = rows(
        spark.range(17_000).select(
            shard_for_key(F.col("id"), 16), shard_for_key(F.col("id").cast("int"), 17)
        )
    )
    assert all(new in (old, 16) for old, new in assignments)
    assert all(
        880 < size < 1_120 for size in Counter(new for _, new in assignments).values()
    )


def test_slots_are_independent_of_partitioning_and_written_in_order(spark, output):
    sharded_df, multi_partition_df = (
        assign_shards(spark.range(0, 500, 1, num_partitions).toDF("doc_id"), 4)
        for num_partitions in (1, 7)
    )
    assert rows(sharded_df) == rows(multi_partition_df) and not any(
        keyword in plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    write_shards(sharded_df, str(output), rows_per_file=50)
    files = sorted(output.glob("shard=2/part=*/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(
        range(sharded_df.filter("shard = 2").count())
    )


def test_duplicate_keys_get_non_adjacent_slots(spark):
    assignments = rows(
        assign_shards(spark.range(1_000).selectExpr("id div 2 AS doc_id"), 1),
        "doc_id",
        "slot",
    )
    assert all(
        second - first > 10
        for (_, first), (_, second) in zip(assignments[::2], assignments[1::2])
    )


def test_permutation_separates_adjacent_indices_across_shard_sizes(spark):
    indices_df = spark.range(7, 1_100).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS at"
    )
    slot, next_slot = (
        permute_index(F.col("at") + offset, F.col("size")) for offset in (0, 1)
    )
    stats_df = indices_df.groupBy("size").agg(
        F.count_distinct(slot), F.max(slot) + 1, F.min(F.abs(slot - next_slot))
    )
    assert all(
        size == num_slots == end and min_gap > max(1, size // 50)
        for size, num_slots, end, min_gap in rows(stats_df)
    )


def test_skewed_key_is_spread_across_partitions(spark, monkeypatch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("ledgerspark.llm.positions.SLICE_ROWS", 20)
    sharded_df = assign_shards(
        spark.range(600).selectExpr("if(id % 2 = 0, id, NULL) AS doc_id"), 2
    )
    assignments = rows(sharded_df, "shard", "slot", "doc_id", "spark_partition_id()")
    assert_contiguous_slots([assignment[:2] for assignment in assignments])
    shards, partition_ids = map(
        set,
        zip(
            *(
                (shard, partition_id)
                for shard, _, doc_id, partition_id in assignments
                if doc_id is None
            )
        ),
    )
    assert len(shards) == 1 and len(partition_ids) > 4


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    sharded_df = assign_shards(odd_documents, 3, ties=["text"])
    assert rows(sharded_df.drop("shard", "slot")) == rows(
        odd_documents.drop("shard", "slot")
    )
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert assign_shards(no_documents, 3).isEmpty()
