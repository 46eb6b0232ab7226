"""Tests that a data mix meets its per-source targets and that its shards are unbiased samples."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.distributions import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from ledgerspark.llm.mixing import cyclic_weights, plan_mix, split_quotas
from tests.llm.brute_force import DOCUMENT_SCHEMA
from tests.support import rows


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    population, num_trials = [3, 0, 4, 2], 20_000
    sample_col = sample_multivariate_hypergeometric(
        F.lit(population).cast("array<long>"), F.lit(4), F.col("id")
    )
    for sample, count in rows(spark.range(num_trials).groupBy(sample_col).count()):
        probability = math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        assert sum(sample) == 4 and abs(
            count - num_trials * probability
        ) < 4.5 * math.sqrt(num_trials * probability)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sizes = (F.lit(size).cast("long") for size in (10**10, 10**4, 5 * 10**9))
    samples_df = spark.range(400).select(
        sample_hypergeometric(*sizes, F.col("id")).alias("count")
    )
    mean, stddev = samples_df.agg(F.avg("count"), F.stddev("count")).first()
    assert mean == pytest.approx(5_000, abs=10) and stddev == pytest.approx(
        50, rel=0.15
    )


@pytest.mark.parametrize("trees", [1, 2])
def test_split_quotas_assigns_each_block_once_and_balances_shards(
    spark, monkeypatch, trees
):
    monkeypatch.setattr("ledgerspark.llm.mixing.SOURCES_PER_TREE", 4 // trees)
    quotas = {"a": 1_000, "b": 333, "c": 1, "d": 70}
    leaves = split_quotas(
        spark.createDataFrame(list(quotas.items()), "origin string, quota long"),
        5,
        seed=0,
    ).collect()
    ranks = sorted(
        (leaf.origin, leaf.first + offset)
        for leaf in leaves
        for offset in range(leaf["count"])
    )
    assert ranks == [
        (origin, rank) for origin, quota in quotas.items() for rank in range(quota)
    ]
    shard_sizes = Counter(leaf.shard for leaf in leaves for _ in range(leaf["count"]))
    assert (
        sorted(shard_sizes) == [0, 1, 2, 3, 4]
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= trees
    )


def test_source_shortfall_is_redistributed_by_weight(spark):
    sources = ["B"] * 10 + ["a"] * 50 + ["é"] * 100 + [None] * 40
    document_rows = [
        (doc_id, "word " * 10, "en", source) for doc_id, source in enumerate(sources)
    ]
    documents = spark.createDataFrame(document_rows, DOCUMENT_SCHEMA).coalesce(2)
    weights = cyclic_weights(documents, (5, 2, 1))
    assert rows(weights) == [(None, 5), ("B", 5), ("a", 2), ("é", 1)]

    mix, repartitioned_mix = (
        plan_mix(df, weights, 1.3, 2, 4, block_words=50)
        for df in (documents, documents.repartition(3))
    )
    totals_df = (
        mix.taken()
        .groupBy("origin.source", "target")
        .agg(F.sum("taken"), F.max("taken"))
    )
    assert rows(totals_df) == [
        (None, 800, 800, 20),
        ("B", 200, 200, 20),
        ("a", 1_000, 1_000, 20),
        ("é", 600, 600, 10),
    ]
    assert rows(mix.draws.drop("row")) == rows(repartitioned_mix.draws.drop("row"))
    assert rows(mix.apply(documents).groupBy("shard").count()) == [
        (shard, 65) for shard in range(4)
    ]


def test_copies_of_heavily_duplicated_row_are_spread_across_partitions(
    spark, monkeypatch, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("ledgerspark.llm.mixing.COPIES_PER_TASK", 20)
    documents = spark.range(600).selectExpr(
        "if(id < 300, 0, id) AS doc_id", "'some words' AS text", "'web' AS source"
    )
    mixed_df = plan_mix(
        documents, cyclic_weights(documents, [1]), budget=2, max_epochs=2, shards=1
    ).apply(documents)
    assignments = rows(mixed_df, "doc.doc_id", "spark_partition_id()")
    assert Counter(doc_id for doc_id, _ in assignments) == {0: 600} | dict.fromkeys(
        range(300, 600), 2
    )
    assert (
        len({partition_id for doc_id, partition_id in assignments if doc_id == 0}) > 4
    )


def test_handles_edge_case_rows_and_weights(spark, odd_documents):
    weights = spark.createDataFrame(
        [("web", 1), ("web", 1), (None, 1), ("books", None), ("gone", 9)],
        "source string, weight int",
    )
    mix = plan_mix(odd_documents, weights, max_epochs=2, shards=1)
    assert rows(mix.taken().filter("taken > 0"), "key.doc_id", "taken") == [
        (n, 120) for n in (None, None, 1, 1, 1, 2)
    ]
    mixed_df = mix.apply(odd_documents).select("doc.*")
    assert mixed_df.columns == odd_documents.columns
    assert Counter(rows(mixed_df, "doc_id", "size")) == {
        (None, "size"): 4,
        (1, "size"): 6,
        (2, "size"): 2,
    }


def test_empty_input_returns_empty_mix(no_documents):
    mix = plan_mix(no_documents, cyclic_weights(no_documents, [1]), shards=2)
    assert mix.taken().isEmpty() and mix.apply(no_documents).isEmpty()
