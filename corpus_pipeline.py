"""Pipeline that builds a sharded training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

The data folder holds the tables ``documents``, ``labels`` and ``benchmark``. Each stage's output is materialized in
the shared folder, which truncates the lineage and limits recomputation after an executor loss to the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.corpus import read_corpus
from ledgerspark.llm.decontamination import decontaminate
from ledgerspark.llm.jobs import SHARDS, plan_production_mix
from ledgerspark.llm.near_duplicates import drop_near_duplicates
from ledgerspark.llm.quality import filter_by_quality
from ledgerspark.llm.sharding import assign_shards, write_shards
from ledgerspark.session import build_session
from ledgerspark.workspace import measured

# Documents at or above this Jaccard similarity are near duplicates; the training mix keeps only one of them.
NEAR_DUPLICATE_THRESHOLD = 0.8


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs, read_corpus(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id of every group of near duplicates, and one of any repeated rows."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that quotes a benchmark item, since the text around a question often holds its answer."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"), max_coverage=0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the production mix, emitting each zero, one or two times."""
    return plan_production_mix(docs).apply(docs).select("doc.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, overwriting any existing columns with those names."""
    return assign_shards(docs, SHARDS, ties=("text",))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns pass through, and empty input yields empty output."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = measured(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
