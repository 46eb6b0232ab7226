"""Jobs that run the corpus operators on full stored tables with production settings.

Each job takes a SparkSession and the directory containing ``documents``, ``pages``, ``benchmark`` and ``labels``, and
returns a report with one row per document or page.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import read_corpus
from ledgerspark.llm.decontamination import find_benchmark_overlaps
from ledgerspark.llm.extraction import extract_main_text
from ledgerspark.llm.language import (
    identify_languages,
    extract_language_signals,
    train_text_model,
)
from ledgerspark.llm.mixing import MixPlan, cyclic_weights, plan_mix
from ledgerspark.llm.near_duplicates import find_duplicate_groups
from ledgerspark.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    train_tagger,
)
from ledgerspark.llm.quality import compute_quality_verdicts
from ledgerspark.llm.repeated_passages import remove_repeated_passages
from ledgerspark.llm.sharding import assign_shards, shard_for_key
from ledgerspark.llm.token_counts import count_tokens
from ledgerspark.operators.columns import union_by_name

SHARDS = 16
NEAR_DUPLICATE_SIMILARITY = 0.85
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048


def plan_production_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    return plan_mix(
        documents,
        cyclic_weights(documents, (5, 2, 1)),
        budget=1.5,
        max_epochs=2,
        shards=SHARDS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding menus, notices, ads and comments."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard if the shard count grows by one."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(manifest, SHARDS, ties=("size", "text_crc32"))
    return sharded.withColumn("grown_shard", shard_for_key(F.col("doc_id"), SHARDS + 1))


def personal_data_report(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Report the personal data found in each document by regex patterns and a tagger trained on ``labelled``.

    The counts and the digest cover only regex matches, so they stay comparable when the tagger is retrained.
    """

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(documents, train_tagger(labelled)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(serialise_spans(pattern_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {TOKENIZER}"
        )
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"),
        f"{resolved_dir}/{TOKENIZER}",
        by_word=True,
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality verdict, using per-language thresholds validated on labels."""
    verdicts = compute_quality_verdicts(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(
        "key.doc_id", *count_cols, "base_failed", "kept", "level", "failed_rule"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document, and report the removed spans."""
    cleaned = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    has_repeats = (F.size("removed") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", "text", has_repeats, removed_chars.alias("removed_chars"), "removed"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it overlaps."""
    overlaps = find_benchmark_overlaps(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "key.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document, with its source's size and target."""
    mix = plan_production_mix(read_corpus(spark, data_dir, "documents"))
    return mix.taken().select("key.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, named by its lowest id, and whether it is the one to keep."""
    groups = find_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
    return groups.selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document. Each row has either a ``page_id`` or a ``doc_id``.

    The text model is trained on the documents' ``lang``. Documents have no markup, and use ``source`` as their host.
    """
    documents = read_corpus(spark, data_dir, "documents")
    pages = extract_language_signals(read_corpus(spark, data_dir, "pages"))
    signals = union_by_name(
        [pages, documents.selectExpr("doc_id", "source AS host", "text")]
    )
    return identify_languages(
        signals, train_text_model(documents), ids=("doc_id", "page_id")
    )
