"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import html
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerspark.llm import jobs, sql_checks
from ledgerspark.llm.corpus import read_corpus
from ledgerspark.workspace import measured
from tests.llm.brute_force import (
    benchmark_hits,
    make_documents,
    find_component_roots,
    generate_text,
    shingles_in,
    text_counts,
)
from tests.support import assert_same_rows, rows


def stored(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.benchmark_contamination, sql_checks.BENCHMARK_CONTAMINATION_SQL),
        (jobs.near_duplicate_groups, sql_checks.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["contamination", "near duplicates"],
)
def test_job_matches_reference_sql(spark, corpus, job, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    assert_same_rows(job(spark, corpus), connection.sql(statement))


def test_extracts_article_text_from_every_sample_page(spark, corpus):
    def extract_article(page):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = sorted(
        (page["page_id"], extract_article(page), len(extract_article(page)))
        for page in stored(corpus, "pages")
    )
    assert (
        rows(jobs.page_texts(spark, corpus), "page_id", "text", "n_chars") == expected
    )


def test_quality_predictions_match_labels(spark, corpus):
    predictions = {
        row.doc_id: row for row in jobs.document_quality(spark, corpus).collect()
    }
    assert all(
        predictions[row["doc_id"]][1:6] == text_counts(row["text"])
        for row in stored(corpus, "documents")
    )
    outcomes = Counter(
        (label["quality"], predictions[label["doc_id"]].kept)
        for label in stored(corpus, "labels")
    )
    assert (
        outcomes[1, False] < 0.05 * outcomes[1, True]
        and outcomes[0, True] < 0.05 * outcomes[0, False]
    )


def test_each_pipeline_stage_transforms_its_input(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    stage_dfs = [read_corpus(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(measured(stage(spark, stage_dfs[-1], folder)))
    assert [df.columns for df in stage_dfs] == [
        *[stage_dfs[0].columns] * 5,
        [*stage_dfs[0].columns, "shard", "slot"],
    ]
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        rows(df, *stage_dfs[0].columns) for df in stage_dfs
    )

    accepted_ids = rows(jobs.document_quality(spark, folder).filter("kept"), "doc_id")
    assert filtered == [row for row in raw if row[:1] in accepted_ids] != raw
    roots = find_component_roots([shingles_in(row[1]) for row in filtered], "0.8")
    assert (
        deduplicated
        == [row for i, row in enumerate(filtered) if roots[i] == i]
        != filtered
    )
    items = {item["item_id"]: item["text"] for item in stored(folder, "benchmark")}
    assert (
        decontaminated
        == [row for row in deduplicated if not benchmark_hits(row[1], items)[1]]
        != deduplicated
    )
    assert set(mixed) < set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(row[1].split()) for row in stage) for stage in (decontaminated, mixed)
    ]
    assert (
        word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)
        and sharded == mixed
    )


def test_pipeline_drops_near_duplicates_not_grouped_by_report(spark, tmp_path):
    # Each long text has 100 shingles. Its truncated copy shares 80 in the first pair and 79 in the second.
    documents = make_documents(
        spark,
        [
            generate_text(0, 104),
            generate_text(0, 84),
            generate_text(1, 104),
            generate_text(1, 83),
        ],
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(
        corpus_pipeline.keep_one_of_each_group(spark, documents, str(tmp_path)),
        "doc_id",
    ) == [(0,), (2,), (3,)]
    assert jobs.near_duplicate_groups(spark, str(tmp_path)).filter("kept").count() == 4


@pytest.mark.parametrize(("chosen", "ids"), [("true", {None, 1, 6}), ("false", set())])
def test_pipeline_handles_edge_case_rows_and_empty_tables(
    spark, corpus, odd_documents, tmp_path, chosen, ids
):
    odd_documents.filter(chosen).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        read_corpus(spark, corpus, table).filter(chosen).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == odd_documents.columns
        and {row.doc_id for row in result.collect()} == ids
    )
