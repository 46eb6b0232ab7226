"""Tests that text statistics are exact and that thresholds apply only when the labels statistically support them."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.distributions import binomial_cdf
from ledgerspark.llm.quality import (
    LEVELS,
    calibrate,
    filter_by_quality,
    compute_quality_verdicts,
    text_statistics,
)
from tests.llm.brute_force import (
    DOCUMENT_SCHEMA,
    make_documents,
    generate_text,
    text_counts,
)
from tests.support import plan, rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id long, quality int")


@pytest.fixture
def judged_in_place(monkeypatch):
    """Force the code path for sparsely labelled corpora, regardless of the test corpus size."""
    monkeypatch.setattr("ledgerspark.llm.quality.RESCORED_SHARE", 1)


def test_text_statistics_match_reference_counts(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "a\n",
        "\n",
        "#|\v",
        "🌶\xa0",
        "\r\n",
        " ",
    ]
    texts = [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        *("".join(rng.choices(fragments, k=size)) for size in range(120)),
    ]
    actual = rows(
        text_statistics(make_documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [(doc_id, *text_counts(text)) for doc_id, text in enumerate(texts)]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 3), (7, 200), (900, 20_000)]
    result_df = spark.createDataFrame(cases, "k long, n long").select(
        "*", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    for k, n, cdf in rows(result_df):
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert cdf == pytest.approx(float(exact), rel=1e-9)


def test_calibration_requires_significance_and_pools_small_strata(spark):
    def make_rows(stratum, is_good, levels, count):
        return [(stratum, is_good, levels)] * count

    holdout = [
        # Rejecting 8 of 200 good documents is under 5% and catches more bad ones, but 200 labels cannot confirm the bound.
        *make_rows("risky", True, LEVELS, 192),
        *make_rows("risky", True, 9, 8),
        *make_rows("risky", False, 12, 50),
        # A stricter level is safe here, but rejects no additional bad documents.
        *make_rows("large", True, LEVELS, 990),
        *make_rows("large", True, 15, 10),
        *make_rows("large", False, 3, 50),
        *make_rows("small", True, LEVELS, 50),
        *make_rows("tiny", True, LEVELS, 45),
        *make_rows("hopeless", True, 0, 100),
    ]
    levels = calibrate(
        spark.createDataFrame(holdout, "stratum string, good boolean, levels int"),
        0.05,
        0.95,
    )
    assert rows(levels, "stratum", "pooled", "level", "n_good") == [
        ("large", False, 15, 1_000),
        ("risky", False, 9, 200),
        ("small", True, LEVELS, 95),
        ("tiny", True, LEVELS, 95),
    ]


def test_calibration_corrects_for_multiple_testing_across_strata(spark):
    # One rejection in 100 has a p-value of 0.037: significant alone, but not after correcting for two tests.
    holdout = spark.range(200).selectExpr(
        "string(id div 100) stratum", "true good", "if(id % 100 = 0, 5, 20) levels"
    )
    low_quality_df = holdout.selectExpr("stratum", "false good", "10 levels")
    calibrations = [
        calibrate(
            holdout.union(low_quality_df).filter(f"stratum < {count}"), 0.05, 0.95
        )
        for count in (1, 2)
    ]
    assert [rows(df, "level") for df in calibrations] == [[(LEVELS,)], [(5,), (5,)]]


def test_thresholds_are_calibrated_per_stratum(spark, judged_in_place):
    def make_text_with_symbols(seed, symbols):
        return generate_text(seed, 30).replace(" ", f"{symbols} ")

    cases = [("en", "", 1), ("en", "|", 0), ("code", "*", 1), ("code", "###", 0)]
    document_rows = [
        (i, make_text_with_symbols(i, cases[i % 4][1]), cases[i % 4][0], "web")
        for i in range(480)
    ]
    documents = spark.createDataFrame(
        [*document_rows, (999, make_text_with_symbols(0, "###"), "new", "web")],
        DOCUMENT_SCHEMA,
    )
    labels = make_labels(spark, [(i, cases[i % 4][2]) for i in range(400)])
    verdicts = compute_quality_verdicts(documents, labels)
    expected = [(i, i % 2 == 0, "symbols" if i % 2 else None) for i in range(480)]
    assert rows(verdicts, "key.doc_id", "kept", "failed_rule") == [
        *expected,
        (999, True, None),
    ]
    assert rows(filter_by_quality(documents, labels), "doc_id") == rows(
        verdicts.filter("kept"), "key.doc_id"
    )


def test_filter_splits_each_text_once_without_shuffling(
    spark, odd_documents, judged_in_place, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("ledgerspark.operators.joins.BROADCAST_ROWS", 1)
    physical_plan = plan(filter_by_quality(odd_documents, make_labels(spark, [(2, 1)])))
    assert (
        "hashpartitioning" not in physical_plan
        and physical_plan.count("array_remove(") == 1
    )


@pytest.mark.parametrize("rescored_share", [0, 1], ids=["joined", "in place"])
def test_edge_case_rows_and_labels_fall_back_to_base_rule(
    spark, odd_documents, monkeypatch, rescored_share
):
    monkeypatch.setattr("ledgerspark.llm.quality.RESCORED_SHARE", rescored_share)
    filtered_df = filter_by_quality(
        odd_documents,
        make_labels(spark, [(1, 1), (1, 0), (2, None), (None, 1), (3, 0)]),
    )
    assert filtered_df.columns == odd_documents.columns
    assert rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, None, 1, 1, 1, 2, 6)
    ]


def test_empty_input_returns_no_rows(spark, no_documents):
    assert compute_quality_verdicts(no_documents, make_labels(spark, [])).isEmpty()
    assert filter_by_quality(no_documents, make_labels(spark, [])).isEmpty()
