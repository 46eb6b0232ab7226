"""Tests for benchmark decontamination. The suffix automaton must find the same n-grams as a brute-force search."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.automaton import SuffixAutomaton
from ledgerspark.llm.decontamination import find_benchmark_overlaps, decontaminate
from tests.llm.brute_force import benchmark_hits, make_documents, generate_text
from tests.support import plan, rows


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_automaton_reports_all_matching_ngrams_and_longest_match(items, text, window):
    automaton = SuffixAutomaton(
        [(str(item_id), list(item)) for item_id, item in enumerate(items)], window
    )
    hits = set()
    for stop, length, match in automaton.matches(
        automaton.vocabulary.get(word, -1) for word in text
    ):
        assert length == max(
            size
            for size in range(stop + 1)
            if any(text[stop - size : stop] in item for item in items)
        )
        hits |= {(stop, item_id) for item_id in automaton.items_of[match]}
    assert hits == {
        (stop, str(item_id))
        for item_id, item in enumerate(items)
        for stop in range(min(window, len(item)), len(text) + 1)
        if item and text[stop - min(window, len(item)) : stop] in item
    }


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 100])
def test_overlaps_match_brute_force_regardless_of_benchmark_partitioning(
    spark, automaton_bytes
):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(num_words)
        )

    items = {
        item_id: make_text(num_words)
        for item_id, num_words in zip(range(5, 20), [0, 2, 3, 4, 5, 9, 30, 30, 30])
    }
    texts = [make_text(rng.randrange(40)) for _ in range(80)]
    overlaps = find_benchmark_overlaps(
        make_documents(spark, texts),
        make_benchmark(spark, list(items.items())),
        4,
        automaton_bytes,
    )
    assert rows(overlaps, "key.doc_id", "n_words", "n_hit", "item_ids") == [
        (doc_id, *benchmark_hits(text, items, 4)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_removes_short_spans_and_drops_documents_over_threshold(spark, automaton_bytes):
    item = generate_text(0, 80)
    prefix = generate_text(1, 200)
    suffix = generate_text(2, 200)
    texts = [
        f"{prefix} {generate_text(0, 12)}\n{suffix}",
        f"{prefix} {generate_text(0, 51)} {suffix}",
        f"{generate_text(3, 20)} {generate_text(0, 10)}",
        f"{prefix} {generate_text(0, 9)}",
    ]
    result = decontaminate(
        make_documents(spark, texts),
        make_benchmark(spark, [(1, item)]),
        automaton_bytes=automaton_bytes,
    )
    assert rows(result, "doc_id", "text") == [(0, f"{prefix}\n{suffix}"), (3, texts[3])]


def test_single_automaton_scans_once_without_shuffle(spark, odd_documents):
    query_plan = plan(
        decontaminate(odd_documents, make_benchmark(spark, [(1, generate_text(1, 10))]))
    )
    match_nodes = [
        node
        for node in query_plan.splitlines()
        if "MapInArrow" in node and "longest_match" in node
    ]
    assert (
        "Exchange" not in query_plan
        and query_plan.count("FileScan") == len(match_nodes) == 1
    )
    assert "EvalPython" not in query_plan


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_documents):
    benchmark = make_benchmark(
        spark,
        [
            (None, generate_text(4, 10)),
            (1, None),
            (2, "?!"),
            *[(3, generate_text(1, 30))] * 2,
        ],
    )
    overlaps = find_benchmark_overlaps(odd_documents, benchmark)
    assert rows(
        overlaps.filter("n_hit > 0"), "key.doc_id", "n_hit", "longest_match", "item_ids"
    ) == [
        (None, 10, 10, []),
        (1, 30, 30, ["3"]),
        (2, 30, 30, ["3"]),
    ]
    result = decontaminate(odd_documents, benchmark)
    assert result.columns == odd_documents.columns
    assert rows(result, "doc_id", "spans") == [
        (doc_id, "spans") for doc_id in (None, None, None, 1, 3, 4, 5, 6, 7)
    ]


def test_handles_empty_tables(spark, odd_documents, no_documents):
    assert (
        decontaminate(odd_documents, make_benchmark(spark, [])).count()
        == odd_documents.count()
    )
    assert find_benchmark_overlaps(
        no_documents, make_benchmark(spark, [(1, "a b")])
    ).isEmpty()
