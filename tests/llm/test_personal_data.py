"""Tests for the CRF against path enumeration and for PII detection against reference regexes. All PII is synthetic."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from ledgerspark.llm import crf
from ledgerspark.llm.jobs import personal_data_report
from ledgerspark.llm.personal_data import find_personal_data, train_tagger
from tests.llm.brute_force import make_documents, pattern_spans, generate_text
from tests.support import rows

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
PII_FORMATS = [
    ("phone", "(###) 555-####"),
    ("national_id", "###-##-####"),
    ("card", "#### #### #### ####"),
]
NON_PII_FORMATS = [(None, "20##"), (None, "20##-0#-1#"), (None, "#.#"), (None, "(###)")]


def example(seed):
    rng = random.Random(seed)
    kind, template = rng.choice(PII_FORMATS + NON_PII_FORMATS)
    value = "".join(
        rng.choice("0123456789") if char == "#" else char for char in template
    )
    prefix = f"{generate_text(seed, rng.randrange(4))} "
    text = f"{prefix}{value}{rng.choice(['', ',', '.'])} {generate_text(-seed, rng.randrange(4))}"
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [(None, []), ("", None), ("plain words", [None, (None, 0, 5)])]
    return train_tagger(
        spark.createDataFrame(
            [*map(example, range(250)), *edge_cases], LABELLED_SCHEMA
        ),
        max_examples=200,
    )


def test_viterbi_and_forward_backward_match_path_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 4, 9, 11])
    scores = rng.normal(size=(11, 3)) * 2
    transitions = rng.normal(size=(4, 3))
    transitions[[0, 3], 2] = -np.inf
    best_tags = []
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((4, 3))
    for start, end in itertools.pairwise(bounds):
        paths, tokens = list(itertools.product(range(3), repeat=end - start)), range(
            start, end
        )
        weights = np.exp(
            [
                scores[tokens, path].sum() + transitions[(3, *path[:-1]), path].sum()
                for path in paths
            ]
        )
        best_tags += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, ((3, *path[:-1]), path), probability)
    assert crf.viterbi(scores, transitions, bounds).tolist() == best_tags
    actual = crf.forward_backward(scores, transitions, crf.PackedSequences(bounds))
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_tagger_detects_held_out_spans_and_ignores_non_pii_numbers(spark, tagger):
    texts, expected = zip(*map(example, range(1_000, 1_300)))
    actual = rows(find_personal_data(make_documents(spark, texts), tagger))
    num_correct = sum(
        [span[:3] for span in spans] == expected[doc_id] for doc_id, spans in actual
    )
    assert num_correct >= 0.98 * len(texts)


def test_pattern_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(5)
    fragments = [
        "4111 1111 1111 1111",
        "10.0.0.1",
        "0255",
        "256",
        "+1 (202) 555-0100",
        "a@b.org",
        "é🌶",
        *"1.@+- a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_500)]
    actual = rows(find_personal_data(make_documents(spark, texts), tagger))
    assert [
        [span[:3] for span in spans if span.by_pattern] for _, spans in actual
    ] == list(map(pattern_spans, texts))


def test_long_character_runs_are_scanned_in_linear_time(spark, tagger):
    texts = [f"{fragment * 300_000} @ 1 a@b.org" for fragment in ("a", "7", "0.")]
    result_df = find_personal_data(make_documents(spark, texts), tagger)
    assert [spans[-1][:3] for _, spans in rows(result_df)] == [
        ("email", len(text) - 7, len(text)) for text in texts
    ]


def test_report_counts_and_hashes_only_pattern_matches(spark):
    documents = make_documents(spark, ["é (202) 555-0100, 10.0.0.1@a.org"])
    [report] = personal_data_report(
        documents,
        spark.createDataFrame(list(map(example, range(150))), LABELLED_SCHEMA),
    ).collect()
    assert report[:5] == (0, 1, 1, 0, 0) and report.spans.startswith(
        "phone:2:16,email:18:32,ip:18:26"
    )
    assert report.base_sha256 == hashlib.sha256(b"email:18:32,ip:18:26").hexdigest()


def test_handles_edge_case_rows_and_empty_input(
    spark, tagger, odd_documents, no_documents
):
    assert rows(find_personal_data(odd_documents, tagger)) == rows(
        odd_documents, "doc_id", "array()"
    )
    assert find_personal_data(no_documents, tagger).isEmpty()
    untrained_tagger = train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    result_df = find_personal_data(
        make_documents(spark, [None, "a@b.org 123-45-6789"]), untrained_tagger
    )
    assert rows(result_df) == [(0, []), (1, [("email", 0, 7, True)])]
