"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from ledgerspark.llm import similarity
from ledgerspark.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from ledgerspark.llm.shingles import Banding, shingle_sets
from tests.llm.brute_force import (
    make_documents,
    replace_random_words,
    find_component_roots,
    generate_text,
    shingles_in,
)
from tests.support import rows


def get_group_leader_ids(spark, texts, threshold):
    groups = find_duplicate_groups(make_documents(spark, texts), threshold)
    return [
        leader for _, leader in rows(groups, "key.doc_id", "leader.doc_id AS leader")
    ]


def test_shingles_are_independent_of_batching():
    texts = [
        "",
        "A b",
        "a\tB ",
        generate_text(0, 5),
        "É é " * 9,
        " \n",
        generate_text(1, 200),
    ]
    batched = shingle_sets([text.encode() for text in texts]).as_lists().to_pylist()
    assert batched == [
        shingle_sets([text.encode()]).as_lists().to_pylist()[0] for text in texts
    ]
    assert list(map(len, batched)) == [len(shingles_in(text)) for text in texts]
    assert batched[1] == batched[2]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    texts = [generate_text(0, 300), replace_random_words(generate_text(0, 300), 1, 20)]
    left, right = map(shingles_in, texts)
    sets = shingle_sets([text.encode() for text in texts])
    matches = np.equal(
        *sets.band_keys(Banding(4_000, 1), (np.minimum, np.maximum)).to_pylist()
    )
    assert matches.reshape(-1, 2).mean(axis=0) == pytest.approx(
        len(left & right) / len(left | right), abs=0.04
    )


def test_tuning_picks_most_selective_banding_that_meets_recall():
    assert Banding.tuned(0.85, 0.999_999, 128) == Banding(bands=24, rows=5)
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.1, 0.999, 8)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_pair(seed, intersection_size, union_size):
        return [
            generate_text(seed, union_size + 4),
            generate_text(seed, intersection_size + 4),
        ]

    assert get_group_leader_ids(
        spark,
        [*make_pair(0, 17, 20), *make_pair(1, 169, 200), "Two words", "two\nWORDS"],
        0.85,
    ) == [0, 0, 2, 3, 4, 4]


@pytest.mark.parametrize("crowded", [False, True])
def test_groups_match_brute_force_for_chains_variants_and_shared_passages(
    spark, monkeypatch, configure, crowded
):
    if crowded:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr("ledgerspark.operators.joins.BROADCAST_ROWS", 0)
        for name, value in {
            "BLOCK_SETS": 6,
            "SCREENED_BLOCKS": 4,
            "PROBE_ONE_IN": 3,
            "LINKS_PER_TASK": 150,
        }.items():
            monkeypatch.setattr(similarity, name, value)
    chain = [generate_text(0, 150)]
    for step in range(50):
        chain.append(replace_random_words(chain[-1], step, 2))
    variants = [
        replace_random_words(generate_text(1, 150), 100 + i, i % 5)
        for i in range(1, 80)
        if i % 5
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(200 + i, 12)}" for i in range(60)
    ]
    texts = random.Random(0).sample(
        [*chain, *variants, *shared_prefix_texts, *[generate_text(3, 30)] * 25], k=200
    )
    assert get_group_leader_ids(spark, texts, 0.85) == find_component_roots(
        list(map(shingles_in, texts)), "0.85"
    )


def test_edge_case_rows_get_expected_groups(odd_documents):
    assert rows(
        find_duplicate_groups(odd_documents),
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS leader",
    ) == [
        (None, 0, None),
        (None, 56, None),
        (None, 56, 1),
        *[(1, 56, 1)] * 3,
        (2, 56, 1),
        *((doc_id, 0, doc_id) for doc_id in (3, 4, 5)),
        (6, 59_996, 6),
        (7, 1, 7),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "key") for doc_id in (None, None, 1, 1, 3, 4, 5, 6, 7)
    ]


def test_empty_input_returns_no_groups(no_documents):
    assert find_duplicate_groups(no_documents).isEmpty()
