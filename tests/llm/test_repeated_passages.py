"""Tests that repeated paragraphs and passages are kept in their first document and removed from later ones."""

import random

from ledgerspark.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute_force import (
    make_documents,
    replace_random_words,
    find_component_roots,
    generate_text,
    word_ngrams,
    shingles_in,
)
from tests.support import rows


def run_passage_removal(spark, texts, **options):
    return [
        text
        for _, text in rows(
            remove_repeated_passages(make_documents(spark, texts), **options),
            "doc_id",
            "text",
        )
    ]


def test_paragraph_clusters_match_brute_force(spark):
    rng = random.Random(0)
    paragraphs = [
        replace_random_words(generate_text(rng.randrange(25), 70), i, rng.randrange(3))
        for i in range(150)
    ]
    roots = find_component_roots(list(map(shingles_in, paragraphs)), "0.8")
    doc_ranges = [range(start, start + 3) for start in range(0, 150, 3)]
    expected = [
        "\n".join(paragraphs[i] for i in doc_range if roots[i] in doc_range)
        for doc_range in doc_ranges
    ]
    texts = ["\n".join(paragraphs[i] for i in doc_range) for doc_range in doc_ranges]
    assert run_passage_removal(spark, texts, passage_words=1_000) == expected != texts


def test_passage_shared_by_distinct_paragraphs_is_removed_from_later_ones(spark):
    texts = [
        f"{generate_text(100 + i, 40 + i)} {generate_text(i % 10, 50)} {generate_text(200 + i, 40)}"
        for i in range(30)
    ]
    actual = run_passage_removal(spark, texts)
    assert actual[:10] == texts[:10]
    for i, text in enumerate(actual[10:], 10):
        assert text.startswith(generate_text(100 + i, 40 + i) + " ") and text.endswith(
            " " + generate_text(200 + i, 40)
        )
        assert set(word_ngrams(text.split(" "), 50)).isdisjoint(
            word_ngrams(texts[i % 10].split(" "), 50)
        )


def test_repeated_passage_is_fully_removed(spark):
    passages = [generate_text(i, 50 + 5 * i) for i in range(30)]
    passages += [
        f"{generate_text(i, 3)} {f'echo{i} ' * (20 + i)}{generate_text(300 + i, 4)}"
        for i in range(30, 50)
    ]
    originals = [
        f"{generate_text(400 + i, 90)} {passage} {generate_text(500 + i, 90)}"
        for i, passage in enumerate(passages)
    ]
    duplicate_parts = [
        (generate_text(600 + i, 70 + i), passage, generate_text(700 + i, 90))
        for i, passage in enumerate(passages)
    ]
    result_df = remove_repeated_passages(
        make_documents(spark, [*originals, *map(" ".join, duplicate_parts)])
    )
    assert [row[1:] for row in rows(result_df, "doc_id", "text", "removed")] == [
        *((text, []) for text in originals),
        *(
            (f"{prefix} {suffix}", [(len(prefix) + 1, len(prefix) + len(passage) + 2)])
            for prefix, passage, suffix in duplicate_parts
        ),
    ]


def test_passage_is_fully_removed_when_first_occurrence_is_partial(spark):
    passages = [generate_text(i, 60) for i in range(10)]
    excerpts = [" ".join(passage.split(" ")[8:-8]) for passage in passages]
    texts = [
        f"{generate_text(100 + i, 40)} {passage} {generate_text(200 + i, 40)}"
        for i, passage in enumerate(excerpts + passages * 2)
    ]
    assert run_passage_removal(spark, texts)[20:] == [
        f"{generate_text(100 + i, 40)} {generate_text(200 + i, 40)}"
        for i in range(20, 30)
    ]


def test_removal_preserves_short_lines_and_line_breaks_and_updates_length(spark):
    shared = generate_text(0, 12)
    texts = [
        f"Contents\n{shared}\n{shared}",
        f"Contents\n面馆 🌶\n\n{shared.upper().replace('É', 'é')}\nThe end",
    ]
    documents = make_documents(spark, texts).selectExpr(
        "*", "0 AS n_chars", "'old' AS removed"
    )
    assert rows(
        remove_repeated_passages(documents), "doc_id", "text", "n_chars", "removed"
    ) == [
        (0, texts[0], 0, []),
        (1, "Contents\n面馆 🌶\n\nThe end", 22, [(15, 16 + len(shared))]),
    ]


def test_edge_case_rows_keep_columns_and_only_later_ids_are_deduplicated(
    odd_documents, odd_rows
):
    result_df = remove_repeated_passages(odd_documents)
    assert result_df.columns == [*odd_documents.columns, "removed"]
    later_duplicates = {(2, generate_text(1, 60)), (None, generate_text(2, 60))}
    expected = [
        (row[0], "" if row[:2] in later_duplicates else row[1], "spans")
        for row in odd_rows
    ]
    assert sorted(rows(result_df, "doc_id", "text", "spans"), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).isEmpty()
