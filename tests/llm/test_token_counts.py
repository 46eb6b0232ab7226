"""Tests that chunked token counts match the counts from encoding each text whole."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from ledgerspark.llm.token_counts import TokenCounter, count_tokens
from tests.llm.brute_force import generate_text
from tests.support import rows

# Synthetic fragments that are hard to chunk, such as special tokens, combining marks and long character runs.
TEXT_FRAGMENTS = [
    *[
        "word",
        " ",
        " ",
        " ",
        "it's",
        "'",
        "'ll",
        "2026",
        "...",
        "\n\n",
        "\t",
        "\xa0",
        "\x00",
        "\x1c",
        "İ",
        "ΟΔΟΣ",
    ],
    *["<|endoftext|>", "<|", "<s>", "ẹ́", "́", "한", "面馆" * 9, "👩‍👩‍👧", "▁"],
    *[" " * 70, "a" * 150, "=" * 90],
]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def reference_token_counts(path: Path, texts: list[str]) -> list[int]:
    if path.suffix == ".model":
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
                    texts
                ),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(40, 4), (97, 40), (400, 64)]
)
@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunking_preserves_token_counts(folder, name, chunk_chars, overlap_chars):
    rng, path = random.Random(3), folder / name
    texts = [
        generate_text(0, 900),
        "x" * 3_000,
        " " * 3_000,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in range(120)),
    ]
    counter = TokenCounter(
        path.suffix,
        path.read_bytes(),
        chunk_chars,
        overlap_chars,
        by_word=name.startswith("word"),
    )
    token_counts, chunk_counts = counter([text.encode() for text in texts])
    assert token_counts.tolist() == reference_token_counts(path, texts)
    assert chunk_counts[0] > 10 and chunk_counts[1] == 1


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("piece_bpe_32k.model", False)]
)
def test_edge_case_rows_match_reference_counts(
    folder, odd_documents, odd_rows, name, by_word
):
    texts = [row[1] or "" for row in odd_rows]
    expected = zip(
        (row[0] for row in odd_rows),
        (len(text.encode()) for text in texts),
        reference_token_counts(folder / name, texts),
    )
    actual = rows(
        count_tokens(odd_documents, str(folder / name), by_word=by_word),
        "doc_id",
        "n_bytes",
        "n_tokens",
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_by_word_rejects_whitespace_preserving_tokenizer(folder, no_documents):
    assert count_tokens(no_documents, str(folder / "byte_bpe_50k.json")).isEmpty()
    with pytest.raises(ValueError, match="white space"):
        count_tokens(no_documents, str(folder / "byte_bpe_50k.json"), by_word=True)
