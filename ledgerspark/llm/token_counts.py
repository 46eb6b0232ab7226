"""Exact token counts for documents of any length, using overlapping chunks.

A tokenizer needs about 100 times a text's size in memory, so long texts are encoded in overlapping chunks. Tokens near
a chunk's edges are unreliable. Adjacent chunks are therefore merged at a *stable* boundary (one that no vocabulary token
can span) that occurs at the same offset in both and is followed by the same tokens. Tokenization after such a boundary
is independent of the preceding text. If the overlap contains no such boundary, it is doubled until it does.
"""

import itertools
import os
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import Words, counts_to_offsets, map_texts

_WORD_CACHE_SIZE = 1_000_000
_TEXTS_PER_CALL = 128


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks merged) for each row.

    ``tokenizer_file`` is a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model) on the submitting
    machine. Counts match encoding the whole text at once without added special tokens, truncation or padding.
    ``by_word`` requires a tokenizer that drops whitespace: single-chunk texts are then counted by summing per-word
    token counts, which are cached within each task.

    Null text is treated as empty and has no tokens. Duplicate rows and rows with a null id are counted normally.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < overlap_chars <= chunk_chars // 2:
        raise ValueError("the overlap must be positive and at most half a chunk")
    path = Path(tokenizer_file)
    if path.suffix not in _ENCODERS:
        raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
    counter = TokenCounter(
        path.suffix, path.read_bytes(), chunk_chars, overlap_chars, by_word
    )
    if by_word and not _drops_white_space(_ENCODERS[path.suffix](counter.model)):
        raise ValueError(
            f"{path.name} encodes white space, so it cannot count word by word"
        )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return map_texts(
        documents.select("doc_id", n_bytes, "text"),
        counter,
        "n_tokens long, n_chunks int",
    )


class _Chunk(NamedTuple):
    """An encoded chunk: its character range, token ids, and a map from stable boundary offset to token index."""

    start: int
    end: int
    ids: list[int]
    boundaries: dict[int, int]


class _HuggingFaceEncoder:
    """Wraps a ``tokenizers`` model. Pre-tokenization runs before merges, so the start of every pre-token is stable."""

    def __init__(self, model: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A truncated special token is encoded as plain text, so this many characters at a chunk's end are unreliable.
        self.reach = max(
            [
                0,
                *(
                    len(token.content)
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def chunk(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        stable_indices = (
            i for i in range(1, len(word_ids)) if word_ids[i] != word_ids[i - 1]
        )
        return _Chunk(
            start, end, encoding.ids, _index_by_offset(stable_indices, offsets, start)
        )


class _SentencePieceEncoder:
    """Wraps a ``sentencepiece`` model. A boundary is stable if no piece contains the character pair that spans it."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._joinable = {
            left + right
            for piece in pieces
            for left, right in itertools.pairwise(piece)
        }
        self.reach = max(map(len, pieces))

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def chunk(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self._processor.encode(text[start:end], out_type="offset_mapping")
        pieces = encoding["pieces"]
        stable_indices = (
            i
            for i in range(1, len(pieces))
            if pieces[i - 1][-1] + pieces[i][0] not in self._joinable
        )
        return _Chunk(
            start,
            end,
            encoding["ids"],
            _index_by_offset(stable_indices, encoding["offsets"], start),
        )


_ENCODERS = {".json": _HuggingFaceEncoder, ".model": _SentencePieceEncoder}


def _index_by_offset(
    stable_indices: Iterable[int], offsets: list[tuple[int, int]], start: int
) -> dict[int, int]:
    """Map text offsets to stable token indices, skipping tokens that start inside a character."""
    return {
        start + offsets[i][0]: i
        for i in stable_indices
        if offsets[i - 1][0] < offsets[i - 1][1] <= offsets[i][0]
    }


def _drops_white_space(encoder: _HuggingFaceEncoder | _SentencePieceEncoder) -> bool:
    sample = "One word,\tthen  two\n3 4 's !"
    text_ids, *ids_per_word = encoder.ids([sample, *sample.split()])
    return text_ids == list(itertools.chain.from_iterable(ids_per_word))


class TokenCounter:
    """Counts tokens for batches of texts within a single task."""

    def __init__(
        self,
        suffix: str,
        model: bytes,
        chunk_chars: int,
        overlap_chars: int,
        by_word: bool,
    ):
        self.suffix, self.model = suffix, model
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        self.by_word = by_word
        self._word_counts: dict[bytes, int] = {}

    @cached_property
    def _encoder(self) -> _HuggingFaceEncoder | _SentencePieceEncoder:
        # Each task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _ENCODERS[self.suffix](self.model)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        is_long = np.array([len(text) > self.chunk_chars for text in texts])
        n_tokens = np.zeros(len(texts), np.int64)
        n_chunks = np.ones(len(texts), np.int32)
        short_texts = list(itertools.compress(texts, ~is_long))
        n_tokens[~is_long] = (
            self._summed_by_word(short_texts)
            if self.by_word
            else self._lengths(short_texts)
        )
        for row in np.flatnonzero(is_long):
            n_tokens[row], n_chunks[row] = self._spliced(
                texts[row].decode(errors="replace")
            )
        return n_tokens, n_chunks

    def _lengths(self, texts: list[bytes]) -> list[int]:
        batches = itertools.batched(
            (text.decode(errors="replace") for text in texts), _TEXTS_PER_CALL
        )
        return [len(ids) for batch in batches for ids in self._encoder.ids(list(batch))]

    def _summed_by_word(self, texts: list[bytes]) -> np.ndarray:
        if len(self._word_counts) > _WORD_CACHE_SIZE:
            self._word_counts.clear()
        words = Words(texts)
        vocabulary = words.distinct()
        uncached = [word for word in vocabulary if word not in self._word_counts]
        self._word_counts.update(zip(uncached, self._lengths(uncached)))
        counts = np.fromiter(map(self._word_counts.get, vocabulary), np.int64)
        return np.diff(counts_to_offsets(counts[words.ids])[words.bounds])

    def _spliced(self, text: str) -> tuple[int, int]:
        """Encode ``text`` in overlapping chunks and return the token count and chunk count."""
        left = self._encoder.chunk(text, 0, self.chunk_chars)
        token_offset = 0
        n_chunks = 1
        overlap = self.overlap_chars
        while left.end < len(text):
            right = self._encoder.chunk(
                text, left.end - overlap, left.end + self.chunk_chars
            )
            boundary = self._common_boundary(left, right)
            if boundary is None:
                left = self._encoder.chunk(text, left.start, left.end + overlap)
                overlap *= 2
            else:
                token_offset += left.boundaries[boundary] - right.boundaries[boundary]
                left = right
                n_chunks = n_chunks + 1
                overlap = self.overlap_chars
        return token_offset + len(left.ids), n_chunks

    def _common_boundary(self, left: _Chunk, right: _Chunk) -> int | None:
        """Find the first shared stable offset from which both chunks' tokens match through the next two shared offsets."""
        safe_offsets = itertools.takewhile(
            lambda offset: offset < left.end - self._encoder.reach, right.boundaries
        )
        shared_offsets = [
            offset for offset in safe_offsets if offset in left.boundaries
        ]
        for start, end in zip(shared_offsets, shared_offsets[2:]):
            left_ids, right_ids = (
                chunk.ids[chunk.boundaries[start] : chunk.boundaries[end]]
                for chunk in (left, right)
            )
            if left_ids == right_ids:
                return start
        return None
