"""Helpers for applying NumPy functions to batches of texts, and vectorised word splitting."""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Approximate bytes of text processed at a time, to bound worker memory. A single text is never split.
SLICE_BYTES = 2 << 20

WHITE_SPACE = b" \t\n\v\f\r"


def map_texts(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *input_cols: str
) -> DataFrame:
    """Replace ``text`` and any extra ``input_cols`` with the columns in ``schema``, one output row per input row.

    ``func`` receives a list of UTF-8 encoded texts (nulls become empty) and one list per extra input column. It
    returns one sequence per new column.
    """
    new_fields = StructType.fromDDL(schema).fields
    passthrough = [
        field for field in df.schema if field.name not in ("text", *input_cols)
    ]
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    output_schema = StructType(passthrough + new_fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(map(_slice_batch, batches)):
            results = func(*(batch[name].to_pylist() for name in ("text", *input_cols)))
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [batch[field.name] for field in passthrough] + columns,
                names=output_schema.names,
            )

    return df.withColumn(
        "text", F.coalesce("text", F.lit("")).cast("binary")
    ).mapInArrow(process_batches, output_schema)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    slice_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in itertools.pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def make_translation_table(
    separators: bytes = WHITE_SPACE, lower: bool = False
) -> bytes:
    """Build a byte translation table for ``Words`` that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Words:
    """The words in a batch of texts, stored in order as flat arrays.

    Text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive). ``starts`` and ``ends`` hold each word's
    byte range, and ``ids`` holds its index into ``vocabulary``, the array of distinct words.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes = make_translation_table()):
        joined = b"\n".join(texts)
        self._bytes = np.frombuffer(joined, np.uint8)
        self._text_starts = counts_to_offsets([len(text) + 1 for text in texts])

        translated = np.frombuffer(joined.translate(table), np.uint8)
        in_word = translated != ord(" ")
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self._text_starts)

        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(translated[in_word]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as an array of Python bytes objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct()), np.uint64)[
            self.ids
        ]

    def line_bounds(self) -> np.ndarray:
        """Return word offsets like ``bounds``, but for each line that contains a word."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self._bytes == ord("\n"))
        )
        return np.union1d(line_starts, [0, len(self.ids)])

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spans(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``[first, stop)`` to start and end code point offsets within their texts."""
        continuations = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        byte_offsets = (
            self._text_starts[self.text_of(first)],
            self.starts[first],
            self.ends[stop - 1],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuations, offset) for offset in byte_offsets
        )
        return start - text_start, end - text_start
