"""Deduplicate paragraphs and passages across documents, keeping the earliest occurrence.

Paragraphs are matched by MinHash LSH, verified by exact Jaccard similarity and clustered into connected components.
This misses a passage copied into otherwise different paragraphs, so *minimizers* (the ``excerpts`` column) are matched
too: word n-grams selected by winnowing (Schleimer et al., SIGMOD 2003), which guarantees that all copies of a long
passage share at least one. Shared minimizers are the *seeds* of a seed-and-extend search. Every n-gram around a seed
is matched against all earlier copies, which extends the match to the exact boundaries of the duplicate passage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import document_key, prepare_join_side, stored
from ledgerspark.llm.shingles import Banding, RunHasher, shingle_sets
from ledgerspark.llm.similarity import find_similar_groups
from ledgerspark.llm.spans import remove_spans
from ledgerspark.llm.words import (
    Words,
    counts_to_offsets,
    make_translation_table,
    to_list_array,
    map_texts,
    concat_ranges,
)
from ledgerspark.operators.joins import join_lookup

# N-grams around seeds are matched in this many sequential passes, to limit how many shuffle files exist at once.
RUN_PARTS = 4

_UNITS_SCHEMA = """
    paragraphs array<struct<start: int, end: int, node: long, bands: array<long>>>,
    excerpts array<struct<word: int, node: long>>"""


def remove_repeated_passages(
    documents: DataFrame,
    threshold: float = 0.8,
    paragraph_words: int = 10,
    passage_words: int = 50,
    recall: float = 0.995,
    max_signature_size: int = 48,
) -> DataFrame:
    """Remove text that also occurs in a document with a lower id, returning every row with its ``removed`` spans.

    A paragraph is a line of at least ``paragraph_words`` words. Paragraphs are linked if their five-word shingles,
    ignoring ASCII case, have a Jaccard similarity of at least ``threshold``; a pair exactly at the threshold is found
    with probability ``recall``. Each cluster is retained only in its first document. In addition, an exact duplicate of
    at least ``passage_words`` words is always removed in full, wherever it starts. Duplicates of at least half that
    length may also be removed. Exact matches are detected by a 64-bit hash.

    Null and empty texts are unchanged, and long texts are never truncated. Rows with the same id are not deduplicated
    against each other, so repeats within a document and duplicate rows are preserved. Null ids sort last. Other columns
    pass through, except that ``n_chars`` is updated and ``removed`` is overwritten. Empty input produces empty output.
    """
    banding = Banding.tuned(threshold, recall, max_signature_size)

    def extract_units(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
        words = Words(texts, make_translation_table(lower=True))
        hasher = RunHasher(words)
        return _sketch_paragraphs(
            words, hasher, paragraph_words, banding
        ), _select_minimizers(words, hasher, passage_words)

    texts = documents.select(document_key(), "text")
    units = stored(map_texts(texts, extract_units, _UNITS_SCHEMA))
    paragraphs = units.select("key", F.inline("paragraphs"))
    groups = find_similar_groups(
        paragraphs.select("node", "bands"),
        lambda nodes: _paragraph_shingle_sets(texts, paragraphs, nodes),
        threshold,
    )
    clustered = join_lookup(
        paragraphs.drop("bands"), groups, "node", "left"
    ).withColumn("node", F.coalesce("root", "node"))
    ngrams = stored(
        _runs_around_seeds(
            texts, units.select("key", F.inline("excerpts")), passage_words
        )
    )
    spans = _find_later_duplicates(clustered)
    for part in range(RUN_PARTS):
        part_ngrams = ngrams.select("key", F.inline("runs")).filter(
            F.pmod("node", F.lit(RUN_PARTS)) == part
        )
        spans = spans.unionByName(
            stored(_merge_runs_into_passages(_find_later_duplicates(part_ngrams)))
        )
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    deduplicated = remove_spans(documents, stored(spans_by_key))
    return deduplicated.select(
        F.col("doc").withField("removed", F.col("removed")).alias("doc")
    ).select("doc.*")


def _sketch_paragraphs(
    words: Words, hasher: RunHasher, min_words: int, banding: Banding
) -> pa.Array:
    line_bounds = words.line_bounds()
    is_paragraph = np.diff(line_bounds) >= min_words
    first = line_bounds[:-1][is_paragraph]
    stop = line_bounds[1:][is_paragraph]
    shingles = hasher.shingles(first, stop)
    return _per_text(
        words,
        first,
        stop,
        node=shingles.fingerprints(),
        bands=shingles.band_keys(banding, [np.minimum]),
    )


def _select_minimizers(words: Words, hasher: RunHasher, passage_words: int) -> pa.Array:
    """Select the lowest-hash n-gram in each sliding window of ``passage_words`` words, where n is half the window."""
    width = passage_words // 2
    starts = np.arange(max(len(words.ids) - width + 1, 0))
    hashes = hasher(starts, starts + width)
    # Pack the position into the low bits, so the minimum also gives the argmin and the leftmost n-gram wins ties.
    minima = hashes >> 32 << 32 | starts.astype(np.uint64)
    covered = 1
    ngrams_per_window = passage_words - width + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - passage_words + 1, 0)
    )
    first = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
    first = first[np.diff(first, prepend=-1) > 0]
    # In highly repetitive text every position is selected; one copy of a minimizer per ``width`` words is enough.
    boundaries = [
        np.diff(group_ids, prepend=-1) != 0
        for group_ids in (first // width, words.text_of(first))
    ]
    first = first[
        boundaries[0] | boundaries[1] | (hashes[first] != np.roll(hashes[first], 1))
    ]
    word_offsets = (first - words.bounds[words.text_of(first)]).astype(np.int32)
    minimizers = pa.StructArray.from_arrays(
        [word_offsets, hashes[first].view(np.int64)], ["word", "node"]
    )
    return to_list_array(minimizers, np.searchsorted(first, words.bounds))


def _runs_around_seeds(
    texts: DataFrame, minimizers: DataFrame, passage_words: int
) -> DataFrame:
    """Return, per ``key``, all half-passage n-grams (``runs``) in windows that could have selected a shared minimizer."""
    width = passage_words // 2

    def extract_ngrams(encoded: list[bytes], seeds: list[list[int]]) -> list[pa.Array]:
        words = Words(encoded, make_translation_table(lower=True))
        text_indices = np.repeat(np.arange(len(seeds)), list(map(len, seeds)))
        starts = np.concatenate(seeds) + words.bounds[text_indices]
        low = np.maximum(starts - (passage_words - width), words.bounds[text_indices])
        # A seed also represents the duplicate minimizers that were dropped up to ``width`` words after it.
        high = np.minimum(
            starts + passage_words, words.bounds[text_indices + 1] - width + 1
        )
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(words.ids) + 1) for bounds in (low, high)
        )
        first = np.flatnonzero(np.cumsum(start_counts - end_counts))
        return [
            _per_text(
                words,
                first,
                first + width,
                node=RunHasher(words)(first, first + width).view(np.int64),
            )
        ]

    seeds = join_lookup(
        minimizers, _find_shared_nodes(minimizers).select("node"), "node", "left_semi"
    )
    seeded_texts = _join_texts(
        texts, seeds.groupBy("key").agg(F.collect_set("word").alias("seeds"))
    )
    return map_texts(
        seeded_texts,
        extract_ngrams,
        "runs array<struct<start: int, end: int, node: long>>",
        "seeds",
    )


def _merge_runs_into_passages(ngrams: DataFrame) -> DataFrame:
    """Merge overlapping n-gram spans per ``key``. All have the same word count, so none is nested in another."""
    window = Window.partitionBy("key").orderBy("start")
    is_start = F.lag("end", default=-1).over(window) < F.col("start")
    is_end = F.coalesce(F.lead("start").over(window) > F.col("end"), F.lit(True))
    boundaries = ngrams.withColumns({"opens": is_start, "closes": is_end}).filter(
        "opens OR closes"
    )
    end = F.when(F.col("closes"), F.col("end")).otherwise(F.lead("end").over(window))
    return (
        boundaries.withColumn("end", end).filter("opens").select("key", "start", "end")
    )


def _per_text(
    words: Words, first: np.ndarray, stop: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    start, end = (offsets.astype(np.int32) for offsets in words.spans(first, stop))
    units = pa.StructArray.from_arrays(
        [start, end, *fields.values()], ["start", "end", *fields]
    )
    return to_list_array(units, np.searchsorted(first, words.bounds))


def _paragraph_shingle_sets(
    texts: DataFrame, paragraphs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the shingles of one representative paragraph per node, reading each text only once."""

    def extract_shingle_sets(
        encoded: list[bytes], spans_by_text: list[list[dict]]
    ) -> list[pa.Array]:
        decoded = (text.decode(errors="replace") for text in encoded)
        paragraph_texts = [
            text[span["start"] : span["end"]].encode()
            for text, spans in zip(decoded, spans_by_text)
            for span in spans
        ]
        node_ids = pa.array(
            [span["node"] for spans in spans_by_text for span in spans], pa.int64()
        )
        sets = pa.StructArray.from_arrays(
            [node_ids, shingle_sets(paragraph_texts).as_lists()], ["node", "shingles"]
        )
        return [to_list_array(sets, counts_to_offsets(list(map(len, spans_by_text))))]

    occurrences = join_lookup(paragraphs.drop("bands"), nodes, "node", "left_semi")
    representatives = (
        occurrences.groupBy("node")
        .agg(F.min(F.struct("key", "start", "end")).alias("at"))
        .select("node", "at.*")
    )
    spans_by_key = representatives.groupBy("key").agg(
        F.collect_list(F.struct("node", "start", "end")).alias("wanted")
    )
    schema = "found array<struct<node: long, shingles: array<long>>>"
    return map_texts(
        _join_texts(texts, spans_by_key), extract_shingle_sets, schema, "wanted"
    ).select(F.inline("found"))


def _join_texts(texts: DataFrame, df: DataFrame) -> DataFrame:
    """Join each row of ``df`` to its text on ``key``."""
    df = stored(df)
    return (
        texts.join(prepare_join_side(df.select("key")), "key", "left_semi")
        .dropDuplicates(["key"])
        .join(df, "key")
    )


def _rank() -> Column:
    return F.coalesce(F.col("key.doc_id"), F.lit(2**63 - 1))


def _find_shared_nodes(units: DataFrame) -> DataFrame:
    """Return each ``node`` that occurs under multiple document ids, with the lowest id as ``first``."""
    clusters = units.groupBy("node").agg(
        F.min(_rank()).alias("first"), F.max(_rank()).alias("last")
    )
    return stored(clusters.filter("first < last").drop("last"))


def _find_later_duplicates(units: DataFrame) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for units whose ``node`` also occurs in a document with a lower id."""
    return (
        join_lookup(units, _find_shared_nodes(units), "node")
        .filter(_rank() > F.col("first"))
        .select("key", "start", "end")
    )
