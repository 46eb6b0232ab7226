"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, which is broadcast. Documents are scanned within their existing
partitions, so matching does not shuffle any text.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.automaton import SuffixAutomaton
from ledgerspark.llm.corpus import document_key, pack_documents
from ledgerspark.llm.spans import remove_marked_spans, merge_spans
from ledgerspark.llm.words import (
    Words,
    make_translation_table,
    to_list_array,
    map_texts,
    concat_ranges,
)
from ledgerspark.operators.columns import union_by_name
from ledgerspark.operators.joins import join_lookup
from ledgerspark.workspace import measured

# A word is a sequence of ASCII letters, digits and non-ASCII bytes. Only A-Z is lowercased.
_NORMALISATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)
_MATCH_SCHEMA = """
    n_words long, longest_match long, item_ids array<string>,
    spans array<struct<first: long, stop: long, start: long, end: long>>"""

AUTOMATON_BYTES = 2 << 20

# Matches a batch of texts against one automaton and returns the ``_MATCH_SCHEMA`` columns.
_Matcher = Callable[[list[bytes]], tuple]


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Find each document's overlap with the items (``item_id``, ``text``) in ``benchmark``.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. Returns one row per
    document ``key`` with ``n_words``, ``n_hit`` (the number of words covered by matching windows), the ``spans`` of
    those words, the sorted ``item_ids`` of the windows, and ``longest_match`` (the length in words of the longest
    match against a single item that ends in a window).

    Each automaton indexes about ``automaton_bytes`` of item text, which limits the data collected and broadcast.
    A larger benchmark is sharded, and each shard requires another scan of the documents.

    Documents and items with null text or no words never match. Texts are not truncated. Duplicate rows count once.
    Items with a null id are matched but omitted from ``item_ids``. Other columns are ignored. An empty benchmark
    produces no matches, and empty ``documents`` produces an empty result.
    """
    return _scan_and_merge_matches(
        documents, list(_build_matchers(benchmark, window_size, automaton_bytes))
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    max_match_words: int = 50,
    max_coverage: float = 0.2,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove the overlaps reported by ``find_benchmark_overlaps`` from the documents.

    A document is dropped if it matches an item for more than ``max_match_words`` consecutive words, or if its fraction
    of matched words exceeds ``max_coverage``. Otherwise only the matched spans are removed. Rows without matches are
    unchanged, including null texts and duplicates.

    With one automaton, each row is filtered and cleaned in the task that reads it. Multiple automata run in separate
    scans to limit task memory, and their matches are joined back to the documents.
    """
    packed_df = pack_documents(documents)
    matchers = list(_build_matchers(benchmark, window_size, automaton_bytes))
    if len(matchers) == 1:
        matches_df = map_texts(
            packed_df.select("doc", "doc.text"), matchers[0], _MATCH_SCHEMA
        )
        marked_df = matches_df.withColumn("n_hit", _count_covered_words(F.col("spans")))
    else:
        marked_df = join_lookup(
            packed_df,
            measured(_scan_and_merge_matches(documents, matchers).filter("n_hit > 0")),
            "key",
            "left",
        )
    exceeds_threshold = (F.col("longest_match") > max_match_words) | (
        F.col("n_hit") > max_coverage * F.col("n_words")
    )
    retained_df = marked_df.filter(~exceeds_threshold.eqNullSafe(True))
    return (
        remove_marked_spans(retained_df) if max_coverage > 0 else retained_df
    ).select("doc.*")


def _scan_and_merge_matches(
    documents: DataFrame, matchers: Sequence[_Matcher]
) -> DataFrame:
    """Scan the documents once per matcher and aggregate the matches by ``key``."""
    texts_df = documents.select(document_key(), "text")
    matches_by_key = union_by_name(
        map_texts(texts_df, matcher, _MATCH_SCHEMA) for matcher in matchers
    ).groupBy("key")
    merged_df = matches_by_key.agg(
        F.max("n_words").alias("n_words"),
        F.max("longest_match").alias("longest_match"),
        *(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
            for name in ("item_ids", "spans")
        ),
    )
    return merged_df.withColumn("n_hit", _count_covered_words(F.col("spans")))


def _build_matchers(
    benchmark: DataFrame, window_size: int, automaton_bytes: int
) -> Iterator[_Matcher]:
    items_df = (
        benchmark.filter("text IS NOT NULL")
        .selectExpr("string(item_id)", "binary(text) AS text")
        .distinct()
    )
    num_shards = math.ceil(
        (items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / automaton_bytes
    )
    for shard in range(num_shards):
        rows = items_df.filter(
            F.pmod(F.xxhash64("*"), F.lit(num_shards)) == shard
        ).collect()
        tokenised_items = [
            (item_id, bytes(text).translate(_NORMALISATION_TABLE).split())
            for item_id, text in rows
        ]
        yield _broadcast_matcher(
            benchmark.sparkSession, SuffixAutomaton(tokenised_items, window_size)
        )


def _broadcast_matcher(spark: SparkSession, automaton: SuffixAutomaton) -> _Matcher:
    """Broadcast the pickled automaton and return a matcher that uses it.

    Each task deserialises its own copy, so reused workers do not retain automata from earlier scans.
    """
    automaton_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(automaton))
    automaton_cache = []

    def match_batch(texts: list[bytes]) -> tuple:
        if not automaton_cache:
            automaton_cache.append(cloudpickle.loads(automaton_broadcast.value))
        return _match(automaton_cache[0], texts)

    return match_batch


def _match(automaton: SuffixAutomaton, texts: list[bytes]) -> tuple:
    words = Words(texts, _NORMALISATION_TABLE)
    positions, token_stream = _stream(automaton, words)
    matches = list(automaton.matches(token_stream.tolist()))
    stops = positions[[stop - 1 for stop, _, _ in matches]] + 1

    longest_match = np.zeros(len(texts), np.int64)
    spans_by_text = defaultdict(list)
    windows_by_text = defaultdict(set)
    for text_idx, stop, (_, length, window) in zip(
        words.text_of(stops - 1).tolist(), stops.tolist(), matches
    ):
        longest_match[text_idx] = max(longest_match[text_idx], length)
        spans_by_text[text_idx].append((stop - window[1], stop))
        windows_by_text[text_idx].add(window)
    item_ids = [
        set().union(*map(automaton.items_of.get, windows_by_text[text_idx])) - {None}
        for text_idx in range(len(texts))
    ]

    first, stop = (
        np.array(
            [span for spans in spans_by_text.values() for span in merge_spans(spans)],
            np.int64,
        )
        .reshape(-1, 2)
        .T
    )
    text_offsets = words.bounds[words.text_of(first)]
    fields = [first - text_offsets, stop - text_offsets, *words.spans(first, stop)]
    spans = pa.StructArray.from_arrays(fields, ["first", "stop", "start", "end"])
    return (
        np.diff(words.bounds),
        longest_match,
        item_ids,
        to_list_array(spans, np.searchsorted(first, words.bounds)),
    )


def _stream(automaton: SuffixAutomaton, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word positions and token ids for the in-vocabulary segments long enough to contain a window.

    Other words are skipped, as they would only reset the automaton. A -1 sentinel resets it after each segment.
    """
    vocab_ids = pc.index_in(
        words.vocabulary, pa.array(list(automaton.vocabulary), pa.large_binary())
    )
    token_ids = np.append(vocab_ids.fill_null(-1).to_numpy()[words.ids], -1)
    is_boundary = np.diff(token_ids >= 0, prepend=False)
    is_boundary[words.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    is_candidate = (token_ids[boundaries[:-1]] >= 0) & (
        np.diff(boundaries) >= automaton.shortest_window
    )
    lengths_with_sentinel = np.diff(boundaries)[is_candidate] + 1
    positions = concat_ranges(boundaries[:-1][is_candidate], lengths_with_sentinel)
    token_stream = token_ids[positions]
    token_stream[np.cumsum(lengths_with_sentinel) - 1] = -1
    return positions, token_stream


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the sorted ``spans``. Spans from different automata may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reached"], span["stop"])
        word_count = acc["words"] + max_stop - F.greatest(acc["reached"], span["first"])
        return F.struct(word_count.alias("words"), max_stop.alias("reached"))

    return F.aggregate(spans, F.expr("struct(0L AS words, 0L AS reached)"), add_span)[
        "words"
    ]
