"""Extract the main text of web pages, using suffix arrays to detect each host's boilerplate.

Page blocks are concatenated into one token stream. Its suffix array identifies long n-grams shared by distinct pages,
and blocks covered by those n-grams are removed as the host's template. Remaining blocks are kept unless their markup
indicates boilerplate. Repetition alone is not enough: user comments are unique, and a single-page host has no other
pages to compare against.

Large hosts are partitioned into *cohorts* of bounded size so that no task has to load all of their pages. Cohorts only
distribute the work: n-gram counts and slot totals are aggregated by host, and blocks are classified on those totals.
The n-gram hashes are larger than the pages, so they are aggregated in several passes, freeing disk space after each.
"""

import zlib
from contextvars import copy_context
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.addresses import extract_host
from ledgerspark.llm.corpus import prepare_join_side, stored
from ledgerspark.llm.html_blocks import DECLARED, FURNITURE, parse_blocks
from ledgerspark.llm.shingles import mix_bits
from ledgerspark.llm.suffix_array import count_pages_per_ngram
from ledgerspark.llm.words import (
    Words,
    counts_to_offsets,
    to_list_array,
    map_texts,
    concat_ranges,
)
from ledgerspark.operators.columns import union_by_name
from ledgerspark.operators.joins import join_lookup
from ledgerspark.workspace import own_scratch

# Each aggregation task handles roughly this many cohorts' worth of n-grams.
COHORTS_PER_BUCKET = 4

# N-grams are aggregated in at most COUNTING_PASSES equal-sized passes, planned over HOST_GROUPS hash groups of hosts.
COUNTING_PASSES = 5
HOST_GROUPS = 1024

_COHORT_KEYS = ["host", "cohort", "piece"]
_COHORT_KEY_SCHEMA = "host string, cohort long, piece long"
_PAGE_ORDER = [("draw", "ascending"), ("content", "ascending")]
_NGRAM_COUNTS_SCHEMA = "runs array<long>, pages array<long>"
_SLOT_TOTALS = ["chars", "repeated_chars", "article_repeated_chars"]
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying repeated text as boilerplate.

    A block is *repeated* if n-grams of ``run_tokens`` tokens that occur on at least ``pages`` pages cover at least a
    ``coverage`` fraction of it. It is boilerplate if those n-grams occur on a ``host_share`` fraction of the host's
    pages, or if a ``slot_share`` fraction of the text in its slot is repeated (e.g. rotating notices). A passage
    quoted by a few articles meets neither condition.
    """

    run_tokens: int = 8
    coverage: float = 0.7
    pages: int = 3
    host_share: float = 0.6
    slot_share: float = 0.7


# Use stricter thresholds for blocks that the markup declares as main content.
DEFAULT_ARTICLE_RULE = TemplateRule(pages=8, host_share=0.8, slot_share=0.95)


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    article_rule: TemplateRule = DEFAULT_ARTICLE_RULE,
    cohort_pages: int = 128,
    cohort_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` extracted from ``html``, and ``template_chars`` removed.

    Blocks are joined with newlines in document order. Null HTML and boilerplate-only pages produce empty text. Pages
    are not truncated, and malformed markup is parsed on a best-effort basis. Pages without a host are grouped as one
    host. Duplicate rows and duplicate pages count once, so duplication does not turn content into boilerplate. Other
    columns are ignored, and empty input produces an empty result. Duplicate pages, and matching n-grams across
    cohorts, are identified by 64-bit hashes. Cohort sizes affect partitioning only, not the result.
    """
    if rule.run_tokens != article_rule.run_tokens:
        raise ValueError("both rules must use the same run length")

    def run_counting_pass(hash_ranges: dict[int, tuple[float, float]]) -> DataFrame:
        def count_ngrams(cohort: pa.Table) -> pa.Table:
            start, stop = hash_ranges[cohort["group"][0].as_py()]
            ngrams, counts = _Cohort(cohort, rule, article_rule).run_counts()
            scaled_hashes = (ngrams >> 32) / 2**32 + 0.5
            ngrams, counts = (
                values[(start <= scaled_hashes) & (scaled_hashes < stop)]
                for values in (ngrams, counts)
            )
            buckets = ngrams % -(-cohort["cohorts"][0].as_py() // COHORTS_PER_BUCKET)
            first_indices, list_columns = _group_ngram_counts(buckets, ngrams, counts)
            return _with_cohort_keys(
                cohort, {"bucket": buckets[first_indices], **list_columns}
            )

        cohorts = large_host_pages_df.filter(F.col("group").isin(*hash_ranges)).groupBy(
            *_COHORT_KEYS
        )
        counts_df = cohorts.applyInArrow(
            count_ngrams, f"{_COHORT_KEY_SCHEMA}, bucket long, {_NGRAM_COUNTS_SCHEMA}"
        )
        return stored(_host_runs(counts_df, min(rule.pages, article_rule.pages)))

    def compute_cohort_stats(cohort: pa.Table, host_ngrams: pa.Table) -> pa.Table:
        blocks = _Cohort(cohort.sort_by(_PAGE_ORDER), rule, article_rule)
        evidence = blocks.evidence(
            blocks.sharing_from(host_ngrams), cohort["host_pages"][0].as_py()
        )
        stats = (
            blocks.slot_totals(evidence),
            {"evidence": pa.array([np.packbits(evidence).tobytes()], pa.binary())},
        )
        return pa.concat_tables(
            [_with_cohort_keys(cohort, columns) for columns in stats],
            promote_options="default",
        )

    def materialise_stats_batch(runs: DataFrame, batch_idx: int) -> DataFrame:
        in_batch = F.pmod(F.xxhash64(*_COHORT_KEYS), F.lit(2)) == batch_idx
        cohorts, host_ngrams = (
            df.filter(in_batch).groupBy(*_COHORT_KEYS)
            for df in (large_host_pages_df, runs)
        )
        slot_columns = ", ".join(f"{name} long" for name in ("slot", *_SLOT_TOTALS))
        schema = f"{_COHORT_KEY_SCHEMA}, {slot_columns}, evidence binary"
        return stored(
            cohorts.cogroup(host_ngrams).applyInArrow(compute_cohort_stats, schema)
        )

    def extract_cohort_text(cohort: pa.Table, host_stats: pa.Table) -> pa.Table:
        cohort = cohort.sort_by(_PAGE_ORDER)
        blocks = _Cohort(cohort, rule, article_rule)
        if cohort["cohorts"][0].is_valid:
            packed_evidence = np.frombuffer(
                host_stats["evidence"].drop_null()[0].as_py(), np.uint8
            )
            evidence = (
                np.unpackbits(packed_evidence)[: 4 * len(blocks.roles)]
                .astype(bool)
                .reshape(2, 2, len(blocks.roles))
            )
            slots = host_stats.filter(pc.is_valid(host_stats["slot"])).sort_by("slot")
            totals = {name: slots[name].to_numpy() for name in _SLOT_TOTALS}
        else:
            evidence = blocks.evidence(
                blocks.own_sharing(), len(cohort["content"].unique())
            )
            totals = blocks.slot_totals(evidence)
        is_template = blocks.template(evidence, totals)
        texts = blocks.joined(~is_template & (blocks.roles != FURNITURE))
        result = cohort.select(["page_id", "url"]).append_column("text", texts)
        return result.append_column(
            "template_chars", pa.array(blocks.chars_per_page(is_template))
        )

    with_host_df = pages.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        F.col("html").alias("text"),
    )
    with_size_df = with_host_df.withColumns(
        {"draw": F.xxhash64("page_id", "url", "text"), "bytes": F.octet_length("text")}
    )
    parsed_schema = "text binary, text_bytes long, slots array<int>, roles array<tinyint>, content long"
    cohorts_df = _assign_cohorts(
        stored(map_texts(with_size_df, _parse_pages, parsed_schema)),
        cohort_pages,
        cohort_bytes,
    )

    # Single-cohort hosts skip the aggregation because all their counts are already in one task.
    host_group = F.pmod(F.xxhash64("host"), F.lit(HOST_GROUPS))
    large_host_pages_df = (
        cohorts_df.filter("cohorts > 1")
        .drop("page_id", "url")
        .withColumn("group", host_group)
    )
    group_sizes = dict(
        large_host_pages_df.groupBy("group")
        .agg(F.sum(F.col("text_bytes") + 1))
        .collect()
    )
    # The n-grams are deleted once reduced to a few bits per block. Store those in the outer context to survive cleanup.
    outer_context = copy_context()
    with own_scratch(pages.sparkSession):
        ngrams_df = union_by_name(
            map(run_counting_pass, _plan_passes(group_sizes, cohort_bytes))
        )
        stats_df = union_by_name(
            outer_context.run(materialise_stats_batch, ngrams_df, batch_idx)
            for batch_idx in range(2)
        )
    slots_df = stats_df.filter("slot IS NOT NULL")
    slot_totals_df = slots_df.groupBy("host", "slot").agg(
        *(F.sum(name).alias(name) for name in _SLOT_TOTALS)
    )
    host_stats_df = union_by_name(
        [
            stats_df.filter("slot IS NULL"),
            join_lookup(
                slots_df.select(*_COHORT_KEYS, "slot"), slot_totals_df, ["host", "slot"]
            ),
        ]
    )

    schema = (
        with_host_df.select("page_id", "url")
        .schema.add("text", "string")
        .add("template_chars", "long")
    )
    return (
        cohorts_df.groupBy(*_COHORT_KEYS)
        .cogroup(host_stats_df.groupBy(*_COHORT_KEYS))
        .applyInArrow(extract_cohort_text, schema)
    )


def _parse_pages(pages: list[bytes]) -> tuple[list, list, list, list, list]:
    """Parse each page into blocks. Text is compressed with zlib, which has a better ratio than shuffle compression."""
    parsed = [parse_blocks(page.decode(errors="replace")) for page in pages]
    contents = (
        "\n".join(block.text for block in blocks if block.role != FURNITURE)
        for blocks in parsed
    )
    texts = ["\n".join(block.text for block in blocks).encode() for blocks in parsed]
    return (
        [zlib.compress(text) for text in texts],
        [len(text) for text in texts],
        [[block.slot for block in blocks] for blocks in parsed],
        [[block.role for block in blocks] for blocks in parsed],
        [xxhash.xxh3_64_intdigest(content.encode()) - 2**63 for content in contents],
    )


def _assign_cohorts(
    parsed_df: DataFrame, cohort_pages: int, cohort_bytes: int
) -> DataFrame:
    """Add ``cohort`` and ``piece`` to each page, plus the ``cohorts`` and distinct ``host_pages`` counts of large hosts.

    Duplicate pages go to the same cohort, so distinct page counts can be summed across cohorts. A set of duplicates
    too large for one task gets its own cohort, which is salted into several pieces.
    """
    num_partitions = F.ceil(
        F.greatest(F.col("rows") / cohort_pages, F.col("bytes") / cohort_bytes)
    )
    content_sizes_df = stored(
        parsed_df.groupBy("host", "content").agg(
            F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
        )
    )
    host_sizes_df = content_sizes_df.groupBy("host").agg(
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("host_pages"),
    )
    large_hosts_df = prepare_join_side(
        host_sizes_df.select(
            "host", "host_pages", num_partitions.alias("cohorts")
        ).filter("cohorts > 1")
    )
    skewed_content_df = prepare_join_side(
        content_sizes_df.select(
            "host", "content", num_partitions.alias("pieces")
        ).filter("pieces > 1")
    )
    default_cohort = F.pmod("content", F.coalesce("cohorts", F.lit(1)))
    partition_columns = {
        "cohort": F.when(F.isnull("pieces"), default_cohort).otherwise(
            F.col("content")
        ),
        "piece": F.pmod("draw", F.coalesce("pieces", F.lit(1))),
    }
    joined_df = parsed_df.join(large_hosts_df, "host", "left").join(
        skewed_content_df, ["host", "content"], "left"
    )
    return joined_df.withColumns(partition_columns).drop("bytes", "pieces")


def _plan_passes(
    group_sizes: dict[int, int], target_pass_bytes: int
) -> list[dict[int, tuple[float, float]]]:
    """Split host groups into equal-sized passes, each mapping its groups to an n-gram hash range scaled to [0, 1).

    A group is read more than once only if it spans a pass boundary.
    """
    groups = sorted(group_sizes, key=group_sizes.get, reverse=True)
    offsets = counts_to_offsets([group_sizes[group] for group in groups])
    pass_boundaries = np.linspace(
        0, offsets[-1], min(COUNTING_PASSES, 1 + offsets[-1] // target_pass_bytes) + 1
    )
    processed_fractions = np.clip(
        (pass_boundaries[:, None] - offsets[:-1]) / np.diff(offsets), 0, 1
    ).tolist()
    return [
        {
            group: (start, stop)
            for group, start, stop in zip(groups, starts, stops)
            if start < stop
        }
        for starts, stops in pairwise(processed_fractions)
    ]


def _host_runs(counted: DataFrame, least_pages: int) -> DataFrame:
    """Aggregate n-gram counts by host, keeping n-grams that occur on at least ``least_pages`` pages.

    Returns each cohort piece's n-gram hashes (``runs``) with their host-level page counts (``pages``).
    """

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        ngrams, counts = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("runs", "pages")
        )
        source_rows = np.repeat(
            np.arange(len(bucket)), pc.list_value_length(bucket["runs"]).to_numpy()
        )
        ngram_ids = np.unique(ngrams, return_inverse=True)[1]
        is_candidate = np.bincount(ngram_ids, counts)[ngram_ids] >= least_pages
        ngrams, counts, source_rows, ngram_ids = (
            values[is_candidate] for values in (ngrams, counts, source_rows, ngram_ids)
        )
        cohort_ids = np.unique(bucket["cohort"].to_numpy(), return_inverse=True)[1][
            source_rows
        ]
        # Deduplicate by (n-gram, cohort): a cohort's pieces hold duplicates of one page, which must count once.
        unique_indices = np.unique(
            ngram_ids * len(bucket) + cohort_ids, return_index=True
        )[1]
        totals = np.bincount(ngram_ids[unique_indices], counts[unique_indices]).astype(
            np.int64
        )[ngram_ids]
        is_repeated = totals >= least_pages
        source_rows = source_rows[is_repeated]
        first_indices, list_columns = _group_ngram_counts(
            source_rows, ngrams[is_repeated], totals[is_repeated]
        )
        return pa.table(
            {
                name: bucket[name].take(source_rows[first_indices])
                for name in _COHORT_KEYS
            }
            | list_columns
        )

    return counted.groupBy("host", "bucket").applyInArrow(
        aggregate_bucket, f"{_COHORT_KEY_SCHEMA}, {_NGRAM_COUNTS_SCHEMA}"
    )


def _group_ngram_counts(
    group_ids: np.ndarray, runs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Group by ``group_ids`` and return each group's first index, plus list columns of its n-grams and counts."""
    order = np.argsort(group_ids, kind="stable")
    offsets = np.flatnonzero(np.diff(group_ids[order], prepend=-1, append=-2))
    return order[offsets[:-1]], {
        "runs": to_list_array(runs[order], offsets),
        "pages": to_list_array(counts[order], offsets),
    }


def _with_cohort_keys(
    cohort: pa.Table, columns: dict[str, np.ndarray | pa.Array]
) -> pa.Table:
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.repeat(cohort[name][0], num_rows) for name in _COHORT_KEYS} | columns
    )


class _Cohort:
    """The blocks from a subset of one host's pages, represented as a single token stream.

    A document frequency array (``doc_freqs``) holds, for each token, the number of pages containing the n-gram that
    starts at that token. N-grams never cross page boundaries.
    """

    def __init__(self, pages: pa.Table, rule: TemplateRule, article_rule: TemplateRule):
        contents = map(zlib.decompress, pages["text"].to_pylist())
        texts = [line for page in contents if page for line in page.split(b"\n")]
        self._texts = pa.array(texts, pa.string())
        self._chars = pc.utf8_length(self._texts).to_numpy()
        self._page_bounds = counts_to_offsets(
            pc.list_value_length(pages["slots"]).to_numpy()
        )
        self._pages = np.repeat(np.arange(len(pages)), np.diff(self._page_bounds))
        self._slot_keys, self._slots = np.unique(
            pc.list_flatten(pages["slots"]).to_numpy(), return_inverse=True
        )
        self.roles = pc.list_flatten(pages["roles"]).to_numpy()
        self._contents = np.unique(pages["content"].to_numpy(), return_inverse=True)[1]
        self._rule = rule
        self._article_rule = article_rule
        self._run_tokens = rule.run_tokens

        # Prefix each block with its slot token, repeated as needed to pad short blocks to a full n-gram.
        self._words = Words(texts)
        word_counts = np.diff(self._words.bounds)
        self._lengths = np.maximum(word_counts + 1, self._run_tokens)
        self._bounds = counts_to_offsets(self._lengths)
        self._word_starts = self._bounds[1:] - word_counts
        self._page_edges = page_offsets = self._bounds[self._page_bounds]
        self._run_starts = concat_ranges(
            page_offsets[:-1],
            np.maximum(np.diff(page_offsets) - self._run_tokens + 1, 0),
        )

    def own_sharing(self) -> np.ndarray:
        """Compute document frequencies within this cohort only. Token 0 terminates each page in the suffix array."""
        tokens = 1 + self._stream(
            len(self._words.vocabulary) + self._slots, self._words.ids
        )
        terminated = np.insert(tokens, self._page_edges[1:], 0)
        content_ids = np.repeat(self._contents, np.diff(self._page_edges) + 1)
        return self._at_run_starts(
            count_pages_per_ngram(terminated, content_ids, self._run_tokens)[
                terminated > 0
            ][self._run_starts]
        )

    def run_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and page count of every distinct n-gram in this cohort, with no frequency threshold."""
        ngrams, first_indices = np.unique(self._run_hashes(), return_index=True)
        return ngrams, self.own_sharing()[self._run_starts[first_indices]]

    def sharing_from(self, ngram_counts: pa.Table) -> np.ndarray:
        """Look up document frequencies in the ``runs`` and ``pages`` list columns. Missing n-grams default to 0."""
        ngrams, counts = (
            pc.list_flatten(ngram_counts[name]).combine_chunks()
            for name in ("runs", "pages")
        )
        return self._at_run_starts(
            counts.take(pc.index_in(self._run_hashes(), ngrams)).fill_null(0).to_numpy()
        )

    def evidence(self, doc_freqs: np.ndarray, host_pages: int) -> np.ndarray:
        """Return masks of repeated and host-wide blocks, first for the base rule and then for the article rule."""

        def evaluate_rule(rule: TemplateRule) -> list[np.ndarray]:
            page_thresholds = (
                rule.pages,
                max(rule.pages, rule.host_share * host_pages),
            )
            return [
                self._covered(doc_freqs, threshold) >= rule.coverage
                for threshold in page_thresholds
            ]

        return np.array([evaluate_rule(self._rule), evaluate_rule(self._article_rule)])

    def slot_totals(self, evidence: np.ndarray) -> dict[str, np.ndarray]:
        """Sum characters by ``slot``, in ascending slot order, for all blocks and for each rule's repeated blocks."""
        sums = (
            np.bincount(self._slots, self._chars * mask).astype(np.int64)
            for mask in (True, *evidence[:, 0])
        )
        return {
            "slot": self._slot_keys.astype(np.int64),
            **dict(zip(_SLOT_TOTALS, sums)),
        }

    def template(
        self, evidence: np.ndarray, totals: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Return a mask of template blocks. An article that would lose most of its text is kept as a near-duplicate."""

        def detect_boilerplate(
            rule: TemplateRule, rule_evidence: np.ndarray, repeated_chars: np.ndarray
        ) -> np.ndarray:
            is_repeated, is_host_wide = rule_evidence
            repeated_fraction = repeated_chars / totals["chars"]
            return is_host_wide | (
                is_repeated & (repeated_fraction[self._slots] >= rule.slot_share)
            )

        is_main_content = self.roles == DECLARED
        is_article_template = is_main_content & detect_boilerplate(
            self._article_rule, evidence[1], totals["article_repeated_chars"]
        )
        max_removed_chars = self._article_rule.coverage * self.chars_per_page(
            is_main_content
        )
        is_near_duplicate = self.chars_per_page(is_article_template) > max_removed_chars
        is_template = detect_boilerplate(
            self._rule, evidence[0], totals["repeated_chars"]
        )
        return np.where(
            is_main_content,
            is_article_template & ~is_near_duplicate[self._pages],
            is_template,
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each page's blocks selected by ``mask`` with newlines."""
        return pc.binary_join(
            to_list_array(
                self._texts.filter(mask), counts_to_offsets(mask)[self._page_bounds]
            ),
            "\n",
        )

    def chars_per_page(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(self._chars * mask)[self._page_bounds])

    def _stream(self, slot_tokens: np.ndarray, word_tokens: np.ndarray) -> np.ndarray:
        tokens = np.repeat(slot_tokens, self._lengths)
        tokens[concat_ranges(self._word_starts, np.diff(self._words.bounds))] = (
            word_tokens
        )
        return tokens

    def _run_hashes(self) -> np.ndarray:
        """Hash the n-gram at each start position. Hashes are consistent across cohorts."""
        tokens = self._stream(
            mix_bits(self._slot_keys.astype(np.uint64) + 1)[self._slots],
            self._words.hashes(),
        )
        hashes = np.zeros(max(len(tokens) - self._run_tokens + 1, 0), np.uint64)
        for offset in range(self._run_tokens):
            hashes = (
                hashes * _NGRAM_HASH_MULTIPLIER + tokens[offset : offset + len(hashes)]
            )
        return mix_bits(hashes[self._run_starts]).view(np.int64)

    def _at_run_starts(self, counts: np.ndarray) -> np.ndarray:
        doc_freqs = np.zeros(self._bounds[-1], np.int64)
        doc_freqs[self._run_starts] = counts
        return doc_freqs

    def _covered(self, doc_freqs: np.ndarray, least_pages: float) -> np.ndarray:
        """Return the fraction of each block's words covered by n-grams found on at least ``least_pages`` pages."""
        num_started = np.cumsum(doc_freqs >= least_pages)
        num_ended = np.concatenate([np.zeros(self._run_tokens, np.int64), num_started])[
            : len(num_started)
        ]
        covered_cumsum = counts_to_offsets(num_started > num_ended)
        return (
            covered_cumsum[self._bounds[1:]] - covered_cumsum[self._word_starts]
        ) / (self._bounds[1:] - self._word_starts)
