"""Quality filters with risk-controlled cutoffs, implemented with native Spark expressions.

The cutoffs of all rules tighten together over a sequence of strictness levels. For each stratum and level, an exact
binomial test on labelled documents tests the null hypothesis that the false rejection rate is too high ("Learn then
Test", Angelopoulos et al., 2021). Rejections increase monotonically with the level, so fixed-sequence testing applies
within a stratum, and a Bonferroni correction is only needed across strata. Any level that passes may then be used.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import (
    WORD_PATTERN,
    document_key,
    prepare_join_side,
    exclude_documents,
)
from ledgerspark.llm.distributions import binomial_cdf
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.joins import BROADCAST_ROWS, join_lookup
from ledgerspark.workspace import measured

LEVELS = 20
# Maximum fraction of documents to score twice in order to avoid joining verdicts to the full corpus.
RESCORED_SHARE = 0.05
_WINDOW_WORDS = 5
# Rejects a document regardless of labels: fewer than 10 words, or more than 20% of words in repeated n-grams.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``measure``, an SQL expression over its statistics, exceeds the level's cutoff."""

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoffs(self) -> list[float]:
        """Return geometrically spaced cutoffs for levels 1 to ``LEVELS``. Level 0 rejects nothing."""
        return [
            self.lenient * (self.strict / self.lenient) ** (step / (LEVELS - 1))
            for step in range(LEVELS)
        ]

    def levels_passed(self) -> Column:
        return F.size(
            F.filter(
                F.lit(self.cutoffs()), lambda cutoff: F.expr(self.measure) <= cutoff
            )
        )


RULES = (
    QualityRule("symbols", "n_symbols / n_words", 2.0, 0.1),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.9, 0.3),
    QualityRule("capitals", "n_capitals / word_chars", 0.9, 0.3),
    QualityRule("long_words", "word_chars / n_words", 40.0, 10.0),
    QualityRule("short_words", "n_words / word_chars", 0.9, 0.35),
)


def compute_quality_verdicts(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return each row's ``key``, ``text_statistics``, ``base_failed``, ``level``, ``failed_rule`` and ``kept``.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 (good) or 0. If the labels are a random sample, then with the
    given ``confidence`` the rules reject at most a ``max_false_rejection`` fraction of the good documents that pass the
    base rule, in all strata simultaneously. Strata with too few labels are pooled, and the guarantee then applies to
    the pool. If there are no labels, or no level passes the test, only the base rule applies.

    Null and empty texts have no words and fail the base rule. Long texts are never truncated. A null stratum is treated
    as an empty string. Null labels are ignored, and conflicting labels resolve to good. Duplicate rows get the same
    verdict and count once during calibration. Other columns are ignored. Empty input produces empty output.
    """
    scored = measured(_score_documents(documents, stratum, rules))
    return _apply_cutoffs(
        scored,
        calibrate(_build_holdout(scored, labels), max_false_rejection, confidence),
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows that ``compute_quality_verdicts`` marks as ``kept``, with their columns unchanged.

    The cutoffs depend only on the labelled documents. If there are few, they are scored first and the corpus is then
    filtered map-side, without shuffling the text. Otherwise all documents are scored once and joined to their
    verdicts. Both strategies return the same rows.
    """
    n_labels = labels.count()
    if n_labels > BROADCAST_ROWS or n_labels > RESCORED_SHARE * documents.count():
        verdicts = compute_quality_verdicts(
            documents, labels, stratum, max_false_rejection, confidence, rules
        )
        return exclude_documents(documents, verdicts.filter("NOT kept"))
    labelled = documents.join(
        prepare_join_side(labels.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    holdout = _build_holdout(_score_documents(labelled, stratum, rules), labels)
    scored = _score_documents(documents, stratum, rules, F.struct("*").alias("doc"))
    return (
        _apply_cutoffs(scored, calibrate(holdout, max_false_rejection, confidence))
        .filter("kept")
        .select("doc.*")
    )


def _score_documents(
    documents: DataFrame,
    stratum: str,
    rules: Sequence[QualityRule],
    *extra_cols: Column,
) -> DataFrame:
    """Compute text statistics, ``base_failed`` and, for passing rows, the rule that fails first (``weakest``)."""
    stratum_col = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    statistics = text_statistics(
        documents.select(document_key(), stratum_col, *extra_cols, "text")
    )
    rule_scores = [
        F.struct(rule.levels_passed().alias("levels"), F.lit(rule.name).alias("rule"))
        for rule in rules
    ]
    weakest = F.when(~F.expr(BASE_RULE), F.array_min(F.array(*rule_scores)))
    return with_columns_no_pushdown(
        statistics, base_failed=F.expr(BASE_RULE), weakest=weakest
    )


def _build_holdout(scored: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    base_passed = (
        scored.filter("NOT base_failed")
        .select("key.doc_id", "key", "stratum", "weakest.levels")
        .distinct()
    )
    return join_lookup(base_passed, valid_labels, "doc_id")


def _apply_cutoffs(scored: DataFrame, levels: DataFrame) -> DataFrame:
    with_level = join_lookup(
        scored, prepare_join_side(levels.select("stratum", "level")), "stratum", "left"
    ).fillna({"level": 0})
    failed_rule = F.when(
        F.col("weakest.levels") < F.col("level"), F.col("weakest.rule")
    )
    verdict_cols = {
        "failed_rule": failed_rule,
        "kept": ~F.col("base_failed") & failed_rule.isNull(),
    }
    return with_level.withColumns(verdict_cols).drop("weakest")


def calibrate(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Return the selected ``level`` and its test statistics for each ``stratum`` where some level passes the test.

    ``holdout`` has one row per labelled document: its ``stratum``, whether it is ``good``, and how many ``levels`` it
    passes. The valid level with the fewest misclassifications is selected, with ties going to the strictest.
    """
    counts = measured(holdout.groupBy("stratum", "good", "levels").count())
    strata = counts.groupBy("stratum").agg(_count_where("good").alias("n_good"))
    min_good_labels = math.log((1 - confidence) / max(strata.count(), 1)) / math.log1p(
        -max_false_rejection
    )
    pool_name = F.when(F.col("n_good") >= min_good_labels, F.col("stratum")).alias(
        "name"
    )
    pools = measured(strata.select("stratum", F.struct(pool_name).alias("pool")))
    corrected_alpha = (1 - confidence) / max(pools.select("pool").distinct().count(), 1)

    level_counts = counts.join(pools, "stratum").withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))
    )
    outcomes = level_counts.groupBy("pool", "level").agg(
        _count_where("good").alias("n_good"),
        _count_where("good AND levels < level").alias("good_rejected"),
        _count_where("NOT good AND levels >= level").alias("bad_kept"),
    )
    # Skip the binomial CDF for levels at or above the rejection limit, since their p-value is at least 0.5.
    is_below_limit = F.col("good_rejected") < max_false_rejection * F.col("n_good")
    p_value = F.when(
        is_below_limit,
        binomial_cdf(F.col("good_rejected"), F.col("n_good"), max_false_rejection),
    )
    valid_levels = with_columns_no_pushdown(outcomes, p_value=p_value).filter(
        F.col("p_value") <= corrected_alpha
    )
    stats = F.struct("level", "n_good", "good_rejected", "bad_kept", "p_value")
    best = valid_levels.groupBy("pool").agg(
        F.min_by(stats, F.expr("(good_rejected + bad_kept, -level)")).alias("best")
    )
    return pools.join(best, "pool").select(
        "stratum", F.col("pool.name").isNull().alias("pooled"), "best.*"
    )


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with statistics computed over the full text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with at
    least one word), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by a 5-gram
    that occurs more than once).
    """
    other_cols = [name for name in df.columns if name != "text"]
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    # Literal replace and split is several times faster than extracting words with a regex.
    normalized = functools.reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    steps = {
        "words": F.array_remove(F.split(normalized, " "), ""),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        **_repeated_window_steps(words, _WINDOW_WORDS),
    }
    # Each step is referenced several times downstream, so Catalyst computes it once instead of inlining it.
    for name, expr in steps.items():
        df = df.withColumn(name, expr)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("windows"), _WINDOW_WORDS),
    }
    return df.select(
        *other_cols, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _repeated_window_steps(words: Column, width: int) -> dict[str, Column]:
    """Return the column expressions that build ``windows``, a sorted array of potentially repeated n-grams.

    Each entry holds the n-gram's text (``run``) and position (``place``). Hashes of neighbouring n-grams are combined
    until they span ``width`` words. In most texts these hashes are all distinct. Otherwise they are packed into longs
    (hash in the high bits, position in the low bits) and sorted, and only colliding n-grams are built as strings.
    """
    steps = {}
    hashes = words
    ngram_size = 1
    sorted_hashes = F.col("marks")
    while ngram_size < width:
        shift = min(ngram_size, width - ngram_size)
        count = F.greatest(F.size(hashes) - shift, F.lit(0))
        ngram_size = ngram_size + shift
        slices = F.slice(hashes, 1, count), F.slice(hashes, 1 + shift, count)
        steps[f"hashes_{ngram_size}"] = F.zip_with(
            *slices, lambda left, right: F.hash(left, right)
        )
        hashes = F.col(f"hashes_{ngram_size}")

    def has_duplicate_hash(packed: Column, index: Column) -> Column:
        prev_xor, next_xor = (
            packed.bitwiseXOR(F.get(sorted_hashes, index + offset))
            for offset in (-1, 1)
        )
        return (F.shiftright(prev_xor, 32) == 0) | (F.shiftright(next_xor, 32) == 0)

    def build_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = F.concat_ws(" ", *(words[position + offset] for offset in range(width)))
        return F.struct(ngram.alias("run"), position.alias("place"))

    packed_hashes = F.transform(
        hashes,
        lambda value, position: F.shiftleft(value.cast("long"), 32).bitwiseOR(position),
    )
    return steps | {
        "marks": F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            F.sort_array(packed_hashes),
        ),
        "windows": F.sort_array(
            F.transform(F.filter(sorted_hashes, has_duplicate_hash), build_ngram)
        ),
    }


def _count_words_in_repeats(windows: Column, width: int) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return (window["run"] == F.get(windows, index - 1)["run"]) | (
            window["run"] == F.get(windows, index + 1)["run"]
        )

    def add_covered_words(acc: Column, position: Column) -> Column:
        n_words = acc["words"] + F.least(
            position + width - acc["reached"], F.lit(width)
        )
        return F.struct(n_words.alias("words"), (position + width).alias("reached"))

    positions = F.sort_array(F.filter(windows, is_duplicate)["place"])
    return F.coalesce(
        F.aggregate(
            positions, F.expr("struct(0 AS words, 0 AS reached)"), add_covered_words
        )["words"],
        F.lit(0),
    )


def _count_where(condition: str) -> Column:
    return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))
