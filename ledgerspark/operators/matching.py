"""Prefix, suffix and substring matching as equi-joins.

Pairwise comparison scales with the product of the two table sizes. These operators instead enumerate the
substrings that could match and join on equality, so they scale with the sum of the table sizes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.ranking import keep_first_per_key


def match_longest_prefix(
    df: DataFrame, row_key: str, text_col: str, prefixes: DataFrame
) -> DataFrame:
    """Left join each row to the longest ``prefix`` that ``text_col`` starts with. Unmatched rows get nulls.

    ``prefixes`` has one row per ``prefix``, and every prefix ends in an underscore.
    """
    parts = F.split(text_col, "_")
    candidate_prefixes = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda _, index: F.concat(
            F.call_function("substring_index", text_col, F.lit("_"), index + 1),
            F.lit("_"),
        ),
    )
    exploded = df.withColumn("prefix", F.explode_outer(candidate_prefixes))
    matched = join_lookup(
        exploded, prefixes.withColumn("_length", F.length("prefix")), "prefix", "left"
    )
    return keep_first_per_key(matched, [row_key], [F.desc("_length")]).drop(
        "prefix", "_length"
    )


def match_substrings(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each distinct ``term``, find the best candidate whose ``text`` contains it.

    Candidates have a ``text`` and a ``rank``. Exact matches take priority, then the lowest rank. Returns ``term``,
    ``exact`` and ``rank`` for matched terms only.
    """
    substrings = (
        _expand_by_length(_best_ranks(candidates), "text", terms, "term")
        .withColumn(
            "_start", F.expr("explode(sequence(1, length(text) - _length + 1))")
        )
        .selectExpr(
            "substring(text, _start, _length) AS term",
            "_length = length(text) AS exact",
            "rank",
        )
    )
    return _best_matches(join_lookup(substrings, terms, "term", "left_semi"))


def match_suffixes(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each distinct ``term``, find the best candidate whose ``text`` ends with it or is a suffix of it.

    See :func:`match_substrings` for the ranking rules and the input and output columns.
    """
    texts = _best_ranks(candidates)
    text_suffixes = _expand_by_length(texts, "text", terms, "term").selectExpr(
        "right(text, _length) AS term", "text", "rank"
    )
    term_suffixes = _expand_by_length(terms, "term", texts, "text").selectExpr(
        "right(term, _length) AS text", "term"
    )
    pairs = join_lookup(text_suffixes, terms, "term", "left_semi").unionByName(
        join_lookup(term_suffixes, texts, "text")
    )
    return _best_matches(pairs.selectExpr("term", "term = text AS exact", "rank"))


def _expand_by_length(
    df: DataFrame, text_col: str, other_df: DataFrame, other_col: str
) -> DataFrame:
    """Explode each row by the distinct string lengths (``_length``) in ``other_col``, up to the length of ``text_col``."""
    # The set stays small: there are at most sqrt(2 * total text length) distinct lengths.
    lengths = other_df.agg(F.collect_set(F.length(other_col))).scalar()
    return df.withColumn("_length", F.explode(lengths)).filter(
        F.col("_length") <= F.length(text_col)
    )


def _best_ranks(candidates: DataFrame) -> DataFrame:
    return (
        candidates.filter("text <> ''").groupBy("text").agg(F.min("rank").alias("rank"))
    )


def _best_matches(pairs: DataFrame) -> DataFrame:
    best_exact = F.min(F.when(F.col("exact"), F.col("rank")))
    return pairs.groupBy("term").agg(
        best_exact.isNotNull().alias("exact"),
        F.coalesce(best_exact, F.min("rank")).alias("rank"),
    )
