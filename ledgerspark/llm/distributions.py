"""Exact discrete distributions as Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def binomial_cdf(successes: Column, trials: Column, success_prob: float) -> Column:
    """Return the binomial probability P(X <= ``successes``). Terms are summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf, log_cdf = acc["term"], acc["total"]
        return F.struct(
            (
                log_pmf
                + F.log((trials - k) / (k + 1) * (success_prob / (1 - success_prob)))
            ).alias("term"),
            (
                F.greatest(log_pmf, log_cdf) + F.log1p(F.exp(-F.abs(log_pmf - log_cdf)))
            ).alias("total"),
        )

    initial_state = F.struct(
        (trials * math.log1p(-success_prob)).alias("term"),
        F.lit(-math.inf).alias("total"),
    )
    return F.exp(
        F.aggregate(F.sequence(F.lit(0), successes), initial_state, add_term)["total"]
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` are selected in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: add Gumbel noise derived from ``seed`` to each outcome's log probability and take the
    argmax. Outcomes further from the mean than ten standard deviations plus twenty are skipped, because 53-bit noise
    is never large enough to select them.
    """
    success_prob = successes / F.greatest(population, F.lit(1))
    max_deviation = 10 * F.sqrt(draws * success_prob * (1 - success_prob)) + 20
    lower_bound = F.greatest(
        F.lit(0),
        draws + successes - population,
        F.floor(draws * success_prob - max_deviation),
    )
    upper_bound = F.least(
        draws, successes, F.ceil(draws * success_prob + max_deviation)
    )

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        candidate = F.struct(
            (acc["weight"] - F.log(-F.log(uniform))).alias("score"), k.alias("count")
        )
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        best = F.greatest(acc["best"], candidate)
        return F.struct(
            (acc["weight"] + F.log(pmf_ratio)).alias("weight"), best.alias("best")
        )

    initial_state = F.expr(
        "struct(0D AS weight, struct(double('-inf') AS score, 0L AS count) AS best)"
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_argmax
    )["best"]["count"]


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement from categories of size ``counts``."""

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(sampled_count: Column) -> Column:
            return _urn_state(
                acc["size"] - count,
                acc["draws"] - sampled_count,
                F.array_append(acc["taken"], sampled_count),
            )

        sampled_count = sample_hypergeometric(
            acc["size"], count, acc["draws"], F.xxhash64(seed, F.size(acc["taken"]))
        )
        return F.transform(F.array(sampled_count), update_state)[0]

    initial_state = _urn_state(array_sum(counts), draws, F.array().cast("array<long>"))
    return F.aggregate(counts, initial_state, sample_category)["taken"]


def array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _urn_state(population: Column, draws: Column, sampled_counts: Column) -> Column:
    return F.struct(
        population.alias("size"),
        draws.cast("long").alias("draws"),
        sampled_counts.alias("taken"),
    )
