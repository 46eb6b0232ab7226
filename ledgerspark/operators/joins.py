"""Joins that stay parallel under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.columns import with_columns_no_pushdown

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 100_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the limit; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    No join hint is used because every table grows with the business: Spark broadcasts ``lookup_df`` while it is
    small enough, and beyond that adaptive query execution (AQE) splits skewed partitions. AQE won't split a join
    that shares its partitioning with an upstream or downstream aggregation, so the join keys are re-projected
    before and after the join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_cols = {key: F.col(key) for key in keys}
    return with_columns_no_pushdown(
        df.join(with_columns_no_pushdown(lookup_df, **key_cols), keys, how), **key_cols
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``lookup_df``.

    Only possible matches need an exact join. Each lookup key sets two bits in a bounded, broadcast Bloom filter. The
    false positive rate is about 10% at five million keys and rises beyond that. Rows with equal keys stay together.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(lookup_df.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_indices = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (48, 56)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), index)
        for index in bit_indices
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).drop(*bloom_filter.columns), joined.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def cross_join_axis(
    df: DataFrame, axis: DataFrame, block_rows: int = 1_000
) -> DataFrame:
    """Cross join ``df`` with ``axis``, for reports that must include combinations with no data.

    The axis is hashed into blocks so the join is spread across tasks when it is too large to broadcast.
    """
    row_count = axis.count()
    n_blocks = max(1, math.ceil(row_count / block_rows))
    axis = axis.withColumn("_block", F.pmod(F.hash(*axis.columns), F.lit(n_blocks)))
    df = df.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return df.join(broadcast_if_small(axis, row_count), "_block").drop("_block")
