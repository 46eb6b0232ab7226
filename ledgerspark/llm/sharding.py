"""Sharding by jump consistent hashing (Lamping and Veach, 2014), implemented with native Spark expressions.

A key's shard depends only on the key and the number of shards, so no lookup table is needed. Adding a shard moves only
the rows assigned to the new shard, which receives an equal share of the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.positions import permute_index, with_positions

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 0xFFFFFFFF
# A key jumps about ln(n_shards) times. The probability of reaching this limit is below 1e-50 for any shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``n_shards - 1``, matching the published algorithm."""
    if not 0 < n_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit number")

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        next_shard = F.floor(
            (state["next"] + 1) * (float(2**31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state["next"] < n_shards, _jump_state(high, low, state["next"], next_shard)
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = _jump_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK), zero, zero
    )
    return F.aggregate(
        F.array_repeat(zero, min(n_shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Map a key of any type to a shard. Keys are hashed as strings, so widening an id column's type moves no rows."""
    return jump_hash(F.xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index per shard in deterministic pseudo-random order.

    Rows with the same key, including null, go to the same shard but are spread out within it, so that copies of a
    document are not read consecutively. The ``ties`` columns break ties between such rows, unless tens of thousands
    share a key. Other columns pass through unchanged, but existing ``shard`` and ``slot`` columns are overwritten.
    Empty input produces empty output.
    """
    keyed = df.select(
        F.struct("*").alias("row"),
        shard_for_key(F.col(key), n_shards).alias("shard"),
        F.xxhash64(F.lit("slot"), F.col(key).cast("string")).alias("draw"),
    )
    indexed = with_positions(
        keyed, "shard", F.lit(1), [F.col("row")[name] for name in ties]
    )
    slot = permute_index(F.col("position"), F.col("group_length"))
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return indexed.select(row.alias("row")).select("row.*")


def write_shards(
    sharded: DataFrame, output_path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by ``shard=<n>/part=<m>`` and sorted by slot."""
    partitioned = sharded.withColumn(
        "part", F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_path)


def _jump_state(high: Column, low: Column, shard: Column, next_shard: Column) -> Column:
    return F.struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        next_shard.alias("next"),
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``value * _LCG_MULTIPLIER + 1`` modulo 2**64 on 32-bit halves, because ANSI mode raises on overflow.

    The multiplier's low half is represented as a negative number, which keeps every product within 63 bits.
    """
    mult_high = (_LCG_MULTIPLIER >> 32) + 1
    mult_low = _LCG_MULTIPLIER - (mult_high << 32)
    new_low = low * mult_low + 1
    new_high = (
        F.shiftright(new_low, 32)
        + (high * mult_low).bitwiseAND(_LOW_32_BITS_MASK)
        + (low * mult_high).bitwiseAND(_LOW_32_BITS_MASK)
    )
    return new_high.bitwiseAND(_LOW_32_BITS_MASK), new_low.bitwiseAND(_LOW_32_BITS_MASK)
