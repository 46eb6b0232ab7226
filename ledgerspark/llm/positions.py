"""Compute per-group running totals in pseudo-random order, without sorting a whole group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.joins import broadcast_if_small, join_lookup
from ledgerspark.workspace import measured

# Minimum number of slices per group, and the target number of rows per slice.
MIN_SLICES = 64
SLICE_ROWS = 50_000

# Unrelated primes larger than any count, so multiplying by one modulo the count is a bijection. These are the first
# primes after 10**18 times the square roots of 2, 3, 5, 7, 11, 13, 17 and 19.
_PRIMES = (
    1414213562373095051,
    1732050807568877293,
    2236067977499789801,
    2645751311064590657,
    3316624790355399851,
    3605551275463989301,
    4123105625617660553,
    4358898943540673633,
)
# Stride as a fraction of the index range. The golden section spreads consecutive indices most evenly.
_IDEAL_STRIDE = 0.382


def permute_index(index: Column, count: Column, shift: Column | int = 0) -> Column:
    """Permute indices in ``[0, count)`` so that adjacent indices map far apart.

    Any single prime is 1 modulo some counts, so try several and use the remainder closest to the ideal stride.
    """
    strides = (F.lit(prime) % count for prime in _PRIMES)
    candidates = (
        F.struct(
            F.abs(stride - _IDEAL_STRIDE * count).alias("miss"), stride.alias("stride")
        )
        for stride in strides
    )
    return F.pmod(
        index.cast("decimal(18,0)") * F.least(*candidates)["stride"] + shift, count
    ).cast("long")


def with_positions(
    df: DataFrame,
    group_col: str,
    length: Column,
    tie_breakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``position``, the exclusive prefix sum of ``length`` within each group, and the total ``group_length``.

    Rows are ordered by the 64-bit hash column ``draw``, then by ``tie_breakers``. The hash's leading bits partition
    each group into slices. Slice totals give each slice's offset, and a window computes the running total within it.
    ``group_col`` must not contain nulls.
    """
    max_group_rows = df.groupBy(group_col).count().agg(F.max("count")).first()[0] or 0
    n_slices = max(MIN_SLICES, math.ceil(max_group_rows / SLICE_ROWS))
    slice_id = F.shiftright(F.shiftrightunsigned("draw", 33) * n_slices, 31)

    def compute_offsets(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(group_col, "slice").agg(
            F.sum(length).alias("total"), F.count("*").alias("rows")
        )
        group_window = Window.partitionBy(group_col)
        offset = F.sum("total").over(group_window.orderBy("slice")) - F.col("total")
        return measured(
            totals.withColumns(
                {"offset": offset, "group_length": F.sum("total").over(group_window)}
            )
        )

    sliced = df.withColumn("slice", slice_id)
    offsets = compute_offsets(sliced)
    if not offsets.filter(F.col("rows") > 2 * SLICE_ROWS).isEmpty():
        sliced = _salt_hot_hashes(df).withColumn("slice", slice_id)
        offsets = compute_offsets(sliced)

    slice_window = (
        Window.partitionBy(group_col, "slice")
        .orderBy("draw", *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = sliced.join(
        broadcast_if_small(offsets.drop("rows", "total"), offsets.count()),
        [group_col, "slice"],
    )
    position = F.col("offset") + F.sum(length).over(slice_window) - length
    return with_offsets.withColumn("position", position).drop("slice", "offset")


def _salt_hot_hashes(df: DataFrame) -> DataFrame:
    """Salt heavily skewed ``draw`` hashes. The result is materialised so that all consumers see the same values."""
    hot_hashes = df.groupBy("draw").count().filter(F.col("count") > SLICE_ROWS // 2)
    salted_hash = F.xxhash64("draw", F.monotonically_increasing_id())
    draw = F.when(F.col("count").isNull(), F.col("draw")).otherwise(salted_hash)
    return measured(
        join_lookup(df, measured(hot_hashes), "draw", "left")
        .withColumn("draw", draw)
        .drop("count")
    )
