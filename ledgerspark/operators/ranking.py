"""Deduplication, row numbering and pagination that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.joins import broadcast_if_small, join_lookup
from ledgerspark.workspace import checkpoint_frame, measured

Order = Sequence[Column | str]

# Groups with more rows than this are numbered across multiple tasks instead of with a window function.
LARGE_GROUP = 10_000

# Spark pads part file numbers to five digits, so file name order matches row order only up to this many partitions.
MOST_SLICES = 100_000


def keep_first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Order
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``. Null keys form one group.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most one row per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def add_global_row_number(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add a 1-based global row number.

    Rows are range-partitioned, and only one summary row per partition is collected to compute its offset.
    """
    sorted_df = _range_sort(df, order_by)
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_tick"), F.count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - first_row_id
        preceding_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"_tick + array({offsets_sql})[_slice]")
    ).drop("_slice", "_tick")


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str = "position",
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_by``, and the ``group_size``. Null keys compare equal.

    Groups are counted first: small ones use a window function, and large ones are spread across tasks.
    Pass ``group_sizes`` to reuse a precomputed ``count`` per key.
    """
    keyed_df = df.withColumn("_group", F.struct(*keys))
    group_sizes = df.groupBy(*keys).count() if group_sizes is None else group_sizes
    hot_keys = checkpoint_frame(
        group_sizes.filter(F.col("count") > LARGE_GROUP).select(
            F.struct(*keys).alias("_group")
        )
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return _number_by_window(df, keys, order_by, output_col)
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    small_groups = _number_by_window(
        keyed_df.join(hot_keys, "_group", "left_anti"), keys, order_by, output_col
    )
    large_groups = _number_by_partition_offsets(
        keyed_df.join(hot_keys, "_group", "left_semi"), order_by, output_col
    )
    return small_groups.unionByName(large_groups).drop("_group")


def paginate_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order, page: int, page_size: int
) -> DataFrame:
    """Return one page of rows per key, with ``position`` and ``group_size`` columns. Keys must not be null."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    page_end = page * page_size
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if page_end <= group_limit_threshold:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        top_rows = df.withColumn("position", rank).filter(F.col("position") <= page_end)
        numbered = top_rows.join(
            df.groupBy(*keys).agg(F.count("*").alias("group_size")), list(keys)
        )
    else:
        numbered = add_group_row_number(df, keys, order_by)
    return numbered.filter(
        F.col("position").between(page_end - page_size + 1, page_end)
    )


def _range_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows and add a partition id (``_slice``) and a row id (``_tick``) that is consecutive within the partition.

    Range boundaries are sampled, so the result is checkpointed to give all consumers the same partitions.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_tick": F.monotonically_increasing_id(),
    }
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    if any(
        int(df.sparkSession.conf.get(conf_key, None) or 0) > MOST_SLICES
        for conf_key in conf_keys
    ):
        sorted_df = df.repartitionByRange(MOST_SLICES, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        sorted_df = df.orderBy(*order_by)
    return checkpoint_frame(sorted_df.withColumns(id_cols))


def _number_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            output_col: F.row_number().over(window).cast("bigint"),
            "group_size": F.count("*").over(unbounded_window),
        }
    )


def _number_by_partition_offsets(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    sorted_df = _range_sort(df, ["_group", *order_by])
    partition_stats = sorted_df.groupBy("_group", "_slice").agg(
        F.max("_tick").alias("_last"), F.count("*").alias("_rows")
    )
    window = Window.partitionBy("_group")
    offsets = partition_stats.select(
        "_group",
        "_slice",
        (F.sum("_rows").over(window.orderBy("_slice")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(window).alias("group_size"),
    )
    numbered = join_lookup(
        sorted_df, measured(offsets), ["_group", "_slice"]
    ).withColumn(output_col, F.expr("_tick + _shift"))
    return numbered.drop("_slice", "_tick", "_shift")
