"""Mix sources to target weights with a multivariate hypergeometric splitting tree, using only Spark expressions.

Each source's documents are shuffled into a single word stream, which repeats every epoch until it reaches the
source's target. The stream is split into blocks, and the block count is the source's quota. The range of output
shards is bisected recursively, with one multivariate hypergeometric sample dividing the quotas at each split.
Each shard therefore gets the composition a global shuffle of all blocks would give it, computed from counts alone.
It then takes its own range of each source's permuted blocks and shuffles the documents in them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import WORD_PATTERN, document_key, pack_documents, stored
from ledgerspark.llm.distributions import array_sum, sample_multivariate_hypergeometric
from ledgerspark.llm.positions import permute_index, with_positions
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.ranking import keep_first_per_key, add_global_row_number
from ledgerspark.workspace import measured

# Approximate limit on the source quotas held in one tree node. Beyond it, sources are split across multiple trees.
SOURCES_PER_TREE = 1_000
# Approximate limit on the copies of a duplicated row written by one task.
COPIES_PER_TASK = 20_000
_BLOCKS_PER_ROW = 4_096


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. Holds only metadata, not document text.

    ``rows`` has one row per input row: ``row``, ``key``, ``origin``, ``size``, and its source's ``source_size`` and
    ``target``. ``draws`` has one row per sampled copy: ``row``, ``key``, ``origin``, ``size``, ``epoch``, ``block``,
    ``shard`` and ``order`` within the shard. ``origin`` wraps the source in a struct to make a null-safe join key.
    """

    rows: DataFrame
    draws: DataFrame

    def taken(self) -> DataFrame:
        """Return ``rows`` with a ``taken`` column: the number of words sampled from each row, including repeats."""
        word_counts = self.draws.groupBy("row").agg(F.sum("size").alias("taken"))
        return self.rows.join(word_counts, "row", "left").fillna({"taken": 0})

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy: ``shard``, ``order`` within it, and the document in the struct ``doc``.

        Text is shuffled once: the join spreads each shard randomly across all partitions, which are sorted locally.
        If an input row has too many duplicates for one task to write, the join is salted, costing a second shuffle.
        """
        join_keys, draws = ["key", "origin"], self.draws
        rows = pack_documents(documents).withColumn("origin", F.struct("doc.source"))
        deduplicated = keep_first_per_key(
            rows, join_keys, [F.to_json(F.col("doc").dropFields("text"))]
        )
        tasks_needed = F.ceil(F.count("*") / COPIES_PER_TASK).alias("tasks")
        skewed_keys = stored(
            draws.groupBy(*join_keys).agg(tasks_needed).filter("tasks > 1")
        )
        if not skewed_keys.isEmpty():
            n_salts = F.coalesce("tasks", F.lit(1))
            salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
            deduplicated = deduplicated.join(skewed_keys, join_keys, "left").withColumn(
                "salt", salts
            )
            draws = join_lookup(draws, skewed_keys, join_keys, "left").withColumn(
                "salt", F.pmod("order", n_salts)
            )
            join_keys = [*join_keys, "salt"]
        return (
            deduplicated.join(draws, join_keys)
            .select("shard", "order", "doc")
            .sortWithinPartitions("shard", "order")
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    shards: int = 16,
    block_words: int = 4_096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``documents``, split by ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed to the others by
    weight. Documents are never split, so a source misses its target by at most half a document. Shards get equal
    block counts, to within one per tree. The mix is deterministic for a given seed, regardless of input partitioning.

    Null is treated as a regular source. Sources without a positive weight are excluded, and multiple weights for a
    source are summed. Null texts and texts with no words have size 0 and are never sampled. Duplicate rows count as
    separate documents. Only ``doc_id``, ``text`` and ``source`` are read, and empty input produces empty output.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    rows = measured(
        documents.select(
            row_id, document_key(), F.struct("source").alias("origin"), size
        )
    )
    targets = measured(_compute_source_targets(rows, weights, budget, max_epochs))

    hashed = rows.filter("size > 0").withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    stream = join_lookup(
        with_positions(hashed, "origin", F.col("size"), ["key", "row"]),
        targets,
        "origin",
    )
    epochs = stream.withColumn(
        "epoch",
        F.explode(F.sequence(F.lit(0), F.floor(F.expr("target / source_size")))),
    )
    start = F.expr("epoch * source_size + position")
    copies = epochs.filter(start + F.col("size") / 2 < F.col("target")).withColumn(
        "block", F.floor(start / block_words)
    )

    quotas = targets.select(
        "origin", F.ceil(F.col("target") / block_words).alias("quota")
    ).filter("quota > 0")
    sharded = copies.join(
        _assign_blocks_to_shards(split_quotas(quotas, shards, seed), seed),
        ["origin", "block"],
    )
    order = F.xxhash64(F.lit(seed), "key", "epoch", "position").alias("order")
    draws = sharded.select(
        "row", "key", "origin", "size", "epoch", "block", "shard", order
    )
    return MixPlan(join_lookup(rows, targets, "origin"), measured(draws))


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = add_global_row_number(
        documents.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("position") - 1) % len(cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each ``origin``'s block ``quota``, giving each ``shard`` ``count`` blocks starting at rank ``first``."""
    n_trees = max(1, math.ceil(quotas.count() / SOURCES_PER_TREE))
    full_range = F.struct(
        "origin",
        "quota",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").alias("count"),
    )
    roots = quotas.groupBy(F.pmod(F.xxhash64("origin"), F.lit(n_trees)).alias("tree"))
    parts = F.sort_array(F.collect_list(full_range)).alias("parts")
    nodes = roots.agg(F.lit(0).alias("low"), F.lit(shards).alias("high"), parts)
    for _ in range((shards - 1).bit_length()):
        nodes = _bisect_shard_ranges(nodes, seed)
    # Offset each tree's starting shard so that remainder blocks do not all land in the same shards.
    shard = ((F.col("low") + F.col("tree")) % shards).cast("int").alias("shard")
    return nodes.select(shard, F.inline("parts")).filter("count > 0")


def _bisect_shard_ranges(nodes: DataFrame, seed: int) -> DataFrame:
    """Return the next level of the tree by bisecting each node's shard range ``[low, high)``."""
    counts = F.col("parts.count")
    nodes = nodes.withColumns(
        {"middle": F.expr("int((low + high + 1) div 2)"), "blocks": array_sum(counts)}
    )
    left_total = F.expr("blocks * (middle - low) div (high - low)")
    left_counts = sample_multivariate_hypergeometric(
        counts, left_total, F.xxhash64(F.lit(seed), "tree", "low", "high")
    )

    def make_child(low: str, high: str, parts: Column) -> Column:
        return F.struct(
            F.col(low).alias("low"), F.col(high).alias("high"), parts.alias("parts")
        )

    def get_remainder(part: Column, count: Column) -> Column:
        return part.withField("first", part["first"] + count).withField(
            "count", part["count"] - count
        )

    left = make_child(
        "low",
        "middle",
        F.zip_with(
            "parts", "drawn", lambda part, count: part.withField("count", count)
        ),
    )
    right = make_child("middle", "high", F.zip_with("parts", "drawn", get_remainder))
    return (
        with_columns_no_pushdown(nodes, drawn=left_counts)
        .select("tree", F.inline(F.array(left, right)))
        .filter("low < high")
    )


def _assign_blocks_to_shards(leaves: DataFrame, seed: int) -> DataFrame:
    """Map each ``block`` to its ``shard``. Ranks are exploded in two steps to spread large sources across tasks."""
    last_rank = F.col("first") + F.col("count") - 1
    runs = leaves.withColumn(
        "run", F.explode(F.sequence("first", last_rank, F.lit(_BLOCKS_PER_ROW)))
    )
    ranks = F.sequence("run", F.least(F.col("run") + _BLOCKS_PER_ROW - 1, last_rank))
    ranked = runs.repartition("origin", "run").withColumn("rank", F.explode(ranks))
    block = permute_index(
        F.col("rank"), F.col("quota"), F.xxhash64(F.lit(seed), "origin")
    )
    return ranked.select("origin", block.alias("block"), "shard")


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute source sizes and targets by water-filling: raise words per unit weight until no new source is capped."""
    weights = weights.filter("weight > 0").groupBy(F.struct("source").alias("origin"))
    weights = weights.agg(F.sum("weight").cast("double").alias("weight"))
    sizes = rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = measured(sizes.join(weights, "origin", "left").fillna({"weight": 0.0}))

    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        remaining_words = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                F.least(weight * level, max_words).alias("target"),
            )
        level = next_level
