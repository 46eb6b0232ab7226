"""Cluster similar sets into connected components from LSH collisions, without enumerating each bucket's pairs.

A *node* represents one distinct set. Buckets with the same minimum node are merged into a *neighbourhood* (``hood``),
so a set is shuffled once rather than once per band. Each neighbourhood is split into *blocks* of bounded size. A task
compares all sets in a *tile* of one or two blocks exactly, and emits one row per set that it connected.

1. Compare every block with itself and with its neighbourhood's minimum node. This resolves all single-block
   neighbourhoods, and merges a very large cluster of near-duplicates in linear time.
2. If a larger neighbourhood still contains several components, compare its blocks pairwise, skipping pairs where
   both blocks belong to the largest component.

Any two colliding sets are therefore either compared or already connected. Bucket sizes are not capped.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import prepare_join_side, stored
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import join_lookup

# These sizes affect performance only, not results. A block holds about this many sets, or fewer if they are large.
BLOCK_SETS = 1_024
BLOCK_SHINGLES = 1 << 20
# Above this many blocks, pruning by shingle counts is cheaper than replicating each set to every other block.
SCREENED_BLOCKS = 16
# Sample one in this many nodes to detect skewed buckets that would overload a task.
PROBE_ONE_IN = 32
LINKS_PER_TASK = 1_000_000

_MAX_MATRIX_COLUMNS = 2_048


def find_similar_groups(
    sketches: DataFrame, load_sets: Callable[[DataFrame], DataFrame], threshold: float
) -> DataFrame:
    """Return each ``node`` that is connected to a lower one, with its component's minimum node as ``root``.

    ``sketches`` is a materialized DataFrame of ``node`` and ``bands``, and may contain duplicate rows. ``load_sets``
    takes a DataFrame of nodes and returns one row per node with its distinct ``shingles``. Sets are linked if their
    Jaccard similarity is at least ``threshold``.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    members = stored(_build_neighbourhoods(stored(_find_shared_buckets(sketches))))
    sets = stored(
        load_sets(members.select("node").distinct()).withColumn(
            "size", F.size("shingles")
        )
    )
    with_size = join_lookup(members, sets.select("node", "size"), "node")
    members = stored(
        join_lookup(
            with_size,
            with_size.groupBy("hood").agg(_block_count().alias("blocks")),
            "hood",
        )
    )

    components = _resolve_components(
        _compare_within_tiles(_assign_single_block_tiles(members), sets, min_jaccard)
    )
    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return components
    multi_block = stored(
        join_lookup(multi_block, components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    cross_block_edges = _compare_within_tiles(
        _assign_block_pair_tiles(_prune_candidates(multi_block, sets, min_jaccard)),
        sets,
        min_jaccard,
    )
    return _resolve_components(components.unionByName(cross_block_edges))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the ``bucket`` and ``node`` for every band key shared by multiple nodes.

    Nearly all keys are unique, so they are shuffled once and filtered out with a window function. Buckets that appear
    skewed in a sample are salted to spread them across tasks; whether a bucket is detected does not affect the result.
    """
    bucket_cols = [F.explode("bands").alias("bucket"), "node"]
    sample_counts = (
        sketches.sample(1 / PROBE_ONE_IN, seed=0)
        .select(*bucket_cols)
        .groupBy("bucket")
        .count()
    )
    skewed_buckets = prepare_join_side(
        sample_counts.filter("count > 2").select("bucket", F.lit(True).alias("crowded"))
    )
    entries = sketches.select(*bucket_cols, F.spark_partition_id().alias("split")).join(
        skewed_buckets, "bucket", "left"
    )
    entries = entries.select(
        "bucket",
        "node",
        F.when(F.col("crowded"), F.hash("node", "split")).alias("salt"),
    )
    window = Window.partitionBy("bucket", "salt")
    is_shared = F.col("salt").isNotNull() | (
        F.min("node").over(window) < F.max("node").over(window)
    )
    return (
        entries.withColumn("shared", is_shared)
        .filter("shared")
        .select("bucket", "node")
    )


def _build_neighbourhoods(shared_buckets: DataFrame) -> DataFrame:
    node_bounds = shared_buckets.groupBy("bucket").agg(
        F.min("node").alias("hood"), F.max("node").alias("last")
    )
    return (
        join_lookup(
            shared_buckets, node_bounds.filter("hood < last").drop("last"), "bucket"
        )
        .select("hood", "node")
        .distinct()
    )


def _block_count() -> Column:
    return F.ceil(_estimate_load() / BLOCK_SHINGLES)


def _estimate_load() -> Column:
    return F.sum(F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_SETS)))


def _assign_single_block_tiles(members: DataFrame) -> DataFrame:
    tiles = F.expr(
        "if(node = hood, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    return members.select("hood", "node", F.explode(tiles).alias("tile"))


def _prune_candidates(
    members: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Drop members of oversized neighbourhoods that share too few shingles with all other components combined.

    Such members cannot gain a new edge. This avoids pairwise comparison of the many texts that share only one passage.
    """
    is_oversized = F.col("blocks") > SCREENED_BLOCKS
    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return members
    multi_component = (
        oversized.groupBy("hood")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    nodes = (
        join_lookup(oversized, multi_component, "hood", "left_semi")
        .select("node", "root")
        .distinct()
    )
    shingles = nodes.join(sets, "node").select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("common"))
        .filter("common")
    )
    counts = (
        join_lookup(shingles, shared_shingles, "shingle", "left_semi")
        .groupBy("node", "size")
        .count()
    )
    candidates = counts.filter(
        F.col("count") * min_jaccard.denominator
        >= F.col("size").cast("long") * min_jaccard.numerator
    )
    return stored(
        members.filter(~is_oversized).unionByName(
            join_lookup(oversized, candidates, "node", "left_semi")
        )
    )


def _assign_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to one tile for every block that its own block must be compared with.

    Blocks with an index below ``minor`` hold the members outside the largest component and are paired with all blocks.
    The largest component's blocks are paired only with those.
    """
    component_loads = members.groupBy("hood", "root").agg(
        _estimate_load().alias("load")
    )
    layout = component_loads.groupBy("hood").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("minor"),
        F.ceil(F.max("load") / BLOCK_SHINGLES).alias("major"),
    )
    block_pairs = join_lookup(members, layout.filter("minor > 0"), "hood").selectExpr(
        "hood",
        "node",
        "if(root = largest, minor + pmod(xxhash64(node), major), pmod(xxhash64(node), minor)) AS own",
        "explode(sequence(0, minor + if(root = largest, 0, major) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "hood",
        "node",
        "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
    )


def _compare_within_tiles(
    tiles: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Compare the sets within each tile, and link each node to the first node of its component in that tile."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingles = np.split(
            batch["shingles"].values.to_numpy(), batch["shingles"].offsets.to_numpy()
        )[1:-1]
        return zip(
            *(batch[name].to_numpy().tolist() for name in ("hood", "tile", "node")),
            shingles,
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = itertools.groupby(
            itertools.chain.from_iterable(map(iter_rows, batches)), itemgetter(0, 1)
        )
        edges = (
            edge
            for _, tile in grouped
            for edge in _link_similar_sets(
                dict(map(itemgetter(2, 3), tile)), min_jaccard
            )
        )
        for chunk in itertools.batched(edges, 50_000):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*chunk)],
                names=["node", "root"],
            )

    partitioned = join_lookup(
        tiles, sets.select("node", "shingles"), "node"
    ).repartition("hood", "tile")
    return partitioned.sortWithinPartitions("hood", "tile", "node").mapInArrow(
        find_edges, "node long, root long"
    )


def _link_similar_sets(
    sets: dict[int, np.ndarray], min_jaccard: Fraction
) -> Iterator[tuple[int, int]]:
    nodes, sizes, intersections = _compute_intersection_sizes(sets, min_jaccard)
    adjacency = (
        intersections * min_jaccard.denominator
        >= (sizes[:, None] + sizes - intersections) * min_jaccard.numerator
    )
    unvisited = np.ones(len(nodes), bool)
    for root in range(len(nodes)):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from ((node, nodes[root]) for node in nodes[frontier])


def _compute_intersection_sizes(
    sets: dict[int, np.ndarray], min_jaccard: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes that share enough shingles to possibly match, their set sizes and pairwise intersection sizes."""
    sizes = np.array([len(shingles) for shingles in sets.values()])
    shingles = np.concatenate(list(sets.values()))
    order = np.argsort(shingles)
    shingles, set_indices = (
        shingles[order],
        np.repeat(np.arange(len(sets)), sizes)[order],
    )
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    is_candidate = (
        np.bincount(set_indices[is_shared], minlength=len(sets))
        * min_jaccard.denominator
        >= sizes * min_jaccard.numerator
    )

    mask = is_shared & is_candidate[set_indices]
    rows = (np.cumsum(is_candidate) - 1)[set_indices[mask]]
    columns = np.cumsum(is_shared & ~is_duplicate[:-1])[mask]
    intersections = np.zeros((is_candidate.sum(),) * 2, np.int64)
    chunk_bounds = np.flatnonzero(
        np.diff(columns // _MAX_MATRIX_COLUMNS, prepend=-1, append=-1)
    )
    for start, end in itertools.pairwise(chunk_bounds):
        incidence = np.zeros(
            (len(intersections), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return np.array(list(sets))[is_candidate], sizes[is_candidate], intersections


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Contract edges within partitions of bounded size, then merge the components across partitions."""
    edges = stored(edges)
    n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    contracted = stored(
        edges.repartition(n_partitions).mapInArrow(
            _contract_edges, "node long, link long"
        )
    )
    if n_partitions > 1:
        return connected_components(contracted)
    return contracted.filter("node <> link").withColumnRenamed("link", "root")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: attach each edge's higher root to its lower root, then apply path compression."""
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch([nodes, nodes[parent]], names=["node", "link"])
