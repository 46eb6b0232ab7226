"""Near-duplicate document detection using min-max hashing.

Each permutation of the shingles yields two signature values, its minimum and its maximum (Ji et al., "Min-Max Hash for
Jaccard Similarity", ICDM 2013). Each value matches between two sets with probability equal to their Jaccard
similarity, so a signature needs half as many permutations as MinHash. Signatures only generate candidate pairs, which
are then verified against the full shingle sets.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import (
    document_key,
    prepare_join_side,
    pack_documents,
    stored,
    exclude_documents,
)
from ledgerspark.llm.shingles import Banding, shingle_sets
from ledgerspark.llm.similarity import find_similar_groups
from ledgerspark.llm.words import map_texts
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.ranking import keep_first_per_key


def find_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.999_999,
    signature_length: int = 128,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader``, the lowest key in its near-duplicate group.

    Documents are linked if their sets of five-word shingles (ASCII case-insensitive) have a Jaccard similarity of at
    least ``threshold``. Groups are the resulting connected components. A pair exactly at the threshold is detected
    with probability ``recall``, and more similar pairs with higher probability.

    A text with fewer than five words is a single shingle. A null text or one with no words has no shingles and is its
    own leader. Texts are never truncated. Duplicate rows get identical results, and a row with a null id is the leader
    only if all ids in its group are null. Only ``doc_id`` and ``text`` are read, and empty input produces empty output.
    """
    banding = Banding.tuned(threshold, recall, signature_length)

    def compute_sketches(texts: list[bytes]) -> tuple:
        sets = shingle_sets(texts)
        bands = sets.band_keys(banding, (np.minimum, np.maximum))
        return np.diff(sets.bounds), sets.fingerprints(1), sets.fingerprints(2), bands

    texts = documents.select(document_key(), "text")
    sketches = map_texts(
        texts,
        compute_sketches,
        "n_shingles long, high long, low long, bands array<long>",
    )
    sketches = stored(sketches.withColumn("node", F.monotonically_increasing_id()))

    # Collapse identical shingle sets into one node by 128-bit fingerprint before LSH banding.
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("high", "low")
    nodes = stored(
        by_fingerprint.agg(
            *(F.min(name).alias(name) for name in ("node", "key", "bands"))
        )
    )

    def load_shingles(node_ids: DataFrame) -> DataFrame:
        keys = prepare_join_side(nodes.select("node", "key").join(node_ids, "node"))
        node_texts = (
            texts.join(keys, "key").select("node", "text").dropDuplicates(["node"])
        )
        return map_texts(
            node_texts,
            lambda batch: [shingle_sets(batch).as_lists()],
            "shingles array<long>",
        )

    groups = find_similar_groups(
        nodes.select("node", "bands"), load_shingles, threshold
    )
    components = nodes.join(groups, "node", "left").select(
        "high", "low", "key", F.coalesce("root", "node").alias("root")
    )
    leaders = join_lookup(
        components.drop("key"),
        components.groupBy("root").agg(F.min("key").alias("leader")),
        "root",
    )
    with_leaders = join_lookup(
        sketches.drop("node", "bands"), leaders.drop("root"), ["high", "low"], "left"
    )
    return with_leaders.select(
        "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep exactly one row, the leader, for each group from ``find_duplicate_groups``. Columns are unchanged."""
    groups = stored(
        find_duplicate_groups(documents, threshold).groupBy("key", "leader").count()
    )
    leaders = exclude_documents(documents, groups.filter("key <> leader"))
    if groups.filter("key = leader AND count > 1").isEmpty():
        return leaders
    return keep_first_per_key(
        pack_documents(leaders), ["key"], [F.to_json("doc")]
    ).select("doc.*")
