"""Helpers for reading corpus tables and joining per-document results back to the documents.

Operators work on narrow intermediate tables and join to the full rows only at the end. The full rows are packed into
a single struct column, so the caller's column names cannot collide with the operator's.
"""

import threading
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.joins import broadcast_if_small
from ledgerspark.workspace import measured

# Default tokenization, unless an operator overrides it: a word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_key() -> Column:
    """Build the document join key: the id plus a 64-bit text hash to disambiguate duplicate or null ids.

    Keys are never null. They sort by id, with null ids last.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("variant")
    ).alias("key")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack each row into its ``key`` and a ``doc`` struct containing all its columns."""
    return documents.select(document_key(), F.struct("*").alias("doc"))


def stored(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in shared storage, cleaning up its shuffle files as soon as the write completes.

    Spark would otherwise keep them until the next garbage collection, so disk usage would grow over a long pipeline.
    The session config is overridden only during the write, and never if the user has set it explicitly.
    """
    spark = frame.sparkSession
    with _writers_lock:
        manages_conf = (
            _writers[spark] > 0 or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if manages_conf:
            _writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return measured(frame)
    finally:
        with _writers_lock:
            _writers[spark] -= manages_conf
            if manages_conf and not _writers[spark]:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for joining to the documents, broadcasting it only if its row count is small."""
    materialized_df = stored(df)
    return broadcast_if_small(materialized_df, materialized_df.count())


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``exclusions`` on ``key``, leaving the document columns unchanged."""
    return (
        pack_documents(documents)
        .join(
            prepare_join_side(exclusions.select("key").distinct()), "key", "left_anti"
        )
        .select("doc.*")
    )
