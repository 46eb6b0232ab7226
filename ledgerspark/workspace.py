"""Utilities for intermediate storage, task sizing and concurrent job submission."""

import math
import re
import tempfile
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.storage import DraftFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Target input per load task, in compressed bytes (about 10x larger in memory) or in export lines.
TASK_BYTES = 16 << 20
TASK_LINES = 50_000

_TASK_COUNT_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_checkpoint_setup_lock = threading.Lock()
_active_loads_lock = threading.Lock()
_active_loads: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = defaultdict(dict)
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="ledgerspark-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return a job's output folder: ``chosen`` if given, otherwise a unique path under the shared folder."""
    if chosen:
        return str(chosen).rstrip("/")
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that downstream stages tolerate executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def measured(frame: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialise a join input as Parquet in the shared folder to give Spark accurate size statistics.

    A checkpoint inherits its plan's size estimate, which is far too high after a join. Spark would
    then shuffle the large side of the next join before detecting that it could have broadcast this side.
    ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = f"{_scratch_folder.get() or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    frame.write.options(**(options or {})).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`measured` output within this context to a new scratch folder that is deleted on exit."""
    with DraftFolder(spark, get_shared_folder(spark)) as folder:
        token = _scratch_folder.set(folder.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan whose rows are expensive to decode if it has too few partitions for the available cores.

    Large inputs already have enough partitions and are returned unchanged.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *keys)
        if 2 * scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def estimate_task_count(lines: int) -> int:
    """Estimate the number of tasks needed to sort ``lines`` rows without spilling."""
    return max(1, math.ceil(lines / TASK_LINES))


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Limit task size within this context by scaling the partition count with the size of ``tables``.

    Spark sizes tasks by compressed bytes and caps the number of shuffle partitions. Full export lines compress so
    well that a task can exceed its memory, causing every join and partitioned write to spill.
    Session settings that already give smaller tasks are kept. The original settings are restored when the
    session's last active context exits.
    """
    spark = tables[0].sparkSession
    tasks = estimate_task_count(sum(table.count() for table in tables))
    with _active_loads_lock:
        for name, value in _parallelism_settings(spark, tasks).items():
            _original_settings[spark].setdefault(name, spark.conf.getAll.get(name))
            spark.conf.set(name, value)
        _active_loads[spark] += 1
    try:
        yield
    finally:
        with _active_loads_lock:
            _active_loads[spark] -= 1
            if not _active_loads[spark]:
                del _active_loads[spark]
                _restore_settings(spark, _original_settings.pop(spark, {}))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently and return their results in order.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _parallelism_settings(spark: SparkSession, tasks: int) -> dict[str, int]:
    size_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        # Scale the open cost so that each task reads as many small files as it does by default.
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
    }
    overrides = {
        name: size
        for name, size in size_limits.items()
        if _bytes(spark.conf.get(name)) > size
    }
    if tasks > int(
        spark.conf.get(_TASK_COUNT_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_TASK_COUNT_SETTING] = tasks
    return overrides


def _restore_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
