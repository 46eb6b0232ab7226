"""File and directory operations on any file system configured for Spark."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files or directories, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def task_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path for Python tasks, which have no JVM access."""
    if qualified_path.startswith("/"):
        return LocalFileSystem(), qualified_path
    return FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def list_files(root: "Location", entries: DataFrame) -> DataFrame:
    """Recursively list the files in ``entries``, with their ``relative_path`` from ``root`` and their ``size``.

    The listing runs on executors. Unlike Spark's own, it includes empty files and names starting with ``_`` or ``.``.
    """
    qualified_root = root.qualified()

    def walk_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = task_file_system(qualified_root)
        for entry in (entry for batch in batches for entry in batch[0].to_pylist()):
            files = [fs.get_file_info(f"{root_path}/{entry}")]
            if not files[0].is_file:
                selector = FileSelector(
                    files[0].path, allow_not_found=True, recursive=True
                )
                files = [file for file in fs.get_file_info(selector) if file.is_file]
            paths = pa.array(
                [file.path[len(root_path) + 1 :] for file in files], pa.string()
            )
            yield pa.record_batch(
                {
                    "relative_path": paths,
                    "size": pa.array([file.size for file in files], pa.int64()),
                }
            )

    num_partitions = root.spark.sparkContext.defaultParallelism
    return entries.repartition(num_partitions).mapInArrow(
        walk_entries, "relative_path string, size bigint"
    )


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.spark = spark
        self.path = path
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def qualified(self) -> str:
        """Return the absolute path for use outside Spark, with a URI scheme unless it is local."""
        return self._files.makeQualified(self._path).toString().removeprefix("file:")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)


class DraftFolder(Location):
    """A hidden temporary directory for uncommitted output, deleted recursively when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/_draft-{uuid.uuid4().hex}")

    def __enter__(self) -> "DraftFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._path, True)
