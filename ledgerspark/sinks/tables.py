"""Versioned Parquet tables that can be updated across runs.

Spark cannot update plain Parquet in place, and an interrupted overwrite leaves the folder corrupt. Each commit
therefore writes new folders and then adds a small manifest that lists the table's current folders. Until that
manifest exists, readers see a consistent snapshot of the previous version. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.functions.times import month_text
from ledgerspark.operators.columns import quoted, union_by_name
from ledgerspark.operators.joins import split_by_bloom_filter
from ledgerspark.operators.upsert import upsert, build_change_condition
from ledgerspark.storage import Location, read_parquet
from ledgerspark.workspace import measured

# Number of commits between compactions, which rewrite the retained rows into one folder per partition.
COMPACTION_STEP = 16

# Long strings such as raw JSON compress far better with zstd than with the default Parquet codec.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}


def month_partition(time_col: str) -> Column:
    """Return a monthly partition expression for a date or timestamp column."""
    return F.coalesce(month_text(time_col), F.lit("undated"))


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    ``partition`` computes a row's partition value, which must be low-cardinality and path-safe, such as a month.
    A merge rewrites only the partitions with changed rows. Set ``follows_key`` if the key determines the partition,
    so that a merge also skips reading partitions that are absent from the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        follows_key: bool = False,
    ):
        self.spark = spark
        self.follows_key = follows_key
        self.root = Location(spark, path)
        self.partition = (F.lit("all") if partition is None else partition).alias(
            "_part"
        )
        self._versions = self.root / "_versions"

    def version(self) -> int:
        """Return the current version number, or 0 if the table does not exist."""
        names = self._versions.names()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"there is no table at {self.root.path}")
        manifest = self._listing(version)
        folders = [
            folder
            for folder, part in manifest["folders"].items()
            if partitions is None or part in partitions
        ]
        return self._read(StructType.fromJson(manifest["schema"]), folders)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows, which must match the table's schema. Returns the rows written."""
        return self.replace(rows, partitions=())

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        unless_empty: bool = False,
    ) -> DataFrame:
        """Replace the whole table, or the given partitions, with ``rows``. Returns the rows written.

        If ``unless_empty`` is set, an empty input leaves an existing table unchanged.
        """
        version, retained = self.version(), {}
        if version and partitions is not None:
            manifest = self._listing(version)
            columns = {
                field.name: field.dataType.simpleString()
                for field in StructType.fromJson(manifest["schema"])
            }
            if dict(rows.dtypes) != columns:
                raise ValueError(
                    f"the rows don't have the columns of {self.root.path}: {columns}"
                )
            rows = rows.select(*map(quoted, columns))
            retained = {
                folder: part
                for folder, part in manifest["folders"].items()
                if part not in partitions
            }

        new_folders = self._write(rows, version + 1)
        if new_folders or not (version and unless_empty):
            if (version + 1) % COMPACTION_STEP == 0 and len(retained) > len(
                set(retained.values())
            ):
                retained = self._write(self._read(rows.schema, retained), version + 1)
            manifest = {
                "schema": rows.schema.jsonValue(),
                "folders": retained | new_folders,
            }
            self._versions.add_file(f"{version + 1:06d}.json", json.dumps(manifest))
        return self._read(rows.schema, new_folders)

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        updates: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Upsert a batch using :func:`~ledgerspark.operators.upsert.upsert`. Returns the stored rows for its keys.

        New keys are appended, and a batch with no changes writes nothing. Matching keys are found with a narrow
        projection, and full rows are joined only for those keys; all other rows are copied without a shuffle.
        """
        if not self.version():
            return self.replace(batch)
        batch, keys = measured(batch, COMPRESSION_OPTIONS), list(keys)
        stored = self._candidates(batch)
        joined = (
            stored.select("*", self.partition)
            .alias("stored")
            .join(batch.alias("batch"), keys)
        )
        matched_keys = measured(
            joined.select(
                *keys,
                "_part",
                F.expr(build_change_condition(batch.columns, updates)).alias(
                    "_changes"
                ),
            )
        )
        matched_partitions = dict(
            matched_keys.groupBy("_part").agg(F.bool_or("_changes")).collect()
        )
        changed_partitions = {
            part for part, has_changes in matched_partitions.items() if has_changes
        }
        (stored_candidates, retained_rows), (batch_candidates, new_rows) = (
            split_by_bloom_filter(rows, matched_keys, keys)
            for rows in (self.read(changed_partitions), batch)
        )
        new_rows = new_rows.select(*map(quoted, stored.columns))
        skipped_keys = matched_keys.filter(~F.col("_part").isin(*changed_partitions))
        merged = upsert(
            stored_candidates,
            batch_candidates.join(skipped_keys, keys, "left_anti"),
            keys,
            updates,
        )
        written = self.replace(
            union_by_name([merged, retained_rows, new_rows]),
            changed_partitions,
            unless_empty=True,
        )
        current, _ = split_by_bloom_filter(
            written.unionByName(
                self.read(matched_partitions.keys() - changed_partitions)
            ),
            matched_keys,
            keys,
        )
        return current.join(batch_candidates, keys, "left_semi").unionByName(new_rows)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the rows whose key is not already in the table, making the append idempotent."""
        if self.version():
            rows = measured(rows)
            rows = rows.join(
                self._candidates(rows).join(rows, list(keys), "left_semi"),
                list(keys),
                "left_anti",
            )
        return self.append(rows)

    def superseded_folders(self) -> list[str]:
        """List the folders left by older versions and failed commits. They may be deleted while no job is running."""
        version = self.version()
        current_folders = self._listing(version)["folders"] if version else {}
        data_dirs = [name for name in self.root.names() if name.startswith("data-")]
        folders = (
            f"{data_dir}/{name}"
            for data_dir in data_dirs
            for name in (self.root / data_dir).names()
        )
        return [
            f"{self.root.path}/{folder}"
            for folder in folders
            if folder not in current_folders and "_SUCCESS" not in folder
        ]

    def _candidates(self, batch: DataFrame) -> DataFrame:
        """Read the stored rows that could match the keys in ``batch``. A small batch joins them without a shuffle."""
        if not self.follows_key:
            return self.read()
        return self.read(
            {row[0] for row in batch.select(self.partition).distinct().collect()}
        )

    def _write(self, rows: DataFrame, version: int) -> dict[str, str]:
        data_dir = f"data-{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = rows.select("*", self.partition).write.options(**COMPRESSION_OPTIONS)
        writer.partitionBy("_part").parquet(f"{self.root.path}/{data_dir}")
        partition_dirs = [
            name for name in (self.root / data_dir).names() if name.startswith("_part=")
        ]
        return {
            f"{data_dir}/{name}": name.removeprefix("_part=") for name in partition_dirs
        }

    def _read(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        return read_parquet(
            self.spark, schema, [f"{self.root.path}/{folder}" for folder in folders]
        )

    def _listing(self, version: int) -> dict:
        return json.loads((self._versions / f"{version:06d}.json").read_text())
