"""Warehouse tables and the steps that load them."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sinks.tables import StoredTable, month_partition
from ledgerspark.sources.exports import join_lines_to_files
from ledgerspark.sources.ledger import LINE_KEY
from ledgerspark.sources.tables import read_table
from ledgerspark.warehouse.facts import (
    FACT_KEY,
    FACT_UPDATE_CONDITIONS,
    build_fact_rows,
)
from ledgerspark.warehouse.staging import Feed, rejected_lines, update_rules
from ledgerspark.workspace import resolve_output_folder


class Warehouse:
    """The warehouse tables under ``root``. Each load step is idempotent and updates each table in a single commit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, root)
        self.dimension = StoredTable(spark, f"{self.root}/dim_merchants")
        self.staged_files = StoredTable(spark, f"{self.root}/staged_files")
        self.loaded_files = StoredTable(spark, f"{self.root}/loaded_files")
        platform_month_partition = F.concat_ws(
            "-", "platform", month_partition("created_on")
        )
        self.facts = StoredTable(
            spark, f"{self.root}/fact_transactions", platform_month_partition
        )

    def staging(self, feed: Feed) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.root}/stg_{feed.table}",
            month_partition(feed.time_column),
        )

    def rejects(self, feed: Feed) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/rejected_{feed.table}")

    def current_dimension(self, data_dir: str) -> DataFrame:
        """Return the stored dimension, falling back to the input table if none has been written yet."""
        if self.dimension.version():
            return self.dimension.read()
        return read_table(self.spark, data_dir, "dim_merchants", optional=True)

    def unloaded(self, files: DataFrame) -> DataFrame:
        """Return the files that have not been loaded into the fact table."""
        return _filter_unprocessed_files(files, self.loaded_files)

    def unstaged(self, files: DataFrame) -> DataFrame:
        """Return the files that have been neither staged nor loaded."""
        return _filter_unprocessed_files(self.unloaded(files), self.staged_files)

    def set_aside(
        self, feed: Feed, lines: DataFrame, files: DataFrame | None = None
    ) -> None:
        """Quarantine rejected lines with their reasons. Given ``files``, filter to them and add ``modified_at``."""
        rejected = rejected_lines(lines, feed.read_key(feed.key))
        if files is not None:
            rejected = join_lines_to_files(rejected, files, "modified_at").select(
                *lines.columns, "modified_at", "reason"
            )
        self.rejects(feed).append_new(rejected, LINE_KEY)

    def stage(self, feed: Feed, batch: DataFrame) -> DataFrame:
        """Merge a batch of ``staged_rows`` into staging and return the merged rows for its orders."""
        return self.staging(feed).merge(batch, [feed.key], update_rules(feed, batch))

    def refresh_facts(
        self,
        staged: Mapping[Feed, DataFrame],
        dimension: DataFrame,
        run_time: datetime,
        updates: Mapping[str, str] | None = FACT_UPDATE_CONDITIONS,
    ) -> None:
        """Upsert each feed's staged orders into the fact table. If ``updates`` is None, replace matched rows fully."""
        staged_by_platform = {feed.platform: df for feed, df in staged.items()}
        self.facts.merge(
            build_fact_rows(staged_by_platform, dimension, run_time), FACT_KEY, updates
        )


def _filter_unprocessed_files(files: DataFrame, processed: StoredTable) -> DataFrame:
    return (
        files.join(processed.read(), "file_id", "left_anti")
        if processed.version()
        else files
    )
