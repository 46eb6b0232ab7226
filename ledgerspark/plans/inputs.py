"""Run inputs: the accepted exports and responses in a run's scope, and their lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import GOFOOD
from ledgerspark.functions.text import trimmed
from ledgerspark.functions.times import order_day
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.joins import join_lookup
from ledgerspark.periods import Scope
from ledgerspark.sinks.reports import FILTERED_MASTER_NAME, MASTER
from ledgerspark.sources import exports
from ledgerspark.sources.exports import RANGE_COLUMNS
from ledgerspark.sources.ledger import LINE_KEY, line_day
from ledgerspark.sources.lines import join_by_line
from ledgerspark.sources.roster import (
    get_first_row_per_key,
    get_grab_outlets,
    filter_by_names,
    filter_by_platform,
    with_loose_status,
)
from ledgerspark.sources.tables import read_table
from ledgerspark.workspace import measured, repartition_small_scan


@dataclass(frozen=True)
class Lines:
    """The lines of a run's files, before filtering on ``day``. All of them satisfy the file id predicate ``bounds``."""

    rows: DataFrame
    bounds: Column
    day: Column
    scope: Scope

    @classmethod
    def of(
        cls, table: DataFrame, files: DataFrame, day: Column, scope: Scope
    ) -> "Lines":
        """Select the lines in ``table`` that belong to ``files``, joined with all the file columns."""
        bounds = (
            F.lit(True) if scope == Scope() else exports.file_id_range_predicate(files)
        )
        return cls(
            join_lookup(table.filter(bounds), files, "file_id"), bounds, day, scope
        )

    def dated(self) -> DataFrame:
        """Return the lines in scope, each with its source file's date range."""
        if not self.scope.days:
            return self.rows
        return (
            with_columns_no_pushdown(self.rows, _day=self.day)
            .filter(self.scope.takes_day(F.col("_day")))
            .drop("_day")
        )

    def covered(self) -> DataFrame:
        """Return the lines in scope, each with its master's date range. Explicit dates produce a single master."""
        return (
            self.dated().withColumns(self.scope.days.as_range())
            if self.scope.days
            else self.rows
        )

    def undated(self) -> DataFrame:
        """Return the lines with no parseable date from files whose date range is in scope."""
        return self.rows.filter(self.scope.takes_range() & self.day.isNull())


@dataclass(frozen=True)
class Run:
    """The input tables of one run, with optional name filters. ``loose_status`` relaxes the live-status check."""

    spark: SparkSession
    data_dir: str
    scope: Scope = Scope()
    outlets: Sequence[str] | None = None
    branches: Sequence[str] | None = None
    accounts: Sequence[str] | None = None
    merchants: Sequence[str] | None = None
    loose_status: bool = False

    @property
    def is_narrowed(self) -> bool:
        return bool(self.outlets or self.branches or self.accounts or self.merchants)

    @property
    def master_name(self) -> str:
        return FILTERED_MASTER_NAME if self.is_narrowed else MASTER

    def table(self, name: str, optional: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, optional)

    def roster(self) -> DataFrame:
        roster = self.table("outlet_roster")
        return with_loose_status(roster) if self.loose_status else roster

    @cached_property
    def ledger_lines(self) -> Lines:
        """The lines of the Grab exports, with their source file's date range and name.

        Exports are named after their outlet, so name filters are resolved through the roster.
        """
        listing = exports.filter_by_scope(self.table("export_files"), self.scope)
        files = exports.accepted(exports.validate_ledger_files(listing, ["grab"]))
        if self.is_narrowed:
            selected_outlets = filter_by_names(
                get_grab_outlets(self._named_rows()), "account", self.accounts
            )
            files = files.join(
                exports.explode_candidate_labels(files).join(
                    selected_outlets, "label", "left_semi"
                ),
                "file_id",
                "left_semi",
            )
        return Lines.of(
            self.table("grab_ledger"),
            files.select("file_id", *RANGE_COLUMNS, "file_name"),
            line_day(),
            self.scope,
        )

    @cached_property
    def order_files(self) -> DataFrame:
        """The Shopee exports, each with its date range and ``merchant``."""
        listing = exports.filter_by_scope(self.table("export_files"), self.scope)
        files = exports.accepted(exports.validate_order_files(listing, self.roster()))
        if self.outlets or self.branches:
            files = join_lookup(
                files,
                exports.get_live_merchants(self._named_rows()),
                "merchant",
                "left_semi",
            )
        selected_files = filter_by_names(
            files, "merchant", self.merchants, match="merchant"
        )
        return measured(selected_files.select("file_id", *RANGE_COLUMNS, "merchant"))

    @cached_property
    def order_lines(self) -> Lines:
        """The lines of the Shopee exports, with their source file's date range and ``merchant``."""
        lines = repartition_small_scan(self.table("shopee_orders"), *LINE_KEY)
        return Lines.of(lines, self.order_files, order_day("complete_time"), self.scope)

    def responses(self, optional: bool = False) -> DataFrame:
        """Return the GoFood responses for all date ranges. Outlet name filters match by substring."""
        responses = self.table("gofood_responses", optional)
        if not (self.outlets or self.branches):
            return responses
        stores = get_first_row_per_key(
            filter_by_platform(self.roster(), GOFOOD), "store_id", trimmed("store_id")
        )
        stores = filter_by_names(
            filter_by_names(stores, "branch_name", self.branches),
            "outlet_name",
            self.outlets,
            "substring",
        )
        return join_lookup(
            responses, measured(stores.select("store_id")), "store_id", "left_semi"
        )

    def ledger_extras(self, bounds: Column) -> DataFrame:
        """Return the extra ledger columns for lines within the file id ``bounds``. Not every line has a row."""
        return self.table("grab_ledger_extras", optional=True).filter(bounds)

    def with_other_cells(self, lines: DataFrame, bounds: Column) -> DataFrame:
        """Add ``other_cells``, the values of unknown columns, as JSON so it can be written to a CSV file or workbook."""
        other_cells = self.table("other_cells", optional=True).filter(bounds)
        return join_by_line(
            lines, other_cells.withColumn("other_cells", F.to_json("other_cells"))
        )

    def _named_rows(self) -> DataFrame:
        return filter_by_names(
            filter_by_names(self.roster(), "outlet_name", self.outlets),
            "branch_name",
            self.branches,
        )
