"""Test round trips and failure handling for the report, stored table, workbook and database sinks."""

import csv
import io
from datetime import date
from pathlib import Path
from zipfile import ZipFile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerspark.sinks import reports, workbooks
from ledgerspark.sinks.archive import ZipStreamWriter, packed
from ledgerspark.sinks.tables import StoredTable, month_partition
from tests.support import (
    MONDAY,
    SUNDAY,
    read_json_lines,
    list_folder,
    plan,
    rows,
    read_stored_workbook,
)

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)
WORKBOOK_ROW_SCHEMA = (
    "book string, sheet string, cells array<string>, numeric array<boolean>"
)


def with_failing_column(df, column):
    """Replace the column with an expression that raises an error when evaluated."""
    return df.withColumn(
        column, F.raise_error("stopped midway").cast(df.schema[column].dataType)
    )


def test_write_report_uses_next_available_name(spark, output):
    report_dfs = [
        reports.write_report(spark.range(size), str(output), "0Master")
        for size in (1, 2, 3)
    ]
    assert list_folder(output) == ["0Master", "0Master-02", "0Master-03"]
    assert [report_df.count() for report_df in report_dfs] == [1, 2, 3]


def test_masters_are_versioned_per_range_and_written_atomically(spark, output):
    df = spark.createDataFrame(
        [(MONDAY, SUNDAY, 1), (MARCH, APRIL, 2)],
        "range_start date, range_end date, n int",
    )
    reports.write_masters(df.filter("n = 1"), str(output), ["n"])
    with pytest.raises(Exception, match="stopped midway"):
        reports.write_masters(with_failing_column(df, "n"), str(output), ["n"])
    assert rows(reports.write_masters(df, str(output), ["n"])) == rows(df)
    assert {folder: list_folder(output / folder) for folder in list_folder(output)} == {
        "2026-02-02_to_2026-02-08": ["0Master", "0Master-02"],
        "2026-03-01_to_2026-04-01": ["0Master"],
    }


def test_read_keyed_report_prunes_partitions(spark, output):
    df = spark.range(100).selectExpr("concat('Café/', id % 10) AS label", "id")
    reports.write_keyed_report(df, str(output), "lines", "label", ["id"])
    filtered_df = reports.read_keyed_report(spark, f"{output}/lines", "label", "Café/3")
    assert rows(filtered_df, "id") == [(row_id,) for row_id in range(3, 100, 10)]
    assert "PartitionFilters: [isnotnull(_bucket" in plan(filtered_df)


def test_text_formats_preserve_zeros_quotes_and_whitespace(spark, output):
    df = spark.createDataFrame(
        [(MONDAY, ' a,"b"\n', None, 0)],
        "day date, text string, absent string, zero int",
    )
    assert read_json_lines(reports.write_json_arrays(df, str(output), "arrays")) == [
        ["2026-02-02", ' a,"b"\n', "", 0]
    ]
    [record] = read_json_lines(reports.write_json_objects(df, str(output), "objects"))
    assert record == {"day": "2026-02-02", "text": ' a,"b"\n', "absent": "", "zero": 0}
    [part_file] = Path(reports.write_csv(df.coalesce(1), str(output), "csv")).glob(
        "part-*"
    )
    assert list(csv.DictReader(part_file.read_text().splitlines(keepends=True))) == [
        record | {"zero": "0"}
    ]


def test_merge_rewrites_only_affected_partitions(spark, output):
    def make_batch(*batch_rows):
        return spark.createDataFrame(batch_rows, "id int, day date")

    table = StoredTable(spark, str(output), month_partition("day"))
    table.merge(make_batch((1, MONDAY), (2, MARCH), (3, None)), ["id"])
    assert rows(table.merge(make_batch((2, APRIL), (4, APRIL)), ["id"])) == [
        (2, APRIL),
        (4, APRIL),
    ]
    assert rows(table.read()) == [(1, MONDAY), (2, APRIL), (3, None), (4, APRIL)]
    assert rows(table.read(["2026-03", "undated"])) == [(3, None)]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "_part=2026-03"
    ]


def test_noop_merge_skips_write(spark, output):
    table = StoredTable(spark, str(output), month_partition("day"))
    source_df = spark.createDataFrame(
        [(1, MONDAY), (2, MARCH), (3, MARCH)], "id int, day date"
    )
    for batch_df in (source_df.filter("id < 3"), source_df, source_df):
        assert rows(table.merge(batch_df, ["id"])) == rows(batch_df)
    assert (
        rows(table.read()) == rows(source_df)
        and table.version() == 2
        and table.superseded_folders() == []
    )


def test_repeated_appends_trigger_compaction(spark, output, monkeypatch):
    monkeypatch.setattr("ledgerspark.sinks.tables.COMPACTION_STEP", 3)
    table = StoredTable(spark, str(output))
    assert [rows(table.append(spark.range(n, n + 1, 1, 1))) for n in range(10)] == [
        [(n,)] for n in range(10)
    ]
    assert rows(table.read()) == rows(spark.range(10))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_compaction_rewrites_existing_rows_to_one_folder_per_partition(
    spark, output, monkeypatch
):
    monkeypatch.setattr("ledgerspark.sinks.tables.COMPACTION_STEP", 3)
    table = StoredTable(spark, str(output), month_partition("day"))
    input_rows = list(enumerate([MARCH, APRIL] * 3))
    for row in input_rows:
        table.append(spark.createDataFrame([row], "id int, day date"))
    folders = {Path(file).parent for file in table.read().inputFiles()}
    assert rows(table.read()) == input_rows and len(folders) == 3


@pytest.mark.parametrize("largest_plain", [2**32 - 2, 20])
def test_zip_writer_assembles_chunks_with_standard_or_zip64_fields(largest_plain):
    stream = io.BytesIO()
    members = {"a": ["面馆 " * 999, "", "🌶"], "b/c": ["x"], "none": []}
    writer = ZipStreamWriter(stream, largest_plain)
    for name, chunks in members.items():
        writer.add(name, map(packed, chunks))
    writer.finish()
    with ZipFile(stream) as archive:
        assert {name: archive.read(name).decode() for name in archive.namelist()} == {
            name: "".join(chunks) for name, chunks in members.items()
        }


def test_failed_write_leaves_table_unchanged(spark, output):
    table = StoredTable(spark, str(output))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(with_failing_column(spark.range(5), "id"))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))
    table.append_new(spark.range(1, 3), ["id"])
    assert rows(table.read()) == [(0,), (1,), (2,)] and table.version() == 2


def test_workbooks_round_trip_and_split_sheets_at_row_limit(spark, tmp_path):
    output = tmp_path / "with space and 100%"
    # Synthetic values, including text that must be escaped in XML.
    texts = [
        "3000241214070011433",
        ' <a> & "b"\r\n',
        "bell\x07 _x0007_",
        "面馆 🌶",
        None,
    ]
    header = ["Text", "N"]
    cells = [[text, str(i)] for i, text in enumerate(texts)]
    sheet_keys = [("A/B", "One"), ("A/B", "Two"), ("A?B", "One")]
    sheets_df = spark.createDataFrame(
        [(*key, header) for key in sheet_keys], ["book", "sheet", "headers"]
    )
    rows_df = spark.createDataFrame(
        [("A/B", "One", row, [False, True]) for row in reversed(cells)],
        WORKBOOK_ROW_SCHEMA,
    )

    manifest_df = workbooks.write_workbooks(
        sheets_df, rows_df, [F.get("cells", 1)], str(output), "books", rows_per_sheet=2
    )
    assert {
        book: read_stored_workbook(path)
        for book, path in rows(manifest_df, "book", "path")
    } == {
        "A/B": {
            "One": [header, *cells[:2]],
            "One 2": [header, *cells[2:4]],
            "One 3": [header, cells[4]],
            "Two": [header],
        },
        "A?B": {"One": [header]},
    }
    assert list_folder(output) == ["books"] and len(list_folder(output / "books")) == 2


def test_large_sheet_is_rendered_across_multiple_tasks(spark, configure, output):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sheets_df = spark.createDataFrame(
        [("A", "One", ["N"])], ["book", "sheet", "headers"]
    )
    rows_df = spark.range(30_000).selectExpr(
        "'A' book",
        "'One' sheet",
        "array(string(id)) cells",
        "array(true) numeric",
        "id",
    )
    manifest_df = workbooks.write_workbooks(
        sheets_df, rows_df, ["id"], str(output), "books"
    )
    assert read_stored_workbook(manifest_df.first().path) == {
        "One": [["N"], *([str(i)] for i in range(30_000))]
    }
    assert rows(
        workbooks.read_workbook_rows(manifest_df).select(
            workbooks.extract_cell_text(0).cast("long")
        )
    ) == rows(rows_df, "id")


def test_failed_export_leaves_no_workbook(spark, output):
    sheets_df = spark.createDataFrame(
        [("A", "One", ["N"])], ["book", "sheet", "headers"]
    )
    rows_df = spark.createDataFrame([("A", "One", ["1"], [True])], WORKBOOK_ROW_SCHEMA)
    with pytest.raises(Exception, match="stopped midway"):
        workbooks.write_workbooks(
            sheets_df,
            with_failing_column(rows_df, "cells"),
            ["numeric"],
            str(output),
            "books",
        )
    assert not list(output.rglob("*"))


def test_task_retry_after_write_does_not_duplicate_workbook(spark, output, monkeypatch):
    def assemble_then_fail_once(folder, batches, original_assemble=workbooks._assemble):
        yield from original_assemble(folder, batches)
        assert TaskContext.get().attemptNumber() > 0, "executor lost"

    monkeypatch.setattr(workbooks, "_assemble", assemble_then_fail_once)
    path = workbooks.write_workbook(spark.range(3), str(output), "books")
    assert read_stored_workbook(path) == {"Report": [["id"], ["0"], ["1"], ["2"]]}
    assert [file.name for file in output.rglob("*") if file.is_file()] == [
        Path(path).name
    ]
