"""Distributed XLSX writer that runs on the executors.

A workbook is one file, but its rows need not pass through one task. Spark numbers the rows, each task renders,
compresses and checksums its own partition, and the final stage only streams the chunks into the file.
"""

import io
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerspark.functions.text import null_if_empty
from ledgerspark.operators.columns import quoted, union_by_name
from ledgerspark.operators.ranking import (
    Order,
    add_global_row_number,
    add_group_row_number,
)
from ledgerspark.sinks.archive import ZipStreamWriter, CompressedChunk
from ledgerspark.sinks.reports import next_available_path
from ledgerspark.sinks.xlsx import (
    XML_ENTITIES,
    add_workbook_metadata,
    add_sheet,
    column_letters,
    compress_rows,
    sheet_member_path,
)
from ledgerspark.storage import DraftFolder, Location, list_files, task_file_system
from ledgerspark.workspace import checkpoint_frame, measured

# XLSX allows 1,048,576 rows per sheet, including the header row.
ROWS_PER_SHEET = 1_048_575

Batches = Iterable[pa.RecordBatch]

_POSITION_COLUMNS = ["book", "sheet", "part", "line"]
_CHUNK_TYPE = pa.struct(
    {"data": pa.binary(), "size": pa.int64(), "crc": pa.int64(), "shift": pa.int64()}
)


class CopyNumbering(NamedTuple):
    """Suffix format for workbook copies: ``mark``, then a number starting at ``first``, zero-padded to ``digits``."""

    mark: str
    first: int
    digits: int


def write_workbooks(
    sheets: DataFrame,
    rows: DataFrame,
    order_by: Order,
    folder: str,
    name: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Write one workbook per ``book`` into ``folder/name`` and return a manifest with its ``path`` and ``sheets``.

    ``sheets`` has one row per ``book`` and ``sheet`` name, with its ``headers`` and an optional ``sheet_no`` that
    orders the sheets. ``rows`` has ``book``, ``sheet``, the ``cells`` as strings, and a ``numeric`` flag for each cell.
    An empty sheet keeps its header, and rows beyond ``rows_per_sheet`` overflow into ``<sheet> 2``. The folder is
    published only when all its workbooks are complete, so failed attempts leave no partial output.
    """
    spark = sheets.sparkSession
    sheet_files = sheets.withColumn(
        "file_name", F.concat(file_stem(F.col("book")), F.lit(".xlsx"))
    )
    target = Location(spark, next_available_path(spark, folder, name))
    with DraftFolder(spark, folder) as staging_dir:
        manifest = _assemble_workbooks(
            _pieces(sheet_files, rows, order_by, rows_per_sheet),
            staging_dir,
            staging_dir / "done",
        )
        if (staging_dir / "done").exists():
            (staging_dir / "done").move_to(target)
    return _with_paths(manifest, target)


def add_workbooks(
    sheets: DataFrame,
    rows: DataFrame,
    order_by: Order,
    root: str,
    numbering: CopyNumbering,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Like :func:`write_workbooks`, but write alongside existing workbooks, using the next copy number.

    ``sheets`` also has each book's ``folder`` under ``root`` and the ``stem`` of its file name. File names are resolved
    before anything is written, so a retried task overwrites only its own file.
    """
    target = Location(sheets.sparkSession, root)
    pattern = rf"^([^/]+)/([^/]+?)(?:{numbering.mark}(\d{{1,9}}))?\.xlsx\z"
    folder, stem, copy_number = (
        null_if_empty(F.regexp_extract("relative_path", pattern, group))
        for group in (1, 2, 3)
    )
    existing_files = list_files(target, sheets.select("folder").distinct()).groupBy(
        folder.alias("folder"), stem.alias("stem")
    )
    next_copy_numbers = existing_files.agg(
        F.coalesce(F.max(copy_number.cast("int")) + 1, F.lit(numbering.first)).alias(
            "copy"
        )
    )
    suffix = F.when(F.isnull("copy"), "").otherwise(
        F.format_string(f"{numbering.mark}%0{numbering.digits}d", "copy")
    )
    sheet_files = sheets.join(next_copy_numbers, ["folder", "stem"], "left")
    sheet_files = measured(
        sheet_files.withColumn(
            "file_name", F.format_string("%s/%s%s.xlsx", "folder", "stem", suffix)
        )
    )
    with DraftFolder(target.spark, root) as staging_dir:
        return _with_paths(
            _assemble_workbooks(
                _pieces(sheet_files, rows, order_by, rows_per_sheet),
                staging_dir,
                target,
            ),
            target,
        )


def file_stem(name: Column, unique_key: Column | None = None) -> Column:
    """Build a sanitized file stem, suffixed with a hash of ``unique_key`` (default: ``name``) to avoid collisions."""
    sanitized = F.substring(
        F.regexp_replace(F.regexp_replace(name, r"\W+", "_"), "^_+", ""), 1, 120
    )
    return F.format_string(
        "%s-%s",
        sanitized,
        F.substring(F.sha2(name if unique_key is None else unique_key, 256), 1, 20),
    )


def write_workbook(
    frame: DataFrame, folder: str, name: str, rows_per_book: int = ROWS_PER_SHEET
) -> str:
    """Write a DataFrame as a workbook in ``folder/name``, preserving row order. Returns the file's path.

    With more than ``rows_per_book`` rows, the data is split into numbered workbooks that are written in parallel, and
    the path of their folder is returned instead.
    """
    if rows_per_book < 1:
        raise ValueError("a workbook holds at least 1 row")
    key_cols = [F.lit(name).alias("book"), F.lit("Report").alias("sheet")]
    rows = frame.select(
        *key_cols,
        F.array(
            *(F.col(quoted(column)).cast("string") for column in frame.columns)
        ).alias("cells"),
        F.lit(
            [isinstance(field.dataType, NumericType) for field in frame.schema]
        ).alias("numeric"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = checkpoint_frame(rows)
    num_books = max(1, math.ceil(rows.count() / rows_per_book))
    sheets = frame.sparkSession.range(num_books).select(
        "id", *key_cols, F.lit(frame.columns).alias("headers")
    )
    if num_books == 1:
        return write_workbooks(sheets, rows, ["place"], folder, name).first().path

    def format_book_name(index: Column) -> Column:
        return F.format_string(f"%0{len(str(num_books))}d %s", index + 1, "book")

    book_name = format_book_name(F.expr(f"(row_no - 1) div {rows_per_book}"))
    rows = add_global_row_number(rows, ["place"], "row_no").withColumn(
        "book", book_name
    )
    manifest = write_workbooks(
        sheets.withColumn("book", format_book_name(F.col("id"))),
        rows,
        ["place"],
        folder,
        name,
    )
    return manifest.first().path.rpartition("/")[0]


def read_workbook_rows(
    manifest: DataFrame, rows_per_sheet: int = ROWS_PER_SHEET
) -> DataFrame:
    """Read a manifest's workbooks and return the ``book``, ``sheet``, ``row_no`` and ``xml`` of every data row."""
    sheets = manifest.select("*", F.posexplode("sheets").alias("index", "sheet"))
    sheets = sheets.withColumn(
        "before", F.expr("index + 1 - array_position(sheets, sheet)") * rows_per_sheet
    )
    # Each row is tiny but expensive to process, so size-based partitioning would give too little parallelism.
    num_partitions = manifest.sparkSession.sparkContext.defaultParallelism
    blocks = sheets.repartition(num_partitions).mapInArrow(
        _unzip_sheets, "book string, sheet string, before bigint, xml string"
    )
    rows = blocks.withColumn("xml", F.explode(F.split("xml", "<row ")))
    sheet_row_no = F.regexp_extract("xml", r'^r="(\d+)"', 1).try_cast("bigint")
    return rows.filter(sheet_row_no > 1).select(
        "book", "sheet", (F.col("before") + sheet_row_no - 1).alias("row_no"), "xml"
    )


def extract_cell_text(index: int | Column) -> Column:
    """Extract a cell's text from a row returned by :func:`read_workbook_rows`. Empty cells are null."""
    letters = (
        F.lit(column_letters(index))
        if isinstance(index, int)
        else _column_letters(index)
    )
    pattern = F.concat(F.lit('<c r="'), letters, F.lit(r'\d+".*?<[vt]\b.*?>([^<]*)'))
    return F.transform(
        F.array(F.call_function("regexp_extract", F.col("xml"), pattern)), _unescape_xml
    )[0]


def _column_letters(index: Column) -> Column:
    def get_letter(min_index: int, step: int) -> Column:
        return F.when(
            index >= min_index,
            F.char(F.floor((index - min_index) / step) % 26 + ord("A")),
        )

    return F.concat_ws(
        "", get_letter(26 * 27, 26 * 26), get_letter(26, 26), get_letter(0, 1)
    )


def _unescape_xml(text: Column) -> Column:
    entities = F.create_map(
        *(
            F.lit(item)
            for char, entity in XML_ENTITIES.items()
            for item in (entity, char)
        )
    )

    def unescape_token(token: Column) -> Column:
        decoded = F.when(
            token.startswith("_x"),
            F.decode(F.unhex(F.substring(token, 3, 4)), "UTF-16BE"),
        )
        return F.coalesce(entities[token], decoded, token)

    tokens = F.regexp_extract_all(text, F.lit("_x[0-9A-F]{4}_|&[^;]+;|[^_&]+|_"), 0)
    return F.when(
        text.rlike("&|_x"), F.array_join(F.transform(tokens, unescape_token), "")
    ).when(text != "", text)


def _pieces(
    sheets: DataFrame, rows: DataFrame, order_by: Order, rows_per_sheet: int
) -> DataFrame:
    """Render each workbook into ordered chunks. Each sheet starts with a row holding its headers and ``file_name``."""
    if not 1 <= rows_per_sheet <= ROWS_PER_SHEET:
        raise ValueError(f"a sheet holds 1 to {ROWS_PER_SHEET} rows")
    index = F.col("position") - 1
    chunk_schema = "struct<data: binary, size: bigint, crc: bigint, shift: bigint>"
    chunks = (
        add_group_row_number(rows, ["book", "sheet"], order_by)
        .withColumns(
            {
                "part": F.floor(index / rows_per_sheet) + 1,
                "line": index % rows_per_sheet + 2,
            }
        )
        .select(*_POSITION_COLUMNS, "cells", "numeric")
        .sortWithinPartitions(*_POSITION_COLUMNS)
        .mapInArrow(
            _render_chunks,
            f"book string, sheet string, part bigint, line bigint, piece {chunk_schema}",
        )
    )
    sheet_no = "sheet_no" if "sheet_no" in sheets.columns else "0 AS sheet_no"
    header_rows = sheets.selectExpr(
        "book", "sheet", "1L AS part", "1L AS line", "headers", "file_name", sheet_no
    )
    return (
        union_by_name([chunks, header_rows])
        .repartition("book")
        .sortWithinPartitions(*_POSITION_COLUMNS)
    )


def _assemble_workbooks(
    chunks: DataFrame, staging_dir: Location, target: Location
) -> DataFrame:
    assemble = partial(_assemble, (staging_dir.qualified(), target.qualified()))
    return measured(
        chunks.mapInArrow(
            assemble, "book string, file_name string, sheets array<string>"
        )
    )


def _with_paths(manifest: DataFrame, folder: Location) -> DataFrame:
    return manifest.select(
        "book",
        F.concat(F.lit(f"{folder.qualified()}/"), "file_name").alias("path"),
        "sheets",
    )


def _render_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Render each run of consecutive rows as one compressed chunk."""
    for batch in batches:
        positions, cells = (
            batch.select(_POSITION_COLUMNS).to_pylist(),
            batch["cells"].to_pylist(),
        )
        expected_positions = [
            None,
            *(position | {"line": position["line"] + 1} for position in positions),
        ]
        run_starts = [
            index
            for index, position in enumerate(positions)
            if position != expected_positions[index]
        ]
        chunks = [
            compress_rows(
                positions[start]["line"],
                cells[start:end],
                batch["numeric"][start].as_py(),
            )
            for start, end in pairwise([*run_starts, len(positions)])
        ]
        yield batch.select(_POSITION_COLUMNS).take(run_starts).append_column(
            "piece", pa.array(chunks, _CHUNK_TYPE)
        )


def _assemble(folders: tuple[str, str], batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write a task's workbooks. Each attempt stages its own files in the first folder and moves them to the second."""
    (fs, staging_dir), (_, target) = map(task_file_system, folders)
    fs.create_dir(staging_dir)

    def write_book(book: str, chunks: Iterable[dict]) -> dict:
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}.part"
        parts = []
        with fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            archive = ZipStreamWriter(stream)
            for sheet, sheet_chunks in groupby(chunks, key=itemgetter("sheet")):
                header_row = next(sheet_chunks)
                for part, part_chunks in groupby(
                    chain([header_row], sheet_chunks), key=itemgetter("part")
                ):
                    parts.append((header_row["sheet_no"], sheet, part))
                    body = (
                        CompressedChunk(**row["piece"])
                        for row in part_chunks
                        if row["piece"]
                    )
                    add_sheet(archive, len(parts), header_row["headers"], body)
            tab_order = sorted(enumerate(parts, 1), key=itemgetter(1))
            add_workbook_metadata(
                archive,
                {
                    sheet_id: sheet if part == 1 else f"{sheet} {part}"
                    for sheet_id, (_, sheet, part) in tab_order
                },
            )
            archive.finish()
        path = f"{target}/{header_row['file_name']}"
        fs.create_dir(path.rpartition("/")[0])
        fs.move(temp_path, path)
        return {
            "book": book,
            "file_name": header_row["file_name"],
            "sheets": [sheet for _, sheet, _ in parts],
        }

    books = groupby(
        (chunk for batch in batches for chunk in batch.to_pylist()),
        key=itemgetter("book"),
    )
    for manifest_rows in batched(
        (write_book(book, chunks) for book, chunks in books), 1_000
    ):
        yield pa.RecordBatch.from_pylist(list(manifest_rows))


def _unzip_sheets(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each sheet's XML in blocks split at row boundaries. Unzipping also verifies the sheet's checksum."""
    for sheet in (sheet for batch in batches for sheet in batch.to_pylist()):
        fs, path = task_file_system(sheet["path"])
        metadata = {name: sheet[name] for name in ("book", "sheet", "before")}
        with fs.open_input_file(path) as stream, ZipFile(stream) as archive:
            reader, remainder = (
                io.TextIOWrapper(
                    archive.open(sheet_member_path(sheet["index"] + 1)),
                    "utf-8",
                    newline="",
                ),
                "",
            )
            while block := reader.read(1 << 20):
                rows, _, remainder = (remainder + block).rpartition("</row>")
                yield pa.RecordBatch.from_pylist([metadata | {"xml": rows}])
