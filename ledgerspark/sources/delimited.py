"""Parsing of CSV files with per-file headers.

Spark's CSV source matches columns across files by position and drops extra fields, so these files
are split into records and fields with column expressions instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import Cell, is_filled
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.sources.uploads import with_headers

# A quote is special only at the start of a field, and an unterminated quote runs to the end of the input.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def parse_csv_files(uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its headers and ``records``. An empty file has null headers."""
    files = with_columns_no_pushdown(
        uploads,
        records=F.regexp_extract_all(_decode_content(), F.lit(_RECORD_PATTERN), 0),
    )
    return with_headers(files.drop("file_bytes"), _split_fields(F.get("records", 0)))


def explode_csv_rows(files: DataFrame) -> DataFrame:
    """Return one row per data record, with its ``row_no`` and ``cells``."""
    return (
        _explode_data_records(files)
        .withColumn("cells", _split_fields("record"))
        .drop("record")
    )


def parse_and_repair_rows(
    uploads: DataFrame, free_text_positions: Mapping[int, int]
) -> DataFrame:
    """Parse files line by line and normalize each row to the header's column count, recording the ``repair``.

    Short rows are ``padded``. ``free_text_positions`` maps a column count to the 1-based column that a long row's
    extra fields are merged into (``joined``); for other column counts the row is truncated (``cut``).
    """
    files = with_columns_no_pushdown(
        uploads, records=F.filter(F.split(_decode_content(), r"\r?\n"), is_filled)
    )
    files = with_headers(
        files.drop("file_bytes"), _split_fields(F.get("records", 0), skip_spaces=True)
    )
    rows = _explode_data_records(files).withColumn(
        "fields", _split_fields("record", skip_spaces=True)
    )

    num_columns = F.size("headers")
    num_extra = F.size("fields") - num_columns
    position_map = F.create_map(
        *(F.lit(number) for pair in free_text_positions.items() for number in pair)
    )
    position = F.try_element_at(position_map, num_columns)
    repair = (
        F.when(num_extra == 0, "none")
        .when(num_extra < 0, "padded")
        .when(position.isNull(), "cut")
        .otherwise("joined")
    )
    merged_fields = F.concat(
        F.slice("fields", 1, position - 1),
        F.array(F.array_join(F.slice("fields", position, num_extra + 1), ", ")),
        F.slice("fields", position + num_extra + 1, num_columns),
    )
    resized_fields = F.slice(
        F.concat("fields", F.array_repeat(F.lit(""), -num_extra)), 1, num_columns
    )
    cells = F.when(repair == "joined", merged_fields).otherwise(resized_fields)
    return rows.withColumns({"cells": cells, "repair": repair}).drop("record", "fields")


def _decode_content() -> Column:
    """Decode the file as UTF-8 and strip the byte-order mark. Invalid bytes become U+FFFD."""
    return F.regexp_replace(
        F.make_valid_utf8(F.col("file_bytes").cast("string")),
        "^\N{BYTE ORDER MARK}",
        "",
    )


def _explode_data_records(files: DataFrame) -> DataFrame:
    records = files.select("*", F.posexplode("records").alias("row_no", "record")).drop(
        "records"
    )
    return records.filter("row_no > 0").withColumn(
        "row_no", F.col("row_no").cast("bigint")
    )


def _split_fields(record: Cell, skip_spaces: bool = False) -> Column:
    pattern = rf",{' *+' if skip_spaces else ''}({_QUOTED_PATTERN}[^,]*+)"
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(pattern)), _unquote
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
