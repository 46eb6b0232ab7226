"""Helpers for shuffling full export lines efficiently.

A job selects lines using a few narrow columns and then fetches their cells in a single shuffle. Each line's cells are
packed into one string to avoid Spark's per-cell offset and padding overhead. Adjacent lines from the same file are
co-located, which improves compression of both the shuffle data and the output files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.columns import quoted
from ledgerspark.operators.ranking import keep_first_per_key
from ledgerspark.sources.ledger import LINE_KEY

# Co-locate a file's lines in blocks of 32 row numbers, so a large file is still distributed across all tasks.
_BLOCK_BITS = 5

# A lone escape character encodes a null cell.
_SEPARATOR, _ESCAPE = "\x1f", "\x1b"


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def pack_columns(names: Sequence[str]) -> Column:
    """Pack string columns into one string that :func:`unpack_columns` restores losslessly, including nulls."""
    escaped = (
        f"replace(replace({quoted(name)}, '{_ESCAPE}', '{_ESCAPE}e'), '{_SEPARATOR}', '{_ESCAPE}s')"
        for name in names
    )
    cells = ", ".join(f"coalesce({cell}, '{_ESCAPE}')" for cell in escaped)
    return F.expr(f"concat_ws('{_SEPARATOR}', {cells})")


def unpack_columns(df: DataFrame, packed_col: str, names: Sequence[str]) -> DataFrame:
    """Replace ``packed_col`` with one column per name. A null packed value yields all nulls."""
    cells = (
        f"{_unescape_cell_sql(f'{packed_col}[{index}]')} AS {quoted(name)}"
        for index, name in enumerate(names)
    )
    return (
        df.withColumn(packed_col, F.split(packed_col, _SEPARATOR))
        .selectExpr("*", *cells)
        .drop(packed_col)
    )


def unpack_non_null_cells(packed_col: str, names: Sequence[str]) -> Column:
    """Return the non-null cells of ``packed_col`` as a map keyed by column name."""
    cells = F.expr(
        f"transform(split({packed_col}, '{_SEPARATOR}'), cell -> {_unescape_cell_sql('cell')})"
    )
    return F.map_filter(
        F.map_from_arrays(F.lit(list(names)), cells), lambda _, cell: cell.isNotNull()
    )


def fetch_lines(source_df: DataFrame, selected_df: DataFrame, key: Column) -> DataFrame:
    """Join ``selected_df`` to its full lines in ``source_df`` on file ID, row number and ``key`` (as ``_key``).

    String columns are packed into ``_cells`` and source lines are deduplicated. As long as the result keeps its
    ``_block`` column, :func:`join_by_line` does not shuffle or sort it again.
    """
    string_cols = text_columns(source_df)
    lines = source_df.withColumns(
        {"_key": key, "_cells": pack_columns(string_cols), "_block": _block(*LINE_KEY)}
    ).drop(*string_cols)
    deduplicated_df = keep_first_per_key(
        lines.repartition("_block"), ["_block", *LINE_KEY, "_key"], ["_cells"]
    )
    return _join_in_blocks(deduplicated_df, selected_df, [*LINE_KEY, "_key"], "inner")


def join_by_line(lines: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join ``lines`` to ``right_df`` on file ID and row number."""
    return _join_in_blocks(lines, right_df.dropna(subset=LINE_KEY), LINE_KEY, "left")


def _join_in_blocks(
    lines: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    block = _block(*LINE_KEY)
    if "_block" in lines.columns:
        # Force a sort-merge join: Spark underestimates the size of packed cells and would broadcast too much data.
        block = F.col("_block")
        right_df = right_df.hint("merge")
    right_key = F.struct(*(F.col(key_aliases[key]).alias(key) for key in join_keys))
    # Compare the keys with between(), since an equality would make Spark partition by them as well.
    join_condition = (
        block == _block(*(key_aliases[key] for key in LINE_KEY))
    ) & F.struct(*join_keys).between(right_key, right_key)
    return lines.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def _block(file_id: str, row_no: str) -> Column:
    return F.xxhash64(file_id, F.shiftright(row_no, _BLOCK_BITS))


def _unescape_cell_sql(cell: str) -> str:
    unescaped = f"replace(replace({cell}, '{_ESCAPE}s', '{_SEPARATOR}'), '{_ESCAPE}e', '{_ESCAPE}')"
    return f"if({cell} = '{_ESCAPE}', NULL, {unescaped})"
