"""Helpers that copy the sample tables with about 20% of the cells fuzzed. All injected values are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerspark.sources.tables import SCHEMAS

DIRTY_STRINGS = [
    "",
    " ",
    "\xa0\t",
    "-",
    " NaN ",
    "0",
    "-0.004",
    "1.2.3",
    "12,5",
    "a_b|c/d\\e",
    "_",
    'O\'Neil "x"',
    "面馆 🌶",
    "x\ny",
]
DIRTY_JSON_VALUES = [None, "", "7", 0, 3, True, [], {}, {"value": 5}]

# Key columns are left unchanged, and non-nullable columns are never set to null.
PRESERVED_COLUMNS = {
    "file_id",
    "row_no",
    "response_id",
    "page_id",
    "roster_row",
    "login_row",
    "request_id",
    "upload_id",
}
NON_NULL_COLUMNS = {
    "feed",
    "file_name",
    "modified_at",
    "range_start",
    "range_end",
    "booking_id",
    "metric",
    "fetched_at",
    "endpoint",
    "page_no",
    "sheet",
    "requested_at",
    "kind",
    "file_bytes",
}


def write_fuzzed_tables(sample_dir: Path, output_dir: Path, seed: int = 0) -> None:
    for name in (name for name in SCHEMAS if (sample_dir / f"{name}.parquet").exists()):
        rng = random.Random(f"{name} {seed}")
        table = pq.read_table(sample_dir / f"{name}.parquet")
        for index, field in enumerate(table.schema):
            if field.name not in PRESERVED_COLUMNS and (name, field.name) != (
                "dim_merchants",
                "store_id",
            ):
                cells = table[field.name].to_pylist()
                is_required = field.name in NON_NULL_COLUMNS or (name, field.name) == (
                    "gofood_responses",
                    "store_id",
                )
                fuzzed_cells = [
                    _fuzz_cell(cell, cells, field, is_required, rng) for cell in cells
                ]
                table = table.set_column(
                    index, field, pa.array(fuzzed_cells, field.type)
                )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _fuzz_cell(
    cell, column_values: list, field: pa.Field, is_required: bool, rng: random.Random
):
    """Return the cell, occasionally replaced by another row's value, nulled, padded, upper-cased or corrupted."""
    if rng.random() > (0.05 if is_required else 0.2):
        return cell
    candidates = (
        [rng.choice(column_values)]
        if is_required
        else [rng.choice(column_values), None]
    )
    if field.name == "body":
        candidates += [_fuzz_json(cell, rng)] * 6
    elif field.type == pa.string() and not is_required:
        candidates += [rng.choice(DIRTY_STRINGS), f" {cell} ", str(cell).upper()]
    return rng.choice(candidates)


def _fuzz_json(text: str | None, rng: random.Random) -> str | None:
    def fuzz_value(value):
        if rng.random() < 0.05:
            return rng.choice(DIRTY_JSON_VALUES)
        if isinstance(value, dict):
            return {
                key: fuzz_value(value[key])
                for key in rng.sample(list(value), len(value))
            }
        return list(map(fuzz_value, value)) if isinstance(value, list) else value

    try:
        return json.dumps(fuzz_value(json.loads(text)))
    except (TypeError, ValueError):
        return text
