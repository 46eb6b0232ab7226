"""DuckDB reference queries for the corpus jobs whose full output can be expressed in SQL."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

BENCHMARK_CONTAMINATION_SQL = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
