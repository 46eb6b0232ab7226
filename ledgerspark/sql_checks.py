"""Reference SQL for validating job results with DuckDB.

Each job's statement is in ``sql/<job>.sql`` next to its code. Shared macros and views are in
``definitions.sql``; after running that file in DuckDB, the statements run unmodified.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
DEFINITIONS_PATH = _PACKAGE_DIR / "definitions.sql"


def build_check_statements() -> dict[str, str]:
    """Build a standalone statement for each job with reference SQL, with dependencies as CTEs and macros inlined."""
    definitions = DEFINITIONS_PATH.read_text(encoding="utf-8")
    macros = re.findall(
        r"^CREATE MACRO (\w+)\(cell\) AS\s(.*?);$", definitions, re.M | re.S
    )
    views = dict(
        re.findall(r"^CREATE VIEW (\w+) AS\s(.*?);$", definitions, re.M | re.S)
    )
    paths = sorted(
        path
        for package in ("plans", "streaming")
        for path in _PACKAGE_DIR.glob(f"{package}/sql/*.sql")
    )
    job_queries = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    statements = {}
    for job in job_queries:
        ctes = _collect_dependencies(job, views | job_queries, {})
        statement = "WITH " + ",\n".join(
            f"{name} AS (\n{body}\n)" for name, body in ctes.items()
        )
        for macro, body in reversed(macros):
            statement = _inline_macro(statement, macro, body)
        statements[job] = f"{statement}\nSELECT * FROM {job}"
    return statements


def _collect_dependencies(
    name: str, relations: dict[str, str], resolved: dict[str, str]
) -> dict[str, str]:
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", relations[name]):
        if dependency in relations and dependency not in resolved:
            _collect_dependencies(dependency, relations, resolved)
    resolved[name] = relations[name]
    return resolved


def _inline_macro(statement: str, macro: str, body: str) -> str:
    while call := re.search(rf"\b{macro}\(", statement):
        end, depth = call.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(statement[end], 0)
            end += 1
        argument = statement[call.end() - 1 : end]
        expanded = argument.join(re.split(r"\bcell\b", body))
        statement = f"{statement[: call.start()]}({expanded}){statement[end:]}"
    return statement
