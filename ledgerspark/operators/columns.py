"""Column and schema utilities."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so expensive expressions are evaluated once.

    Catalyst pushes a filter below a projection by inlining the projected expression into every term of the
    predicate, which would parse the same value several times per row. It does not inline generator output.
    """
    values = F.struct(
        *(value.alias(f"_once_{name}") for name, value in columns.items())
    )
    names = dict.fromkeys([*df.columns, *columns])
    select_exprs = (
        f"_once_{name} AS {name}" if name in columns else quoted(name) for name in names
    )
    return df.select("*", F.inline(F.array(values))).selectExpr(*select_exprs)


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark can resolve it even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Add numeric suffixes to names that collide with an earlier name or with ``taken``, ignoring case."""
    seen = {name.lower() for name in taken}
    result = []
    for name in names:
        candidate = base_name = name or "(empty)"
        suffix = 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{base_name} ({suffix})"
        seen.add(candidate.lower())
        result.append(candidate)
    return result


def conform_to_schema(
    df: DataFrame, column_mapping: Mapping[str, str], keep_extra: bool = False
) -> DataFrame:
    """Select and rename columns using ``column_mapping``, an ordered map from output name to source column.

    Source columns are matched case-insensitively, and missing ones are filled with nulls.
    """
    existing = {name.lower(): name for name in df.columns}
    select_exprs = [
        f"{quoted(existing[source.lower()]) if source.lower() in existing else 'string(NULL)'} AS {quoted(name)}"
        for name, source in column_mapping.items()
    ]
    mapped_cols = {source.lower() for source in column_mapping.values()}
    extra_cols = [
        quoted(name)
        for key, name in existing.items()
        if keep_extra and key not in mapped_cols
    ]
    return df.selectExpr(*select_exprs, *extra_cols)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    result, *others = dfs
    for df in others:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def distinct_values(df: DataFrame, name: str) -> list:
    """Collect a column's sorted, distinct non-null values for a pivot. Raise if they exceed Spark's pivot limit."""
    conf_key = "spark.sql.pivotMaxValues"
    max_values = int(df.sparkSession.conf.get(conf_key))
    rows = (
        df.select(name)
        .dropna()
        .distinct()
        .orderBy(name)
        .limit(max_values + 1)
        .collect()
    )
    if len(rows) > max_values:
        raise ValueError(
            f"{name} has more than {max_values} values; raise {conf_key} to give each a column"
        )
    return [row[0] for row in rows]


def row_to_json(df: DataFrame) -> Column:
    """Serialise all columns of a row to a JSON object, including null fields."""
    return F.to_json(F.struct(*map(quoted, df.columns)), {"ignoreNullFields": "false"})
