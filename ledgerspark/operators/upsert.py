"""Side-effect-free upserts that merge a batch into a stored table and return the result."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.columns import quoted

ALWAYS_UPDATE = "true"


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert batch rows with new keys and update matching rows. Keys must be unique and non-null on both sides.

    Without ``update_conditions``, a batch row replaces the stored row. Otherwise only the listed columns are
    updated, each when its SQL condition on ``stored.*`` and ``batch.*`` is true, even if the new value is null.
    """
    keys = list(keys)
    if update_conditions is None:
        return stored.join(batch, keys, "left_anti").unionByName(batch)

    def build_merge_expr(name: str) -> str:
        use_batch_value = (
            f"_stored IS NULL OR (_batch AND ({update_conditions.get(name, 'false')}))"
        )
        return f"if({use_batch_value}, batch.{quoted(name)}, stored.{quoted(name)}) AS {quoted(name)}"

    target = stored.withColumn("_stored", F.lit(True)).alias("stored")
    source = batch.withColumn("_batch", F.lit(True)).alias("batch")
    joined = target.join(source, keys, "full_outer")
    return joined.selectExpr(
        *(
            quoted(name) if name in keys else build_merge_expr(name)
            for name in stored.columns
        )
    )


def build_change_condition(
    columns: Sequence[str], update_conditions: Mapping[str, str] | None = None
) -> str:
    """Build a SQL predicate, on as few columns as possible, that is true whenever :func:`upsert` changes a stored row."""
    conditions = (
        dict.fromkeys(columns, ALWAYS_UPDATE)
        if update_conditions is None
        else update_conditions
    )
    predicates = {
        (
            f"NOT (batch.{quoted(name)} <=> stored.{quoted(name)})"
            if condition == ALWAYS_UPDATE
            else f"({condition})"
        )
        for name, condition in conditions.items()
    }
    return " OR ".join(sorted(predicates)) or "false"
