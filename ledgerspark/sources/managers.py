"""Account manager lookup by username or name, with or without the ``BD`` job title prefix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import SHOPEEFOOD
from ledgerspark.functions.text import Cell, column, folded, trimmed, null_if_empty
from ledgerspark.operators.joins import join_lookup
from ledgerspark.sources.exports import get_live_merchants
from ledgerspark.sources.roster import filter_logins_by_sheet, filter_by_platform

_JOIN_KEYS = ["field", "value"]


def match_manager_rows(
    terms: DataFrame, logins: DataFrame, roster: DataFrame
) -> DataFrame:
    """Match each distinct, normalized ``term`` to ShopeeFood roster rows, recording which fields matched.

    A term resolves to the usernames and manager names of matching staff, or is used as is if no staff match.
    """
    name_cols = (
        null_if_empty(folded(name)).alias(name) for name in ("username", "manager")
    )
    staff = (
        filter_logins_by_sheet(logins, "staff")
        .select(*name_cols)
        .distinct()
        .withColumn("untitled", _strip_title_prefix("manager"))
    )

    search_keys = _unpivot_fields(
        terms, username=["term"], manager=[_strip_title_prefix("term")]
    )
    matched_staff = join_lookup(
        search_keys,
        _unpivot_fields(staff, username=["username"], manager=["untitled"]),
        _JOIN_KEYS,
    ).drop(*_JOIN_KEYS)
    resolved_keys = _unpivot_fields(
        matched_staff, username=["username"], manager=["manager", "untitled"]
    ).select("term", *_JOIN_KEYS)
    fallback_keys = _unpivot_fields(
        terms.join(matched_staff, "term", "left_anti"),
        username=["term"],
        manager=["term"],
    )

    roster_rows = _unpivot_fields(
        filter_by_platform(roster, SHOPEEFOOD),
        username=[folded("username")],
        manager=[folded("manager")],
    )
    matches = join_lookup(
        roster_rows, resolved_keys.unionByName(fallback_keys).distinct(), _JOIN_KEYS
    )
    matched_on = F.when(F.count("*") > 1, "both").otherwise(F.min("field"))
    return matches.groupBy("term", "roster_row").agg(matched_on.alias("matched_on"))


def get_managed_merchants(
    managers: Sequence[str], logins: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the live Shopee merchants assigned to the given managers."""
    terms = roster.sparkSession.createDataFrame(
        [(manager,) for manager in managers], "term string"
    )
    matches = match_manager_rows(
        terms.select(folded("term").alias("term")).distinct(), logins, roster
    )
    return (
        get_live_merchants(roster)
        .join(matches, "roster_row", "left_semi")
        .select("merchant")
    )


def _strip_title_prefix(manager: Cell) -> Column:
    return trimmed(F.regexp_replace(manager, "^bd ", ""))


def _unpivot_fields(df: DataFrame, **fields: list[Cell]) -> DataFrame:
    """Unpivot to one row per ``field`` and ``value``, so that an OR across columns becomes a single equi-join."""
    pairs = [
        F.struct(F.lit(field).alias("field"), column(value).alias("value"))
        for field, values in fields.items()
        for value in values
    ]
    return df.select("*", F.inline(F.array(*pairs)))
