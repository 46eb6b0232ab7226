"""Parse and validate manually entered report run requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import GOFOOD, GRABFOOD, SHOPEEFOOD, platform_of
from ledgerspark.functions.text import (
    cleaned,
    folded,
    listed_names,
    empty_if_null,
    strip_trailing_underscores,
)
from ledgerspark.functions.times import typed_date
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.joins import join_lookup
from ledgerspark.sources.roster import is_live, label, login

PLATFORM_FEEDS = {GRABFOOD: "grab", SHOPEEFOOD: "shopee", GOFOOD: "gofood"}


def with_validated_range(requests: DataFrame) -> DataFrame:
    """Add ``range_start``, ``range_end`` and a ``verdict``: ``valid``, ``reversed`` or ``unreadable``."""
    parsed = with_columns_no_pushdown(
        requests, range_start=typed_date("start_text"), range_end=typed_date("end_text")
    )
    is_ordered = F.col("range_start") <= F.col("range_end")
    return parsed.withColumn(
        "verdict",
        F.when(is_ordered, "valid")
        .when(~is_ordered, "reversed")
        .otherwise("unreadable"),
    )


def filter_valid_requests(requests: DataFrame, feed: str) -> DataFrame:
    return with_validated_range(requests.filter(F.col("feed") == feed)).filter(
        "verdict = 'valid'"
    )


def has_name_filter() -> Column:
    """Return whether a request is restricted to specific outlets."""
    return F.array_size(listed_names("outlet_names")) > 0


def explode_requested_names(requests: DataFrame) -> DataFrame:
    """Return one row per request and normalized ``name``. Requests without a name filter produce no rows."""
    return requests.withColumn("name", F.explode(listed_names("outlet_names")))


def join_requests_to_roster(
    requests: DataFrame,
    roster: DataFrame,
    columns: Sequence[str] = ("roster_row", "label", "login"),
) -> DataFrame:
    """Join each request to the live roster rows it names, adding the roster's ``columns``.

    Roster rows are deduplicated on the join keys and those columns before the join.
    Shopee requests match on merchant name. Other feeds match on outlet name and, optionally, branch.
    """
    requested = explode_requested_names(requests).withColumns(
        {"name": _name_join_key(F.col("name")), "branch": _branch()}
    )
    requested = requested.dropDuplicates(["request_id", "name"])

    feed_map = F.create_map(
        *(F.lit(text) for pair in PLATFORM_FEEDS.items() for text in pair)
    )
    live_rows = roster.filter(is_live()).withColumn(
        "feed", F.try_element_at(feed_map, platform_of("app_label"))
    )
    name = F.when(_is_shopee(), F.lower(cleaned("merchant_name"))).otherwise(
        folded("outlet_name")
    )
    # Emit each row under its own branch and under "" (any branch) so that the match is an equi-join.
    lookup = live_rows.select(
        "feed",
        _name_join_key(name).alias("name"),
        F.explode(F.array_distinct(F.array(F.lit(""), _branch()))).alias("branch"),
        "roster_row",
        label().alias("label"),
        login().alias("login"),
    )
    join_keys = ["feed", "name", "branch"]
    return join_lookup(
        requested, lookup.select(*join_keys, *columns).distinct(), join_keys
    ).drop("name", "branch")


def _is_shopee() -> Column:
    return F.col("feed") == PLATFORM_FEEDS[SHOPEEFOOD]


def _name_join_key(name: Column) -> Column:
    return F.when(_is_shopee(), strip_trailing_underscores(name)).otherwise(name)


def _branch() -> Column:
    return empty_if_null(F.when(~_is_shopee(), folded("branch_name")))
