"""Validate and resolve the user-entered dates and names in run requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import SHOPEEFOOD
from ledgerspark.functions.text import (
    cleaned,
    folded,
    is_filled,
    listed_names,
    empty_if_null,
    trimmed,
    null_if_empty,
    strip_trailing_underscores,
)
from ledgerspark.functions.times import (
    MS_PER_DAY,
    default_periods,
    epoch_millis,
    format_range_folder,
)
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.matching import match_substrings
from ledgerspark.operators.ranking import keep_first_per_key
from ledgerspark.sources.managers import match_manager_rows
from ledgerspark.sources.requests import (
    explode_requested_names,
    join_requests_to_roster,
    with_validated_range,
)
from ledgerspark.sources.roster import filter_live_rows
from ledgerspark.sources.tables import read_table

MAX_REPORT_NAME_LENGTH = 50


def report_name() -> Column:
    """Build a request's baseline report name, including its filters if they fit the length limit."""
    filters = F.concat_ws(
        "_",
        empty_if_null(trimmed("outlet_names")),
        empty_if_null(trimmed("branch_name")),
    )
    custom_name = F.concat(
        F.lit("BASELINE_CUSTOM_"), F.translate(filters, " /\\|", "____")
    )
    return (
        F.when(
            ~is_filled("outlet_names") & ~is_filled("branch_name"), "BASELINE_MASTER"
        )
        .when(
            F.length(custom_name) > MAX_REPORT_NAME_LENGTH,
            "BASELINE_CUSTOM_MULTIPLE_OUTLETS",
        )
        .otherwise(custom_name)
    )


def request_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's date range and derive epoch bounds and output names for valid requests."""
    derived_columns = {
        "from_ms": epoch_millis("range_start"),
        "to_ms": epoch_millis("range_end") + (MS_PER_DAY - 1),
        "folder": format_range_folder(),
        "report_name": report_name(),
    }
    is_valid = F.col("verdict") == "valid"
    return with_validated_range(read_table(spark, data_dir, "run_requests")).select(
        "request_id",
        F.col("range_start").alias("start_date"),
        F.col("range_end").alias("end_date"),
        "verdict",
        *(
            F.when(is_valid, value).alias(name)
            for name, value in derived_columns.items()
        ),
    )


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine standard reporting periods for each request, as of its request date."""
    requests = read_table(spark, data_dir, "run_requests").select(
        "request_id", F.to_date("requested_at").alias("as_of")
    )
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            start.alias("start_date"),
            end.alias("end_date"),
        )
        for name, (start, end) in default_periods(F.col("as_of")).items()
    ]
    return requests.select("*", F.inline(F.array(*periods))).select(
        "request_id", "period", "as_of", "start_date", "end_date"
    )


def request_roster_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live roster rows that match each request's platform and name filters."""
    matched_rows = join_requests_to_roster(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "outlet_roster"),
    )
    return matched_rows.select("request_id", "roster_row", "label", "login")


def merchant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve requested outlets to Shopee merchants by branch, then by outlet, falling back to the requested name."""
    candidates = filter_live_rows(
        read_table(spark, data_dir, "outlet_roster"), SHOPEEFOOD
    ).select(
        "roster_row",
        folded("outlet_name").alias("name"),
        folded("branch_name").alias("branch"),
        cleaned(strip_trailing_underscores(trimmed("merchant_name"))).alias("merchant"),
    )
    branch_lookup = keep_first_per_key(
        candidates, ["name", "branch"], ["roster_row"]
    ).selectExpr("name", "branch", "merchant AS of_branch")
    outlet_lookup = (
        candidates.groupBy("name", "merchant")
        .agg(F.min("roster_row").alias("roster_row"))
        .groupBy("name")
        .agg(
            F.expr(
                "listagg(merchant, '|') WITHIN GROUP (ORDER BY roster_row) AS of_outlet"
            )
        )
    )
    requests = explode_requested_names(
        read_table(spark, data_dir, "run_requests").filter("feed = 'shopee'")
    )
    requests = requests.withColumn("branch", null_if_empty(folded("branch_name")))
    return join_lookup(
        join_lookup(requests, branch_lookup, ["name", "branch"], "left"),
        outlet_lookup,
        "name",
        "left",
    ).select(
        "request_id",
        "name",
        F.coalesce("of_branch", "of_outlet", "name").alias("merchants"),
        F.when(F.isnotnull("of_branch"), "branch")
        .when(F.isnotnull("of_outlet"), "outlet")
        .otherwise("fallback")
        .alias("rule"),
    )


def outlet_owner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested outlet's owner by the first exact name match, or else the first substring match."""
    roster = read_table(spark, data_dir, "outlet_roster").withColumnRenamed(
        "roster_row", "rank"
    )
    names = (
        explode_requested_names(read_table(spark, data_dir, "run_requests"))
        .selectExpr("name AS term")
        .distinct()
    )
    matches = match_substrings(
        names, roster.select(folded("outlet_name").alias("text"), "rank")
    )
    owners = matches.join(roster.select("rank", "owner_name"), "rank")
    return names.join(owners, "term", "left").select(
        F.col("term").alias("name"),
        F.when(F.col("exact"), "exact")
        .when(~F.col("exact"), "contains")
        .otherwise("none")
        .alias("rule"),
        F.col("rank").alias("roster_row"),
        F.coalesce(cleaned("owner_name"), F.lit("-")).alias("owner"),
    )


def manager_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Shopee outlets assigned to each account manager named in a request."""
    requests, logins, roster = (
        read_table(spark, data_dir, name)
        for name in ("run_requests", "portal_logins", "outlet_roster")
    )
    terms = requests.select(
        F.explode(listed_names("manager_names")).alias("term")
    ).distinct()
    return match_manager_rows(terms, logins, roster)
