"""Download plans, pick lists, contact indexes and data quality checks for the manually maintained roster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import (
    GOFOOD,
    GRABFOOD,
    SHOPEEFOOD,
    contact_key,
    listed_store_ids,
    platform_of,
)
from ledgerspark.functions.json_fields import id_field, text_field
from ledgerspark.functions.text import (
    cleaned,
    folded,
    is_filled,
    is_one_of,
    name_key,
    empty_if_null,
    trimmed,
    null_if_empty,
    strip_trailing_underscores,
)
from ledgerspark.operators.columns import with_columns_no_pushdown
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import join_lookup
from ledgerspark.operators.matching import match_suffixes
from ledgerspark.operators.ranking import (
    keep_first_per_key,
    add_global_row_number,
    add_group_row_number,
)
from ledgerspark.plans.inputs import Run
from ledgerspark.sources import pages
from ledgerspark.sources.roster import (
    contact_join_key,
    get_first_row_per_key,
    get_grab_outlets,
    is_live,
    filter_live_rows,
    login,
    filter_logins_by_sheet,
    filter_by_platform,
)
from ledgerspark.sources.tables import read_table

# Placeholder values that users enter when the account name is unknown.
ACCOUNT_PLACEHOLDERS = (
    "-",
    "--",
    "null",
    "none",
    "n/a",
    "na",
    "sandi",
    "password",
    "username",
    "pengguna",
)

# Sentinel branch name for a store with no branches.
NO_BRANCH = "tanpa cabang"

DEFAULT_SEARCH_TERMS = ("kedai", "café", "not live")


def account_outlets(
    spark: SparkSession, data_dir: str, *, loose_status: bool = False
) -> DataFrame:
    """Build the Grab download plan: one row per account, with its outlets in roster order."""
    outlet = F.struct("roster_row", "label", trimmed("outlet_name").alias("name"))
    accounts = (
        get_grab_outlets(Run(spark, data_dir, loose_status=loose_status).roster())
        .groupBy("account")
        .agg(
            F.min("roster_row").alias("first_row"),
            F.sort_array(F.collect_list(outlet)).alias("outlets"),
        )
    )
    return add_global_row_number(accounts, ["first_row"]).selectExpr(
        "account",
        "position",
        "outlets[0].name AS first_outlet",
        "outlets.roster_row AS roster_rows",
        "outlets.label AS labels",
    )


def eligible_outlets(
    spark: SparkSession, data_dir: str, *, loose_status: bool = False
) -> DataFrame:
    """Build sorted pick lists of live outlets with the identifier a run requires, per platform and for ``ALL``."""
    required_identifier = (
        F.when(F.col("platform") == GRABFOOD, login())
        .when(F.col("platform") == SHOPEEFOOD, cleaned("merchant_name"))
        .when(
            F.col("platform") == GOFOOD, F.coalesce(cleaned("email"), cleaned("phone"))
        )
    )
    live_rows = (
        Run(spark, data_dir, loose_status=loose_status).roster().filter(is_live())
    )
    rows = with_columns_no_pushdown(
        live_rows, platform=platform_of("app_label"), outlet=cleaned("outlet_name")
    )
    eligible_rows = rows.filter(
        F.isnotnull("outlet") & F.isnotnull(required_identifier)
    )
    pick_lists = eligible_rows.selectExpr(
        "explode(array(platform, 'ALL')) AS platform", "outlet"
    ).distinct()
    return add_group_row_number(
        pick_lists, ["platform"], [F.lower("outlet"), "outlet"]
    ).drop("group_size")


def roster_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the Grab and Shopee roster rows whose account name is empty, whitespace or a placeholder."""
    account = F.when(F.isnull(cleaned("second_username")), F.col("username")).otherwise(
        F.col("second_username")
    )
    rows = read_table(spark, data_dir, "outlet_roster").select(
        "roster_row",
        platform_of("app_label").alias("platform"),
        account.alias("account"),
    )
    reason = (
        F.when(empty_if_null("account") == "", "empty")
        .when(~is_filled("account"), "whitespace")
        .when(
            is_one_of(
                F.translate("account", "\N{NO-BREAK SPACE}", ""), *ACCOUNT_PLACEHOLDERS
            ),
            "placeholder",
        )
    )
    rows_to_audit = rows.filter(F.col("platform").isin(GRABFOOD, SHOPEEFOOD))
    return rows_to_audit.withColumns({"is_valid": reason.isNull(), "reason": reason})


def search_rows(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Find rows with any term in a string column, ignoring case, and add ``matched_columns`` and ``matched_terms``."""
    string_columns = sorted(name for name, dtype in df.dtypes if dtype == "string")
    search_terms = F.lit(sorted({term.lower() for term in terms})).cast("array<string>")

    def find_matching_terms(text: Column) -> Column:
        return F.filter(search_terms, lambda term: text.contains(term))

    search_results = with_columns_no_pushdown(
        df,
        _found=F.transform(F.array(*map(F.lower, string_columns)), find_matching_terms),
    )
    match_columns = {
        "matched_columns": F.filter(
            F.lit(string_columns), lambda _, index: F.size(F.get("_found", index)) > 0
        ),
        "matched_terms": F.sort_array(F.array_distinct(F.flatten("_found"))),
    }
    return (
        search_results.filter("size(flatten(_found)) > 0")
        .withColumns(match_columns)
        .drop("_found")
    )


def roster_search(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = DEFAULT_SEARCH_TERMS
) -> DataFrame:
    """Return the roster rows in which any string column contains any of the terms, ignoring case."""
    matches = search_rows(read_table(spark, data_dir, "outlet_roster"), terms)
    return matches.select(
        "roster_row", "outlet_name", "matched_columns", "matched_terms"
    )


def merchant_account_assignment(
    spark: SparkSession, data_dir: str, *, default: str = "default"
) -> DataFrame:
    """Assign a staff account and phone numbers to each Shopee merchant based on its first roster row.

    ``default`` replaces a missing account or staff phone. A missing manager phone falls back to manager ``all``.
    """
    rows = filter_by_platform(read_table(spark, data_dir, "outlet_roster"), SHOPEEFOOD)
    merchants = get_first_row_per_key(
        rows, "merchant", cleaned(strip_trailing_underscores(folded("merchant_name")))
    )
    join_keys = {
        "account": F.lower(cleaned("username")),
        "manager": null_if_empty(folded("manager")),
    }
    staff = filter_logins_by_sheet(
        read_table(spark, data_dir, "portal_logins"), "staff"
    ).withColumns({**join_keys, "staff_phone": cleaned("phone")})

    account_phones = keep_first_per_key(staff, ["account"], ["login_row"]).select(
        "account", "staff_phone"
    )
    last_phone = F.max_by("staff_phone", "login_row").alias("manager_phone")
    staff_with_phone = staff.filter("staff_phone IS NOT NULL")
    fallback_phone = staff_with_phone.filter("manager = 'all'").agg(last_phone).scalar()

    assignments = join_lookup(
        merchants.withColumns(join_keys), account_phones, "account", "left"
    )
    return join_lookup(
        assignments,
        staff_with_phone.groupBy("manager").agg(last_phone),
        "manager",
        "left",
    ).select(
        "merchant",
        "roster_row",
        F.coalesce(cleaned("username"), F.lit(default)).alias("username"),
        F.coalesce(F.regexp_replace("staff_phone", r"^\+", ""), F.lit(default)).alias(
            "phone"
        ),
        F.coalesce("manager_phone", fallback_phone).alias("manager_phone"),
    )


def contact_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index GoFood stores by login contact, both overall (empty ``name_key``) and per outlet name."""
    rows = _get_gofood_contacts(read_table(spark, data_dir, "outlet_roster")).select(
        "contact_key",
        F.explode(
            F.array_distinct(F.array(F.lit(""), empty_if_null(name_key("outlet_name"))))
        ).alias("name_key"),
        "roster_row",
        F.when(
            is_filled("outlet_name"),
            F.struct("roster_row", trimmed("outlet_name").alias("name")),
        ).alias("outlet"),
        empty_if_null(trimmed("branch_name")).alias("branch"),
        listed_store_ids("store_id").alias("store_ids"),
    )
    exploded_stores = rows.select(
        "*", F.posexplode_outer("store_ids").alias("place", "store_id")
    )
    unique_stores = exploded_stores.groupBy("contact_key", "name_key", "store_id").agg(
        F.min("outlet").alias("outlet"),
        F.min(F.struct("roster_row", "place", "store_id", "branch")).alias("mention"),
    )
    index_entries = unique_stores.groupBy("contact_key", "name_key").agg(
        F.min("outlet").alias("outlet"),
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("store_id"), F.col("mention")))
        ).alias("stores"),
    )
    return index_entries.selectExpr(
        "contact_key",
        "name_key",
        "outlet.name AS outlet_name",
        "stores.store_id AS store_ids",
        "stores.branch AS branches",
    )


def login_contact_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each GoFood login to an outlet by exact phone or email, falling back to a suffix match.

    Suffix matching is needed because the same phone number may start with a 0 or with the country code.
    """
    logins = filter_logins_by_sheet(
        read_table(spark, data_dir, "portal_logins"), "gofood"
    )
    logins = logins.select("login_row", contact_key("username").alias("term"))
    candidates = _get_gofood_contacts(read_table(spark, data_dir, "outlet_roster"))
    candidates = candidates.selectExpr(
        "contact_key AS text", "roster_row AS rank", "outlet_name"
    )
    matches = match_suffixes(logins.select("term").distinct(), candidates).join(
        candidates, "rank"
    )
    return join_lookup(logins, matches, "term", "left").select(
        "login_row",
        F.col("term").alias("login_key"),
        F.when(F.col("exact"), "exact")
        .when(~F.col("exact"), "suffix")
        .otherwise("none")
        .alias("rule"),
        F.col("rank").alias("roster_row"),
        F.col("text").alias("contact_key"),
        cleaned("outlet_name").alias("outlet_name"),
    )


def account_store_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each GoFood roster row into the stores the portal lists for its account, with their report labels.

    A row with a store ID matches only that store. Unmatched rows keep their roster values.
    """
    raw_pages = read_table(spark, data_dir, "portal_pages").withColumn(
        "contact_key", contact_key("account")
    )
    listings = pages.get_latest_pages(
        pages.filter_valid_pages(pages.parse_pages(raw_pages, "gofood_stores")),
        "contact_key",
    )
    portal_stores = pages.explode_page_records(listings).select(
        "contact_key",
        F.col("position").alias("hit_no"),
        id_field("record", "id").alias("hit_store"),
        text_field("record", "outlet_name").alias("hit_branch"),
        text_field("record", "merchant_name").alias("hit_merchant"),
    )
    # Key each store by both its ID and an empty-string wildcard so the match is an equi-join.
    store_lookup = portal_stores.withColumn(
        "wanted", F.explode(F.array_distinct(F.array(F.lit(""), "hit_store")))
    )
    rows = _get_gofood_contacts(
        read_table(spark, data_dir, "outlet_roster")
    ).withColumn("wanted", empty_if_null(cleaned("store_id")))
    expanded = join_lookup(rows, store_lookup, ["contact_key", "wanted"], "left")
    expanded = expanded.withColumn(
        "branch", F.coalesce("hit_branch", cleaned("branch_name"))
    )
    use_branch_label = (
        F.isnotnull("hit_no") & is_filled("branch") & ~is_one_of("branch", NO_BRANCH)
    )
    return expanded.select(
        "roster_row",
        F.coalesce("hit_no", F.lit(0)).alias("hit_no"),
        F.coalesce("hit_store", null_if_empty("wanted")).alias("store_id"),
        "branch",
        F.when(use_branch_label, F.col("branch"))
        .otherwise(F.coalesce("hit_merchant", cleaned("outlet_name")))
        .alias("label"),
        F.array_distinct(
            F.array_compact(F.array(cleaned("email"), cleaned("second_email")))
        ).alias("emails"),
    )


def linked_outlet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roster rows into businesses using connected components over outlet name, store ID, email and phone."""
    nodes = read_table(spark, data_dir, "outlet_roster").select(
        F.col("roster_row").alias("node"),
        F.lower(cleaned("outlet_name")).alias("outlet"),
        cleaned("store_id").alias("store"),
        F.lower(cleaned("email")).alias("email"),
        contact_key("phone").alias("phone"),
    )
    links = nodes.selectExpr(
        "node", "posexplode(array(outlet, store, email, phone)) AS (kind, value)"
    ).dropna()
    components = connected_components(
        links.selectExpr("node", "struct(kind, value) AS link")
    )
    group_members = nodes.join(components, "node", "left").selectExpr(
        "node AS roster_row", "coalesce(root, node) AS group_row", "outlet"
    )
    group_sizes = group_members.groupBy("group_row").agg(
        F.count("*").alias("group_rows"),
        F.count_distinct("outlet").alias("group_outlets"),
    )
    return join_lookup(group_members, group_sizes, "group_row").select(
        "roster_row", *group_sizes.columns
    )


def _get_gofood_contacts(roster: DataFrame) -> DataFrame:
    """Return the live GoFood rows with a non-null ``contact_key``."""
    return with_columns_no_pushdown(
        filter_live_rows(roster, GOFOOD), contact_key=contact_join_key()
    ).dropna(subset="contact_key")
