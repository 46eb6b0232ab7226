"""Grab ledgers and sales insights: column parsing and rules for identifying valid orders."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.identifiers import is_plain, is_punctuated
from ledgerspark.functions.money import (
    MONEY_TYPE,
    grouped_number,
    money_sum,
    zero_if_null,
    plain_number,
)
from ledgerspark.functions.text import cleaned, is_one_of, contains_any
from ledgerspark.functions.times import (
    day_first_date,
    ledger_day,
    ledger_time,
    month_name,
    truncate_to_month,
)
from ledgerspark.operators.columns import with_columns_no_pushdown

LINE_KEY = ["file_id", "row_no"]

# Column names mapped to their source headers, for ledger and sales-insights exports.
HEADERS = {
    "merchant_name": "Merchant Name",
    "merchant_id": "Merchant ID",
    "store_name": "Store Name",
    "store_id": "Store ID",
    "updated_on": "Updated On",
    "created_on": "Created On",
    "category": "Category",
    "status": "Status",
    "transaction_id": "Transaction ID",
    "long_order_id": "Long Order ID",
    "short_order_id": "Short Order ID",
    "order_type": "Order Type",
    "payment_method": "Payment Method",
    "transfer_date": "Transfer Date",
    "amount": "Amount",
    "discount_merchant_funded": "Discount (Merchant-Funded)",
    "delivery_fee_discount_merchant_funded": "Delivery Fee Discount (Merchant-Funded)",
    "net_sales": "Net Sales",
    "marketing_success_fee": "Marketing success fee",
    "order_commission": "Order commission",
    "step_up_commission": "Step-up commission",
    "total": "Total",
    "cancellation_reason": "Cancellation Reason",
    "description": "Description",
}
INSIGHT_HEADERS = {
    "report_date": "Date",
    "merchant": "Merchant",
    "grab_service": "Grab Service",
    "net_sales_rp": "Net Sales (Rp)",
    "number_of_transactions": "Number of Transactions",
}

# Alternative header names used by other ledger layouts.
HEADER_ALIASES = {"Updated On": "Update Time", "Category": "Main Category"}

TIME_COLUMNS = ("updated_on", "created_on", "transfer_date")
MONEY_COLUMNS = (
    "amount",
    "discount_merchant_funded",
    "delivery_fee_discount_merchant_funded",
    "net_sales",
    "marketing_success_fee",
    "order_commission",
    "step_up_commission",
    "total",
)


def get_column_parser(name: str) -> Callable[[Column | str], Column]:
    """Return the parser for the ledger column ``name``."""
    if name in TIME_COLUMNS:
        return ledger_time
    return plain_number if name in MONEY_COLUMNS else cleaned


def parse_columns(*names: str) -> list[Column]:
    """Parse the given ledger columns as timestamps, money or cleaned text. Unparseable values become null."""
    return [get_column_parser(name)(name).alias(name) for name in names]


def parse_required_columns(ledger: DataFrame, *names: str) -> DataFrame:
    """Parse the given columns and drop lines where any of them is null or unparseable."""
    return with_columns_no_pushdown(
        ledger, **{name: get_column_parser(name)(name) for name in names}
    ).dropna(subset=list(names))


def with_account_month(ledger: DataFrame) -> DataFrame:
    """Clean ``account``, derive ``month`` from ``updated_on`` and drop lines where either is null."""
    lines = with_columns_no_pushdown(
        ledger,
        account=cleaned("account"),
        month=truncate_to_month(ledger_day("updated_on")),
    )
    return lines.dropna(subset=["account", "month"])


def transaction_key(collapse_unidentified: bool = False) -> Column:
    """Build a line's deduplication key from its transaction ID, falling back to its order ID.

    A line with neither ID gets its own key, unless ``collapse_unidentified`` gives all such lines the same key.
    """
    return F.coalesce(
        F.concat(F.lit("T:"), cleaned("transaction_id")),
        F.concat(F.lit("O:"), cleaned("long_order_id")),
        (
            F.lit("L:")
            if collapse_unidentified
            else F.concat_ws(":", F.lit("L"), *LINE_KEY)
        ),
    )


def is_not_cancelled() -> Column:
    """Return whether the line is not cancelled. A missing status counts as not cancelled."""
    return ~is_one_of("status", "cancelled")


def is_payment() -> Column:
    return is_one_of("category", "payment")


def is_payment_or_adjustment() -> Column:
    """Return whether the line is a payment or a later payment adjustment."""
    return is_one_of("category", "payment", "adjustment")


def itemised_net_sales() -> Column:
    """Return the amount net of both merchant-funded discounts, which are negative. Expects parsed columns."""
    discounts = zero_if_null("discount_merchant_funded") + zero_if_null(
        "delivery_fee_discount_merchant_funded"
    )
    return (zero_if_null("amount") + discounts).cast(MONEY_TYPE)


def itemised_fees() -> Column:
    """Return the platform fees (commission plus marketing fee) as an absolute value. Expects parsed columns."""
    return F.abs(
        zero_if_null("order_commission") + zero_if_null("marketing_success_fee")
    ).cast(MONEY_TYPE)


def _updated_day() -> Column:
    return ledger_day("updated_on")


def line_day() -> Column:
    """Return the line's creation date or, if that is unparseable, its update date."""
    return F.coalesce(ledger_day("created_on"), ledger_day("updated_on"))


def _updated_or_created_day() -> Column:
    return ledger_day(F.coalesce("updated_on", "created_on"))


@dataclass(frozen=True)
class OrderRule:
    """A report's criteria for a valid order. Unset criteria accept every line."""

    name: str
    dated_by: Callable[[], Column] | None = None
    id_shape: Callable[[Column], Column] | None = None
    open_only: bool = False
    paid_only: bool = False

    def fits(self) -> Column:
        """Return whether a raw line passes the order ID, status and category checks."""
        predicate = F.lit(True)
        if self.open_only:
            predicate &= is_not_cancelled()
        if self.paid_only:
            predicate &= is_payment_or_adjustment()
        if self.id_shape:
            predicate &= self.id_shape(cleaned("long_order_id"))
        return predicate

    def is_dated(self) -> Column:
        """Return whether a raw line has the date this rule requires."""
        return self.dated_by().isNotNull() if self.dated_by else F.lit(True)


UNFILTERED = OrderRule("grab_unfiltered", _updated_day)
ANY_CATEGORY = OrderRule("grab_***", _updated_day, is_plain, open_only=True)
STRICT = OrderRule(
    "grab_strict", _updated_day, is_plain, open_only=True, paid_only=True
)
CREATED = OrderRule("grab_created", line_day, is_plain, open_only=True, paid_only=True)
BASELINE = OrderRule(
    "grab_baseline", _updated_or_created_day, is_punctuated, open_only=True
)
BRAND_MASTER = OrderRule("grab_vb_master", id_shape=is_punctuated)
ORDER_RULES = (UNFILTERED, ANY_CATEGORY, STRICT, CREATED, BASELINE, BRAND_MASTER)

# Ad-hoc baselines never fall back to the creation time.
AD_HOC_BASELINE = replace(BASELINE, dated_by=_updated_day)


def apply_order_rule(ledger: DataFrame, rule: OrderRule) -> DataFrame:
    """Return matching lines as ``account``, ``day``, ``sales`` and ``orders`` (1). Requires ``rule.dated_by``."""
    lines = with_columns_no_pushdown(
        ledger.filter(rule.fits()), account=cleaned("account"), day=rule.dated_by()
    )
    return lines.dropna(subset=["account", "day"]).select(
        "account",
        "day",
        zero_if_null(plain_number("net_sales")).alias("sales"),
        F.lit(1).alias("orders"),
    )


def aggregate_monthly_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Sum ``sales`` and ``orders`` per key and ``month``, which is derived from ``day``."""
    return orders.groupBy(*keys, truncate_to_month("day").alias("month")).agg(
        money_sum("sales").alias("sales"), F.sum("orders").alias("orders")
    )


def parse_food_insights(insights: DataFrame) -> DataFrame:
    """Parse the pre-aggregated daily sales of food-delivery services. Unparseable numbers default to 0."""
    food_df = with_columns_no_pushdown(
        insights.filter(contains_any("grab_service", "grabfood")),
        day=day_first_date("report_date"),
    )
    return food_df.select(
        *LINE_KEY,
        "account",
        "merchant",
        "grab_service",
        "day",
        month_name("day").alias("month_name"),
        zero_if_null(grouped_number("net_sales_rp")).alias("net_sales"),
        zero_if_null(grouped_number("number_of_transactions")).alias("transactions"),
    )
