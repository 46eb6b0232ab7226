"""Fixed column layouts of the shared tables. Each maps an output column to its source column in the master."""

import re

from ledgerspark.sources import ledger, orders

# Headers of the shared Grab table, in column order. Most match the full ledger export.
GRAB_HEADERS = (
    "Flag",
    "Month",
    "Merchant Name",
    "Merchant ID",
    "Store Name",
    "Store ID",
    "Updated On",
    "Created On",
    "Type",
    "Category",
    "Subcategory",
    "Status",
    "Transaction ID",
    "Linked Transaction ID",
    "Partner transaction ID 1",
    "Partner transaction ID 2",
    "Long Order ID",
    "Short Order ID",
    "Booking ID",
    "Order Channel",
    "Order Type",
    "Payment Method",
    "Receiving account / Source of fund",
    "Terminal ID",
    "Channel",
    "Offer Type",
    "Grab Fee (%)",
    "Points Multiplier",
    "Points Issued",
    "Settlement ID",
    "Transfer Date",
    "Amount",
    "Tax on Order Value",
    "Restaurant Packaging Charge",
    "Non-Member Fee",
    "Restaurant Service Charge",
    "Offer",
    "Discount (Merchant-Funded)",
    "Delivery Fee Discount (Merchant-Funded)",
    "Delivery Charge (Grab Online Store)",
    "Delivery Charge (Merchant Delivery)",
    "GrabExpress Delivery Service Fee",
    "Net Sales",
    "Net MDR",
    "Tax on MDR",
    "Grab Fee",
    "Marketing success fee",
    "Delivery Commission",
    "Channel Commission",
    "Order commission",
    "GrabFood / GrabMart Other Commission",
    "GrabKitchen Commission",
    "GrabKitchen Other Commission",
    "Withholding Tax",
    "Total",
    "Tax on MDR (%)",
    "Delivery Commission (%)",
    "Channel Commission (%)",
    "Order Commission (%)",
    "Tax on GrabFood / GrabMart Commission, Adjustments, Ads",
    "Tax on Total GrabKitchen Commission",
    "Cancellation Reason",
    "Cancelled by",
    "Reason for Refund",
    "Description",
    "Incident group",
    "Incident alias",
    "Customer refund Item",
    "Appeal link",
    "Appeal status",
    "Package/Voucher Used",
    "Attributed Service Fee",
    "Attributed Promo",
    "Move to OE/OP",
)

# The only column that has a different name in the export.
_GRAB_SOURCE_OVERRIDES = {"grabfood_grabmart_other_commission": "step_up_commission"}


def column_name(header: str) -> str:
    """Convert a header to snake_case, e.g. ``Grab Fee (%)`` to ``grab_fee_pct``."""
    return "_".join(re.findall("[a-z0-9]+", header.lower().replace("%", "pct")))


GRAB_LAYOUT = {
    name: _GRAB_SOURCE_OVERRIDES.get(name, name)
    for name in map(column_name, GRAB_HEADERS)
}

# Export columns that no report reads, mapped to their headers. They are stored separately from the ledger lines.
GRAB_EXTRA_HEADERS = {
    source: header
    for source, header in zip(GRAB_LAYOUT.values(), GRAB_HEADERS)
    if source not in (*ledger.HEADERS, "flag", "month", "move_to_oe_op")
}

SHOPEE_LAYOUT = {
    name: name
    for name in (
        "flag",
        "month",
        *orders.HEADERS,
        "net_sales",
        "commission",
        "revenue",
        "move_to_oe_op",
    )
}
