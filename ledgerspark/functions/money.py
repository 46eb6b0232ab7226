"""Monetary amounts: parsing of export formats, exact division, and rupiah and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import Cell, column, extract_full_match

MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(25,2)"

_INTEGER_PATTERN = r"-?\d{1,12}"
_PLAIN_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d+)?"

# Each alternative matches one decimal notation and captures the part before the decimal separator.
# The atomic group (?>.*[.,]) finds the last separator and never backtracks to an earlier one, keeping matching linear.
_DECIMAL_PATTERN = r"""(?x) ^(?:
      (?=[^.]*+\.) (?=(?>.*[.,])(?<=,)) ([^,]*+) .*+    # both marks, a comma last
    | (?=[^,]*+,) (?=(?>.*[.,])(?<=\.)) ([^.]*+) .*+    # both marks, a dot last
    | ([^.,]*+) [.,] (?!\d{3}$) \d*+                    # a single mark that does not group thousands
    | (?>.*[.,]) (?![^.,]{3}$) .*+                      # any other text that ends without a group of three is no number
)$"""


def zero_if_null(amount: Cell) -> Column:
    return F.coalesce(amount, F.lit(0))


def money_sum(amount: Cell) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def plain_number(cell: Cell) -> Column:
    """Parse a string like ``-123.45``, rounding to two decimal places; null for any other format."""
    return extract_full_match(cell, _PLAIN_NUMBER_PATTERN).cast(MONEY_TYPE)


def grouped_number(cell: Cell) -> Column:
    """Parse an integer, treating every dot and comma as a grouping separator; null if unparseable."""
    return extract_full_match(F.translate(cell, ".,", ""), _INTEGER_PATTERN).cast(
        "bigint"
    )


def rupiah(cell: Cell) -> Column:
    """Parse whole rupiah from Indonesian or English notation, such as ``Rp 12.500,-``; 0 if unparseable.

    If both dots and commas appear, the last is the decimal separator. If only one kind appears, it is a thousands
    separator when exactly three characters follow it. Fractions are truncated.
    """
    cell = column(cell)
    integer_part = F.regexp_replace(
        F.regexp_replace(cell, r"[^0-9.,-]", ""), _DECIMAL_PATTERN, "$1$2$3"
    )
    # Fast path: nearly all values are dot-grouped or plain digits, which one cheap regex detects.
    is_common_format = cell.rlike(r"^-?(?:\d{1,3}(?:\.\d{3}){0,3}|\d{4,12})\z")
    fast_path_amount = F.replace(cell, F.lit(".")).cast("bigint")
    return F.when(is_common_format, fast_path_amount).otherwise(
        zero_if_null(grouped_number(integer_part))
    )


def legacy_rupiah(cell: Cell) -> Column:
    """Parse whole rupiah using the legacy rule, which multiplies any number containing a dot by 1000."""
    number = extract_full_match(F.translate(cell, ",", "."), _PLAIN_NUMBER_PATTERN)
    scaled_amount = F.bround(number.cast("decimal(33,20)") * 1000).cast("bigint")
    integer_part = F.substring_index(number, ".", 1).cast("bigint")
    return zero_if_null(
        F.when(column(cell).contains("."), scaled_amount).otherwise(integer_part)
    )


def truncated_quotient(dividend: Cell, divisor: Cell | int) -> Column:
    """Return ``dividend / divisor`` as an integer, truncated toward zero."""
    return F.call_function("div", dividend, _divisor(divisor))


def rounded_quotient(dividend: Cell, divisor: Cell | int, places: int = 0) -> Column:
    """Return ``dividend / divisor`` rounded half to even, as a bigint or, if ``places`` is nonzero, a decimal."""
    quotient = column(dividend).cast(MONEY_TOTAL_TYPE) / _divisor(divisor).cast("int")
    return F.bround(quotient, places).cast(
        f"decimal(15,{places})" if places else "bigint"
    )


def rupiah_text(amount: Cell, prefix: str = "Rp ") -> Column:
    """Format an amount like ``Rp 1.234.567``, rounding half to even. For another rounding mode, round it first."""
    return F.concat(
        F.lit(prefix), F.translate(F.format_number(F.bround(amount), 0), ",", ".")
    )


def format_percent(part: Cell, total: Cell) -> Column:
    """Format ``part / total`` like ``-20.00%``; ``0%`` if ``total`` is zero or null, else null if ``part`` is null."""
    total = column(total)
    # Integer division in units of 0.005% (half the last decimal place) keeps rounding exact for amounts of any size.
    percent = F.round(
        truncated_quotient(column(part) * 20_000, total).cast("decimal(20,0)") / 200, 2
    )
    return F.when(total != 0, F.concat(percent.cast("string"), F.lit("%"))).otherwise(
        "0%"
    )


def _divisor(value: Cell | int) -> Column:
    return F.lit(value) if isinstance(value, int) else column(value)
