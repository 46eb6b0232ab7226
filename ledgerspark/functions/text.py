"""Normalization of manually entered text: whitespace, case and null placeholders."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

Cell = Column | str

# The code points with the Unicode White_Space property. Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex anchors that allow the same whitespace characters as leading and trailing padding.
PADDED_START = r"^(?U:\s)*+"
PADDED_END = r"(?U:\s)*+\z"

# Negative lookahead asserting that the rest of the string isn't a null placeholder.
NOT_PLACEHOLDER_PATTERN = rf"(?!(?:-|(?i:nan)){PADDED_END})"


def column(cell: Cell) -> Column:
    return F.col(cell) if isinstance(cell, str) else cell


def trimmed(cell: Cell) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def folded(cell: Cell) -> Column:
    """Trim and lowercase the text for comparing names and labels."""
    return F.lower(trimmed(cell))


def empty_if_null(cell: Cell) -> Column:
    return F.coalesce(cell, F.lit(""))


def null_if_empty(cell: Cell) -> Column:
    return F.nullif(cell, F.lit(""))


def extract_full_match(cell: Cell, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, else null."""
    return null_if_empty(
        F.regexp_extract(cell, f"{PADDED_START}({pattern}){PADDED_END}", 1)
    )


def is_full_match(cell: Cell, pattern: str) -> Column:
    """Check whether the trimmed text fully matches ``pattern``, treating null as an empty string."""
    return empty_if_null(cell).rlike(f"{PADDED_START}(?:{pattern}){PADDED_END}")


def cleaned(cell: Cell) -> Column:
    """Trim the text, converting blanks and the placeholders ``-`` and ``nan`` to null."""
    return extract_full_match(cell, rf"{NOT_PLACEHOLDER_PATTERN}(?sU:.*\S)")


def is_filled(cell: Cell) -> Column:
    """Check whether the value contains any non-whitespace character. Never null."""
    return ~is_full_match(cell, "")


def is_one_of(cell: Cell, *labels: str) -> Column:
    """Check whether the value is one of the ASCII ``labels``, ignoring case and surrounding whitespace. Never null."""
    return is_full_match(cell, f"(?i){_regex_alternation(labels)}")


def contains_any(cell: Cell, *substrings: str) -> Column:
    """Check whether the value contains any of the ASCII ``substrings``, ignoring case. Never null."""
    return empty_if_null(cell).rlike(f"(?i){_regex_alternation(substrings)}")


def name_key(cell: Cell) -> Column:
    """Normalize a name by trimming, lowercasing and collapsing internal whitespace to single spaces."""
    return F.regexp_replace(folded(cell), r"(?U)\s+", " ")


def strip_trailing_underscores(cell: Cell) -> Column:
    """Strip the underscores that a portal appends to disambiguate duplicate merchant names."""
    return F.regexp_replace(cell, r"_+\z", "")


def capitalized(cell: Cell) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(cell, 1, 1)), F.lower(F.substr(cell, F.lit(2))))


def listed_names(cell: Cell) -> Column:
    """Split a list such as ``Kedai | Warung`` into distinct, trimmed, lowercase names, dropping blanks."""
    return F.array_distinct(
        F.array_remove(F.transform(F.split(cell, r"\|"), folded), "")
    )


def _regex_alternation(literals: tuple[str, ...]) -> str:
    return "|".join(re.escape(literal) for literal in literals)
