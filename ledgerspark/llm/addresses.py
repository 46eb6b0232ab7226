"""URL components used to group pages: host, registered domain and TLD. Missing components are empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common second-level labels under country-code TLDs, as in example.co.id.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|go|gov|ne|net|or|org"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, without user info, port or trailing dot. The URL scheme is optional."""
    host = F.regexp_extract(
        F.lower(F.trim(url)),
        r"^(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return F.coalesce(F.rtrim(host, F.lit(".")), F.lit(""))


def extract_registered_domain(host: Column) -> Column:
    """Extract the registered domain. A host without a TLD, such as an IP address, is returned unchanged."""
    has_second_level = host.rlike(rf"\.({_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}$")
    return (
        F.when(extract_tld(host) == "", host)
        .when(has_second_level, F.substring_index(host, ".", -3))
        .otherwise(F.substring_index(host, ".", -2))
    )


def extract_tld(host: Column) -> Column:
    return F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1)
