"""Parsing and formatting of dates and timestamps from exports and manual input.

Timestamps are local times without a time zone (``timestamp_ntz``). No expression depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import (
    PADDED_END,
    PADDED_START,
    Cell,
    column,
    extract_full_match,
    null_if_empty,
)

# Indonesian time zones don't observe daylight saving time, so a fixed UTC offset fully identifies each one.
JAKARTA_UTC_OFFSET_HOURS = 7

INDONESIAN_MONTHS = "Januari Februari Maret April Mei Juni Juli Agustus September Oktober November Desember".split()

# Month abbreviations that order exports use in addition to the three-letter prefixes.
_OTHER_MONTH_SPELLINGS = ("Ags", "Agt", "Sept")

# Maps Indonesian three-letter month abbreviations to English where the two differ.
_ENGLISH_MONTHS = {
    "mei": "may",
    "agu": "aug",
    "ags": "aug",
    "agt": "aug",
    "okt": "oct",
    "des": "dec",
}

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ORDER_MONTH_PATTERN = "|".join(
    [
        *INDONESIAN_MONTHS,
        *_OTHER_MONTH_SPELLINGS,
        *(name[:3] for name in INDONESIAN_MONTHS),
    ]
)
_ISO_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"

# Supported timestamp formats: each date regex maps to the regex for the time of day that may follow it.
_ISO_PATTERNS = {
    rf"{_YEAR_PATTERN}-\d\d-\d\d": rf"(?:at {_ISO_HOUR_MINUTE_PATTERN}|{_ISO_HOUR_MINUTE_PATTERN}(?::[0-5]\d)?)"
}
_LEDGER_PATTERNS = {
    rf"\d\d? [a-z]{{3}} {_YEAR_PATTERN}": r"(?:0?[1-9]|1[0-2]):[0-5]\d [ap]m",
    **_ISO_PATTERNS,
}
_ORDER_PATTERNS = {
    rf"\d\d?(?: (?:{_ORDER_MONTH_PATTERN}) |/\d\d?/){_YEAR_PATTERN}": r"(?:[01]?\d|2[0-3]):[0-5]\d",
    **_ISO_PATTERNS,
}
_ISO_FORMAT = "[yyyy-MM-dd ['at ']HH:mm[:ss]]"

# The range of epoch milliseconds that falls within the years 1 to 9999 in every time zone.
_EPOCH_MS_LIMITS = (-62_135_510_400_000, 253_402_214_400_000)
_MS_PER_HOUR = 3_600_000
MS_PER_DAY = 24 * _MS_PER_HOUR


def timestamp_ntz_lit(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would create an instant using the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def ledger_time(cell: Cell) -> Column:
    """A time like ``3 Feb 2026 9:15 AM`` or ``2026-02-03 09:15``; null if unreadable or impossible."""
    return _parse_timestamp(
        _extract_timestamp_text(cell, _LEDGER_PATTERNS),
        f"[d MMM yyyy h:mm a]{_ISO_FORMAT}",
    )


def ledger_day(cell: Cell) -> Column:
    """Parse only the date part of :func:`ledger_time`, at less than half the cost."""
    return F.try_to_date(
        _extract_date_text(cell, _LEDGER_PATTERNS), "[d MMM yyyy][yyyy-MM-dd]"
    )


def order_time(cell: Cell) -> Column:
    """Parse a timestamp like ``7 Mei 2026 23:16``, ``7/5/2026 23:16`` or ``2026-05-07 23:16``; null if unparseable."""
    return _parse_timestamp(
        _translate_month_name(_extract_timestamp_text(cell, _ORDER_PATTERNS)),
        f"[d MMM yyyy H:mm][d/M/yyyy H:mm]{_ISO_FORMAT}",
    )


def order_day(cell: Cell) -> Column:
    """Parse only the date part of :func:`order_time`, at about half the cost."""
    return F.try_to_date(
        _translate_month_name(_extract_date_text(cell, _ORDER_PATTERNS)),
        "[d MMM yyyy][d/M/yyyy][yyyy-MM-dd]",
    )


def utc_minute(cell: Cell, zone: int = JAKARTA_UTC_OFFSET_HOURS) -> Column:
    """Convert a UTC string like ``2026-02-03T02:15:07Z`` to local time truncated to the minute; null if unparseable."""
    minute = F.regexp_substr(
        cell, F.lit(rf"^{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d(?=:[0-5]\dZ\z)")
    )
    return _parse_timestamp(minute, "yyyy-MM-dd'T'HH:mm", zone)


def day_first_date(cell: Cell) -> Column:
    """Parse a day-first date like ``7/5/2026``; null if malformed or invalid."""
    return F.try_to_date(
        extract_full_match(cell, rf"\d\d?/\d\d?/{_YEAR_PATTERN}"), "d/M/yyyy"
    )


def typed_date(cell: Cell) -> Column:
    """Parse a day-first or year-first date separated by ``-`` or ``/``; null if malformed or invalid."""
    patterns = [
        rf"\d\d?{sep}\d\d?{sep}{_YEAR_PATTERN}|{_YEAR_PATTERN}{sep}\d\d?{sep}\d\d?"
        for sep in "-/"
    ]
    return F.try_to_date(
        F.translate(extract_full_match(cell, "|".join(patterns)), "/", "-"),
        "[yyyy-M-d][d-M-yyyy]",
    )


def epoch_ms_to_local_time(
    epoch_ms: Cell, zone: int = JAKARTA_UTC_OFFSET_HOURS
) -> Column:
    """Convert epoch milliseconds to a local timestamp; null if out of range."""
    epoch_ms = column(epoch_ms)
    return F.when(
        epoch_ms.between(*_EPOCH_MS_LIMITS),
        F.timestamp_add("MILLISECOND", epoch_ms, _local_epoch(zone)),
    )


def local_day(epoch_ms: Cell, zone: int = JAKARTA_UTC_OFFSET_HOURS) -> Column:
    """Convert epoch milliseconds to a local date; null if out of range."""
    epoch_ms = column(epoch_ms)
    epoch_days = F.floor((epoch_ms + zone * _MS_PER_HOUR) / MS_PER_DAY).cast("int")
    return F.when(
        epoch_ms.between(*_EPOCH_MS_LIMITS), F.date_from_unix_date(epoch_days)
    )


def epoch_millis(moment: Cell, zone: int = JAKARTA_UTC_OFFSET_HOURS) -> Column:
    """Convert a local timestamp to epoch milliseconds. A date is treated as the start of that day."""
    return F.timestamp_diff(
        "MILLISECOND", _local_epoch(zone), column(moment).cast("timestamp_ntz")
    )


def truncate_to_month(moment: Cell) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def month_text(moment: Cell) -> Column:
    """Format the year and month like ``2026-05``."""
    return F.substring(column(moment).cast("string"), 1, 7)


def month_name(moment: Cell) -> Column:
    """Return the full English month name."""
    return F.date_format(F.to_date(moment), "MMMM")


def iso_week(moment: Cell) -> Column:
    """Format the ISO week like ``2026-W07``, using the ISO week-numbering year."""
    day = F.to_date(moment)
    year = F.extract(F.lit("YEAROFWEEK"), day)
    return F.concat(
        F.lpad(year, 4, "0"), F.lit("-W"), F.lpad(F.weekofyear(day), 2, "0")
    )


def format_report_time(moment: Cell, fallback: Cell) -> Column:
    """Format a timestamp like ``2026-05-07 at 23:16``, or return ``fallback`` if it is null."""
    minute = F.substring(column(moment).cast("string"), 1, 16)
    return F.coalesce(F.replace(minute, F.lit(" "), F.lit(" at ")), fallback)


def format_range_folder(start: Cell = "range_start", end: Cell = "range_end") -> Column:
    """The folder of a date range, like ``2026-02-01_to_2026-04-30``."""
    return F.concat_ws("_to_", start, end)


def format_compact_range(start: Cell, end: Cell) -> Column:
    """Format a date range as wallet statements do, like ``20260201_20260228``."""
    return F.translate(F.concat_ws("_", start, end), "-", "")


def default_periods(as_of: Column) -> dict[str, tuple[Column, Column]]:
    """Return the inclusive start and end dates of each standard reporting period, relative to ``as_of``."""
    week_start = F.date_sub(as_of, F.weekday(as_of))
    month_start = truncate_to_month(as_of)
    prior_month_starts = {
        offset: F.add_months(month_start, -offset) for offset in (1, 2, 3)
    }
    return {
        "week": (week_start - 7, week_start - 1),
        "brand_week": (week_start - 7, week_start),
        "last_7": (as_of - 6, as_of),
        "last_90": (as_of - 90, as_of),
        "last_120": (as_of - 120, as_of),
        **{
            f"month_{offset}": (start, F.last_day(start))
            for offset, start in prior_month_starts.items()
        },
        "three_months": (prior_month_starts[3], month_start - 1),
    }


def _local_epoch(zone: int) -> Column:
    """Return the Unix epoch as a local timestamp at a UTC offset of ``zone`` hours."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '{zone}' HOUR")


def _extract_timestamp_text(cell: Cell, patterns: dict[str, str]) -> Column:
    return extract_full_match(
        cell,
        "(?i)"
        + "|".join(f"{date_re} {time_re}" for date_re, time_re in patterns.items()),
    )


def _extract_date_text(cell: Cell, patterns: dict[str, str]) -> Column:
    combined_pattern = "|".join(
        f"{date_re}(?= {time_re}{PADDED_END})" for date_re, time_re in patterns.items()
    )
    return null_if_empty(
        F.regexp_extract(cell, f"(?i){PADDED_START}({combined_pattern})", 1)
    )


def _translate_month_name(text: Column) -> Column:
    """Replace the Indonesian month name with its three-letter English abbreviation."""
    text = F.regexp_replace(F.lower(text), r"^(\d+ [a-z]{3})[a-z]+", "$1")
    for indonesian, english in _ENGLISH_MONTHS.items():
        text = F.replace(text, F.lit(indonesian), F.lit(english))
    return text


def _parse_timestamp(text: Column, pattern: str, offset_hours: int = 0) -> Column:
    # The only parser that returns null for invalid timestamps produces instants, so parse the text as UTC.
    instant = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X"))
    return _local_epoch(offset_hours) + F.unix_seconds(instant) * F.expr(
        "INTERVAL 1 SECOND"
    )
