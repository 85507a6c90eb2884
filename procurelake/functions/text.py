"""Text expressions: trimming, label length, landed timestamps, partition keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed timestamp text: date, time, optional fraction of 1 to 6 digits.
LANDED_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# A typed order date: a calendar date, optionally followed by a time.
TYPED_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
# Longest text a source column may hold.
MAX_TEXT_LENGTH = 255


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and inner spaces stay."""
    return F.trim(_c(col))


def label_length(col: Column | str) -> Column:
    """Length in characters, trailing spaces included; NULL for NULL."""
    return F.length(_c(col))


def parse_landed_timestamp(col: Column | str) -> Column:
    """Landed timestamp text to timestamp_ntz; bad or empty text gives NULL."""
    c = _c(col)
    return F.when(c.rlike(LANDED_TS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_typed_date(col: Column | str) -> Column:
    """A typed 'YYYY-MM-DD[ HH:MM:SS]' date to timestamp_ntz; anything else NULL."""
    c = _c(col)
    return F.when(c.rlike(TYPED_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def year_key(ts: Column | str) -> Column:
    """Four-digit year of a zone-less timestamp as text (independent of the session zone)."""
    c = _c(ts)
    return F.when(c.isNotNull(), F.format_string("%04d", F.year(c)))


def month_key(ts: Column | str) -> Column:
    """Two-digit month of a zone-less timestamp as text (independent of the session zone)."""
    c = _c(ts)
    return F.when(c.isNotNull(), F.format_string("%02d", F.month(c)))


def amount(col: Column | str, signed: bool = True) -> Column:
    """Amount, quantity or rate held as text to decimal(21,6); NULL unless readable.

    Readable is, without surrounding spaces, an optional minus sign (if
    ``signed``), 1 to 15 digits and optionally a point and 1 to 6 digits.
    """
    c = trim_spaces(col)
    pattern = rf"\A{'-?' if signed else ''}[0-9]{{1,15}}(\.[0-9]{{1,6}})?\z"
    return F.when(c.rlike(pattern), c.try_cast("decimal(21,6)"))


def product(*amounts: Column) -> Column:
    """Amounts multiplied as a double; NULL if one of them is."""
    out = amounts[0].cast("double")
    for a in amounts[1:]:
        out = out * a.cast("double")
    return out


def month_start(ts: Column | str) -> Column:
    """First day of a zone-less timestamp's month."""
    return F.trunc(_c(ts).cast("date"), "month")
