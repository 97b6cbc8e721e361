"""Strict, JVM-side parsing of raw extract text.

The extracts carry padded text, sentinels (``Not Available``), thousands
separators, scientific notation, ``NaN``, line breaks and impossible dates.
Each parser accepts exactly one textual form and returns NULL for anything
else. Every pattern is anchored with ``^`` and ``\\z``: Java's ``$`` would
accept a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR_PATTERN = r"^[1-5]\z"
DIGITS_PATTERN = r"^[0-9]+\z"
RATE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs, CR and LF stay."""
    return F.trim(_col(c))


def clean_text(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def strip_line_breaks(c: Column | str) -> Column:
    """Delete every CR and LF character.

    Only the few values that hold a line break go through ``translate``; a
    byte search decides that far more cheaply than ``translate`` runs.
    """
    text = _col(c)
    has_break = text.contains("\r") | text.contains("\n")
    return F.when(has_break, F.translate(text, "\r\n", "")).otherwise(text)


def _guarded(c: Column | str, pattern: str, type_name: str) -> Column:
    text = trim_spaces(c)
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def parse_star(c: Column | str) -> Column:
    """A star rating: exactly one digit 1-5 after trimming, else NULL."""
    return _guarded(c, STAR_PATTERN, "int")


def parse_count(c: Column | str) -> Column:
    """A count written with digits only, as int; ``1,234`` and blanks are NULL."""
    return _guarded(c, DIGITS_PATTERN, "int")


def parse_rate(c: Column | str) -> Column:
    """Digits with an optional decimal part, as double."""
    return _guarded(c, RATE_PATTERN, "double")


def parse_decimal(c: Column | str) -> Column:
    """An optional minus, digits and an optional point with digits, as double.

    ``NaN``, ``inf``, ``12d``, ``3.5E1`` and ``1,234`` are NULL, although a plain
    cast would accept some of them.
    """
    return _guarded(c, DECIMAL_PATTERN, "double")


def parse_iso_date(c: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` date after trimming spaces, else NULL.

    ``2024``, ``12/31/2024``, ``2024-02-30`` and a trailing CR are all NULL.
    Once the pattern has fixed the layout, a plain cast reads the date with
    Spark's own date parser, which is much cheaper per row than a
    format-driven ``to_date`` and gives the same result, impossible days
    included.
    """
    text = trim_spaces(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
