"""Column expressions: text cleaning, strict parsing, rounding and category rules."""

from carelens.functions.cleaning import (
    clean_text,
    parse_count,
    parse_decimal,
    parse_iso_date,
    parse_rate,
    parse_star,
    strip_line_breaks,
    trim_spaces,
    utc_day,
)
from carelens.functions.categories import emergency_flag, hospital_type_group, ownership_group
from carelens.functions.rounding import rnd

__all__ = [
    "clean_text",
    "emergency_flag",
    "hospital_type_group",
    "ownership_group",
    "parse_count",
    "parse_decimal",
    "parse_iso_date",
    "parse_rate",
    "parse_star",
    "rnd",
    "strip_line_breaks",
    "trim_spaces",
    "utc_day",
]
