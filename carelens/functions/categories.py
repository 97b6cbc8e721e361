"""Category rules that map raw facility attributes to reporting groups.

Each rule list is ordered; the first case-insensitive substring match wins.
Callers may pass their own rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hospital type groups: (substrings, group), first match wins, else "Other".
TYPE_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("critical access",), "Critical Access"),
    (("acute care",), "Acute Care"),
)

# Ownership groups: (substrings, group), first match wins, else "Other".
OWNERSHIP_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("veterans", "federal"), "Veterans/Federal"),
    (("government",), "Government"),
    (("non-profit", "nonprofit"), "Nonprofit"),
    (("physician",), "Physician-Owned"),
    (("for-profit", "proprietary"), "For-Profit"),
)

FALLBACK_GROUP = "Other"


def first_match_group(
    c: Column,
    rules: Sequence[tuple[Sequence[str], str]],
    fallback: str = FALLBACK_GROUP,
) -> Column:
    """Map text to the group of the first rule with a matching substring."""
    lowered = F.lower(c)
    expr = None
    for needles, group in rules:
        cond = None
        for needle in needles:
            hit = F.coalesce(lowered.contains(needle.lower()), F.lit(False))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))


def hospital_type_group(c: Column, rules=TYPE_RULES) -> Column:
    return first_match_group(c, rules)


def ownership_group(c: Column, rules=OWNERSHIP_RULES) -> Column:
    return first_match_group(c, rules)


def emergency_flag(c: Column) -> Column:
    """``Yes`` is true, ``No`` is false, anything else (case matters) is NULL."""
    return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))
