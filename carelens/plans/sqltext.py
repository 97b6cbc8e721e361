"""Text helpers for the DuckDB reference SQL that tests compare jobs against.

DuckDB differs from Spark in trimming, casting and rounding, so these helpers
spell out the exact same parsing rules: trim spaces only, full-match numeric
and date patterns, and half-away-from-zero rounding after snapping to 6
decimals.
"""

from __future__ import annotations


def clean(c: str) -> str:
    return f"NULLIF(trim({c}, ' '), '')"


def trimmed(c: str) -> str:
    return f"trim({c}, ' ')"


def guarded(c: str, pattern: str, sql_type: str) -> str:
    t = trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS {sql_type}) END"


def star(c: str) -> str:
    return guarded(c, "[1-5]", "INTEGER")


def count(c: str) -> str:
    return guarded(c, "[0-9]+", "INTEGER")


def rate(c: str) -> str:
    return guarded(c, r"[0-9]+(\.[0-9]+)?", "DOUBLE")


def decimal(c: str) -> str:
    return guarded(c, r"-?[0-9]+(\.[0-9]+)?", "DOUBLE")


def iso_date(c: str) -> str:
    t = trimmed(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


def no_breaks(c: str) -> str:
    return f"replace(replace({c}, chr(13), ''), chr(10), '')"


def rnd(x: str, places: int) -> str:
    scale = f"1e{places}"
    return f"(round(round(({x}) * {scale}, 6), 0) / {scale})"


def pct_rank(partition: str, order: str) -> str:
    return f"percent_rank() OVER (PARTITION BY {partition} ORDER BY {order})"


def corr(x: str, y: str) -> str:
    return (
        f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
        f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END"
    )
