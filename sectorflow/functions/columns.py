"""Reusable column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degenerate spread: a population deviation at or below this counts as zero,
# so results do not depend on floating-point summation order.
SIGMA_EPSILON = 1e-12


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space.

    ``trim`` only removes ASCII spaces; the ``(?U)`` flag makes ``\\s`` match
    every character with the Unicode White_Space property (tabs, no-break
    spaces, ideographic spaces ...).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_ticker(col: Column | str) -> Column:
    """Strip Unicode white space, upper-case; an empty result becomes NULL."""
    cleaned = F.upper(strip_unicode(col))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as missing: NaN becomes NULL, other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio_return(num: Column, den: Column) -> Column:
    """``num / den - 1``; NULL when either side is NULL or ``den`` is zero."""
    return F.try_divide(num, F.when(den != 0, den)) - F.lit(1.0)


def price_return(latest: Column, base: Column) -> Column:
    """``latest / base - 1``; NULL when either price is NULL, NaN or zero."""
    return safe_ratio_return(F.when(latest != 0, nan_to_null(latest)), nan_to_null(base))


def zscore(value: Column, mu: Column, sigma: Column, zero_nulls: bool) -> Column:
    """Standardise ``value`` against ``mu`` and ``sigma``.

    With a degenerate spread (``sigma`` NULL or <= 1e-12) every row gets 0.0;
    ``zero_nulls`` decides whether rows with a NULL value also get 0.0 (the
    sector table rule) or stay NULL (the factor rule).
    """
    degenerate = sigma.isNull() | (sigma <= F.lit(SIGMA_EPSILON))
    if zero_nulls:
        on_degenerate = F.lit(0.0)
    else:
        on_degenerate = F.when(value.isNotNull(), F.lit(0.0))
    return F.when(degenerate, on_degenerate).otherwise((value - mu) / sigma)


def correlation(x: str, y: str) -> Column:
    """Aggregate: correlation of two columns without nulls; NULL if one never varies, where ``corr`` would fail."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def rank_desc_nulls_last(value: Column, window) -> Column:
    """1 + number of strictly greater non-null values; NULLs rank N + 1.

    ``window`` is the partition (without ordering) the rank compares within.
    Ties share the lowest rank (1, 1, 3).
    """
    ordered = window.orderBy(F.desc_nulls_last(value))
    return F.when(value.isNull(), F.count(F.lit(1)).over(window) + 1) \
        .otherwise(F.rank().over(ordered)).cast("bigint")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing ``ts``, independent of session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour) * hour)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, independent of session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def week_start(date: Column | str) -> Column:
    """Monday on or before ``date``."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_trunc("week", c).cast("date")


def month_start(date: Column | str) -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return F.date_trunc("month", c).cast("date")
