"""Relative periods (``5d``, ``2wk``, ``6mo``, ``1y``) and calendar arithmetic.

Bounds are computed once on the Spark driver from a collected scalar (the
as-of date) so they reach the Parquet scan as literal pushed filters.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

_PERIOD = re.compile(r"^\s*(\d+)\s*(d|wk|mo|y)\s*$", re.IGNORECASE)


def add_months(day: dt.date, months: int) -> dt.date:
    """Month arithmetic clamped to the month's last day (as SQL ``add_months``)."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def period_start(as_of: dt.date, period: str) -> dt.date:
    """Exclusive lower bound of ``(as_of - period, as_of]``."""
    m = _PERIOD.match(period or "")
    if not m:
        raise ValueError(f"period must look like 5d, 2wk, 6mo or 1y, got {period!r}")
    n, unit = int(m.group(1)), m.group(2).lower()
    if unit == "d":
        return as_of - dt.timedelta(days=n)
    if unit == "wk":
        return as_of - dt.timedelta(weeks=n)
    if unit == "mo":
        return add_months(as_of, -n)
    return add_months(as_of, -12 * n)
