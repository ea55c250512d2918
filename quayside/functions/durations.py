"""Intervals between port-call milestones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.schemas import DURATIONS


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``; NULL when either is NULL."""
    return F.unix_seconds(F.col(end) if isinstance(end, str) else end) - F.unix_seconds(
        F.col(start) if isinstance(start, str) else start
    )


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end`` as a double; negative values are kept."""
    return seconds_between(start, end) / F.lit(60.0)


def minutes_to_seconds(c) -> Column:
    """Turn a duration in minutes back into whole seconds.

    Durations are whole seconds divided by 60, so rounding recovers them
    exactly; summing seconds as longs makes totals independent of row order."""
    return F.round((F.col(c) if isinstance(c, str) else c) * F.lit(60.0)).cast("long")


def total_minutes(c) -> Column:
    """Aggregate: the sum of a minutes column, exact and order-independent; NULL if all NULL."""
    return F.sum(minutes_to_seconds(c)) / F.lit(60.0)


def mean_minutes(c) -> Column:
    """Aggregate: the mean of the non-NULL values of a minutes column; NULL if none."""
    secs = minutes_to_seconds(c)
    return F.sum(secs) / (F.count(secs) * F.lit(60.0))
