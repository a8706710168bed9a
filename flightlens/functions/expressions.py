"""Column expressions used across the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Delay-pattern labels, upper case as reported.
PROPAGATED = "PROPAGATED"
COMPENSATED = "COMPENSATED"
NEW_DELAY = "NEW_DELAY"
ON_TIME = "ON_TIME"
PATTERNS = [PROPAGATED, COMPENSATED, NEW_DELAY, ON_TIME]

# Yes / no labels of the scoring report (Portuguese "yes" and "no").
FLAG_YES = "SIM"
FLAG_NO = "NÃO"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delayed(delay: str | Column, threshold: float = 0.0) -> Column:
    """True when ``delay > threshold``; false (never null) for a null delay."""
    return F.coalesce(_c(delay) > F.lit(threshold), F.lit(False))


def delay_pattern(
    departure_delay: str | Column = "DEPARTURE_DELAY",
    arrival_delay: str | Column = "ARRIVAL_DELAY",
    threshold: float = 0.0,
) -> Column:
    """Classify how a departure delay carried over to the arrival.

    PROPAGATED: both late; COMPENSATED: left late, arrived on time;
    NEW_DELAY: left on time, arrived late; ON_TIME otherwise, including any
    row with a null delay.
    """
    d, a = _c(departure_delay), _c(arrival_delay)
    both_known = d.isNotNull() & a.isNotNull()
    d_late, a_late = d > threshold, a > threshold
    return (
        F.when(both_known & d_late & a_late, F.lit(PROPAGATED))
        .when(both_known & d_late & ~a_late, F.lit(COMPENSATED))
        .when(both_known & ~d_late & a_late, F.lit(NEW_DELAY))
        .otherwise(F.lit(ON_TIME))
    )


def delay_flag(delay: str | Column, threshold: float = 0.0) -> Column:
    """'SIM' when ``delay > threshold``, else 'NÃO' (null included)."""
    return F.when(is_delayed(delay, threshold), F.lit(FLAG_YES)).otherwise(F.lit(FLAG_NO))


def binary_target(delay: str | Column, threshold: float = 0.0) -> Column:
    """1.0 when ``delay > threshold``, else 0.0 (null included)."""
    return F.when(is_delayed(delay, threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def delay_ratio(
    arrival_delay: str | Column = "ARRIVAL_DELAY",
    scheduled_time: str | Column = "SCHEDULED_TIME",
) -> Column:
    """Arrival delay as a share of scheduled time; 0.0 when time is null or <= 0."""
    st = _c(scheduled_time)
    return F.when(st > 0, _c(arrival_delay) / st).otherwise(F.lit(0.0))


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees.

    The term under the square root is capped at 1 so rounding near
    antipodal points cannot push ``asin`` out of its domain.
    """
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = F.radians(_c(lat2) - _c(lat1))
    dlmb = F.radians(_c(lon2) - _c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def hhmm_hour(hhmm: str | Column) -> Column:
    """Hour of an HHMM integer: integer part of value / 100 (2400 -> 24)."""
    return (_c(hhmm) / 100).cast("int")


def normalized_status(status: str | Column = "STATUS") -> Column:
    """Feed status trimmed and upper-cased."""
    return F.upper(F.trim(_c(status)))


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation over rows with both values; null if either is constant there."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    spread = F.stddev_pop(F.when(both, F.col(x))) * F.stddev_pop(F.when(both, F.col(y)))
    ratio = F.try_divide(F.covar_pop(x, y), spread).cast("double")
    return F.when(ratio.isNotNull(), F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0)))  # rounding may pass the bounds
