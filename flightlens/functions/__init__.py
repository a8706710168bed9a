"""Column expressions (built-in Spark functions only)."""

from flightlens.functions.expressions import (
    COMPENSATED,
    EARTH_RADIUS_KM,
    FLAG_NO,
    FLAG_YES,
    NEW_DELAY,
    ON_TIME,
    PATTERNS,
    PROPAGATED,
    binary_target,
    delay_flag,
    delay_pattern,
    delay_ratio,
    haversine_km,
    hhmm_hour,
    is_delayed,
    normalized_status,
)

__all__ = [
    "COMPENSATED",
    "EARTH_RADIUS_KM",
    "FLAG_NO",
    "FLAG_YES",
    "NEW_DELAY",
    "ON_TIME",
    "PATTERNS",
    "PROPAGATED",
    "binary_target",
    "delay_flag",
    "delay_pattern",
    "delay_ratio",
    "haversine_km",
    "hhmm_hour",
    "is_delayed",
    "normalized_status",
]
