"""Severity scale and time-of-day features, as CASE expressions built from config."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.config import (
    CRITICAL_THRESHOLD,
    NIGHT_END_HOUR,
    NIGHT_START_HOUR,
    THREAT_MAX,
    THREAT_MIN,
    THREAT_SCALE,
)


def _scale_case(threat: Column, scale, pick: int) -> Column:
    """CASE over inclusive upper bounds; the last step (bound None) is the else branch."""
    expr = None
    for bound, *labels in scale:
        value = F.lit(labels[pick])
        if bound is None:
            return expr.otherwise(value) if expr is not None else value
        cond = threat <= F.lit(bound)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def threat_band(threat: Column, scale=THREAT_SCALE) -> Column:
    """LOW <= 20, MODERATE <= 40, HIGH <= 60, SEVERE <= 80, else CATASTROPHIC.

    Precondition: the threat was validated to 0..100; NULL and values above 100 fall in
    the else branch.
    """
    return _scale_case(threat, scale, 0)


def alert_level(threat: Column, scale=THREAT_SCALE) -> Column:
    """Alert level 1-5 on the same bounds; negative gives 1, above 100 gives 5, NULL NULL."""
    return F.when(threat.isNotNull(), _scale_case(threat, scale, 1)).cast("int")


def expected_level(threat: Column, scale=THREAT_SCALE) -> Column:
    """Level implied by a validated threat (0..100); NULL outside the scale."""
    return F.when(threat.between(THREAT_MIN, THREAT_MAX), alert_level(threat, scale))


def critical_flag(threat: Column, threshold: int = CRITICAL_THRESHOLD) -> Column:
    return F.when(threat >= F.lit(threshold), 1).otherwise(0).cast("int")


def night_flag(hour: Column, start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR) -> Column:
    """1 for hours from ``start`` through midnight to ``end`` inclusive, else 0."""
    return F.when((hour >= F.lit(start)) | (hour <= F.lit(end)), 1).otherwise(0).cast("int")


def in_range_flag(value: Column, low: int = THREAT_MIN, high: int = THREAT_MAX) -> Column:
    """1 when ``low <= value <= high``; 0 otherwise, NULL included."""
    return F.when(value.between(low, high), 1).otherwise(0).cast("int")
