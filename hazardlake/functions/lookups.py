"""Dimension attributes as exact-match lookups with defaults.

Matching is case-, space- and Unicode-sensitive: ``coastal``, `` URBAN`` and NULL take
the default like any unknown key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.config import (
    REGION_RISK_DEFAULT,
    REGION_RISKS,
    REGION_TYPE_DEFAULT,
    REGION_TYPES,
    RESPONSE_TIME_DEFAULT,
    RESPONSE_TIMES,
    STATION_TYPE_DEFAULT,
    STATION_TYPES,
)


def lookup(key: Column, table: dict, default) -> Column:
    """CASE key WHEN k1 THEN v1 ... ELSE default END; NULL keys get the default."""
    expr = None
    for k, v in table.items():
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def region_type(region: Column) -> Column:
    return lookup(region, REGION_TYPES, REGION_TYPE_DEFAULT)


def disaster_risk(region: Column) -> Column:
    return lookup(region, REGION_RISKS, REGION_RISK_DEFAULT)


def station_type(station_id: Column) -> Column:
    return lookup(station_id, STATION_TYPES, STATION_TYPE_DEFAULT)


def response_time_mins(station_id: Column) -> Column:
    return lookup(station_id, RESPONSE_TIMES, RESPONSE_TIME_DEFAULT).cast("int")
