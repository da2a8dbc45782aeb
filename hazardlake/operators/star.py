"""Gold layer: the fact table, the region and station dimensions, and star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.config import FACT_COLUMNS
from hazardlake.functions.lookups import disaster_risk, region_type, response_time_mins, station_type
from hazardlake.functions.timeutil import utc_date

DIM_REGION_COLUMNS = ["region", "region_type", "disaster_risk"]
DIM_STATION_COLUMNS = ["station_id", "station_type", "response_time_mins"]


def fact_rows(silver: DataFrame) -> DataFrame:
    """Eleven silver columns as stored plus the UTC date: one fact row per silver row."""
    return silver.select(*[c for c in FACT_COLUMNS if c != "date"], utc_date(F.col("event_ts")).alias("date"))


def region_attributes(df: DataFrame, key: str = "region") -> DataFrame:
    return df.withColumn("region_type", region_type(F.col(key))).withColumn("disaster_risk", disaster_risk(F.col(key)))


def station_attributes(df: DataFrame, key: str = "station_id") -> DataFrame:
    return df.withColumn("station_type", station_type(F.col(key))).withColumn(
        "response_time_mins", response_time_mins(F.col(key))
    )


def dim_region(silver: DataFrame) -> DataFrame:
    """Each observed region value once, NULL included, with its type and risk."""
    return region_attributes(silver.select("region").distinct()).select(*DIM_REGION_COLUMNS)


def dim_station(silver: DataFrame) -> DataFrame:
    """Each observed station code once, NULL included, with its type and response time."""
    return station_attributes(silver.select("station_id").distinct()).select(*DIM_STATION_COLUMNS)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join a dimension on its key, NULL matching NULL; no fact row is lost.

    Pass a written dimension: its size in bytes is then known, and the planner broadcasts it
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles above it.
    """
    attrs = [c for c in dim.columns if c != key]
    right = dim.select(F.col(key).alias("_dim_key"), *attrs)
    joined = fact.join(right, fact[key].eqNullSafe(right["_dim_key"]), "left")
    return joined.select(*fact.columns, *attrs)
