"""A station dimension whose attributes change over time without rewriting the past.

The stored table has one row per station and version, with the time from which it is valid.
Changes are only ever appended; a version's number and end follow from the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlake.functions.timeutil import utc_date
from hazardlake.operators.star import dim_station
from hazardlake.sources.tables import write_table

_SCHEMA = "station_id string, station_type string, response_time_mins int, valid_from timestamp"


def start_history(silver: DataFrame, path: str) -> str:
    """Write every observed station, NULL included, as valid since ever."""
    return write_table(dim_station(silver).withColumn("valid_from", F.lit(None).cast("timestamp")), path)


def change_station(
    spark: SparkSession, path: str, station_id: str | None, date: dt.date, station_type: str, response_time_mins: int
) -> None:
    """Give a station new attributes from 00:00 UTC of ``date`` on.

    Adds nothing for a station that the dimension lacks or that already has a change on that
    date, so a load can be repeated. Changes may come in any order of their dates.
    """
    start = F.lit(dt.datetime.combine(date, dt.time(), dt.timezone.utc)).cast("timestamp")
    station = spark.read.schema(_SCHEMA).parquet(path).where(F.col("station_id").eqNullSafe(F.lit(station_id)))
    fresh = station.groupBy("station_id").agg(F.count_if(F.col("valid_from") == start).alias("same")).where("same = 0")
    attributes = [F.lit(station_type).alias("station_type"), F.lit(response_time_mins).cast("int").alias("response_time_mins")]
    row = fresh.select("station_id", *attributes, start.alias("valid_from")).coalesce(1)
    if not row.isEmpty():
        write_table(row, path, mode="append")


def station_versions(spark: SparkSession, path: str) -> DataFrame:
    """The dimension with each version's number and its end, NULL for the current one."""
    by_time = Window.partitionBy("station_id").orderBy(F.col("valid_from").asc_nulls_first())
    return spark.read.schema(_SCHEMA).parquet(path).select(
        "station_id", F.row_number().over(by_time).alias("version"), "station_type", "response_time_mins",
        "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"),
    )


def readings_per_version(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Readings and critical readings in each version's time.

    Versions change at midnight, so readings are first added up per station and day; a station
    that sends most of them is then a few rows like any other.
    """
    daily = silver.groupBy(F.col("station_id").alias("_station"), utc_date(F.col("event_ts")).alias("_day")).agg(
        F.count(F.lit(1)).alias("_readings"), F.count_if(F.col("critical_flag") == 1).alias("_critical")
    )
    begun = F.col("valid_from").isNull() | (F.col("_day") >= utc_date(F.col("valid_from")))
    not_over = F.col("valid_to").isNull() | (F.col("_day") < utc_date(F.col("valid_to")))
    matched = versions.join(daily, F.col("station_id").eqNullSafe(F.col("_station")) & begun & not_over, "left")
    sums = [F.coalesce(F.sum(f"_{c}"), F.lit(0)).alias(n) for c, n in (("readings", "readings"), ("critical", "critical_readings"))]
    return matched.groupBy(*versions.columns).agg(*sums)
