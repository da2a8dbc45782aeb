"""Streaming jobs whose input arrives in time slices, with a stop after each slice.

They replay a stored table as it once arrived, and so show that a restart on the same
checkpoint loses and repeats nothing."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazardlake.config import ALERT_TOPIC
from hazardlake.operators.star import join_dimension
from hazardlake.plans.gold import gold_paths
from hazardlake.runtime import checkpoint_path, new_run_folder, table_path
from hazardlake.sources.catalog import refresh, scan_dim_region, scan_dim_station, serve_gold
from hazardlake.sources.tables import read_path, read_table
from hazardlake.sources.topic import topic_stream
from hazardlake.streaming.layers import run_to_end, run_together, start_bronze, start_gold, start_silver

SLICES = 4
LIVE_DATABASE = "disaster_live"


def slice_bounds(df: DataFrame, column: str, slices: int = SLICES) -> list[int]:
    """Microsecond bounds cutting ``column`` into ``slices`` time ranges of similar size."""
    qs = [i / slices for i in range(1, slices)]
    cut = df.select(F.percentile_approx(F.unix_micros(F.col(column)), qs, 10_000).alias("q")).first()["q"]
    return sorted({int(v) for v in cut or []})


def time_slice(df: DataFrame, column: str, bounds: list[int], i: int) -> DataFrame:
    """Slice ``i``; rows without a time are in the first.

    The column itself is compared with constants, so that a scan skips row groups of other slices.
    """
    t, limits = F.col(column), [F.timestamp_micros(F.lit(b)) for b in bounds]
    if not bounds:
        return df
    if i == 0:
        return df.where(t.isNull() | (t < limits[0]))
    return df.where((t >= limits[i - 1]) & (t < limits[i]) if i < len(bounds) else t >= limits[i - 1])


def arrive(df: DataFrame, folder: str) -> None:
    """New files appear in the watched folder, as they would from an upstream writer."""
    df.write.mode("append").parquet(folder)


def stop_during_batch(query: StreamingQuery, timeout: dt.timedelta = dt.timedelta(minutes=5)) -> bool:
    """Stop a query while it works on a micro-batch; False if it finished all input before."""
    end = time.monotonic() + timeout.total_seconds()
    caught = False
    while query.isActive and not query.recentProgress and time.monotonic() < end:
        status = query.status
        caught = status["isTriggerActive"] and status["isDataAvailable"]
        if caught:
            break
        time.sleep(0.01)
    query.stop()
    return caught


def bronze_ingest_resume(spark: SparkSession, data_dir: str, topic: str = ALERT_TOPIC) -> DataFrame:
    """Bronze ingest stopped between and during micro-batches and restarted on its checkpoint
    while the capture arrives in slices; equal to an uninterrupted ingest."""
    base = new_run_folder(spark, "bronze_ingest_resume")
    inbox, bronze, ckpt = table_path(base, "topic"), table_path(base, "bronze"), checkpoint_path(base, "bronze")
    capture = read_table(spark, data_dir, "alert_messages")
    bounds = slice_bounds(capture, "timestamp")

    for i in range(len(bounds) + 1):
        arrive(time_slice(capture, "timestamp", bounds, i), inbox)
        if i == 1:
            stop_during_batch(start_bronze(topic_stream(spark, "files", topic, path=inbox), bronze, ckpt))
        else:
            run_to_end(start_bronze(topic_stream(spark, "files", topic, path=inbox), bronze, ckpt))
    run_to_end(start_bronze(topic_stream(spark, "files", topic, path=inbox), bronze, ckpt))
    return read_path(spark, bronze)


def silver_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming silver stopped after each bronze slice and restarted on its checkpoint."""
    base = new_run_folder(spark, "silver_resume")
    inbox, silver, ckpt = table_path(base, "bronze"), table_path(base, "silver"), checkpoint_path(base, "silver")
    bronze = read_table(spark, data_dir, "bronze_readings")
    bounds = slice_bounds(bronze, "kafka_timestamp")
    for i in range(len(bounds) + 1):
        arrive(time_slice(bronze, "kafka_timestamp", bounds, i), inbox)
        run_to_end(start_silver(spark, inbox, silver, ckpt))
    run_to_end(start_silver(spark, inbox, silver, ckpt))
    return read_path(spark, silver)


def live_bi_views(spark: SparkSession, data_dir: str, database: str = LIVE_DATABASE) -> DataFrame:
    """The dashboard's views over gold tables that a stream still writes: every reading with
    its region's and station's attributes.

    Tables and views are registered once, after the first slice of silver; what the stream
    writes later, new dates and keys included, shows after a refresh.
    """
    base = new_run_folder(spark, "live_bi_views")
    inbox, paths = table_path(base, "silver"), gold_paths(base)
    checkpoints = {name: checkpoint_path(base, name) for name in paths}
    silver = read_table(spark, data_dir, "silver_readings")
    bounds = slice_bounds(silver, "event_ts")
    for i in range(len(bounds) + 1):
        arrive(time_slice(silver, "event_ts", bounds, i), inbox)
        run_together(start_gold(spark, inbox, paths, checkpoints))
        if i == 0:
            serve_gold(spark, paths, database)
    refresh(spark, database)
    facts = join_dimension(spark.table(f"{database}.bi_fact_disaster"), scan_dim_region(spark, database), "region")
    return join_dimension(facts, scan_dim_station(spark, database), "station_id").select(
        "sensor_id", "event_time", "event_date", "disaster_type", "threat_index", "critical_flag",
        "region", "region_type", "disaster_risk", "station_id", "station_type", "response_time_mins",
    )
