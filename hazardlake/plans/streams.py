"""Streaming jobs. Each runs its queries with the ``availableNow`` trigger (all input,
then stop) on fresh checkpoints and returns the sink read back; pass a ``trigger`` such
as ``{"processingTime": "30 seconds"}`` and an existing ``base`` to run continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.config import ALERT_TOPIC, BRONZE_SCHEMA
from hazardlake.runtime import checkpoint_path, new_run_folder, table_path
from hazardlake.sources.tables import read_path, stream_table, table_pattern
from hazardlake.sources.topic import topic_stream
from hazardlake.streaming import live
from hazardlake.streaming.layers import (
    AVAILABLE_NOW,
    append_stream,
    run_to_end,
    run_together,
    start_bronze,
    start_gold,
    start_medallion,
    start_silver,
)
from hazardlake.streaming.memory import deduplication_report
from hazardlake.streaming.silence import SILENCE_MINUTES, station_alarms

CAPTURE = "alert_messages"
BRONZE = "bronze_readings"
SILVER = "silver_readings"


def bronze_ingest(
    spark: SparkSession, data_dir: str, base: str | None = None, topic: str = ALERT_TOPIC, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Stream the topic capture into the bronze table; return bronze read back."""
    base = base or new_run_folder(spark, "bronze_ingest")
    source = topic_stream(spark, "files", topic, path=table_pattern(data_dir, CAPTURE))
    bronze = table_path(base, "bronze")
    run_to_end(start_bronze(source, bronze, checkpoint_path(base, "bronze"), trigger))
    return read_path(spark, bronze)


def silver_refine_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Stream bronze into silver under a 15-minute watermark; return silver read back."""
    base = base or new_run_folder(spark, "silver_refine_stream")
    silver = table_path(base, "silver")
    run_to_end(start_silver(spark, table_pattern(data_dir, BRONZE), silver, checkpoint_path(base, "silver"), trigger))
    return read_path(spark, silver)


def gold_fanout_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Three gold queries on the silver stream, failing together; return the fact table."""
    base = base or new_run_folder(spark, "gold_fanout_stream")
    names = ("fact_disaster", "dim_region", "dim_station")
    paths = {n: table_path(base, n) for n in names}
    checkpoints = {n: checkpoint_path(base, n) for n in names}
    run_together(start_gold(spark, table_pattern(data_dir, SILVER), paths, checkpoints, trigger))
    return read_path(spark, paths["fact_disaster"])


def medallion_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, topic: str = ALERT_TOPIC, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Topic capture to bronze, silver, fact and dimensions, each layer a stream on the
    previous table, with one checkpoint per query.

    With ``availableNow`` the layers run one after another, upstream first, so each
    takes everything its source table holds. With a continuous trigger all five
    queries run together (see ``start_medallion``) and this call returns when they stop.
    """
    base = base or new_run_folder(spark, "medallion_stream")
    bronze, silver = table_path(base, "bronze"), table_path(base, "silver")
    names = ("fact_disaster", "dim_region", "dim_station")
    paths = {n: table_path(base, n) for n in names}
    checkpoints = {n: checkpoint_path(base, n) for n in ("bronze", "silver", *names)}
    source = topic_stream(spark, "files", topic, path=table_pattern(data_dir, CAPTURE))
    if trigger != AVAILABLE_NOW:
        run_together(start_medallion(spark, source, bronze, silver, paths, checkpoints, trigger))
        return read_path(spark, paths["fact_disaster"])
    run_to_end(start_bronze(source, bronze, checkpoints["bronze"], trigger))
    run_to_end(start_silver(spark, bronze, silver, checkpoints["silver"], trigger))
    run_together(start_gold(spark, silver, paths, checkpoints, trigger))
    return read_path(spark, paths["fact_disaster"])


def critical_alert_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Live feed of critical readings with station and region attributes."""
    base = base or new_run_folder(spark, "critical_alert_stream")
    out = table_path(base, "critical_alerts")
    silver = live.silver_stream(spark, table_pattern(data_dir, SILVER))
    run_to_end(live.start_critical_feed(silver, out, checkpoint_path(base, "critical_alerts"), trigger))
    return read_path(spark, out)


def live_kpi_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Running headline figures: one row, brought up to date by every micro-batch."""
    base = base or new_run_folder(spark, "live_kpi_stream")
    out = table_path(base, "kpis")
    silver = live.silver_stream(spark, table_pattern(data_dir, SILVER))
    run_to_end(live.start_live_table(live.live_kpis(silver), out, checkpoint_path(base, "kpi"), trigger=trigger))
    return live.read_live(spark, out)


def windowed_alert_counts_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Hourly event and critical counts per region, upserted as windows change."""
    base = base or new_run_folder(spark, "windowed_alert_counts_stream")
    out = table_path(base, "hourly_region_counts")
    silver = live.silver_stream(spark, table_pattern(data_dir, SILVER))
    counts, keys = live.hourly_region_counts(silver), ["window_start", "region"]
    run_to_end(live.start_live_table(counts, out, checkpoint_path(base, "hourly"), trigger=trigger))
    return live.read_live(spark, out, keys)


def silent_stations_stream(
    spark: SparkSession, data_dir: str, base: str | None = None, trigger: dict = AVAILABLE_NOW, silence_minutes: int = SILENCE_MINUTES
) -> DataFrame:
    """Follow bronze and append an alarm when a station falls silent and when it is back; return the feed."""
    base = base or new_run_folder(spark, "silent_stations_stream")
    feed, bronze = table_path(base, "alarms"), stream_table(spark, table_pattern(data_dir, BRONZE), BRONZE_SCHEMA)
    run_to_end(append_stream(station_alarms(bronze, silence_minutes), feed, checkpoint_path(base, "alarms"), None, trigger))
    return read_path(spark, feed)


def silver_state_report(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Run the silver stream to its end and report which readings it still remembers as seen,
    to judge its memory needs and how far back it catches repeats."""
    base = base or new_run_folder(spark, "silver_state_report")
    silver_refine_stream(spark, data_dir, base)
    return deduplication_report(spark, checkpoint_path(base, "silver"))
