"""What a stopped silver stream remembers, read from its checkpoint."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_watermark(spark: SparkSession, checkpoint: str) -> dt.datetime | None:
    """The watermark with which a restart of the query begins; None before the first event time."""
    commits = spark.read.text(posixpath.join(checkpoint, "commits"))
    millis = F.get_json_object("value", "$.nextBatchWatermarkMs").cast("long")
    by_batch = commits.where(F.col("value").startswith("{")).select(
        millis.alias("millis"), F.col("_metadata.file_name").cast("long").alias("batch")
    )
    newest = by_batch.agg(F.max_by("millis", "batch").alias("millis")).first()["millis"]
    return dt.datetime.fromtimestamp(newest / 1000, dt.timezone.utc) if newest else None


def remembered_readings(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The (sensor_id, event_ts) keys whose repeats a restarted silver stream would still catch."""
    keys = spark.read.format("statestore").load(checkpoint).select("key.sensor_id", "key.event_ts")
    watermark = stored_watermark(spark, checkpoint)
    return keys.where(F.col("event_ts") > F.lit(watermark)) if watermark else keys


def deduplication_report(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row: the watermark, and the number and age of the remembered keys.

    Only reads the checkpoint of a stopped query, which can be restarted afterwards.
    """
    return remembered_readings(spark, checkpoint).agg(
        F.lit(stored_watermark(spark, checkpoint)).cast("timestamp").alias("watermark"),
        F.count(F.lit(1)).alias("remembered_keys"),
        F.min("event_ts").alias("oldest_event_ts"),
        F.max("event_ts").alias("newest_event_ts"),
    )
