"""Live dashboard feeds from the silver stream.

An aggregated feed is a plain table to which every micro-batch appends the rows that it
changed; readers take the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazardlake.config import SILVER_SCHEMA, WATERMARK_DELAY
from hazardlake.operators.reports import critical_dispatch_list, kpi_cards
from hazardlake.operators.star import fact_rows
from hazardlake.sources.tables import DEFAULT_FORMAT, stream_table
from hazardlake.streaming.layers import AVAILABLE_NOW

# Column of a live table that holds the number of the micro-batch behind a row.
BATCH = "batch_id"
CRITICAL_FEED_COLUMNS = [
    "sensor_id",
    "event_ts",
    "station_id",
    "region",
    "threat_index_int",
    "threat_band",
    "station_type",
    "response_time_mins",
    "region_type",
    "disaster_risk",
]


def silver_stream(spark: SparkSession, silver_path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return stream_table(spark, silver_path, SILVER_SCHEMA, fmt)


def critical_feed(silver: DataFrame) -> DataFrame:
    """Critical readings with station and region attributes, as they arrive."""
    return critical_dispatch_list(silver).select(*CRITICAL_FEED_COLUMNS)


def start_critical_feed(silver: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                        fmt: str = DEFAULT_FORMAT, name: str | None = None) -> StreamingQuery:
    writer = (
        critical_feed(silver)
        .writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return (writer.queryName(name) if name else writer).start(path)


def start_live_table(aggregated: DataFrame, path: str, checkpoint: str, name: str | None = None,
                     trigger: dict = AVAILABLE_NOW, fmt: str = DEFAULT_FORMAT) -> StreamingQuery:
    """Append the rows of a streaming aggregate that each micro-batch changed, with the batch's number.

    A batch that is replayed after a failure appends the same rows with the same number once
    more, which ``read_live`` does not show. A new checkpoint counts from 0 and needs a new path.
    """

    def append(batch: DataFrame, epoch: int) -> None:
        batch.withColumn(BATCH, F.lit(epoch)).hint("rebalance").write.format(fmt).mode("append").save(path)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(**trigger)
    writer = writer.foreachBatch(append)
    return (writer.queryName(name) if name else writer).start()


def read_live(spark: SparkSession, path: str, keys: list[str] | None = None, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The current rows of a live table: the newest of each key, or the newest of all without ``keys``."""
    stored, keys = spark.read.format(fmt).load(path), keys or []
    others = [c for c in stored.columns if c not in [*keys, BATCH]]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("row")).where("row IS NOT NULL")
    return newest.select(*[F.col(c) if c in keys else F.col(f"row.{c}") for c in stored.columns if c != BATCH])


def live_kpis(silver: DataFrame) -> DataFrame:
    """Headline figures over every silver row seen so far; no watermark, nothing dropped."""
    return kpi_cards(fact_rows(silver))


def hourly_region_counts(silver: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Events and critical events per UTC hour window and region, under a watermark."""
    windowed = silver.withWatermark("event_ts", delay).groupBy(F.window("event_ts", "1 hour"), "region")
    counted = windowed.agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("critical_flag") == 1, 1)).alias("critical_events")
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "region",
        "events",
        "critical_events",
    )
