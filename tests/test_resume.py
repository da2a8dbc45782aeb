"""Jobs stopped and restarted on their checkpoints while input arrives in slices."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardlake.config import BRONZE_COLUMNS
from hazardlake.operators.quality import annotate, filter_clean
from hazardlake.plans import resume, streams
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_resume_equals_uninterrupted(spark, folder):
    data_dir = str(data_root() / folder)
    resumed = resume.bronze_ingest_resume(spark, data_dir)
    straight = streams.bronze_ingest(spark, data_dir)
    assert Counter(map(tuple, resumed.select(*BRONZE_COLUMNS).collect())) == Counter(
        map(tuple, straight.select(*BRONZE_COLUMNS).collect())
    )


def _expected_silver_keys(spark, bronze, bounds):
    """Silver keys under a 15-minute watermark advanced after each slice."""
    emitted, newest, watermark = set(), None, None
    for i in range(len(bounds) + 1):
        piece = filter_clean(annotate(resume.time_slice(bronze, "kafka_timestamp", bounds, i)))
        rows = piece.select("sensor_id", F.unix_micros("event_ts").alias("t")).collect()
        for r in rows:
            if watermark is not None and r["t"] <= watermark:
                continue
            emitted.add((r["sensor_id"], r["t"]))
        if rows:
            top = max(r["t"] for r in rows)
            newest = top if newest is None else max(newest, top)
            watermark = (newest // 1000) * 1000 - 15 * 60 * 1_000_000
    return emitted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_resume_matches_watermark_model(spark, folder):
    data_dir = str(data_root() / folder)
    bronze = spark.read.parquet(f"{data_dir}/bronze_readings.parquet")
    expected = _expected_silver_keys(spark, bronze, resume.slice_bounds(bronze, "kafka_timestamp"))
    got = resume.silver_resume(spark, data_dir).select("sensor_id", F.unix_micros("event_ts").alias("t")).collect()
    assert len(got) == len(expected)
    assert {(r["sensor_id"], r["t"]) for r in got} == expected


def test_views_show_what_the_stream_wrote_after_they_were_made(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_readings.parquet")
    out = resume.live_bi_views(spark, sf001, f"live_{uuid.uuid4().hex[:8]}")
    columns = ["sensor_id", "region", "station_id", "disaster_type", "critical_flag"]
    got = out.select(F.unix_micros("event_time"), F.col("threat_index"), *columns).collect()
    expected = silver.select(F.unix_micros("event_ts"), F.col("threat_index_int").cast("double"), *columns).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, expected))
    assert out.where("region_type IS NULL OR station_type IS NULL OR event_date IS NULL").count() == 0
