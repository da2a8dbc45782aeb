"""Streaming layers over several runs on one checkpoint: watermark, deduplication,
restarts, fan-out and failing together."""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from hazardlake.plans import streams

DAY = "2024-01-02"
CLOCK = dt.datetime(2024, 1, 2, 12, 0, 0)
# Each run adds one file of made-up readings; every message has broker time CLOCK.
RUNS = [
    [("A", "12:00:00"), ("A", "12:00:00"), ("B", "10:00:00"), ("C", "13:00:00")],
    [("A", "12:00:00"), ("A", "11:59:00"), ("D", "11:45:00"), ("E", "11:45:00.001"), ("F", "12:10:00")],
    [("G", "11:50:00"), ("H", "11:56:00")],
]
EXPECTED = {("A", "12:00:00"), ("B", "10:00:00"), ("A", "11:59:00"), ("E", "11:45:00.001"), ("F", "12:10:00"),
            ("H", "11:56:00")}


def _rows(spark, path: str) -> int:
    """Rows committed under a streaming sink folder so far; 0 before its first file."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


def _key(row):
    ts = row["event_ts"]
    text = ts.strftime("%H:%M:%S") + (f".{ts.microsecond // 1000:03d}" if ts.microsecond else "")
    return row["sensor_id"], text


@pytest.fixture()
def folder(scratch):
    path = scratch / f"stream-{uuid.uuid4().hex}"
    return str(path)


@pytest.mark.parametrize("job, table", [
    ("bronze_ingest", "alert_messages"), ("silver_refine_stream", "bronze_readings"), ("gold_fanout_stream", "silver_readings"),
    ("critical_alert_stream", "silver_readings"), ("live_kpi_stream", "silver_readings"),
])
def test_streams_read_a_folder_of_files_like_one_file(spark, sf001, scratch, job, table):
    folder = scratch / f"{job}_folder"
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(str(folder / f"{table}.parquet"))
    run = getattr(streams, job)
    assert run(spark, str(folder)).count() == run(spark, sf001).count() > 0
