"""Round trips and cross-checks for jobs that have no reference SQL."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from pyspark.sql import functions as F

from hazardlake.config import FACT_COLUMNS
from hazardlake.plans import capture, fleet, streams

UTC = dt.timezone.utc


def _iso(ts: dt.datetime) -> str:
    ts = ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def _expected_fields(readings):
    return Counter(
        (r["sensor_id"], r["station_id"], r["region"], str(r["threat_index"]), r["alert_level"], r["disaster_type"],
         _iso(r["event_time"]))
        for r in readings.collect()
    )


FIELDS = ["sensor_id", "station_id", "region", "threat_index", "alert_level", "disaster_type", "event_time"]


def test_odd_readings_encode_with_escapes(spark, odd):
    readings = spark.read.parquet(f"{odd}/sensor_readings.parquet")
    encoded = fleet.encode_payload(spark, odd)
    assert encoded.count() == readings.count()
    decoded = encoded.select(F.from_json(F.decode("value", "UTF-8"), "region STRING").alias("p"), "sensor_id")
    got = {r["sensor_id"]: r["p"]["region"] for r in decoded.collect()}
    assert got == {r["sensor_id"]: r["region"] for r in readings.collect()}


def test_streamed_medallion_equals_backfill(spark, sf01):
    streamed = Counter(map(tuple, streams.medallion_stream(spark, sf01).select(*FACT_COLUMNS).collect()))
    batch = Counter(map(tuple, capture.medallion_backfill(spark, sf01).select(*FACT_COLUMNS).collect()))
    assert streamed == batch


def test_layer_accounting_adds_up(spark, sf01):
    row = capture.layer_row_accounting(spark, sf01).first()
    assert row["bronze_rows"] == row["rejected_rows"] + row["duplicate_rows"] + row["silver_rows"]
    assert row["messages"] == row["bronze_rows"] == streams.bronze_ingest(spark, sf01).count()
    assert row["captured_rows"] == spark.read.parquet(f"{sf01}/alert_messages.parquet").count()
    assert row["silver_rows"] == capture.medallion_backfill(spark, sf01).count()


def test_derived_alert_level_equals_stored(spark, sf1):
    readings = spark.read.parquet(f"{sf1}/sensor_readings.parquet").select("sensor_id", "alert_level")
    derived = fleet.alert_level_from_threat(spark, sf1).select("sensor_id", "alert_level")
    assert derived.count() == readings.count()
    assert derived.exceptAll(readings).count() == 0
