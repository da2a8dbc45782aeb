"""Audits on small made-up tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from hazardlake.config import BRONZE_SCHEMA
from hazardlake.operators import audits
from hazardlake.operators.quality import annotate

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 1, 10, 12, tzinfo=UTC)


def _bronze(spark, rows):
    """Rows of (sensor, station, threat, event time text), all received at noon."""
    fields = BRONZE_SCHEMA.fieldNames()
    data = []
    for sensor, station, threat, time in rows:
        row = {"raw_json": "{}", "kafka_timestamp": NOON, "sensor_id": sensor, "station_id": station,
               "threat_index": threat, "event_time": time}
        data.append(tuple(row.get(f) for f in fields))
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def test_clocks_reset_to_1970_do_not_overflow(spark):
    rows = [(f"s{i}", "DS100", "5", "1970-01-01T00:00:00Z") for i in range(8000)]
    rows += [("a", "DS200", "5", "2026-01-10T12:20:00Z"), ("b", "DS200", "5", "2026-01-10T12:00:00Z"), ("c", "DS200", "5", "soon")]
    got = {r["station_id"]: r for r in audits.sensor_clock_drift(_bronze(spark, rows)).collect()}
    back = -(NOON - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds()
    assert (got["DS100"]["parsed_rows"], got["DS100"]["avg_skew_seconds"], got["DS100"]["ahead_rows"]) == (8000, back, 0)
    near = got["DS200"]
    assert (near["parsed_rows"], near["avg_skew_seconds"], near["max_ahead_seconds"], near["ahead_rows"]) == (2, 600.0, 1200.0, 1)


def test_rejects_per_station(spark):
    rows = [("a", "DS100", "5", "2026-01-10T12:00:00Z"), (None, "DS100", "5", "2026-01-10T12:00:00Z"),
            ("b", "DS100", "500", "2026-01-10T12:00:00Z"), ("c", "DS100", "5", "2026-01-10T13:00:00Z")]
    row, = audits.station_reject_profile(annotate(_bronze(spark, rows))).collect()
    assert (row["missing_sensor"], row["missing_time"], row["corrupt_json"], row["bad_threat"], row["bad_time"]) == (1, 0, 0, 1, 1)


def test_replay_returns_what_a_wider_tolerance_accepts(spark):
    rows = [(m, "DS100", "5", f"2026-01-10T12:{m}:00Z") for m in ("10", "12", "15", "16")]
    got = audits.quarantine_replay(_bronze(spark, rows)).collect()
    assert sorted((r["sensor_id"], r["ahead_seconds"]) for r in got) == [("12", 720.0), ("15", 900.0)]
