"""Fault injection: shares, determinism, payload shape per fault and refinement laws."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardlake.config import FAULTS
from hazardlake.operators import faults
from hazardlake.plans import fleet

KEYS = ["sensor_id", "station_id", "region", "threat_index", "alert_level", "disaster_type", "event_time"]
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def readings(spark, sf1):
    return spark.read.parquet(f"{sf1}/sensor_readings.parquet")


@pytest.fixture(scope="module")
def by_id(readings):
    return {r["sensor_id"]: r.asDict() | {"event_time": _utc(r["event_time"])} for r in readings.collect()}


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def _iso(ts: dt.datetime) -> str:
    return _utc(ts).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def _parse_time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_shares_on_twenty_thousand_readings(spark, readings):
    n = readings.count()
    assert n >= 20_000
    counts = Counter(r["fault"] for r in fleet.faults.inject_faults(readings, 0.3, 42).select("fault").collect())
    assert abs(counts[None] / n - 0.7) <= 0.01
    for fault in FAULTS:
        assert abs(counts[fault] / n - 1 / 30) <= 0.005, fault


def test_draws_survive_repartitioning(spark, readings):
    one = faults.inject_faults(readings, 0.3, 7)
    other = faults.inject_faults(readings.repartition(13, "region"), 0.3, 7)
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, other.collect()))
    assert one.subtract(faults.inject_faults(readings, 0.3, 8)).count() > 0


def test_clean_payload_round_trips(spark, readings, by_id):
    rows = faults.inject_faults(readings, 0.3, 42).where(F.col("fault").isNull()).collect()
    for r in rows:
        sent = json.loads(r["payload"])
        src = by_id[r["sensor_id"]]
        assert list(sent) == KEYS
        assert sent["threat_index"] == src["threat_index"] and sent["alert_level"] == src["alert_level"]
        assert sent["event_time"] == _iso(src["event_time"])


CHECKS = {
    "null_threat": lambda sent, src: sent["threat_index"] is None,
    "negative_threat": lambda sent, src: isinstance(sent["threat_index"], int) and -50 <= sent["threat_index"] <= -1,
    "extreme_threat": lambda sent, src: isinstance(sent["threat_index"], int) and 200 <= sent["threat_index"] <= 999,
    "threat_as_string": lambda sent, src: sent["threat_index"] in ("LOW", "HIGH", "CRITICAL", "UNKNOWN"),
    "late_reading": lambda sent, src: 10 <= (src["event_time"] - _parse_time(sent["event_time"])).total_seconds() / 60
    <= 120,
    "future_reading": lambda sent, src: 5 <= (_parse_time(sent["event_time"]) - src["event_time"]).total_seconds() / 60
    <= 60,
    "schema_drift": lambda sent, src: list(sent)[-1] == "aftershock_probability"
    and 0 <= sent["aftershock_probability"] <= 1 and round(sent["aftershock_probability"], 2) == sent["aftershock_probability"],
}


@pytest.mark.parametrize("fault", FAULTS)
def test_single_fault_payloads(spark, sf1, by_id, fault):
    rows = getattr(fleet, f"fault_{fault}")(spark, sf1).collect()
    assert len(rows) == len(by_id)
    ids = set(by_id)
    for r in rows:
        sent = json.loads(r["payload"])
        src = by_id[r["sensor_id"]]
        if fault == "corrupt_json":
            assert list(sent) == ["raw"] and "CORRUPTED" in sent["raw"]
            continue
        assert sent["alert_level"] == src["alert_level"]
        if fault == "duplicate_sensor":
            assert sent["sensor_id"] in ids
        else:
            assert sent["sensor_id"] == src["sensor_id"]
        if fault in CHECKS:
            assert CHECKS[fault](sent, src), (fault, sent)


def test_resilience_laws(spark, sf1, readings, by_id):
    result = {r["fault"]: (r["readings"], r["reached_silver"]) for r in fleet.fault_resilience_test(spark, sf1).collect()}
    for fault in ("null_threat", "negative_threat", "extreme_threat", "threat_as_string", "corrupt_json"):
        assert result[fault][1] == 0, fault
    for fault in ("clean", "late_reading", "schema_drift"):
        assert result[fault][0] == result[fault][1], fault
    labelled = faults.labelled_payloads(readings, 0.3, 42).where(F.col("fault") == "future_reading").collect()
    within = sum(
        1 for r in labelled
        if (_parse_time(json.loads(r["payload"])["event_time"]) - _utc(r["event_time"])).total_seconds() <= 600
    )
    assert result["future_reading"][1] == within
    assert result["duplicate_sensor"][1] == result["duplicate_sensor"][0] - _lost_repeated_keys(readings)
    assert sum(v[0] for v in result.values()) == len(by_id)


def _lost_repeated_keys(readings) -> int:
    """Repeated-sensor messages whose (id, time) key an earlier passing message already holds."""
    passing = {None, "late_reading", "schema_drift", "duplicate_sensor", "future_reading"}
    owners: dict = {}
    for r in faults.labelled_payloads(readings, 0.3, 42).collect():
        if r["fault"] not in passing:
            continue
        sent = json.loads(r["payload"])
        sent_time = _parse_time(sent["event_time"])
        broker = _utc(r["event_time"])
        if r["fault"] == "future_reading" and (sent_time - broker).total_seconds() > 600:
            continue
        key = (sent["sensor_id"], sent_time)
        owners.setdefault(key, []).append(((broker, r["payload"]), r["fault"]))
    lost = 0
    for claims in owners.values():
        claims.sort()
        lost += sum(1 for _, fault in claims[1:] if fault == "duplicate_sensor")
    return lost


def test_more_readings_lend_their_id_on_a_larger_table(spark, sf001, readings):
    few = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    donors = [
        faults.with_donors(r, r, 1).select("_donor_id").distinct().count() / r.count() for r in (few, readings)
    ]
    assert min(donors) > 0.15 and abs(donors[0] - donors[1]) < 0.1
