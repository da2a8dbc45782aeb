"""Boundary behaviour of the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazardlake.functions.parsing import parse_payload
from hazardlake.functions import (
    alert_level,
    disaster_risk,
    lenient_int,
    night_flag,
    parse_event_time,
    region_type,
    response_time_mins,
    station_type,
    threat_band,
    utc_date,
    utc_hour,
    utc_iso_text,
)

UTC = dt.timezone.utc


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


LENIENT = [
    ("42", 42), (" 42", 42), ("42 ", 42), ("42.7", 42), ("100.9", 100), ("-0.9", 0), ("-0.5", 0),
    ("57.5", 57), ("+5", 5), ("-12", -12), ("0", 0), ("007", 7), ("5.", 5),
    ("1e2", None), ("abc", None), ("", None), ("NaN", None), ("2147483648", None), ("HIGH", None),
    ("４２", None), ("4 2", None), (None, None),
]


@pytest.mark.parametrize("text,expected", LENIENT)
def test_lenient_int(spark, text, expected):
    assert _one(spark, [(text,)], "t STRING", lenient_int(F.col("t"))) == [expected]


EVENT_TIMES = [
    ("2024-01-02T12:00:00+00:00", dt.datetime(2024, 1, 2, 12, 0, tzinfo=UTC)),
    ("2024-01-02T12:00:00Z", dt.datetime(2024, 1, 2, 12, 0, tzinfo=UTC)),
    ("2024-01-02T12:00:00", dt.datetime(2024, 1, 2, 12, 0, tzinfo=UTC)),
    ("2024-01-02 12:00:00.5", dt.datetime(2024, 1, 2, 12, 0, 0, 500000, tzinfo=UTC)),
    ("2024-01-02T17:30:00+05:30", dt.datetime(2024, 1, 2, 12, 0, tzinfo=UTC)),
    ("2024-01-02T04:00:00-08:00", dt.datetime(2024, 1, 2, 12, 0, tzinfo=UTC)),
    ("2024-01-02T12:10:00.000001+00:00", dt.datetime(2024, 1, 2, 12, 10, 0, 1, tzinfo=UTC)),
    ("2024-01-02T12:00:00.1234567Z", None),
    ("2024-02-30T12:00:00Z", None),
    ("2024-01-02T24:00:00Z", None),
    ("2024-01-02", None),
    ("junk", None),
    ("", None),
    ("2024-01-02T12:00Z", None),
]


@pytest.mark.parametrize("text,expected", EVENT_TIMES)
def test_parse_event_time(spark, text, expected):
    got = _one(spark, [(text,)], "t STRING", F.unix_micros(parse_event_time(F.col("t"))))[0]
    want = None if expected is None else int(expected.timestamp()) * 1_000_000 + expected.microsecond
    assert got == want


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = _one(spark, [("2024-01-02T12:00:00",)], "t STRING", F.unix_micros(parse_event_time(F.col("t"))))[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2024, 1, 2, 12, tzinfo=UTC).timestamp()) * 1_000_000


@pytest.mark.parametrize(
    "threat,band",
    [(0, "LOW"), (20, "LOW"), (21, "MODERATE"), (40, "MODERATE"), (41, "HIGH"), (60, "HIGH"),
     (61, "SEVERE"), (80, "SEVERE"), (81, "CATASTROPHIC"), (100, "CATASTROPHIC")],
)
def test_threat_band(spark, threat, band):
    assert _one(spark, [(threat,)], "t INT", threat_band(F.col("t"))) == [band]


@pytest.mark.parametrize(
    "threat,level", [(-5, 1), (0, 1), (20, 1), (21, 2), (40, 2), (41, 3), (60, 3), (61, 4), (80, 4), (81, 5),
                     (100, 5), (150, 5), (None, None)]
)
def test_alert_level(spark, threat, level):
    assert _one(spark, [(threat,)], "t INT", alert_level(F.col("t"))) == [level]


@pytest.mark.parametrize("hour,flag", [(21, 0), (22, 1), (23, 1), (0, 1), (5, 1), (6, 0), (12, 0)])
def test_night_flag(spark, hour, flag):
    assert _one(spark, [(hour,)], "h INT", night_flag(F.col("h"))) == [flag]


def test_region_lookups(spark):
    rows = [("COASTAL",), ("HILLSIDE",), ("FOREST",), ("URBAN",), ("RIVERBANK",), ("DESERT",), ("coastal",),
            ("TUNDRA",), (" URBAN",), (None,)]
    df = spark.createDataFrame(rows, "region STRING")
    got = {r[0]: (r[1], r[2]) for r in df.select("region", region_type(F.col("region")),
                                                  disaster_risk(F.col("region"))).collect()}
    assert got["COASTAL"] == ("Coastal Zone", "HIGH")
    assert got["HILLSIDE"] == ("Elevated Terrain", "MEDIUM")
    assert got["FOREST"] == ("Forested Area", "MEDIUM")
    assert got["URBAN"] == ("Urban Center", "LOW")
    assert got["RIVERBANK"] == ("Flood Plain", "HIGH")
    for key in ("DESERT", "coastal", "TUNDRA", " URBAN", None):
        assert got[key] == ("Arid Zone", "LOW")


def test_station_lookups(spark):
    rows = [("DS100",), ("DS200",), ("DS300",), ("DS400",), ("DS500",), ("DS999",), ("ds100",), (None,)]
    df = spark.createDataFrame(rows, "s STRING")
    got = {r[0]: (r[1], r[2]) for r in df.select("s", station_type(F.col("s")), response_time_mins(F.col("s"))).collect()}
    assert got["DS100"] == got["DS200"] == ("Primary Station", 10)
    assert got["DS300"] == got["DS400"] == ("Secondary Station", 25)
    for key in ("DS500", "DS999", "ds100", None):
        assert got[key] == ("Remote Outpost", 45)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_utc_calendar_functions_ignore_session_zone(spark, zone):
    micros = int(dt.datetime(2026, 1, 1, 23, 30, 5, 123456, tzinfo=UTC).timestamp()) * 1_000_000 + 123456
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("ts"))
        row = df.select(utc_hour(F.col("ts")), utc_date(F.col("ts")), utc_iso_text(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == 23
    assert row[1] == dt.date(2026, 1, 1)
    assert row[2] == "2026-01-01T23:30:05.123456+00:00"


def test_utc_iso_text_before_epoch(spark):
    micros = int(dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp()) * 1_000_000 + 250000
    row = spark.range(1).select(utc_iso_text(F.timestamp_micros(F.lit(micros)))).first()
    assert row[0] == "1969-12-31T23:59:59.250000+00:00"


def test_payload_must_be_one_object(spark):
    texts = ['{"sensor_id":"a"}', '{"sensor_id":"a"},"x":1', '{"sensor_id":"a"},{"sensor_id":"b"}', '{"sensor_id":"a"} x', '[{"sensor_id":"a"}]', "1", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").select(parse_payload(F.col("raw"))["sensor_id"].alias("s")).collect()
    assert [r["s"] for r in rows] == ["a", None, None, None, None, None, None]
