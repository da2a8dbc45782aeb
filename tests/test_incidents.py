"""Incidents, surge hours, responses and sequences against plain Python, with one key that holds
most rows and with buckets so narrow that every result crosses some."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from hazardlake.operators import incidents

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 1, 12, tzinfo=UTC)
SCHEMA = "region STRING, disaster_type STRING, station_id STRING, threat_index_int INT, critical_flag INT, event_ts TIMESTAMP"
MINUTE = 60 * 1_000_000


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _made_up_rows(n: int = 700) -> list[tuple]:
    """Readings of three days on whole minutes, so that many share an instant; one region and station dominate."""
    rng = random.Random(5)
    rows = []
    for _ in range(n):
        region = rng.choice(["URBAN"] * 6 + ["urban", None, "FOREST"])
        station = rng.choice(["DS100"] * 6 + ["DS300", None, " DS100"])
        threat = rng.randint(40, 100)
        at = START + dt.timedelta(minutes=rng.randrange(3 * 24 * 60))
        rows.append((region, rng.choice(["FLOOD", "LANDSLIDE", "FIRE", None]), station, threat, int(threat >= 61), at))
    return rows


def _response(station: str | None) -> int:
    return {"DS100": 10, "DS200": 10, "DS300": 25, "DS400": 25}.get(station, 45)


def _utc(value: dt.datetime) -> dt.datetime:
    return value.astimezone(UTC)


@pytest.mark.parametrize("bucket", [7 * MINUTE, incidents.BUCKET_MICROS, 10**15])
def test_incidents(spark, bucket):
    rows, groups = _made_up_rows(), defaultdict(list)
    for row in rows:
        if row[4]:
            groups[row[:2]].append(row)
    expected = []
    for (region, hazard), readings in groups.items():
        readings.sort(key=lambda r: r[5])
        parts = [[readings[0]]]
        for before, row in zip(readings, readings[1:], strict=False):
            if row[5] - before[5] > dt.timedelta(minutes=60):
                parts.append([])
            parts[-1].append(row)
        for part in parts:
            top = max(r[3] for r in part)
            stations = {r[2] for r in part} - {None}
            peak_at = min(r[5] for r in part if r[3] == top)
            expected.append((region, hazard, part[0][5], part[-1][5], len(part), len(stations), top, peak_at, min(_response(r[2]) for r in part)))
    got = incidents.disaster_incidents(_frame(spark, rows), bucket_micros=bucket).collect()
    assert sorted(((*r[:2], _utc(r[2]), _utc(r[3]), *r[4:7], _utc(r[7]), r[8]) for r in got), key=str) == sorted(expected, key=str)
    assert sum(r["readings"] for r in got) == sum(r[4] for r in rows)


def test_a_gap_of_exactly_an_hour_joins(spark):
    at = [START, START + dt.timedelta(minutes=60), START + dt.timedelta(minutes=120, microseconds=1)]
    got = incidents.disaster_incidents(_frame(spark, [("URBAN", "FLOOD", "DS100", 90, 1, t) for t in at])).collect()
    assert sorted(r["readings"] for r in got) == [1, 2]


@pytest.mark.parametrize("bucket", [7 * MINUTE, incidents.BUCKET_MICROS])
def test_responses(spark, bucket):
    rows, by_station = _made_up_rows(), defaultdict(list)
    for row in rows:
        if row[4]:
            by_station[row[2]].append(int((row[5] - START).total_seconds() // 60))
    expected = []
    for station, starts in by_station.items():
        running = defaultdict(int)
        for start in starts:
            for minute in range(start, start + _response(station)):
                running[minute] += 1
        top = max(running.values())
        peak_at = START + dt.timedelta(minutes=min(m for m, n in running.items() if n == top))
        expected.append((station, len(starts), top, peak_at, len(running) / 60))
    got = incidents.response_capacity(_frame(spark, rows), bucket_micros=bucket).collect()
    got = [(r[0], r[1], r[2], _utc(r[3]), pytest.approx(r[4])) for r in got]
    assert sorted(got, key=lambda r: str(r[0])) == sorted(expected, key=lambda r: str(r[0]))


def test_responses_that_touch_do_not_overlap(spark):
    minutes = [0, 10, 20, 20]
    rows = [("URBAN", "FLOOD", "DS100", 90, 1, START + dt.timedelta(minutes=m)) for m in minutes]
    row, = incidents.response_capacity(_frame(spark, rows)).collect()
    assert (row["responses"], row["peak_responses"], _utc(row["peak_at"])) == (4, 2, START + dt.timedelta(minutes=20))
    assert row["busy_hours"] == pytest.approx(0.5)


def test_surge_hours(spark):
    rng = random.Random(6)
    at = [START + dt.timedelta(hours=min(299, int(rng.expovariate(1 / 150)))) for _ in range(600)] + [START, START + dt.timedelta(hours=299)]
    rows = [(rng.choice(["URBAN", "URBAN", None]), "FLOOD", "DS100", 90, int(rng.random() < 0.6), t) for t in at]
    for history in (24, 168):
        expected = []
        for region in ("URBAN", None):
            counts = [sum(r[4] for r in rows if r[0] == region and r[5] == START + dt.timedelta(hours=h)) for h in range(300)]
            for h in range(history, 300):
                before = counts[h - history : h]
                if counts[h] > max(before):
                    expected.append((region, START + dt.timedelta(hours=h), counts[h], max(before), pytest.approx(sum(before) / history)))
        got = [(r[0], _utc(r[1]), *r[2:]) for r in incidents.critical_surge_hours(_frame(spark, rows), history).collect()]
        assert sorted(got, key=str) == sorted(expected, key=lambda e: str(e[:2]))
        assert expected or history == 168


@pytest.mark.parametrize("bucket", [7 * MINUTE, incidents.BUCKET_MICROS])
def test_sequences(spark, bucket):
    rows = _made_up_rows(400)
    critical = [r for r in rows if r[4] and r[0] and r[1]]
    expected = {(r, a, b): [0, 0] for r, a, _, *_ in critical for s, b, *_ in critical if r == s and a != b}
    for region, first, *_, at in critical:
        for other, following, *_, then in critical:
            if region == other and first != following and at < then <= at + dt.timedelta(hours=6):
                expected[region, first, following][0] += 1
                expected[region, following, first][1] += 1
    got = incidents.hazard_sequences(_frame(spark, rows), bucket_micros=bucket).collect()
    assert {tuple(r[:3]): [r["follow_ups"], r["lead_ups"]] for r in got} == expected
    assert all(r["follow_share"] == (r[3] / (r[3] + r[4]) if r[3] + r[4] else None) for r in got)


def test_sequences_shuffle_instants_before_they_meet_all_types(spark):
    plan = incidents.hazard_sequences(_frame(spark, _made_up_rows(400)))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(region#\d+, bucket#", plan)
    assert not re.search(r"hashpartitioning\(region#\d+, first_type#\d+, bucket#", plan)


def test_sequences_of_one_type_or_at_one_instant(spark):
    """A region with one type has no pair; readings at the same instant count in neither column."""
    alone = [("north", "FLOOD", "DS1", 90, 1, START), ("north", "FLOOD", "DS1", 90, 1, START + dt.timedelta(hours=1))]
    together = [("south", kind, "DS2", 90, 1, START) for kind in ("FLOOD", "FLOOD", "LANDSLIDE")]
    edge = [("east", "FLOOD", "DS3", 90, 1, START), ("east", "LANDSLIDE", "DS3", 90, 1, START + dt.timedelta(hours=6))]
    got = incidents.hazard_sequences(_frame(spark, alone + together + edge)).collect()
    assert sorted(tuple(r) for r in got if r["region"] == "east") == [("east", "FLOOD", "LANDSLIDE", 1, 0, 1.0), ("east", "LANDSLIDE", "FLOOD", 0, 1, 0.0)]
    assert sorted(tuple(r)[1:] for r in got if r["region"] == "south") == [("FLOOD", "LANDSLIDE", 0, 0, None), ("LANDSLIDE", "FLOOD", 0, 0, None)]
    assert len(got) == 4


def test_empty_history(spark):
    none = _frame(spark, [])
    for report in (incidents.disaster_incidents, incidents.critical_surge_hours, incidents.response_capacity, incidents.hazard_sequences):
        assert report(none).count() == 0
