"""Bronze restarted without its checkpoint, station versions, and a rule rolled out to stored dates."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardlake.config import  DEDUP_KEYS
from hazardlake.operators.history import change_station, readings_per_version, start_history, station_versions

FIRST, LAST = dt.date(2026, 2, 10), dt.date(2026, 2, 16)


@pytest.fixture()
def base(scratch):
    return str(scratch / f"restart-{uuid.uuid4().hex}")


def _rows(df) -> Counter:
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def test_readings_match_the_version_of_their_time(spark, odd, base):
    silver = spark.read.parquet(f"{odd}/silver_readings.parquet")
    days = [r[0] for r in silver.selectExpr("CAST(event_ts AS date)").distinct().sort(F.col("event_ts")).collect()]
    middle, late = days[len(days) // 2], days[-1]
    start_history(silver, f"{base}/dim")
    changes = [("DS100", late, "Remote Outpost", 45), ("DS100", middle, "Secondary Station", 25), (None, middle, "Primary Station", 10)]
    for change in [*changes, changes[0], ("not seen", middle, "Primary Station", 10)]:
        change_station(spark, f"{base}/dim", *change)
    got = readings_per_version(silver, station_versions(spark, f"{base}/dim")).collect()
    starts = {"DS100": [middle, late], None: [middle]}
    expected = Counter()
    for station, day, critical in silver.selectExpr("station_id", "CAST(event_ts AS date)", "critical_flag").collect():
        version = 1 + sum(day >= s for s in starts.get(station, []))
        expected[station, version, "readings"] += 1
        expected[station, version, "critical_readings"] += critical == 1
    found = {(r["station_id"], r["version"], c): r[c] for r in got for c in ("readings", "critical_readings")}
    assert found == {k: expected[k] for k in found} and sum(found.values()) == sum(expected.values())
    assert len(got) == silver.select("station_id").distinct().count() + 3
    own = sorted((r["version"], r["station_type"], r["response_time_mins"]) for r in got if r["station_id"] == "DS100")
    assert own == [(1, "Primary Station", 10), (2, "Secondary Station", 25), (3, "Remote Outpost", 45)]


def _keys_by_range(spark, fact):
    inside = F.col("date").between(F.lit(FIRST), F.lit(LAST))
    table = spark.table(fact)
    return _rows(table.where(inside).select(*DEDUP_KEYS)), _rows(table.where(~inside))
