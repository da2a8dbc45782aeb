"""Bucketed running windows against brute force on made-up edge cases: exact span
boundaries, ties at one instant, NULL keys, bucket edges and a hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hazardlake.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_MINUTE
from hazardlake.operators.windows import prior_running_max, trailing_count

T0 = 1_767_225_600_000_000  # 2026-01-01T00:00:00Z in microseconds
DAY = 24 * MICROS_PER_HOUR


def _rows():
    offsets = [0, 0, 1, DAY - 1, DAY, DAY, DAY + 1, 2 * DAY, 5 * MICROS_PER_MINUTE, 5 * MICROS_PER_MINUTE - 1,
               3 * DAY + 17]
    rows = []
    for i, off in enumerate(offsets):
        rows.append((f"a{i}", "S1", T0 + off))
        rows.append((f"n{i}", None, T0 + off))
    rng = random.Random(7)
    for i in range(400):
        rows.append((f"h{i}", "HOT", T0 + rng.randrange(0, 3 * DAY)))
    for i in range(300):
        rows.append((f"b{i}", "HOT", T0 + DAY))  # a burst: many rows at one instant
    return rows


def test_trailing_count_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id STRING, k STRING, t BIGINT").select(
        "id", "k", F.timestamp_micros("t").alias("ts")
    )
    for bucket in (MICROS_PER_MINUTE, 5 * MICROS_PER_MINUTE, MICROS_PER_HOUR, DAY):
        got = {r["id"]: r["n"] for r in trailing_count(df, "k", "ts", DAY, ["id"], bucket, "n").collect()}
        expected = {
            i: sum(1 for _, k2, t2 in rows if k2 == k and t - DAY < t2 <= t) for i, k, t in rows
        }
        assert got == expected, bucket


def test_prior_running_max_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        order = T0 + rng.randrange(0, 2 * MICROS_PER_HOUR) // 1000 * 1000
        rows.append((i, order, order + rng.randrange(-3 * MICROS_PER_HOUR, MICROS_PER_HOUR)))
    burst = T0 + MICROS_PER_HOUR
    for i in range(300, 600):  # a burst: many rows at one broker instant
        rows.append((i, burst, burst + rng.randrange(-MICROS_PER_HOUR, MICROS_PER_HOUR)))
    df = spark.createDataFrame(rows, "id INT, o BIGINT, v BIGINT").select(
        "id", F.timestamp_micros("o").alias("o"), F.timestamp_micros("v").alias("v")
    )
    for bucket in (MICROS_PER_MINUTE, MICROS_PER_HOUR):
        got = {r["id"]: r["m"] for r in prior_running_max(df, "o", "v", "m", bucket).select(
            "id", F.unix_micros("m").alias("m")).collect()}
        expected = {i: max((v2 for _, o2, v2 in rows if o2 < o), default=None) for i, o, _ in rows}
        assert got == expected, bucket
