"""Jobs that watch running streams: silent stations, readings that are stuck, remembered keys."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from hazardlake.config import BRONZE_SCHEMA, DEDUP_KEYS
from hazardlake.operators.quality import annotate, filter_clean
from hazardlake.plans import streams
from hazardlake.sources.tables import read_path, stream_table
from hazardlake.streaming.layers import append_stream, run_to_end, start_silver
from hazardlake.streaming.memory import deduplication_report
from hazardlake.streaming.silence import station_alarms
from hazardlake.streaming.stuck import overdue_readings, read_overdue, start_overdue_feed

START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def base(scratch):
    return str(scratch / f"watch-{uuid.uuid4().hex}")


def _at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _minute(column: str):
    return (F.unix_micros(column) / 60_000_000 - START.timestamp() / 60).alias(column)


def _bronze(spark, rows):
    """Made-up readings: (sensor, station, minute at which the broker got it)."""
    values = [
        ("{}", _at(m), sensor, station, "COASTAL", "40", 2, "FLOOD", _at(m).strftime("%Y-%m-%dT%H:%M:%SZ"))
        for sensor, station, m in rows
    ]
    return spark.createDataFrame(values, BRONZE_SCHEMA)


def _alarms(spark, base, rows):
    """The whole feed after one more run that finds ``rows`` as new input."""
    _bronze(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/bronze")
    bronze = stream_table(spark, f"{base}/bronze", BRONZE_SCHEMA)
    run_to_end(append_stream(station_alarms(bronze), f"{base}/alarms", f"{base}/checkpoint"))
    feed = read_path(spark, f"{base}/alarms").select("station_id", "status", _minute("changed_at"), _minute("last_seen"))
    return sorted(map(tuple, feed.collect()))


def test_alarms_across_restarts(spark, base):
    # A pause of exactly 60 minutes is none; C only moves the clock; a row without a station counts for nobody.
    assert _alarms(spark, base, [("s", "A", 60), ("s", "A", 0), ("s", "B", 10), ("s", None, 70), ("s", "C", 84)]) == []
    silent = [("B", "SILENT", 70, 10)]
    assert _alarms(spark, base, [("s", "C", 85)]) == silent  # raised by the clock alone
    assert _alarms(spark, base, []) == silent
    back = [("B", "BACK", 90, 10), *silent]
    assert _alarms(spark, base, [("s", "B", 90), ("s", "A", 100)]) == back
    # Both alarms of a silence that one run sees as a whole, and a row out of order.
    more = [("A", "BACK", 161, 100), ("A", "SILENT", 160, 100)]
    assert _alarms(spark, base, [("s", "A", 161), ("s", "B", 95), ("s", "C", 140)]) == sorted([*more, *back])


def test_alarms_do_not_depend_on_order_or_partitions(spark, base):
    minutes = [(i * 37) % 1000 * 7 % 2000 for i in range(300)]
    rows = [("s", "hot", m) for m in minutes] + [("s", "é", 5), ("s", "é", 500)]
    _bronze(spark, rows).repartition(7).write.parquet(f"{base}/bronze_readings.parquet")
    for limit in (5, 60):
        got = streams.silent_stations_stream(spark, base, f"{base}/{limit}", silence_minutes=limit)
        expected, newest = [], max(m for _, _, m in rows)
        for station in {r[1] for r in rows}:
            seen = sorted(m for _, s, m in rows if s == station)
            for last, after in zip(seen, [*seen[1:], None]):
                if after is None and last + limit <= newest - 15 or after is not None and after > last + limit:
                    expected.append((station, "SILENT", last + limit, last))
                if after is not None and after > last + limit:
                    expected.append((station, "BACK", after, last))
        columns = ["station_id", "status", _minute("changed_at"), _minute("last_seen")]
        assert sorted(map(tuple, got.select(*columns).collect())) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_remembered_keys_equal_a_count_over_bronze(spark, request, base, folder):
    data_dir = request.getfixturevalue(folder)
    report = streams.silver_state_report(spark, data_dir, base).first()
    clean = filter_clean(annotate(spark.read.parquet(f"{data_dir}/bronze_readings.parquet")))
    newest = clean.agg(F.max(F.unix_millis("event_ts"))).first()[0]
    kept = clean.where(F.unix_micros("event_ts") > (newest - 15 * 60_000) * 1000).select(*DEDUP_KEYS).distinct()
    expected = kept.agg(F.timestamp_millis(F.lit(newest - 15 * 60_000)), F.count("*"), F.min("event_ts"), F.max("event_ts"))
    assert tuple(report) == tuple(expected.first())


def test_report_leaves_the_stream_restartable(spark, base):
    rows = _bronze(spark, [("a", "A", 0), ("a", "A", 0), ("b", "A", 10), ("c", "A", 20)])

    def run():
        rows.write.mode("append").parquet(f"{base}/bronze")
        run_to_end(start_silver(spark, f"{base}/bronze", f"{base}/silver", f"{base}/checkpoint"))
        return deduplication_report(spark, f"{base}/checkpoint").select("remembered_keys", _minute("watermark")).first()

    assert tuple(run()) == (2, 5)
    assert tuple(run()) == (2, 5)  # the same readings again
    assert read_path(spark, f"{base}/silver").count() == 3


def test_report_without_valid_readings(spark, base):
    _bronze(spark, [(None, "A", 0)]).write.parquet(f"{base}/bronze_readings.parquet")
    assert tuple(streams.silver_state_report(spark, base).first()) == (None, 0, None, None)


def test_stuck_readings_show_while_silver_stands_still(spark, base):
    schema = "sensor_id string, event_ts timestamp, stored_at timestamp"

    def run(sent, stored):
        _bronze(spark, [(s, "A", m) for s, m in sent]).write.mode("append").parquet(f"{base}/bronze")
        arrived = [(s, _at(m), _at(at)) for s, m, at in stored]
        spark.createDataFrame(arrived, schema).write.mode("append").parquet(f"{base}/silver")
        bronze = stream_table(spark, f"{base}/bronze", BRONZE_SCHEMA)
        silver = stream_table(spark, f"{base}/silver", spark.createDataFrame([], schema).schema)
        run_to_end(start_overdue_feed(overdue_readings(bronze, silver), f"{base}/overdue", f"{base}/checkpoint"))
        found = read_overdue(spark, f"{base}/overdue").select("sensor_id", _minute("sent_at"), _minute("overdue_at"))
        return sorted(map(tuple, found.collect()))

    # b is stored after exactly 30 minutes; c is not stored; rejected rows are not waited for.
    assert run([("a", 0), ("b", 1), ("c", 2), ("c", 2), (None, 3)], [("a", 0, 0), ("b", 1, 31)]) == []
    assert run([("d", 60), ("e", 100)], []) == [("c", 2, 32)]
    assert run([("f", 200)], [("c", 2, 190)]) == [("c", 2, 32), ("d", 60, 90), ("e", 100, 130)]
    assert run([], []) == [("c", 2, 32), ("d", 60, 90), ("e", 100, 130)]
    assert spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy") == "min"
