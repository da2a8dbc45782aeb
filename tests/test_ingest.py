"""Bronze ingest: message decoding and tolerant parsing, batch and streaming."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardlake.config import PAYLOAD_FIELDS
from hazardlake.functions.parsing import literal_text
from hazardlake.operators.audits import schema_drift_keys
from hazardlake.plans import streams

# Payloads below are made up for the tests, including the deliberately broken ones.
ENVELOPE = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


class _IntText(str):
    pass


class _FloatText(str):
    pass


def _reject(token: str):
    raise ValueError(f"not standard JSON: {token}")


def _decode(raw: str):
    try:
        return json.loads(raw, parse_int=_IntText, parse_float=_FloatText, parse_constant=_reject)
    except ValueError:
        return None


def _field_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def brute_force_bronze(rows, topic="hazard.alerts") -> Counter:
    """Bronze rows computed in plain Python from the capture rows."""
    seen = set()
    out = Counter()
    for r in rows:
        if r["topic"] != topic or (r["topic"], r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["topic"], r["partition"], r["offset"]))
        raw = None if r["value"] is None else bytes(r["value"]).decode("utf-8", errors="replace")
        obj = _decode(raw) if raw is not None else None
        fields = []
        for name in PAYLOAD_FIELDS:
            v = obj.get(name) if isinstance(obj, dict) else None
            if name == "alert_level":
                v = int(v) if isinstance(v, _IntText) and -(2**31) <= int(v) < 2**31 else None
            else:
                v = _field_text(v)
            fields.append(v)
        out[(raw, r["timestamp"], *fields)] += 1
    return out


def _bronze_counter(df) -> Counter:
    return Counter(tuple(r) for r in df.select("raw_json", "kafka_timestamp", *PAYLOAD_FIELDS).collect())


def _messages(spark, values, topic="hazard.alerts"):
    rows = [(topic, 0, i, T0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_bronze_ingest_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    capture = spark.read.parquet(f"{data_dir}/alert_messages.parquet").collect()
    expected = brute_force_bronze(capture)
    got = _bronze_counter(streams.bronze_ingest(spark, data_dir))
    assert sum(got.values()) == sum(expected.values())
    assert got == expected


def test_drift_keys_only_from_single_objects(spark):
    # Made-up payloads: one good object with an extra key, the rest broken on purpose.
    rows = [
        ('{"sensor_id": "a", "firmware": {"v": 2}, "note": "x"}', T0),
        ('{"sensor_id": "b", "note": "y"} trailing', T0),
        ('{"sensor_id": "c", "diag": ', T0),
        ('[{"diag": 1}]', T0),
        ('{"Sensor_ID": "d", "note": "z", "note": "w"}', T0),
    ]
    bronze = spark.createDataFrame(rows, "raw_json STRING, kafka_timestamp TIMESTAMP")
    got = {r["field"]: r["row_count"] for r in schema_drift_keys(bronze).collect()}
    assert got == {"firmware": 1, "note": 2, "Sensor_ID": 1}


def test_plain_values_do_not_search_the_raw_text(spark):
    """Only values that the reader may have rendered anew are looked up in the payload."""
    values = spark.createDataFrame([("COASTAL",), ("17",), (None,)], "region STRING")
    unreadable = F.raise_error(F.concat(F.lit("searched for "), "region")).cast("string")
    got = values.select(literal_text(unreadable, "region", F.col("region"))).collect()
    assert [r[0] for r in got] == ["COASTAL", "17", None]
