"""Readings to the JSON text and bytes that sensors publish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.timeutil import utc_iso_text

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def reading_fields(
    sensor_id: Column | None = None,
    threat_index: Column | None = None,
    event_time: Column | None = None,
) -> list[Column]:
    """The seven payload fields of a typed reading, in wire order.

    Any of the three drawn fields can be overridden, which is how faults change a
    reading; the others come from the reading's own columns.
    """
    return [
        (sensor_id if sensor_id is not None else F.col("sensor_id")).alias("sensor_id"),
        F.col("station_id").alias("station_id"),
        F.col("region").alias("region"),
        (threat_index if threat_index is not None else F.col("threat_index")).alias("threat_index"),
        F.col("alert_level").cast("int").alias("alert_level"),
        F.col("disaster_type").alias("disaster_type"),
        utc_iso_text(event_time if event_time is not None else F.col("event_time")).alias("event_time"),
    ]


def json_object(fields: list[Column]) -> Column:
    """A JSON object with one key per field, NULL written as an explicit null."""
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def encode_payload(fields: list[Column] | None = None) -> Column:
    """UTF-8 bytes of the JSON payload of a reading."""
    return F.encode(json_object(fields if fields is not None else reading_fields()), "UTF-8")
