"""Schemas, domain constants and default settings for the hazard-reading lake.

Every transformation takes these values as default arguments, so a caller can
swap a scale, a lookup table or a schema without touching the operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic that carries sensor readings; other topics in a capture (heartbeats) are ignored.
ALERT_TOPIC = "hazard.alerts"

# Envelope of one captured message, as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Fixed, all-nullable schema applied to every payload. threat_index and event_time stay
# text so that bad values survive into bronze and are judged later.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("threat_index", T.StringType()),
        T.StructField("alert_level", T.IntegerType()),
        T.StructField("disaster_type", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)
PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("raw_json", T.StringType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        *PAYLOAD_SCHEMA.fields,
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

ANNOTATION_COLUMNS = ["dq_flag", "threat_index_int", "event_ts", "threat_valid", "time_valid"]
FEATURE_COLUMNS = ["hour", "threat_band", "critical_flag", "night_flag"]
SILVER_COLUMNS = BRONZE_COLUMNS + ANNOTATION_COLUMNS + FEATURE_COLUMNS

SILVER_SCHEMA = T.StructType(
    [
        *BRONZE_SCHEMA.fields,
        T.StructField("dq_flag", T.StringType()),
        T.StructField("threat_index_int", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("threat_valid", T.IntegerType()),
        T.StructField("time_valid", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("threat_band", T.StringType()),
        T.StructField("critical_flag", T.IntegerType()),
        T.StructField("night_flag", T.IntegerType()),
    ]
)

# Fact table: eleven silver columns plus the UTC date.
FACT_COLUMNS = [
    "sensor_id",
    "station_id",
    "region",
    "threat_index_int",
    "alert_level",
    "disaster_type",
    "threat_band",
    "critical_flag",
    "night_flag",
    "hour",
    "event_ts",
    "date",
]

READING_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("threat_index", T.IntegerType()),
        T.StructField("alert_level", T.IntegerType()),
        T.StructField("disaster_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# Quality rules, in the order they are tried; the first match names the row.
MISSING_SENSOR = "MISSING_SENSOR"
MISSING_TIME = "MISSING_TIME"
CORRUPT_JSON = "CORRUPT_JSON"
DQ_OK = "OK"
CORRUPTION_MARKER = "CORRUPTED"

THREAT_MIN = 0
THREAT_MAX = 100
FUTURE_TOLERANCE_MINUTES = 10
WATERMARK_DELAY = "15 minutes"
DEDUP_KEYS = ["sensor_id", "event_ts"]

# Threat scale: inclusive upper bound of each band, its label and its alert level.
THREAT_SCALE = [
    (20, "LOW", 1),
    (40, "MODERATE", 2),
    (60, "HIGH", 3),
    (80, "SEVERE", 4),
    (None, "CATASTROPHIC", 5),
]
CRITICAL_THRESHOLD = 61
# Night runs from 22:00 to 05:59:59 UTC.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 5

# Region lookups: geographic type and inherent risk; unknown and NULL regions take the defaults.
REGION_TYPES = {
    "COASTAL": "Coastal Zone",
    "HILLSIDE": "Elevated Terrain",
    "FOREST": "Forested Area",
    "URBAN": "Urban Center",
    "RIVERBANK": "Flood Plain",
}
REGION_TYPE_DEFAULT = "Arid Zone"
REGION_RISKS = {"COASTAL": "HIGH", "RIVERBANK": "HIGH", "HILLSIDE": "MEDIUM", "FOREST": "MEDIUM"}
REGION_RISK_DEFAULT = "LOW"

# Station lookups: station class and response time in minutes.
STATION_TYPES = {
    "DS100": "Primary Station",
    "DS200": "Primary Station",
    "DS300": "Secondary Station",
    "DS400": "Secondary Station",
}
STATION_TYPE_DEFAULT = "Remote Outpost"
RESPONSE_TIMES = {"DS100": 10, "DS200": 10, "DS300": 25, "DS400": 25}
RESPONSE_TIME_DEFAULT = 45

# Values the producers are configured to send.
KNOWN_STATIONS = ["DS100", "DS200", "DS300", "DS400", "DS500"]
KNOWN_REGIONS = ["COASTAL", "HILLSIDE", "FOREST", "URBAN", "RIVERBANK", "DESERT"]
KNOWN_DISASTER_TYPES = ["EARTHQUAKE", "FLOOD", "WILDFIRE", "TSUNAMI", "LANDSLIDE", "CYCLONE", "VOLCANO"]

# Fault catalogue of the sensor fleet, in draw order.
FAULTS = [
    "null_threat",
    "negative_threat",
    "extreme_threat",
    "duplicate_sensor",
    "late_reading",
    "future_reading",
    "threat_as_string",
    "schema_drift",
    "corrupt_json",
]
# Share of readings that get a fault.
FAULT_RATE = 0.3
# Labels the wrong-type fault sends in place of a numeric threat.
THREAT_LABELS = ["LOW", "HIGH", "CRITICAL", "UNKNOWN"]
# Text of the corrupt-payload fault's marker object; it contains CORRUPTED.
CORRUPT_PAYLOAD_MARKER = "###CORRUPTED_ALERT###"
