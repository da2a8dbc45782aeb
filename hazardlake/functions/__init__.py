"""Column-level building blocks: parsing, severity scale, lookups, time and encoding."""

from hazardlake.functions.encoding import encode_payload, json_object, reading_fields
from hazardlake.functions.lookups import disaster_risk, region_type, response_time_mins, station_type
from hazardlake.functions.parsing import decode_utf8, lenient_int, parse_event_time, parse_payload
from hazardlake.functions.severity import (
    alert_level,
    critical_flag,
    expected_level,
    in_range_flag,
    night_flag,
    threat_band,
)
from hazardlake.functions.timeutil import seconds_between, utc_date, utc_hour, utc_iso_text

__all__ = [
    "alert_level",
    "critical_flag",
    "decode_utf8",
    "disaster_risk",
    "encode_payload",
    "expected_level",
    "in_range_flag",
    "json_object",
    "lenient_int",
    "night_flag",
    "parse_event_time",
    "parse_payload",
    "reading_fields",
    "region_type",
    "response_time_mins",
    "seconds_between",
    "station_type",
    "threat_band",
    "utc_date",
    "utc_hour",
    "utc_iso_text",
]
