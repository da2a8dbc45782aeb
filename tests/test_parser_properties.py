"""The threat and time parsers against independent Python models on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazardlake.functions import lenient_int, parse_event_time

SPACE = " \t\n\x0b\f\r"
DIGITS = "0123456789"
TERMINATORS = ["", "\n", " ", "\u0085", "\r\n"]


def lenient_model(text):
    if text is None:
        return None
    m = re.fullmatch(f"[{SPACE}]*([+-]?[0-9]+)(?:\\.[0-9]*)?[{SPACE}]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def instant_model(text):
    m = re.fullmatch(
        r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?"
        r"(Z|([+-])([0-9]{2}):([0-9]{2}))?",
        text,
    )
    if not m:
        return None
    year, month, day, hour, minute, second = (int(g) for g in m.groups()[:6])
    fraction = int((m.group(7) or "").ljust(6, "0"))
    try:
        local = dt.datetime(year, month, day, hour, minute, second, fraction, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if m.group(9):
        oh, om = int(m.group(10)), int(m.group(11))
        if om > 59 or oh > 18 or (oh == 18 and om > 0):
            return None
        shift = dt.timedelta(hours=oh, minutes=om)
        local = local - shift if m.group(9) == "+" else local + shift
    return int((local - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def _digits(n_min, n_max):
    return st.text(DIGITS, min_size=n_min, max_size=n_max)


threat_texts = st.one_of(
    st.builds(
        lambda pad1, sign, whole, frac, pad2, end: pad1 + sign + whole + frac + pad2 + end,
        st.text(SPACE, max_size=2),
        st.sampled_from(["", "+", "-", "--"]),
        _digits(0, 12),
        st.sampled_from(["", ".", ".5", ".99", "e2", "E-1", ".0.1"]),
        st.text(SPACE, max_size=2),
        st.sampled_from(TERMINATORS + ["x", "​"]),
    ),
    st.sampled_from(["NaN", "HIGH", "", "４２", "1_0", "0x10", "Infinity", "٣"]),
)

time_texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, end: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}{end}",
    st.sampled_from(["1969", "2024", "2026", "2100", "0999"]),
    st.sampled_from(["01", "02", "12", "13", "00", "1"]),
    st.sampled_from(["01", "28", "29", "30", "31", "32"]),
    st.sampled_from(["T", " ", "t", "_"]),
    st.sampled_from(["00", "05", "23", "24"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["", ".1", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "z", "+05:30", "-08:00", "+18:00", "+18:30", "+19:00", "+05:70", "+0530", " UTC"]),
    st.sampled_from(TERMINATORS + [" "]),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(threat_texts, min_size=200, max_size=200))
def test_lenient_int_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(lenient_int(F.col("t"))).collect()]
    assert got == [lenient_model(t) for t in texts]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(time_texts, min_size=200, max_size=200))
def test_parse_event_time_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(F.unix_micros(parse_event_time(F.col("t")))).collect()]
    expected = [instant_model(t) for t in texts]
    assert [(t, g) for t, g, e in zip(texts, got, expected) if g != e] == []
