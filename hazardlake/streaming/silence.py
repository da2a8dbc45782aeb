"""Alarms for stations that stop reporting, from the bronze stream."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from hazardlake.config import WATERMARK_DELAY
from hazardlake.functions.timeutil import MICROS_PER_MINUTE

SILENCE_MINUTES = 60
_SPAN = "station_id string, first_seen long, last_seen long"
_ALARM = "station_id string, status string, changed_at long, last_seen long"


def _alarm_steps(limit: int) -> tuple[Callable, Callable]:
    """The Python steps of the alarm stream; ``limit`` is the longest pause, in microseconds.

    They are nested so that Spark sends them to executors as a whole; these need no copy of
    this package.
    """

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        """Join spans of one station that lie no more than ``limit`` apart."""
        rows = rows.sort_values(["station_id", "first_seen"], ignore_index=True)
        reached = rows.groupby("station_id")["last_seen"].cummax().shift(fill_value=0)
        other = rows["station_id"] != rows["station_id"].shift()
        spans = rows.groupby((other | (rows["first_seen"] > reached + limit)).cumsum())
        return spans.agg({"station_id": "first", "first_seen": "min", "last_seen": "max"})

    def merge_all(batches):
        for rows in batches:
            if len(rows):
                yield merge(rows)

    def follow(key, batches, state):
        """Compare a station's new spans with its last sign of life."""
        last, silent = state.get if state.exists else (None, False)
        alarms = []
        if state.hasTimedOut:
            alarms.append(("SILENT", last + limit, last))
            state.update((last, True))
        else:
            spans = None
            for rows in batches:
                spans = merge(rows if spans is None else pd.concat([spans, rows]))
            for first, end in zip(spans["first_seen"].tolist(), spans["last_seen"].tolist()):
                if last is not None and (silent or first > last + limit):
                    if not silent:
                        alarms.append(("SILENT", last + limit, last))
                    alarms.append(("BACK", max(first, last + limit), last))
                    silent = False
                last = end if last is None else max(last, end)
            state.update((last, False))
            # Timers have milliseconds and fire once the watermark is past them.
            state.setTimeoutTimestamp(-(-(last + limit) // 1000) - 1)
        if alarms:
            yield pd.DataFrame([(key[0], *a) for a in alarms], columns=["station_id", "status", "changed_at", "last_seen"])

    return merge_all, follow


def station_alarms(bronze: DataFrame, silence_minutes: int = SILENCE_MINUTES, delay: str = WATERMARK_DELAY) -> DataFrame:
    """SILENT when a station has sent nothing for more than ``silence_minutes``, BACK at its next row.

    Every row with a station is a sign of life, valid or not. A timer raises SILENT as soon as
    the stream as a whole is ``delay`` past that time, so it needs no further row of the
    station. Rows may arrive out of order by ``delay``, but an alarm that was raised stands: a
    row that arrives in a later micro-batch than its successor does not take it back.

    Rows are merged into spans without a silence before they are shuffled, so a station that
    sends most rows is no burden for the task that follows it. The state is one row per station.
    """
    merge_all, follow = _alarm_steps(silence_minutes * MICROS_PER_MINUTE)
    seen = F.unix_micros("kafka_timestamp")
    signs = bronze.where("station_id IS NOT NULL").select("station_id", seen.alias("first_seen"), seen.alias("last_seen"))
    spans = signs.mapInPandas(merge_all, _SPAN).withColumn("seen_at", F.timestamp_micros("last_seen"))
    alarms = spans.withWatermark("seen_at", delay).groupBy("station_id").applyInPandasWithState(
        follow, _ALARM, "last_seen long, silent boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    times = [F.timestamp_micros(c).alias(c) for c in ("changed_at", "last_seen")]
    return alarms.select("station_id", "status", *times)
