"""Time-zone independent calendar functions on TIMESTAMP columns.

Spark's ``hour``, ``to_date`` and ``date_format`` follow the session time zone. The lake
stores UTC features, so these helpers work on the microseconds since the epoch instead
and give the same answer under any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of an instant, in UTC."""
    return floor_div(F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant, in UTC."""
    return F.date_from_unix_date(floor_div(epoch_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 text ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00`` of an instant."""
    micros = epoch_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06d+00:00",
            utc_date(ts).cast("string"),
            floor_div(of_day, MICROS_PER_HOUR),
            F.pmod(floor_div(of_day, 60 * MICROS_PER_SECOND), F.lit(60)),
            F.pmod(floor_div(of_day, MICROS_PER_SECOND), F.lit(60)),
            F.pmod(of_day, F.lit(MICROS_PER_SECOND)),
        ),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as DOUBLE, exact to the microsecond."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def add_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_micros(epoch_micros(ts) + minutes.cast("bigint") * F.lit(60 * MICROS_PER_SECOND))
