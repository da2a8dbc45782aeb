"""Silver-layer quality rules: annotate every row, then filter, then deduplicate.

Annotation and filtering are separate steps so that rejected rows stay queryable
(quarantine, audits) and so that, in a stream, rejected rows never reach the
watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.config import (
    ANNOTATION_COLUMNS,
    BRONZE_COLUMNS,
    CORRUPT_JSON,
    CORRUPTION_MARKER,
    DEDUP_KEYS,
    DQ_OK,
    FUTURE_TOLERANCE_MINUTES,
    MISSING_SENSOR,
    MISSING_TIME,
    WATERMARK_DELAY,
)
from hazardlake.functions.parsing import lenient_int, parse_event_time
from hazardlake.functions.severity import in_range_flag
from hazardlake.functions.timeutil import MICROS_PER_SECOND


def dq_rules(marker: str = CORRUPTION_MARKER) -> list[tuple[Column, str]]:
    """Ordered (predicate, label) rules; the first that holds names the row."""
    return [
        (F.col("sensor_id").isNull(), MISSING_SENSOR),
        (F.col("event_time").isNull(), MISSING_TIME),
        (F.col("raw_json").contains(marker), CORRUPT_JSON),
    ]


def dq_flag(rules: list[tuple[Column, str]] | None = None, default: str = DQ_OK) -> Column:
    rules = rules if rules is not None else dq_rules()
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def time_valid(event_ts: Column, clock: Column, tolerance_minutes: int = FUTURE_TOLERANCE_MINUTES) -> Column:
    """1 when the event is at most ``tolerance_minutes`` ahead of the clock; NULL gives 0."""
    limit = F.unix_micros(clock) + F.lit(tolerance_minutes * 60 * MICROS_PER_SECOND)
    return F.when(F.unix_micros(event_ts) <= limit, 1).otherwise(0).cast("int")


def annotate(
    bronze: DataFrame,
    clock: Column | None = None,
    tolerance_minutes: int = FUTURE_TOLERANCE_MINUTES,
    extra: list[str] | None = None,
) -> DataFrame:
    """Add dq_flag, threat_index_int, event_ts, threat_valid and time_valid to bronze rows.

    ``clock`` is the instant the future check is made against; it defaults to the broker
    time of the row, which makes results reproducible. Pass ``F.current_timestamp()``
    for a processing-time check. ``extra`` input columns are carried along.
    """
    clock = clock if clock is not None else F.col("kafka_timestamp")
    annotated = bronze.select(
        *BRONZE_COLUMNS,
        *(extra or []),
        dq_flag().alias("dq_flag"),
        lenient_int(F.col("threat_index")).alias("threat_index_int"),
        parse_event_time(F.col("event_time")).alias("event_ts"),
    )
    return annotated.select(
        "*",
        in_range_flag(F.col("threat_index_int")).alias("threat_valid"),
        time_valid(F.col("event_ts"), clock, tolerance_minutes).alias("time_valid"),
    )


def is_clean() -> Column:
    return (F.col("dq_flag") == F.lit(DQ_OK)) & (F.col("threat_valid") == 1) & (F.col("time_valid") == 1)


def filter_clean(annotated: DataFrame) -> DataFrame:
    """Rows that pass all three tests."""
    return annotated.where(is_clean())


def filter_rejected(annotated: DataFrame) -> DataFrame:
    """Rows that fail at least one test: the quarantine."""
    return annotated.where(~is_clean())


def dedupe_readings(clean: DataFrame, keys: list[str] = DEDUP_KEYS) -> DataFrame:
    """One row per reading key in batch, choosing the survivor deterministically.

    Rows sharing a key are normally identical redeliveries; when they differ, the row
    with the earliest broker time (then the smallest raw text) wins, so reruns and
    repartitioning give the same table.
    """
    others = [c for c in clean.columns if c not in keys]
    order = ["kafka_timestamp", "raw_json"] + [c for c in others if c not in ("kafka_timestamp", "raw_json")]
    picked = clean.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_row"))
    return picked.select(*[F.col(k) if k in keys else F.col("_row")[k].alias(k) for k in clean.columns])


def stream_dedupe(
    clean_stream: DataFrame,
    delay: str = WATERMARK_DELAY,
    keys: list[str] = DEDUP_KEYS,
    event_column: str = "event_ts",
) -> DataFrame:
    """Watermark on event time, then one row per key across micro-batches.

    The event-time column is part of the key, so the deduplication state expires with
    the watermark. Rows at or behind the watermark are dropped.
    """
    return clean_stream.withWatermark(event_column, delay).dropDuplicates(keys)


ANNOTATED_COLUMNS = BRONZE_COLUMNS + ANNOTATION_COLUMNS
