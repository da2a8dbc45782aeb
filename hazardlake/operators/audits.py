"""Audits of the topic capture and the bronze table.

They answer operational questions: is the capture complete, which messages are
producer retries, which payloads drift from the schema, which texts fail the rules,
and how many rows each layer keeps or rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.config import ALERT_TOPIC, CRITICAL_THRESHOLD, DEDUP_KEYS, FUTURE_TOLERANCE_MINUTES, PAYLOAD_FIELDS
from hazardlake.functions.parsing import decode_utf8, lenient_int, parse_event_time, parse_payload
from hazardlake.functions.lookups import response_time_mins
from hazardlake.functions.severity import in_range_flag, threat_band
from hazardlake.functions.timeutil import MICROS_PER_SECOND, seconds_between, utc_date
from hazardlake.operators.ingest import MESSAGE_KEY, flatten_payload, select_topic
from hazardlake.operators.quality import annotate, filter_rejected, is_clean, time_valid
from hazardlake.operators.windows import GLOBAL_BUCKET_MICROS, prior_running_max

_LATE_MINUTES = 15


def partition_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range, gaps and repeated rows.

    Offsets are first combined per (topic, partition, offset), spread over all tasks, so a
    partition holding most of the capture is never counted in one task.
    """
    per_offset = messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    grouped = per_offset.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("captured_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return grouped.select(
        "topic",
        "partition",
        "captured_rows",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("captured_rows") - F.col("messages")).alias("repeated_rows"),
    )


def redelivery_audit(messages: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Producer retries: two or more messages with equal partition, create time and payload.

    Messages are first grouped by a 64-bit hash of the payload, computed inside each task, so
    that this shuffle carries no payloads. Only messages of groups with two or more then
    travel whole and are compared byte for byte. NULL payloads (tombstones) are equal.
    """
    alerts = select_topic(messages, topic).select("partition", "timestamp", "offset", "value", F.xxhash64("value").alias("_hash"))
    groups = alerts.select("partition", "timestamp", "offset", "_hash").distinct().groupBy("partition", "timestamp", "_hash")
    repeated = groups.count().where("count >= 2").select(
        F.col("partition").alias("_partition"), F.col("timestamp").alias("_timestamp"), F.col("_hash").alias("_repeated")
    )
    same = (
        (F.col("_hash") == F.col("_repeated"))
        & F.col("partition").eqNullSafe(F.col("_partition"))
        & F.col("timestamp").eqNullSafe(F.col("_timestamp"))
    )
    candidates = alerts.join(repeated, same, "left_semi").select("partition", "timestamp", "offset", "value").distinct()
    grouped = candidates.groupBy("partition", "timestamp", "value").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") >= 2).select("partition", "timestamp", "first_offset", "copies")


def dq_outcome_summary(annotated: DataFrame) -> DataFrame:
    return annotated.groupBy("dq_flag", "threat_valid", "time_valid").agg(F.count(F.lit(1)).alias("row_count"))


def reject_quarantine(annotated: DataFrame) -> DataFrame:
    """Annotated bronze rows that the silver layer rejects, repeats kept."""
    return filter_rejected(annotated)


def threat_text_audit(bronze: DataFrame) -> DataFrame:
    """Distinct threat texts that fail the 0..100 rule, with their lenient value.

    Texts are few, so they are counted first and parsed once each.
    """
    counted = bronze.groupBy("threat_index").agg(F.count(F.lit(1)).alias("row_count"))
    parsed = counted.select("threat_index", lenient_int(F.col("threat_index")).alias("threat_index_int"), "row_count")
    return parsed.where(in_range_flag(F.col("threat_index_int")) == 0)


def unparsable_event_times(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL event time texts that are not ISO-8601 instants.

    Times are nearly unique, so rows are tested first and only failures are counted.
    """
    failing = bronze.where(F.col("event_time").isNotNull() & parse_event_time(F.col("event_time")).isNull())
    return failing.groupBy("event_time").agg(F.count(F.lit(1)).alias("row_count"))


def schema_drift_keys(bronze: DataFrame, expected: list[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Top-level JSON keys beyond the expected ones: rows holding each and first broker time.

    Only text that is exactly one JSON object counts; Spark's key listing alone would
    also accept an object followed by trailing text.
    """
    is_object = parse_payload(F.col("raw_json")).isNotNull()
    keys = F.when(is_object, F.array_distinct(F.json_object_keys(F.col("raw_json"))))
    exploded = bronze.select(F.explode(keys).alias("field"), "kafka_timestamp")
    return (
        exploded.where(~F.col("field").isin(expected))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("kafka_timestamp").alias("first_seen"))
    )


def arrival_lateness_profile(
    bronze: DataFrame, late_minutes: int = _LATE_MINUTES, ahead_minutes: int = FUTURE_TOLERANCE_MINUTES
) -> DataFrame:
    """Per station: parsed rows, rows later than the watermark delay, rows too far ahead."""
    ts = parse_event_time(F.col("event_time"))
    lag = F.unix_micros(F.col("kafka_timestamp")) - F.unix_micros(F.col("_ts"))
    rows = bronze.select("station_id", "kafka_timestamp", ts.alias("_ts"))
    return rows.groupBy("station_id").agg(
        F.count("_ts").alias("parsed_rows"),
        F.count(F.when(lag > F.lit(late_minutes * 60 * MICROS_PER_SECOND), 1)).alias("late_rows"),
        F.count(F.when(-lag > F.lit(ahead_minutes * 60 * MICROS_PER_SECOND), 1)).alias("ahead_rows"),
        F.max(seconds_between(F.col("kafka_timestamp"), F.col("_ts"))).alias("max_late_seconds"),
    )


def watermark_late_rows(
    bronze: DataFrame, delay_minutes: int = _LATE_MINUTES, bucket_micros: int = GLOBAL_BUCKET_MICROS
) -> DataFrame:
    """Valid rows a watermark would drop if rows were processed in broker-time order.

    A row's watermark is the largest valid event time among rows with a strictly earlier
    broker time, minus the delay. Rows at or before it are returned, repeats kept.
    """
    valid = annotate(bronze).where(is_clean()).select("sensor_id", "event_ts", "kafka_timestamp")
    with_max = prior_running_max(valid, "kafka_timestamp", "event_ts", "_prior_max", bucket_micros)
    watermark = F.timestamp_micros(F.unix_micros(F.col("_prior_max")) - F.lit(delay_minutes * 60 * MICROS_PER_SECOND))
    marked = with_max.withColumn("watermark", watermark)
    return marked.where(F.col("event_ts") <= F.col("watermark")).select(
        "sensor_id", "event_ts", "kafka_timestamp", "watermark"
    )


def _figure(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def layer_row_accounting(messages: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """One row accounting for every captured row through bronze and silver, in batch.

    Capture copies are identical, so every captured row is parsed and judged where it
    lies and reduced to its message key, reading key and pass flag before anything is
    shuffled: the shuffles move a few small columns, never the payloads. Messages are
    then counted once per (topic, partition, offset), and passing messages grouped by
    reading key; rejected rows and other topics share a few groups that partial
    aggregation collapses inside each task.
    """
    decoded = messages.select(
        *MESSAGE_KEY,
        decode_utf8(F.col("value")).alias("raw_json"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
    judged = annotate(flatten_payload(decoded, extra=MESSAGE_KEY), extra=MESSAGE_KEY).select(
        *MESSAGE_KEY,
        (F.col("topic") == F.lit(topic)).alias("_alert"),
        F.when(F.col("topic") == F.lit(topic), is_clean()).alias("_pass"),
        *DEDUP_KEYS,
    )
    # Copies of a message are identical, so they agree on every derived column too.
    per_message = judged.groupBy(*MESSAGE_KEY, "_alert", "_pass", *DEDUP_KEYS).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    passing = F.coalesce(F.col("_pass"), F.lit(False))
    per_key = per_message.groupBy(
        F.when(passing, F.col("sensor_id")).alias("_s"),
        F.when(passing, F.col("event_ts")).alias("_e"),
        "_alert",
        "_pass",
    ).agg(F.sum("_copies").alias("_captured"), F.count(F.lit(1)).alias("_rows"))
    alert = F.col("_alert")
    ok = F.coalesce(F.col("_pass"), F.lit(False))
    totals = per_key.agg(
        F.sum("_captured").alias("captured_rows"),
        F.sum(F.when(alert, F.col("_rows"))).alias("bronze_rows"),
        F.sum(F.when(alert & ~ok, F.col("_rows"))).alias("rejected_rows"),
        F.sum(F.when(ok, F.col("_rows") - 1)).alias("duplicate_rows"),
        F.count(F.when(ok, 1)).alias("silver_rows"),
    )
    return totals.select(
        _figure("captured_rows").alias("captured_rows"),
        _figure("bronze_rows").alias("messages"),
        _figure("bronze_rows").alias("bronze_rows"),
        _figure("rejected_rows").alias("rejected_rows"),
        _figure("duplicate_rows").alias("duplicate_rows"),
        _figure("silver_rows").alias("silver_rows"),
    )


def station_reject_profile(annotated: DataFrame) -> DataFrame:
    """Per station: bronze rows, rejected rows and the failed test behind them.

    A row can fail more than one test, so the reason columns may add up to more than
    ``rejected_rows``. Points at stations whose firmware or clock misbehaves.
    """
    failed = ~is_clean()
    return annotated.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count(F.when(failed, 1)).alias("rejected_rows"),
        F.count(F.when(F.col("dq_flag") == "MISSING_SENSOR", 1)).alias("missing_sensor"),
        F.count(F.when(F.col("dq_flag") == "MISSING_TIME", 1)).alias("missing_time"),
        F.count(F.when(F.col("dq_flag") == "CORRUPT_JSON", 1)).alias("corrupt_json"),
        F.count(F.when(F.col("threat_valid") == 0, 1)).alias("bad_threat"),
        F.count(F.when(F.col("time_valid") == 0, 1)).alias("bad_time"),
    )


def sensor_clock_drift(bronze: DataFrame) -> DataFrame:
    """Per station and UTC broker day: how far sensor clocks run ahead of the broker.

    skew is event time minus broker time in seconds (positive means ahead). Rows whose
    event time cannot be read are left out. A drifting clock shows as a mean skew that
    moves day by day before readings start failing the future check.
    """
    ts = parse_event_time(F.col("event_time"))
    rows = bronze.select(
        "station_id", utc_date(F.col("kafka_timestamp")).alias("date"),
        (F.unix_micros(ts) - F.unix_micros(F.col("kafka_timestamp"))).alias("_skew_us"),
    ).where(F.col("_skew_us").isNotNull())
    per_second = F.lit(float(MICROS_PER_SECOND))
    return rows.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("parsed_rows"),
        (F.sum(F.col("_skew_us").cast("decimal(20,0)")).cast("double") / F.count(F.lit(1)) / per_second).alias("avg_skew_seconds"),
        (F.max("_skew_us").cast("double") / per_second).alias("max_ahead_seconds"),
        F.count(F.when(F.col("_skew_us") > F.lit(FUTURE_TOLERANCE_MINUTES * 60 * MICROS_PER_SECOND), 1)).alias(
            "ahead_rows"
        ),
    )


def partition_lag_report(messages: DataFrame, stall_minutes: int = 5) -> DataFrame:
    """Per topic partition: broker-time steps between consecutive offsets.

    Each message is joined to the message at the next offset of its partition, an equi
    join on (topic, partition, offset + 1) that spreads even the busiest partition over
    every task, where a window ordered by offset would put the partition in one task.
    Capture copies count once. Steps longer than ``stall_minutes`` are stalls (producer
    outage or capture gap); negative steps mean a later offset carries an earlier create
    time (retries or producer clocks).
    """
    distinct = messages.groupBy(*MESSAGE_KEY).agg(F.min("timestamp").alias("timestamp"))
    following = distinct.select(
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        (F.col("offset") - 1).alias("_offset"),
        F.col("timestamp").alias("_next_ts"),
    )
    paired = distinct.join(
        following,
        (distinct["topic"] == following["_topic"])
        & (distinct["partition"] == following["_partition"])
        & (distinct["offset"] == following["_offset"]),
        "left",
    )
    step = F.unix_micros(F.col("_next_ts")) - F.unix_micros(F.col("timestamp"))
    stall = F.lit(stall_minutes * 60 * MICROS_PER_SECOND)
    return paired.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(step).alias("steps"),
        (F.max(step).cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("max_step_seconds"),
        F.count(F.when(step > stall, 1)).alias("stalls"),
        F.count(F.when(step < 0, 1)).alias("backward_steps"),
    )


def quarantine_replay(bronze: DataFrame, proposed_tolerance_minutes: int = 15) -> DataFrame:
    """Rejected bronze rows that a wider future tolerance would let through.

    Every row is judged twice, under the current rules and with the future tolerance
    set to ``proposed_tolerance_minutes``; rows rejected now and accepted then are
    returned with how far ahead of broker time they are, so a rule change can be judged
    before it touches silver. Repeated rows stay repeated.
    """
    now = annotate(bronze)
    proposed = time_valid(F.col("event_ts"), F.col("kafka_timestamp"), proposed_tolerance_minutes)
    replayed = now.withColumn("_proposed_time_valid", proposed)
    passes = (F.col("dq_flag") == "OK") & (F.col("threat_valid") == 1) & (F.col("_proposed_time_valid") == 1)
    return replayed.where(~is_clean() & passes).select(
        "sensor_id",
        "event_ts",
        "kafka_timestamp",
        seconds_between(F.col("event_ts"), F.col("kafka_timestamp")).alias("ahead_seconds"),
    )


def missed_critical_alerts(bronze: DataFrame) -> DataFrame:
    """Rejected readings that still report an emergency, once per message.

    Either the threat is valid and critical, or it is not valid but the alert level, which
    sensors set before a fault hits the threat, is one of the two highest. Readings that
    also arrived in a valid row are left out.
    """
    judged = annotate(bronze)
    by_threat = (F.col("threat_valid") == 1) & (F.col("threat_index_int") >= CRITICAL_THRESHOLD)
    by_level = (F.col("threat_valid") == 0) & F.col("alert_level").isin(4, 5)
    level_band = F.when(F.col("alert_level") == 4, "SEVERE").otherwise("CATASTROPHIC")
    missed = filter_rejected(judged).where(by_threat | by_level).dropDuplicates(["kafka_timestamp", "raw_json"])
    valid = judged.where(is_clean()).select(*DEDUP_KEYS).distinct()
    return missed.join(valid, DEDUP_KEYS, "left_anti").select(
        "kafka_timestamp",
        "raw_json",
        "sensor_id",
        "event_ts",
        "station_id",
        "region",
        "disaster_type",
        F.when(F.col("threat_valid") == 1, threat_band(F.col("threat_index_int"))).otherwise(level_band).alias("threat_band"),
        response_time_mins(F.col("station_id")).alias("response_time_mins"),
        "dq_flag",
        "threat_valid",
        "time_valid",
    )
