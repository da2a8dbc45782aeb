"""Degrade clean readings the way the sensor fleet does, to test the refinement at scale.

Every draw is a hash of a seed, a salt and the reading's sensor_id, so a rerun, a task
retry or a different partitioning gives the same payloads. alert_level always keeps its
pre-fault value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.config import CORRUPT_PAYLOAD_MARKER, FAULT_RATE, FAULTS, THREAT_LABELS
from hazardlake.functions.encoding import json_object, reading_fields
from hazardlake.functions.timeutil import add_minutes

_DRAW_RESOLUTION = 1 << 30
READINGS_PER_DONOR = 4


def draw(seed: int, salt: str, key: Column | None = None) -> Column:
    """A non-negative 64-bit hash of (seed, salt, sensor_id)."""
    key = key if key is not None else F.col("sensor_id")
    return F.abs(F.xxhash64(F.lit(int(seed)), F.lit(salt), key) % F.lit(1 << 62))


def draw_int(seed: int, salt: str, low: int, high: int) -> Column:
    """A whole number in [low, high], uniform over the hash."""
    return (F.lit(low) + F.pmod(draw(seed, salt), F.lit(high - low + 1))).cast("int")


def draw_unit(seed: int, salt: str) -> Column:
    """A number in [0, 1)."""
    return F.pmod(draw(seed, salt), F.lit(_DRAW_RESOLUTION)).cast("double") / F.lit(float(_DRAW_RESOLUTION))


def donor_ids(readings: DataFrame, seed: int, buckets: int) -> DataFrame:
    """One donor sensor_id per hash bucket: the bucket's reading with the smallest rank hash."""
    return (
        readings.select(
            F.pmod(draw(seed, "donor_bucket"), F.lit(buckets)).alias("_donor_bucket"),
            draw(seed, "donor_rank").alias("_rank"),
            "sensor_id",
        )
        .groupBy("_donor_bucket")
        .agg(F.min_by("sensor_id", "_rank").alias("_donor_id"))
    )


def with_donors(receivers: DataFrame, readings: DataFrame, seed: int) -> DataFrame:
    """Attach ``_donor_id`` to some of the readings: the sensor_id of a reading of the table, maybe its own.

    There is a bucket, and so a donor, for every ``READINGS_PER_DONOR`` readings: the number
    of ids in use twice grows with the table.
    """
    buckets = max(1, readings.count() // READINGS_PER_DONOR)
    bucketed = receivers.withColumn("_donor_bucket", F.pmod(draw(seed, "donor_bucket"), F.lit(buckets)))
    return bucketed.join(donor_ids(readings, seed, buckets), "_donor_bucket", "left").drop("_donor_bucket")


def clean_payload() -> Column:
    return json_object(reading_fields())


def fault_payload(fault: str, seed: int, donor: Column | None = None) -> Column:
    """The JSON text a reading is sent as under one fault."""
    if fault == "null_threat":
        return json_object(reading_fields(threat_index=F.lit(None).cast("int")))
    if fault == "negative_threat":
        return json_object(reading_fields(threat_index=draw_int(seed, fault, -50, -1)))
    if fault == "extreme_threat":
        return json_object(reading_fields(threat_index=draw_int(seed, fault, 200, 999)))
    if fault == "duplicate_sensor":
        return json_object(reading_fields(sensor_id=donor if donor is not None else F.col("_donor_id")))
    if fault == "late_reading":
        shifted = add_minutes(F.col("event_time"), -draw_int(seed, fault, 10, 120))
        return json_object(reading_fields(event_time=shifted))
    if fault == "future_reading":
        shifted = add_minutes(F.col("event_time"), draw_int(seed, fault, 5, 60))
        return json_object(reading_fields(event_time=shifted))
    if fault == "threat_as_string":
        labels = F.array(*[F.lit(v) for v in THREAT_LABELS])
        label = F.element_at(labels, draw_int(seed, fault, 1, len(THREAT_LABELS)))
        return json_object(reading_fields(threat_index=label))
    if fault == "schema_drift":
        probability = (draw_int(seed, fault, 0, 100).cast("decimal(5,2)") / F.lit(100)).cast("decimal(3,2)")
        return json_object([*reading_fields(), probability.alias("aftershock_probability")])
    if fault == "corrupt_json":
        return json_object([F.lit(CORRUPT_PAYLOAD_MARKER).alias("raw")])
    raise ValueError(f"unknown fault {fault!r}; known: {', '.join(FAULTS)}")


def apply_fault(readings: DataFrame, fault: str, seed: int = 0) -> DataFrame:
    """Every reading sent under one fault: (sensor_id, payload)."""
    if fault == "duplicate_sensor":
        readings = with_donors(readings, readings, seed)
    return readings.select("sensor_id", fault_payload(fault, seed).alias("payload"))


def fault_label(seed: int, rate: float = FAULT_RATE) -> Column:
    """NULL for a clean reading, else one of the nine faults, each with ``rate / 9``."""
    u = draw_unit(seed, "fault")
    slot = F.floor(u / F.lit(rate / len(FAULTS))).cast("int")
    labels = F.array(*[F.lit(f) for f in FAULTS])
    return F.when(u < F.lit(rate), F.element_at(labels, F.least(slot, F.lit(len(FAULTS) - 1)) + 1))


def labelled_payloads(readings: DataFrame, rate: float = FAULT_RATE, seed: int = 0) -> DataFrame:
    """The readings with ``fault`` (NULL when clean) and the ``payload`` text sent.

    Only readings that send another sensor's id are joined with donors.
    """
    labelled = readings.withColumn("fault", fault_label(seed, rate))
    borrows = F.col("fault").eqNullSafe("duplicate_sensor")
    borrowers = with_donors(labelled.where(borrows), readings, seed)
    labelled = labelled.where(~borrows).withColumn("_donor_id", F.lit(None).cast("string")).unionByName(borrowers)
    payload = F.when(F.col("fault").isNull(), clean_payload())
    for fault in FAULTS:
        payload = payload.when(F.col("fault") == F.lit(fault), fault_payload(fault, seed))
    return labelled.withColumn("payload", payload).drop("_donor_id")


def inject_faults(readings: DataFrame, rate: float = FAULT_RATE, seed: int = 0) -> DataFrame:
    """(sensor_id, fault, payload): most readings clean, the rest with one fault each."""
    return labelled_payloads(readings, rate, seed).select("sensor_id", "fault", "payload")
