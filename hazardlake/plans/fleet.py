"""Jobs over typed sensor readings: encoding, publishing, the alert scale and faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.config import ALERT_TOPIC, FAULT_RATE
from hazardlake.functions.encoding import encode_payload as payload_bytes
from hazardlake.functions.severity import alert_level
from hazardlake.operators import faults
from hazardlake.operators.ingest import to_bronze
from hazardlake.operators.layers import refine
from hazardlake.runtime import new_run_folder, table_path
from hazardlake.sources.tables import read_path, read_table, write_table
from hazardlake.sources.topic import as_messages, envelopes, publish

READINGS = "sensor_readings"
DEFAULT_SEED = 42


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def alert_level_from_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1-5 alert level derived from each reading's threat on the producers' scale, for
    readings that lack or distrust their reported level."""
    readings = _readings(spark, data_dir)
    return readings.select("sensor_id", "threat_index", alert_level(F.col("threat_index")).alias("alert_level"))


def encode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed reading as the UTF-8 JSON bytes a sensor publishes: explicit nulls,
    integer threat and level, UTC event time with six fraction digits."""
    return _readings(spark, data_dir).select("sensor_id", payload_bytes().alias("value"))


def topic_publish(
    spark: SparkSession,
    data_dir: str,
    kind: str = "files",
    topic: str = ALERT_TOPIC,
    path: str | None = None,
    servers: str | None = None,
) -> DataFrame:
    """Publish every reading as an unkeyed JSON message; return the messages read back.

    Offline (``kind="files"``) the messages land in an envelope folder that the bronze
    ingest stream reads like the topic.
    """
    messages = as_messages(_readings(spark, data_dir).select(payload_bytes().alias("value")))
    if kind == "kafka":
        publish(messages, "kafka", topic, servers=servers)
        read = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic).load()
        return read.select("key", "value")
    path = path or table_path(new_run_folder(spark, "topic_publish"), "topic")
    publish(messages, "files", topic, path=path)
    return read_path(spark, path).where(F.col("topic") == F.lit(topic)).select("key", "value")


def inject_faults(spark: SparkSession, data_dir: str, rate: float = FAULT_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each reading with the fault it was given (NULL when clean) and the payload it is sent
    as: 70% stay clean, the rest get one of the nine sensor faults at equal rates."""
    return faults.inject_faults(_readings(spark, data_dir), rate, seed)


def _single_fault(name: str):
    def job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
        return faults.apply_fault(_readings(spark, data_dir), name, seed)

    job.__name__ = f"fault_{name}"
    job.__doc__ = f"Every reading sent with the {name.replace('_', ' ')} fault: (sensor_id, payload)."
    return job


fault_null_threat = _single_fault("null_threat")
fault_negative_threat = _single_fault("negative_threat")
fault_extreme_threat = _single_fault("extreme_threat")
fault_duplicate_sensor = _single_fault("duplicate_sensor")
fault_late_reading = _single_fault("late_reading")
fault_future_reading = _single_fault("future_reading")
fault_threat_as_string = _single_fault("threat_as_string")
fault_schema_drift = _single_fault("schema_drift")
fault_corrupt_json = _single_fault("corrupt_json")


def fault_resilience_test(
    spark: SparkSession, data_dir: str, rate: float = FAULT_RATE, seed: int = DEFAULT_SEED, base: str | None = None
) -> DataFrame:
    """Inject faults, ingest and refine in batch, and count survivors per fault.

    Each message's broker time, also the validation clock, is the reading's own event
    time. The fault label travels with the rows as an extra column of the bronze and
    silver tables written here.
    """
    base = base or new_run_folder(spark, "fault_resilience_test")
    labelled = faults.labelled_payloads(_readings(spark, data_dir), rate, seed)
    sent = envelopes(as_messages(labelled.select("*", F.encode("payload", "UTF-8").alias("value")), carry=["event_time", "fault"]),
                     carry=["event_time", "fault"])
    stamped = sent.withColumn("timestamp", F.col("event_time")).drop("event_time").fillna("clean", "fault")
    messages = write_table(stamped, table_path(base, "messages"))
    bronze = write_table(to_bronze(read_path(spark, messages), extra=["fault"]), table_path(base, "bronze"))
    silver = write_table(refine(read_path(spark, bronze), extra=["fault"]), table_path(base, "silver"))
    built = read_path(spark, messages).select("fault", F.lit(1).alias("_built"), F.lit(0).alias("_kept"))
    kept = read_path(spark, silver).select("fault", F.lit(0).alias("_built"), F.lit(1).alias("_kept"))
    return (
        built.unionByName(kept)
        .groupBy("fault")
        .agg(F.sum("_built").cast("bigint").alias("readings"), F.sum("_kept").cast("bigint").alias("reached_silver"))
    )
