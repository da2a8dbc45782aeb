"""Restart of bronze ingestion without its checkpoint.

The stored table keeps no offsets, so a restart from the topic's start would store everything
twice and one from its end would miss messages. What is missing follows from comparing both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.config import ALERT_TOPIC, BRONZE_COLUMNS, BRONZE_SCHEMA
from hazardlake.operators.ingest import MESSAGE_KEY, decode_envelope, distinct_messages, flatten_payload, select_topic
from hazardlake.plans.handover import is_history
from hazardlake.runtime import checkpoint_path, table_path
from hazardlake.sources.tables import write_table
from hazardlake.streaming.layers import AVAILABLE_NOW, run_to_end, start_bronze

_CONTENT = ["raw_json", "kafka_timestamp"]


def read_parts(spark: SparkSession, parts: list[str]) -> DataFrame:
    """Bronze as a whole. Each writer has a folder of its own, since a folder that a stream
    writes shows only what that stream wrote."""
    return reduce(DataFrame.unionByName, [spark.read.schema(BRONZE_SCHEMA).parquet(p) for p in parts])


def _content() -> Column:
    return F.xxhash64(*_CONTENT).alias("content")


def _hour(time: str = "kafka_timestamp") -> Column:
    return F.coalesce(F.floor(F.unix_seconds(time) / 3600), F.lit(-1))


def _hours(rows: DataFrame, by: list[Column | str], *figures: Column) -> DataFrame:
    """Number and hash sum of each hour's messages, which are equal for equal hours, and other ``figures``."""
    total = F.sum(F.col("content").cast("decimal(38,0)")).alias("total")
    return rows.groupBy(_hour().alias("hour"), *by).agg(F.count(F.lit(1)).alias("number"), total, *figures)


def stored_hours(stored: DataFrame) -> DataFrame:
    """What bronze holds of each hour, and its newest time."""
    return _hours(stored.select("kafka_timestamp", _content()), [], F.max(F.unix_micros("kafka_timestamp")).alias("newest"))


def sent_hours(messages: DataFrame, held: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """What each partition has of each hour, and its first (``offset``) and ``last`` offset.

    Messages that are newer than all stored ones (``held``) have rows of their own.
    """
    newest = F.timestamp_micros(F.lit(held.agg(F.max("newest")).first()[0]).cast("long"))
    # Copies are told by their offsets and dropped as hashes, so no text is shuffled.
    decoded = decode_envelope(select_topic(messages, topic), MESSAGE_KEY)
    sent = distinct_messages(decoded.select(*MESSAGE_KEY, "kafka_timestamp", _content()))
    newer = (F.col("kafka_timestamp") > newest).alias("newer")
    return _hours(sent, ["partition", newer], F.min("offset").alias("offset"), F.max("offset").alias("last"))


def reached_offsets(sent: DataFrame) -> dict[int, int]:
    """Per partition, an offset from which on no message is stored: all of them are newer than the table."""
    reached = sent.where(~F.col("newer")).groupBy("partition").agg((F.max("last") + 1).alias("next"))
    return {r["partition"]: r["next"] for r in reached.collect()}


def changed_hours(sent: DataFrame, held: DataFrame) -> DataFrame:
    """The hours in which the topic has other messages than bronze."""
    sums = sent.groupBy("hour").agg(F.struct(F.sum("number").alias("number"), F.sum("total").alias("total")).alias("sent"))
    held = held.select("hour", F.struct("number", "total").alias("held"))
    return sums.join(held, "hour", "left").where(~F.col("sent").eqNullSafe(F.col("held"))).select("hour")


def missing_messages(messages: DataFrame, stored: DataFrame, hours: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Text and time of each message of some ``hours`` that bronze lacks; equal messages are counted, not merged."""
    sent = select_topic(messages, topic).join(hours, _hour("timestamp") == F.col("hour"), "left_semi")
    held = stored.select(*_CONTENT).join(hours, _hour() == F.col("hour"), "left_semi")
    return decode_envelope(distinct_messages(sent)).exceptAll(held)


def restart_bronze(
    messages: DataFrame, envelopes: DataFrame, parts: list[str], base: str, topic: str = ALERT_TOPIC, trigger: dict = AVAILABLE_NOW
) -> list[str]:
    """Store what the topic has and bronze lacks, and go on as a stream with a new checkpoint.

    ``messages`` and ``envelopes`` are the topic in batch and as a stream, ``parts`` the folders
    that make up bronze, and ``base`` a new folder. Returns the folders of bronze from now on.
    Gaps before the newest stored message are filled in batch, and the stream starts behind it.
    A restart that is interrupted, or whose checkpoint is lost too, is repeated with the
    folders that were finished. Stored rows are never touched.
    """
    stored = read_parts(messages.sparkSession, parts)
    # A row for each hour and partition, which tells where to look for gaps and where to go on.
    held = stored_hours(stored).persist()
    sent = sent_hours(messages, held, topic).persist()
    reached = reached_offsets(sent)
    hours = changed_hours(sent.where(is_history(reached)), held)
    gaps = flatten_payload(missing_messages(messages.where(is_history(reached)), stored, hours, topic))
    filled = write_table(gaps.select(*BRONZE_COLUMNS), table_path(base, "bronze_filled"))
    held.unpersist()
    sent.unpersist()
    streamed = table_path(base, "bronze_streamed")
    run_to_end(start_bronze(envelopes.where(~is_history(reached)), streamed, checkpoint_path(base, "bronze"), trigger))
    return [*parts, filled, streamed]
