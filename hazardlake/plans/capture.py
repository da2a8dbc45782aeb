"""Jobs over the topic capture: completeness and retry audits, row accounting and the
batch rebuild of every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.config import ALERT_TOPIC
from hazardlake.operators import audits
from hazardlake.operators.ingest import to_bronze
from hazardlake.operators.layers import refine, star
from hazardlake.runtime import new_run_folder, table_path
from hazardlake.sources.tables import read_path, read_table, write_table, write_tables

CAPTURE = "alert_messages"


def _capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAPTURE)


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of the capture: rows, distinct offsets, offset range, missing
    offsets and rows captured more than once."""
    return audits.partition_offset_audit(_capture(spark, data_dir))


def redelivery_audit(spark: SparkSession, data_dir: str, topic: str = ALERT_TOPIC) -> DataFrame:
    """Producer retries: groups of two or more alert messages with equal partition, create
    time and payload, with the first offset and the copies."""
    return audits.redelivery_audit(_capture(spark, data_dir), topic)


def partition_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: broker-time steps between consecutive offsets, their largest
    value, stalls and backward steps."""
    return audits.partition_lag_report(_capture(spark, data_dir))


def layer_row_accounting(spark: SparkSession, data_dir: str, topic: str = ALERT_TOPIC) -> DataFrame:
    """One row accounting for every captured row: messages, bronze rows, rejects, removed
    duplicates and silver rows, in batch."""
    return audits.layer_row_accounting(_capture(spark, data_dir), topic)


def medallion_backfill(
    spark: SparkSession, data_dir: str, base: str | None = None, topic: str = ALERT_TOPIC, mode: str = "errorifexists"
) -> DataFrame:
    """Rebuild bronze, silver, fact and dimensions in batch from the whole capture.

    Bronze and silver are written first and read back, so each later layer starts from
    a stored table instead of recomputing the parse; late readings are kept.
    """
    base = base or new_run_folder(spark, "medallion_backfill")
    bronze = write_table(to_bronze(_capture(spark, data_dir), topic), table_path(base, "bronze"), mode=mode)
    silver = write_table(refine(read_path(spark, bronze)), table_path(base, "silver"), mode=mode)
    fact, regions, stations = star(read_path(spark, silver))
    tables = {"fact_disaster": (fact, ["date"]), "dim_region": (regions, None), "dim_station": (stations, None)}
    paths = write_tables(tables, {name: table_path(base, name) for name in tables}, mode=mode)
    return read_path(spark, paths["fact_disaster"])
