"""Repair of tables that a live stream keeps: valid readings that it dropped as late.

The silver stream drops a reading that arrives behind its watermark for good, though bronze
still holds it. The repair looks for readings that silver lacks and carries them down.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hazardlake.config import DEDUP_KEYS, SILVER_SCHEMA
from hazardlake.operators.features import add_features
from hazardlake.operators.quality import annotate, dedupe_readings, filter_clean
from hazardlake.operators.star import fact_rows
from hazardlake.sources.tables import DEFAULT_FORMAT, lacking, read_path, write_table
from hazardlake.streaming.layers import DIMENSIONS, insert_new_keys


def repaired_readings(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Silver rows that earlier repairs have put back; none before the first."""
    try:
        return read_path(spark, path, fmt)
    except AnalysisException:
        return spark.createDataFrame([], SILVER_SCHEMA)


def restore_readings(bronze: DataFrame, silver: DataFrame, repaired_path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append the valid readings of ``bronze`` that neither silver nor an earlier repair holds.

    They go to a table of their own beside the live silver table, since a Parquet table that
    a stream writes shows only what that stream wrote.
    """
    missing = filter_clean(annotate(bronze))
    for stored in (silver, repaired_readings(bronze.sparkSession, repaired_path, fmt)):
        missing = lacking(missing, stored, DEDUP_KEYS)
    write_table(add_features(dedupe_readings(missing)), repaired_path, fmt, "append")


def restore_facts(repaired: DataFrame, gold: dict[str, str], fmt: str = DEFAULT_FORMAT) -> None:
    """Append repaired silver rows to the fact table and their keys to the dimensions, where they are missing."""
    fact = gold["fact_disaster"]
    rows = lacking(fact_rows(repaired), read_path(repaired.sparkSession, fact, fmt), DEDUP_KEYS)
    write_table(rows, fact, fmt, "append", ["date"])
    for name in DIMENSIONS:
        insert_new_keys(repaired, name, gold[name], fmt)


def repair_late_readings(
    bronze: DataFrame, silver: DataFrame, repaired_path: str, gold: dict[str, str], fmt: str = DEFAULT_FORMAT
) -> None:
    """Put back the valid readings of ``bronze`` that live silver lacks, layer by layer.

    Rows that are stored stay as they are. Every step compares with what its table holds, so
    a run that was interrupted can simply be repeated, and a second repair adds nothing.
    ``gold`` names the folders of fact_disaster, dim_region and dim_station.

    While the silver stream is running, pass only bronze rows that it has already read, for
    example those with a ``kafka_timestamp`` before yesterday; otherwise readings that are
    on their way would be stored twice. The same filter keeps a regular repair short.
    """
    spark = bronze.sparkSession
    restore_readings(bronze, silver, repaired_path, fmt)
    restore_facts(repaired_readings(spark, repaired_path, fmt), gold, fmt)
