"""Roll a changed validation rule out to a range of dates of stored silver and gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.timeutil import utc_date
from hazardlake.operators.features import add_features
from hazardlake.operators.quality import annotate, dedupe_readings, filter_clean
from hazardlake.operators.star import fact_rows
from hazardlake.runtime import table_path
from hazardlake.sources.tables import write_table
from hazardlake.streaming.layers import DIMENSIONS, insert_new_keys


def dated(silver: DataFrame) -> DataFrame:
    """Silver rows with their UTC date, by which the stored table is partitioned."""
    return silver.withColumn("date", utc_date(F.col("event_ts")))


def replace_dates(rows: DataFrame, table: str, first: dt.date, last: dt.date, folder: str) -> None:
    """Make ``rows`` the content of a catalog table's dates from ``first`` to ``last``.

    They are written to a new folder before the catalog is told that the dates lie there, so a
    reader sees a date's old rows or its new ones. Old files stay on disk.
    """
    spark = rows.sparkSession
    write_table(rows, folder, partition_by=["date"])
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    written = {r["date"] for r in spark.read.schema(rows.schema).parquet(folder).select("date").distinct().collect()}
    for day in days:
        partition = f"PARTITION (date = '{day}')"
        if day in written:
            location = table_path(folder, f"date={day}").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
    spark.catalog.refreshTable(table)


def roll_out(
    bronze: DataFrame, silver_table: str, fact_table: str, dimensions: dict[str, str],
    first: dt.date, last: dt.date, tolerance_minutes: int, base: str,
) -> None:
    """Rebuild the dates from ``first`` to ``last`` with another future tolerance, layer by layer.

    Both tables are external catalog tables partitioned by date; ``dimensions`` names the
    folders of dim_region and dim_station, which only gain keys, and ``base`` a new folder.
    Every date is made from bronze alone, so a run that was interrupted can be repeated.
    """
    spark = bronze.sparkSession
    # No accepted reading is further ahead of its broker time, so older row groups can be skipped.
    earliest = dt.datetime.combine(first, dt.time(), dt.timezone.utc) - dt.timedelta(minutes=tolerance_minutes)
    recent = bronze.where(F.col("kafka_timestamp") >= F.lit(earliest))
    clean = filter_clean(annotate(recent, tolerance_minutes=tolerance_minutes))
    in_range = F.col("date").between(F.lit(first), F.lit(last))
    chosen = clean.where(utc_date(F.col("event_ts")).between(F.lit(first), F.lit(last)))
    replace_dates(dated(add_features(dedupe_readings(chosen))), silver_table, first, last, table_path(base, "silver"))
    silver = spark.table(silver_table).where(in_range)
    replace_dates(fact_rows(silver), fact_table, first, last, table_path(base, "fact_disaster"))
    for name in DIMENSIONS:
        insert_new_keys(silver, name, dimensions[name])
