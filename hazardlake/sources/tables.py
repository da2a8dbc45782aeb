"""Batch and streaming access to the lake's tables.

Tables are Parquet folders by default; ``fmt`` accepts any installed format name
(``delta`` where its connector is on the classpath).
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"
# Formats that are plain files: their readers take a schema, and their folders are listed for
# partitions. A table format such as Delta keeps both itself and refuses to be told.
FILE_FORMATS = {"parquet", "orc", "avro", "json", "csv"}


def table_file(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern for streaming a named table, be it one file or a folder of files.

    A file stream takes a folder or a pattern, but not the name of a single file.
    """
    return table_file(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, name))


def read_path(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> str:
    """Write a batch table. The default mode refuses to replace existing data.

    Rows of one partition value are gathered first, so that each gets few files.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def lacking(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key ``stored`` does not hold; ``rows`` may be a stream, and keys are never NULL."""
    return rows.join(stored.select(*keys), keys, "left_anti").select(*rows.columns)


def mark_rows(rows: DataFrame, chosen: DataFrame, keys: list[str], column: str, inside: object, outside: object) -> DataFrame:
    """Add ``column``: ``inside`` for rows whose key is among the unique keys of ``chosen``, else ``outside``."""
    marks = chosen.select(*keys, F.lit(True).alias("_chosen"))
    value = F.when(F.col("_chosen"), F.lit(inside)).otherwise(F.lit(outside)).alias(column)
    return rows.join(marks, keys, "left").select(*rows.columns, value)


def write_tables(
    tables: dict[str, tuple[DataFrame, list[str] | None]],
    paths: dict[str, str],
    fmt: str = DEFAULT_FORMAT,
    mode: str = "errorifexists",
) -> dict[str, str]:
    """Write independent tables as concurrent Spark jobs; returns their paths.

    ``tables`` maps a name to (DataFrame, partition columns). Small writes then overlap
    a large one instead of waiting behind it. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = [
            pool.submit(write_table, df, paths[name], fmt, mode, partition_by)
            for name, (df, partition_by) in tables.items()
        ]
        for future in futures:
            future.result()
    return {name: paths[name] for name in tables}


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = DEFAULT_FORMAT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table folder as a stream: existing files first, then each new commit.

    ``path`` may be a pattern (see ``table_pattern``). A folder written by a streaming
    file sink is read through the sink's commit log, so only committed files are seen.
    """
    reader = spark.readStream.format(fmt)
    if fmt in FILE_FORMATS:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
