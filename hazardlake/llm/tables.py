"""Written intermediate tables, in a fresh folder under the cluster's shared folder."""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hazardlake.runtime import new_run_folder


class Workspace:
    """Writes a job's intermediate tables and reads them back.

    A written table ends the lineage: a lost executor costs a re-read, not a
    recomputation, and several consumers share one computation.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_folder(spark, job)

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))


def shuffle_width(spark: SparkSession) -> int:
    """The session's shuffle partition count, which is how a cluster is sized for its input."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver did.

    That covers a local session and clusters with a shared install; elsewhere, submit the
    package with ``--py-files``.
    """
    place = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if place not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [place, known]))
