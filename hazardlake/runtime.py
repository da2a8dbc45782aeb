"""Where jobs keep tables and checkpoints.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``
(or the folder set with ``SparkContext.setCheckpointDir``), so that written tables and
streaming checkpoints survive the loss of any executor. Each run takes a fresh folder,
so a run never removes or overwrites what another run wrote.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "hazardlake"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared root."""
    return posixpath.join(shared_root(spark), PACKAGE_FOLDER, job, uuid.uuid4().hex)


def table_path(base: str, name: str) -> str:
    return posixpath.join(base, name)


def checkpoint_path(base: str, name: str) -> str:
    return posixpath.join(base, "_checkpoints", name)


def tune_for_input(
    spark: SparkSession,
    input_bytes: int,
    target_partition_bytes: int = 256 * 1024 * 1024,
) -> dict[str, str]:
    """Size scans and shuffles for an input of ``input_bytes``; returns what was set.

    Scans split files into ``target_partition_bytes`` pieces; shuffles start with about
    one partition per target size of input, which adaptive execution then coalesces by
    measured size, and it splits skewed join partitions. Streaming state keeps the
    shuffle partition count of its checkpoint's first run, so call this before starting
    a new checkpoint. Only session-level SQL settings are changed.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
