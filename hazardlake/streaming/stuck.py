"""Valid bronze readings that do not reach silver in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazardlake.config import DEDUP_KEYS, WATERMARK_DELAY
from hazardlake.operators.quality import annotate, filter_clean
from hazardlake.sources.tables import DEFAULT_FORMAT, read_path
from hazardlake.streaming.layers import AVAILABLE_NOW, append_stream

WAIT_MINUTES = 30
_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def overdue_readings(
    bronze: DataFrame, silver: DataFrame, wait_minutes: int = WAIT_MINUTES, delay: str = WATERMARK_DELAY, memory_minutes: int = 1440
) -> DataFrame:
    """Valid readings of the bronze stream that the silver stream lacks ``wait_minutes`` after they were sent.

    ``silver`` has the reading's key and ``stored_at``, the time at which silver took it. An outer
    join in time keeps a reading until its wait is over, and a silver key for ``memory_minutes``,
    so that a reading that is sent again within that time is not taken for a missing one.
    """
    sent = filter_clean(annotate(bronze)).select(*DEDUP_KEYS, F.col("kafka_timestamp").alias("sent_at"))
    sent = sent.withWatermark("sent_at", delay).dropDuplicates([*DEDUP_KEYS, "sent_at"])
    stored = silver.select(*[F.col(k).alias(f"stored_{k}") for k in DEDUP_KEYS], "stored_at").withWatermark("stored_at", delay)
    same = [F.col(k) == F.col(f"stored_{k}") for k in DEDUP_KEYS]
    wait, memory = (F.expr(f"INTERVAL '{m}' MINUTE") for m in (wait_minutes, memory_minutes))
    in_time = (F.col("stored_at") <= F.col("sent_at") + wait) & (F.col("stored_at") >= F.col("sent_at") - memory)
    missing = sent.join(stored, [*same, in_time], "left_outer").where("stored_at IS NULL")
    return missing.select(*DEDUP_KEYS, "sent_at", (F.col("sent_at") + wait).alias("overdue_at"))


def start_overdue_feed(
    overdue: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, fmt: str = DEFAULT_FORMAT
) -> StreamingQuery:
    """Append overdue readings to a feed while both layers are running.

    The faster of the two streams sets the clock. By Spark's default the slower one does, and
    then nothing would be reported for as long as silver stands still.
    """
    spark = overdue.sparkSession
    before = spark.conf.get(_POLICY)
    spark.conf.set(_POLICY, "max")  # a query keeps the settings that it was started with
    try:
        return append_stream(overdue, path, checkpoint, None, trigger, fmt)
    finally:
        spark.conf.set(_POLICY, before)


def read_overdue(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Each overdue reading once, as first sent, though it may have been sent again at other times."""
    first = read_path(spark, path, fmt).groupBy(*DEDUP_KEYS).agg(F.min(F.struct("sent_at", "overdue_at")).alias("first"))
    return first.select(*DEDUP_KEYS, "first.*")
