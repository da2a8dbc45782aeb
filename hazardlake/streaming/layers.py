"""The medallion layers as Structured Streaming queries chained through tables.

Each layer reads the previous table as a stream and appends to its own table with its
own checkpoint, so every layer can be stopped, restarted or run alone, and a restart
resumes from the saved offsets and state without losing or repeating rows.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hazardlake.config import BRONZE_COLUMNS, BRONZE_SCHEMA, DEDUP_KEYS, SILVER_SCHEMA, WATERMARK_DELAY
from hazardlake.operators.ingest import MESSAGE_KEY, decode_envelope, flatten_payload
from hazardlake.operators.layers import refine_stream
from hazardlake.operators.star import dim_region, dim_station, fact_rows
from hazardlake.sources.compaction import append_rows
from hazardlake.sources.tables import DEFAULT_FORMAT, lacking, stream_table, write_table

AVAILABLE_NOW = {"availableNow": True}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on executor disks instead of the JVM heap.

    Deduplication and dimension state grow with the keys seen; RocksDB spills them to
    disk and checkpoints only changes. Set it before a checkpoint's first run: a
    checkpoint keeps the provider it was started with.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def append_stream(
    df: DataFrame, path: str, checkpoint: str, name: str | None = None, trigger: dict = AVAILABLE_NOW, fmt: str = DEFAULT_FORMAT
) -> StreamingQuery:
    """Append a stream to a table folder. Spark allows one active query per name in a
    session, so queries are named only when the caller asks for it."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def bronze_stream(envelopes: DataFrame, dedupe_copies: bool = True) -> DataFrame:
    """Envelope stream of one topic to bronze rows.

    A live Kafka topic delivers each offset once; a replayed capture may hold copies of
    a message, which ``dedupe_copies`` removes, however far apart they arrive: the state
    remembers every (topic, partition, offset) of the capture, so keep it in RocksDB
    (``use_rocksdb_state``) for large ones.
    """
    if dedupe_copies:
        envelopes = envelopes.dropDuplicates(MESSAGE_KEY)
    return flatten_payload(decode_envelope(envelopes)).select(*BRONZE_COLUMNS)


def start_bronze(
    envelopes: DataFrame,
    bronze_path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    fmt: str = DEFAULT_FORMAT,
    dedupe_copies: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append every message of the topic stream to the bronze table."""
    return append_stream(bronze_stream(envelopes, dedupe_copies), bronze_path, checkpoint, name, trigger, fmt)


def start_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    fmt: str = DEFAULT_FORMAT,
    delay: str = WATERMARK_DELAY,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
    clock: Column | None = None,
    stored: DataFrame | None = None,
) -> StreamingQuery:
    """Validate, watermark, deduplicate and enrich the bronze stream into silver.

    ``clock`` is what the future check compares with: the broker time by default, or
    for example ``F.current_timestamp()`` for processing time. ``stored`` holds readings that
    a batch load has put into silver, which the stream leaves out.
    """
    bronze = stream_table(spark, bronze_path, BRONZE_SCHEMA, fmt, max_files_per_trigger)
    silver = refine_stream(bronze, clock=clock, delay=delay)
    if stored is not None:
        silver = lacking(silver, stored, DEDUP_KEYS)
    return append_stream(silver, silver_path, checkpoint, name, trigger, fmt)


DIMENSIONS = {
    "dim_region": ("region", dim_region, T.StructType(
        [T.StructField(c, T.StringType()) for c in ("region", "region_type", "disaster_risk")]
    )),
    "dim_station": ("station_id", dim_station, T.StructType([
        T.StructField("station_id", T.StringType()),
        T.StructField("station_type", T.StringType()),
        T.StructField("response_time_mins", T.IntegerType()),
    ])),
}


def read_dimension(spark: SparkSession, path: str, schema: T.StructType, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """A dimension table, created empty first if it does not exist yet."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException:
        spark.createDataFrame([], schema).write.format(fmt).mode("append").save(path)
        return spark.read.format(fmt).schema(schema).load(path)


def insert_new_keys(batch: DataFrame, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Insert-only merge of one micro-batch into a dimension table.

    The batch's distinct keys (partial aggregation absorbs a hot key inside each task)
    are anti-joined with the keys the table already holds, NULL matching NULL, and the
    new ones are appended with their attributes. No streaming state is kept: the table
    is the memory, so a replayed micro-batch appends nothing and each key is inserted
    once ever.
    """
    key, build, schema = DIMENSIONS[name]
    held = read_dimension(batch.sparkSession, path, schema, fmt).select(F.col(key).alias("_held"))
    fresh = batch.select(key).distinct().join(held, F.col(key).eqNullSafe(F.col("_held")), "left_anti")
    rows = build(fresh).select(*schema.fieldNames()).persist()
    if not rows.isEmpty():  # most batches bring no new key and shall leave no file
        rows.write.format(fmt).mode("append").save(path)
    rows.unpersist()


def start_dimension(
    silver: DataFrame,
    name: str,
    path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    fmt: str = DEFAULT_FORMAT,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep a dimension table up to date from a silver stream, one merge per micro-batch."""
    key = DIMENSIONS[name][0]
    writer = (
        silver.select(key)
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(lambda batch, epoch: insert_new_keys(batch, name, path, fmt))
    )
    return (writer.queryName(query_name) if query_name else writer).start()


def start_fact(
    silver: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    fmt: str = DEFAULT_FORMAT,
    partition_by: list[str] | None = None,
    query_name: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Append one fact row per row of a silver stream, as few files per date and micro-batch.

    With ``table``, rows are appended through that catalog table instead of the folder at
    ``path``, as they must be once its dates have been compacted.

    The table is a plain folder, which batch jobs may append to and dashboards may list. A
    query that stopped during a micro-batch gets that batch again, first of all, when it is
    restarted; so the first batch of a run leaves out the rows that its dates already hold.
    """
    first = [True]

    def append(batch: DataFrame, epoch: int) -> None:
        rows = fact_rows(batch)
        if first:
            rows = _not_yet_stored(rows, path, fmt, table)
        if table:
            append_rows(rows, table)
        else:
            write_table(rows, path, fmt, "append", partition_by)
        first.clear()

    writer = silver.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(append)
    return (writer.queryName(query_name) if query_name else writer).start()


def _not_yet_stored(facts: DataFrame, path: str, fmt: str, table: str | None) -> DataFrame:
    """Fact rows whose key is not stored yet; only their dates are read."""
    spark = facts.sparkSession
    try:
        stored = spark.table(table) if table else spark.read.format(fmt).load(path)
    except AnalysisException:  # nothing written yet
        return facts
    dates = [r["date"] for r in facts.select("date").distinct().collect()]
    return lacking(facts, stored.where(F.col("date").isin(dates)), DEDUP_KEYS)


def start_gold(
    spark: SparkSession,
    silver_path: str,
    paths: dict[str, str],
    checkpoints: dict[str, str],
    trigger: dict = AVAILABLE_NOW,
    fmt: str = DEFAULT_FORMAT,
    partition_fact: bool = True,
    name_prefix: str | None = None,
    max_files_per_trigger: int | None = None,
    fact_table: str | None = None,
) -> list[StreamingQuery]:
    """Start the three gold queries on the silver stream; each has its own checkpoint.

    The fact query appends one row per silver row. The dimension queries insert each key
    value, NULL included, the first time it appears and never again. With
    ``name_prefix`` the queries are named ``<prefix><table>``. ``fact_table`` names the
    catalog table that facts go through, if it is compacted.
    """
    silver = stream_table(spark, silver_path, SILVER_SCHEMA, fmt, max_files_per_trigger)
    parts = ["date"] if partition_fact else None
    fact = "fact_disaster"
    queries = [start_fact(silver, paths[fact], checkpoints[fact], trigger, fmt, parts, _named(name_prefix, fact), fact_table)]
    for name in DIMENSIONS:
        queries.append(
            start_dimension(silver, name, paths[name], checkpoints[name], trigger, fmt, _named(name_prefix, name))
        )
    return queries


def _named(prefix: str | None, table: str) -> str | None:
    return f"{prefix}{table}" if prefix else None


def run_together(queries: list[StreamingQuery], poll_seconds: float = 0.5, timeout_seconds: float | None = None) -> None:
    """Wait for a set of queries; if one fails, stop the others and raise its error.

    Only the given handles are watched, so other queries of a shared session are left
    alone. Returns when every query has ended (as ``availableNow`` queries do).
    """
    started = time.monotonic()
    try:
        while True:
            for q in queries:
                error = q.exception()
                if error is not None:
                    raise error
            active = [q for q in queries if q.isActive]
            if not active:
                return
            if timeout_seconds is not None and time.monotonic() - started > timeout_seconds:
                raise TimeoutError(f"streaming queries still running after {timeout_seconds}s")
            # Returns as soon as that query ends; a failure elsewhere is seen within a poll.
            active[0].awaitTermination(poll_seconds)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def run_to_end(query: StreamingQuery) -> None:
    """Wait for one query to end and raise its error, if any."""
    run_together([query])


def wait_for_first_batch(query: StreamingQuery, timeout_seconds: float = 600, poll_seconds: float = 0.2) -> None:
    """Block until a query has completed a micro-batch (its sink folder then exists)."""
    started = time.monotonic()
    while not query.recentProgress and query.isActive:
        if query.exception() is not None:
            raise query.exception()
        if time.monotonic() - started > timeout_seconds:
            raise TimeoutError(f"query {query.name} produced no batch in {timeout_seconds}s")
        time.sleep(poll_seconds)
    if query.exception() is not None:
        raise query.exception()


def start_medallion(
    spark: SparkSession,
    envelopes: DataFrame,
    bronze_path: str,
    silver_path: str,
    gold: dict[str, str],
    checkpoints: dict[str, str],
    trigger: dict,
    fmt: str = DEFAULT_FORMAT,
    dedupe_copies: bool = True,
) -> list[StreamingQuery]:
    """Start every layer as a continuously running query, upstream first.

    A table stream needs its folder, so each layer starts once the layer above has
    committed its first micro-batch. ``checkpoints`` names one folder per query: bronze,
    silver and the three gold tables. Watch the returned queries with ``run_together``.
    """
    queries = [start_bronze(envelopes, bronze_path, checkpoints["bronze"], trigger, fmt, dedupe_copies)]
    try:
        wait_for_first_batch(queries[-1])
        queries.append(start_silver(spark, bronze_path, silver_path, checkpoints["silver"], trigger, fmt))
        wait_for_first_batch(queries[-1])
        queries.extend(start_gold(spark, silver_path, gold, checkpoints, trigger, fmt))
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
    return queries


def late_rows_dropped(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress.

    For the silver query these are valid readings at or behind the watermark; they are
    not written anywhere, so this count is how operators see them.
    """
    dropped = 0
    for progress in query.recentProgress:
        for operator in _field(progress, "stateOperators") or []:
            dropped += int(_field(operator, "numRowsDroppedByWatermark") or 0)
    return dropped


def _field(progress, name: str):
    """A field of a progress report, whether it arrives as a dict or as an object."""
    return progress.get(name) if isinstance(progress, dict) else getattr(progress, name, None)
