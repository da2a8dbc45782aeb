"""Critical readings over time: incidents, unusual hours and responses that overlap.

A region or station can hold a large share of all readings, so none of these windows runs
over a whole one. Rows first collapse to distinct instants; windows then run inside one time
bucket of a key, and what a bucket needs from earlier ones comes from a table with one row
per key and bucket, which grows with the time span and not with the readings.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.lookups import response_time_mins
from hazardlake.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div

GAP_MINUTES = 60
WEEK_HOURS = 168
SEQUENCE_HOURS = 6
BUCKET_MICROS = 10 * MICROS_PER_MINUTE


def _critical(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("critical_flag") == 1)


def _join_null_safe(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which NULL keys match each other; the keys appear once."""
    named = other.select(*[F.col(k).alias(f"_{k}") if k in keys else F.col(k) for k in other.columns])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(named, same).drop(*[f"_{k}" for k in keys])


def incident_starts(instants: DataFrame, keys: list[str], gap_micros: int, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Add to each distinct instant ``t`` of a key the start of its incident, as ``started``.

    An instant belongs to the incident of the one before it if it comes at most
    ``gap_micros`` later.
    """
    placed = instants.withColumn("bucket", floor_div(F.col("t"), bucket_micros))
    inside = Window.partitionBy(*keys, "bucket").orderBy("t")
    # Starts after a bucket's first instant can be told within the bucket.
    starts = F.when(F.col("t") - F.lag("t").over(inside) > gap_micros, F.col("t"))
    placed = placed.withColumn("start", starts).withColumn("local", F.max("start").over(inside))

    buckets = placed.groupBy(*keys, "bucket").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.max("start").alias("start"))
    in_order = Window.partitionBy(*keys).orderBy("bucket")
    before = F.lag("last").over(in_order)
    opens = F.when(before.isNull() | (F.col("first") - before > gap_micros), F.col("first"))
    buckets = buckets.withColumn("opens", opens).withColumn("newest", F.coalesce("start", "opens"))
    # Starts only grow, so the largest one so far is the latest.
    earlier = F.max("newest").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    entry = buckets.select(*keys, "bucket", F.coalesce("opens", earlier).alias("entry"))
    joined = _join_null_safe(placed, entry, [*keys, "bucket"])
    return joined.select(*instants.columns, F.coalesce("local", "entry").alias("started"))


def disaster_incidents(silver: DataFrame, gap_minutes: int = GAP_MINUTES, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Critical readings of a region and disaster type, grouped where at most ``gap_minutes`` lie between them."""
    keys = ["region", "disaster_type"]
    rows = _critical(silver).select(*keys, "station_id", F.unix_micros("event_ts").alias("t"), "threat_index_int")
    reports = rows.groupBy(*keys, "station_id", "t").agg(F.count(F.lit(1)).alias("readings"), F.max("threat_index_int").alias("threat"))
    starts = incident_starts(reports.select(*keys, "t").distinct(), keys, gap_minutes * MICROS_PER_MINUTE, bucket_micros)
    # The highest threat, and of equal ones the earliest.
    peak = F.max(F.struct("threat", (-F.col("t")).alias("before")))
    incidents = _join_null_safe(reports, starts, [*keys, "t"]).groupBy(*keys, "started").agg(
        F.max("t").alias("ended"),
        F.sum("readings").alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        peak.alias("peak"),
        F.min(response_time_mins(F.col("station_id"))).alias("fastest_response_mins"),
    )
    return incidents.select(
        *keys,
        F.timestamp_micros("started").alias("started_at"),
        F.timestamp_micros("ended").alias("ended_at"),
        "readings",
        "stations",
        F.col("peak.threat").alias("max_threat"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        "fastest_response_mins",
    )


def critical_surge_hours(silver: DataFrame, history_hours: int = WEEK_HOURS) -> DataFrame:
    """Hours in which a region has more critical readings than in each of the ``history_hours`` before.

    An hour without critical readings is never above the others, so only hours that have some
    are looked at; the missing ones count as 0 in the peak and the mean. A window holds one
    row per hour of a region.
    """
    hour = floor_div(F.unix_micros("event_ts"), MICROS_PER_HOUR)
    first = silver.agg(F.min(hour)).first()[0]
    hourly = _critical(silver).groupBy("region", hour.alias("hour")).agg(F.count(F.lit(1)).alias("critical_events"))
    before = Window.partitionBy("region").orderBy("hour").rangeBetween(-history_hours, -1)
    compared = hourly.select(
        "region",
        "hour",
        "critical_events",
        F.coalesce(F.max("critical_events").over(before), F.lit(0)).alias("previous_peak"),
        (F.coalesce(F.sum("critical_events").over(before), F.lit(0)) / F.lit(float(history_hours))).alias("usual_level"),
    )
    surges = compared.where((F.col("hour") >= F.lit(first) + history_hours) & (F.col("critical_events") > F.col("previous_peak")))
    start = F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start")
    return surges.select("region", start, "critical_events", "previous_peak", "usual_level")


def _changes(responses: DataFrame) -> DataFrame:
    """How many responses start and how many more run from each instant of a station on."""
    end = F.col("t") + response_time_mins(F.col("station_id")).cast("bigint") * MICROS_PER_MINUTE

    def change(at: Column, starts: int, step: int) -> Column:
        return F.struct(at.alias("t"), F.lit(starts).alias("starts"), F.lit(step).alias("step"))

    changes = responses.select("station_id", F.explode(F.array(change(F.col("t"), 1, 1), change(end, 0, -1))).alias("c"))
    return changes.groupBy("station_id", F.col("c.t").alias("t")).agg(F.sum("c.starts").alias("starts"), F.sum("c.step").alias("step"))


def response_capacity(silver: DataFrame, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Emergency responses that each station had to run at the same time.

    A critical reading starts a response, which lasts for the station's response time. The
    number running is the sum of all changes so far; a response that ends at the instant
    another starts does not overlap it.
    """
    changes = _changes(_critical(silver).select("station_id", F.unix_micros("event_ts").alias("t")))
    changes = changes.withColumn("bucket", floor_div(F.col("t"), bucket_micros))
    inside = Window.partitionBy("station_id", "bucket").orderBy("t")
    local = changes.withColumn("running", F.sum("step").over(inside)).withColumn("next", F.lead("t").over(inside))

    in_order = Window.partitionBy("station_id").orderBy("bucket")
    totals = changes.groupBy("station_id", "bucket").agg(F.sum("step").alias("total"), F.min("t").alias("first"))
    carried = totals.select(
        "station_id",
        "bucket",
        F.coalesce(F.sum("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.lead("first").over(in_order).alias("after"),
    )
    running = _join_null_safe(local, carried, ["station_id", "bucket"]).withColumn("running", F.col("running") + F.col("carried"))
    lasts = F.when(F.col("running") > 0, F.coalesce("next", "after") - F.col("t")).otherwise(0)
    figures = running.groupBy("station_id").agg(
        F.sum("starts").alias("responses"),
        F.max(F.struct("running", (-F.col("t")).alias("before"))).alias("peak"),
        F.sum(lasts).alias("busy"),
    )
    return figures.select(
        "station_id",
        "responses",
        F.col("peak.running").alias("peak_responses"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        (F.col("busy") / F.lit(float(MICROS_PER_HOUR))).alias("busy_hours"),
    )


def hazard_sequences(silver: DataFrame, within_hours: int = SEQUENCE_HOURS, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """How often critical readings of one disaster type follow those of another in a region.

    The readings of a type in a span of time are the difference of two running counts. Each
    instant asks for the counts of the region's other types just before itself and before
    the span, so that no pair of readings is ever formed.
    """
    known = _critical(silver).where(F.col("region").isNotNull() & F.col("disaster_type").isNotNull())
    instants = known.groupBy("region", F.col("disaster_type").alias("next_type"), F.unix_micros("event_ts").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    types = instants.groupBy("region").agg(F.collect_set("next_type").alias("types"))

    span = within_hours * MICROS_PER_HOUR
    points = instants.selectExpr("region", "next_type", f"inline(array(struct(t, n, n as asks), struct(t - {span} as t, 0L as n, -n as asks)))")
    # Points are shuffled once, by bucket, and meet their region's types only there. The number
    # of partitions is given, since Spark would merge them by their size before that.
    width = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = points.withColumn("bucket", floor_div(F.col("t"), bucket_micros)).repartition(width, "region", "bucket")

    series = ["region", "first_type"]
    own = F.when(F.col("first_type") == F.col("next_type"), F.col("n")).otherwise(0)
    totals = points.join(types, "region").withColumn("first_type", F.explode("types")).groupBy(*series, "bucket").agg(F.sum(own).alias("total"))
    earlier = Window.partitionBy(*series).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*series, "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))

    before = Window.partitionBy(*series, "bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    # A hash join keeps the points where they are and needs no sort; a bucket has a row for each type.
    counted = points.join(carried.hint("shuffle_hash"), ["region", "bucket"]).withColumn("local", F.coalesce(F.sum(own).over(before), F.lit(0)))
    asked = counted.where("first_type != next_type")
    follows = asked.groupBy(*series, "next_type").agg(F.sum(F.col("asks") * (F.col("local") + F.col("carried"))).alias("n"))
    # What follows the one leads the other.
    sides = "struct(first_type, next_type, n as follow_ups, 0L as lead_ups), struct(next_type as first_type, first_type as next_type, 0L as follow_ups, n as lead_ups)"
    both = follows.selectExpr("region", f"inline(array({sides}))").groupBy(*series, "next_type")
    both = both.agg(F.sum("follow_ups").alias("follow_ups"), F.sum("lead_ups").alias("lead_ups"))
    total = F.col("follow_ups") + F.col("lead_ups")
    return both.select("*", F.when(total > 0, F.col("follow_ups") / total).alias("follow_share"))
