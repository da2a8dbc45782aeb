"""Dashboard figures and silver-layer reports.

Every report is a grouped aggregate with partial (map-side) aggregation, so a hot key
such as one station carrying a large share of all readings is combined inside each task
before the shuffle. Windows run only over already-aggregated rows. Means are exact sums
divided by counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake.config import KNOWN_DISASTER_TYPES, KNOWN_REGIONS, KNOWN_STATIONS
from hazardlake.functions.lookups import disaster_risk, region_type, response_time_mins, station_type
from hazardlake.functions.parsing import parse_payload
from hazardlake.functions.severity import expected_level, night_flag
from hazardlake.functions.timeutil import MICROS_PER_HOUR, seconds_between, utc_date
from hazardlake.operators.windows import KEYED_BUCKET_MICROS, trailing_count


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _mean(value: Column) -> Column:
    """Exact sum over count, as DOUBLE; NULL over no values."""
    return (F.sum(value.cast("bigint")).cast("double") / F.count(value)).cast("double")


def _critical() -> Column:
    return _count_if(F.col("critical_flag") == 1)


def kpi_cards(fact: DataFrame) -> DataFrame:
    """Headline figures over all fact rows."""
    threat = F.col("threat_index_int").cast("double")
    return fact.agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(threat).alias("sum_threat"),
        _mean(F.col("threat_index_int")).alias("avg_threat"),
        F.max(threat).alias("max_threat"),
        F.sum(F.col("alert_level").cast("bigint")).alias("sum_alert_level"),
        _mean(F.col("alert_level")).alias("avg_alert_level"),
        F.max("alert_level").cast("int").alias("max_alert_level"),
        _critical().alias("critical_events"),
    )


def fact_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("fact_rows"))


def station_performance(fact: DataFrame) -> DataFrame:
    """Events, share of all events and mean response time per station type."""
    typed = fact.select(
        station_type(F.col("station_id")).alias("station_type"),
        response_time_mins(F.col("station_id")).alias("response_time_mins"),
    )
    grouped = typed.groupBy("station_type").agg(
        F.count(F.lit(1)).alias("events"), _mean(F.col("response_time_mins")).alias("avg_response_mins")
    )
    everything = Window.partitionBy()
    return grouped.select(
        "station_type",
        "events",
        (F.col("events") / F.sum("events").over(everything)).cast("double").alias("event_share"),
        "avg_response_mins",
    )


def region_severity(fact: DataFrame) -> DataFrame:
    """Treemap data: events, mean and peak threat, critical events per region and hazard."""
    return fact.groupBy("region", "disaster_type").agg(
        F.count(F.lit(1)).alias("events"),
        _mean(F.col("threat_index_int")).alias("avg_threat"),
        F.max(F.col("threat_index_int").cast("double")).alias("max_threat"),
        _critical().alias("critical_events"),
    )


def region_type_drilldown(fact: DataFrame, selection: Column | str | None = None) -> DataFrame:
    """Events and mean threat per region type and band, under an optional predicate."""
    rows = fact.where(selection) if selection is not None else fact
    return (
        rows.select(region_type(F.col("region")).alias("region_type"), "threat_band", "threat_index_int")
        .groupBy("region_type", "threat_band")
        .agg(F.count(F.lit(1)).alias("events"), _mean(F.col("threat_index_int")).alias("avg_threat"))
    )


def daily_region_trend(silver: DataFrame) -> DataFrame:
    return (
        silver.select(utc_date(F.col("event_ts")).alias("date"), "region", "critical_flag", "threat_index_int")
        .groupBy("date", "region")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _critical().alias("critical_events"),
            _mean(F.col("threat_index_int")).alias("avg_threat"),
        )
    )


def hourly_profile(silver: DataFrame) -> DataFrame:
    grouped = silver.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"),
        _critical().alias("critical_events"),
        _mean(F.col("threat_index_int")).alias("avg_threat"),
    )
    return grouped.withColumn("night_flag", night_flag(F.col("hour")))


def station_daily_load(silver: DataFrame) -> DataFrame:
    """Daily load per station and its share of the day's readings."""
    grouped = (
        silver.select("station_id", utc_date(F.col("event_ts")).alias("date"), "critical_flag")
        .groupBy("station_id", "date")
        .agg(F.count(F.lit(1)).alias("events"), _critical().alias("critical_events"))
    )
    day = Window.partitionBy("date")
    return grouped.withColumn("day_share", (F.col("events") / F.sum("events").over(day)).cast("double"))


def hazard_rank_by_region(silver: DataFrame) -> DataFrame:
    """Dense rank of hazards within a region by critical readings, most first."""
    grouped = silver.groupBy("region", "disaster_type").agg(_critical().alias("critical_events"))
    within = Window.partitionBy("region").orderBy(F.col("critical_events").desc())
    return grouped.withColumn("hazard_rank", F.dense_rank().over(within).cast("int"))


def rolling_critical_24h(silver: DataFrame, bucket_micros: int = KEYED_BUCKET_MICROS) -> DataFrame:
    """For each critical reading, critical readings of its station in the last 24 hours."""
    critical = silver.where(F.col("critical_flag") == 1).select("sensor_id", "event_ts", "station_id")
    counted = trailing_count(
        critical,
        key="station_id",
        ts="event_ts",
        span_micros=24 * MICROS_PER_HOUR,
        id_columns=["sensor_id", "event_ts"],
        bucket_micros=bucket_micros,
        result="critical_24h",
    )
    return counted.select("sensor_id", "event_ts", "station_id", "critical_24h")


def risk_station_matrix(silver: DataFrame) -> DataFrame:
    return (
        silver.select(
            disaster_risk(F.col("region")).alias("disaster_risk"),
            station_type(F.col("station_id")).alias("station_type"),
            "critical_flag",
        )
        .groupBy("disaster_risk", "station_type")
        .agg(F.count(F.lit(1)).alias("events"), _critical().alias("critical_events"))
    )


def night_critical_share(silver: DataFrame) -> DataFrame:
    night = F.col("night_flag") == 1
    critical = F.col("critical_flag") == 1
    grouped = (
        silver.select(region_type(F.col("region")).alias("region_type"), "night_flag", "critical_flag")
        .groupBy("region_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(night).alias("night_events"),
            _count_if(critical).alias("critical_events"),
            _count_if(night & critical).alias("night_critical_events"),
        )
    )
    share = F.when(F.col("night_events") > 0, F.col("night_critical_events") / F.col("night_events"))
    return grouped.withColumn("night_critical_share", share.cast("double"))


def daily_peaks(silver: DataFrame) -> DataFrame:
    """The highest threat of each region and UTC day."""
    dated = silver.select("region", utc_date(F.col("event_ts")).alias("date"), "threat_index_int")
    return dated.groupBy("region", "date").agg(F.max("threat_index_int").alias("max_threat"))


def region_daily_peak(silver: DataFrame, peaks: DataFrame | None = None) -> DataFrame:
    """Readings at the highest threat of their region and day, ties kept.

    The per-day peaks are a small aggregate joined back on (region, date, threat), so
    only tied readings survive the join and no region-day is gathered into one task. Pass
    ``daily_peaks`` as a written table: the planner then knows its size and need not shuffle
    the readings.
    """
    dated = silver.select("region", utc_date(F.col("event_ts")).alias("date"), "threat_index_int", "sensor_id", "event_ts")
    peaks = daily_peaks(silver) if peaks is None else peaks
    peaks = peaks.select(F.col("region").alias("_r"), F.col("date").alias("_d"), "max_threat")
    cond = (
        dated["region"].eqNullSafe(peaks["_r"])
        & (dated["date"] == peaks["_d"])
        & (dated["threat_index_int"] == peaks["max_threat"])
    )
    return dated.join(peaks, cond, "inner").select(
        "region", "date", F.col("max_threat").cast("int").alias("max_threat"), "sensor_id", "event_ts"
    )


def _unpivot(silver: DataFrame, columns: list[str], *extra: str) -> DataFrame:
    """One row per (input row, column): dimension name and its value."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in columns])
    ).alias("_pair")
    return silver.select(pairs, *extra).select("_pair.dimension", "_pair.value", *extra)


def dimension_first_seen(silver: DataFrame) -> DataFrame:
    return (
        _unpivot(silver, ["station_id", "region"], "event_ts")
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )


def unknown_dimension_keys(silver: DataFrame) -> DataFrame:
    known = {"station_id": KNOWN_STATIONS, "region": KNOWN_REGIONS, "disaster_type": KNOWN_DISASTER_TYPES}
    unknown = None
    for column, values in known.items():
        cond = (F.col("dimension") == column) & (F.col("value").isNull() | ~F.col("value").isin(values))
        unknown = cond if unknown is None else unknown | cond
    return (
        _unpivot(silver, list(known))
        .where(unknown)
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def alert_level_crosstab(silver: DataFrame) -> DataFrame:
    return silver.groupBy("alert_level", "threat_band").agg(F.count(F.lit(1)).alias("row_count"))


def alert_level_mismatch(silver: DataFrame) -> DataFrame:
    expected = expected_level(F.col("threat_index_int"))
    rows = silver.select("sensor_id", "event_ts", "station_id", "threat_index_int", "alert_level",
                         expected.alias("expected_level"))
    return rows.where(F.col("alert_level").isNull() | ~F.col("alert_level").eqNullSafe(F.col("expected_level")))


def sensor_id_reuse(silver: DataFrame) -> DataFrame:
    """Sensor ids held by more than one reading (kept because their times differ)."""
    return (
        silver.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count_distinct("station_id").alias("stations"),
        )
        .where(F.col("readings") > 1)
    )


def distinct_sensors_approx(silver: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensor ids per station; exact reading count."""
    return silver.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("sensor_id", relative_sd).alias("approx_sensors"),
    )


def threat_quantiles_approx(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of threat per region; rank error at most n / accuracy."""
    q = F.percentile_approx("threat_index_int", [0.5, 0.9, 0.99], accuracy)
    grouped = silver.groupBy("region").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return grouped.select(
        "region", "readings", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def lateness_quantiles_approx(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p95 and p99 of broker time minus event time, in seconds, per station."""
    delay = seconds_between(F.col("kafka_timestamp"), F.col("event_ts"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    grouped = silver.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return grouped.select(
        "station_id", "readings", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])]
    )


def aftershock_backfill(silver: DataFrame) -> DataFrame:
    """The drifted aftershock_probability field, recovered from raw JSON where it is a number."""
    schema = T.StructType([T.StructField("aftershock_probability", T.DoubleType())])
    field = parse_payload(F.col("raw_json"), schema)["aftershock_probability"]
    return (
        silver.select("sensor_id", "event_ts", field.alias("aftershock_probability"))
        .where(F.col("aftershock_probability").isNotNull())
    )


def critical_dispatch_list(silver: DataFrame) -> DataFrame:
    """Critical readings with their station's and region's attributes."""
    return silver.where(F.col("critical_flag") == 1).select(
        "sensor_id",
        "event_ts",
        "station_id",
        "region",
        "disaster_type",
        "threat_index_int",
        "threat_band",
        station_type(F.col("station_id")).alias("station_type"),
        response_time_mins(F.col("station_id")).alias("response_time_mins"),
        region_type(F.col("region")).alias("region_type"),
        disaster_risk(F.col("region")).alias("disaster_risk"),
    )
