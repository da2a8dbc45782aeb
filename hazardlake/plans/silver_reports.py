"""Reports over the silver table: each job reads ``<data_dir>/silver_readings.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.operators import incidents, reports
from hazardlake.operators.star import fact_rows
from hazardlake.runtime import new_run_folder, table_path
from hazardlake.sources.tables import read_path, read_table, write_table

SILVER = "silver_readings"


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SILVER)


def daily_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, critical events and mean threat per region (UTC date), to track how
    each region's hazard level moves over the silver history."""
    return reports.daily_region_trend(_silver(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per UTC hour of day with critical volume, mean threat and the night flag, to
    show night-time exposure."""
    return reports.hourly_profile(_silver(spark, data_dir))


def station_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's readings per UTC day, its critical readings and its share of that
    day's readings."""
    return reports.station_daily_load(_silver(spark, data_dir))


def hazard_rank_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of disaster types within each region by critical readings: which hazards
    drive critical alerts where."""
    return reports.hazard_rank_by_region(_silver(spark, data_dir))


def rolling_critical_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each critical reading, the critical readings of its station in the preceding 24
    hours (itself included), to spot alert storms."""
    return reports.rolling_critical_24h(_silver(spark, data_dir))


def risk_station_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and critical events per (region risk, station type) cell, combining both
    dimensions' attributes."""
    return reports.risk_station_matrix(_silver(spark, data_dir))


def night_critical_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region type: events, night events, critical events and the critical share of
    night events, since night alerts are harder to answer."""
    return reports.night_critical_share(_silver(spark, data_dir))


def region_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each region and UTC day, the readings at that day's highest threat, ties kept."""
    silver = _silver(spark, data_dir)
    peaks = write_table(reports.daily_peaks(silver), table_path(new_run_folder(spark, "region_daily_peak"), "peaks"))
    return reports.region_daily_peak(silver, read_path(spark, peaks))


def dimension_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station and region value with its reading count and first and last event time,
    to see when codes appear and fade."""
    return reports.dimension_first_seen(_silver(spark, data_dir))


def alert_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported alert level against threat band, NULL levels included, exposing readings
    whose level disagrees with the scale."""
    return reports.alert_level_crosstab(_silver(spark, data_dir))


def distinct_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact readings and an approximate (HyperLogLog, about 1% error) count of distinct
    sensor ids per station."""
    return reports.distinct_sensors_approx(_silver(spark, data_dir))


def threat_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of threat per region from a mergeable quantile
    sketch (rank error 0.01%)."""
    return reports.threat_quantiles_approx(_silver(spark, data_dir))


def lateness_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of broker time minus event time, in seconds, per
    station."""
    return reports.lateness_quantiles_approx(_silver(spark, data_dir))


def aftershock_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aftershock_probability field that newer firmware adds, recovered from the raw
    JSON of silver readings where it is a number."""
    return reports.aftershock_backfill(_silver(spark, data_dir))


def unknown_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, region and disaster-type values outside the known lists (case- and
    space-exact) with their reading counts; these get default attributes."""
    return reports.unknown_dimension_keys(_silver(spark, data_dir))


def alert_level_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver readings whose reported alert level is missing or differs from the level
    implied by the threat."""
    return reports.alert_level_mismatch(_silver(spark, data_dir))


def sensor_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids held by more than one silver reading (kept because their times differ),
    with counts, time span and stations."""
    return reports.sensor_id_reuse(_silver(spark, data_dir))


def critical_dispatch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every critical reading with its station's type and response time and its region's
    type and risk, for emergency follow-up."""
    return reports.critical_dispatch_list(_silver(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures over all fact rows: events, threat sum/mean/max,
    alert-level sum/mean/max and critical events."""
    return reports.kpi_cards(fact_rows(_silver(spark, data_dir)))


def fact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the fact table built from silver (one per silver row): the smoke check after
    a load."""
    return reports.fact_count(fact_rows(_silver(spark, data_dir)))


def station_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, share of all events and mean response time per station type, for the station
    performance visual."""
    return reports.station_performance(fact_rows(_silver(spark, data_dir)))


def region_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, mean and peak threat and critical events per (region, disaster type): the
    treemap's data."""
    return reports.region_severity(fact_rows(_silver(spark, data_dir)))


def region_type_drilldown(spark: SparkSession, data_dir: str, selection=None) -> DataFrame:
    """Events and mean threat per (region type, threat band), optionally under a user
    predicate on fact columns: the tooltip's data."""
    return reports.region_type_drilldown(fact_rows(_silver(spark, data_dir)), selection)


def disaster_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical readings grouped into incidents per region and disaster type, so that
    responders follow one incident instead of every alert."""
    return incidents.disaster_incidents(_silver(spark, data_dir))


def critical_surge_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a region has more critical readings than in any hour of the week before,
    as a warning of unusual activity."""
    return incidents.critical_surge_hours(_silver(spark, data_dir))


def response_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many emergency responses each station has had to run at the same time, and for how
    long, to plan its teams."""
    return incidents.response_capacity(_silver(spark, data_dir))


def hazard_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which disaster types tend to follow which in a region, so that the first can trigger a
    warning of the next."""
    return incidents.hazard_sequences(_silver(spark, data_dir))
