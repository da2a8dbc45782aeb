"""Gold and serving: star tables, catalog idempotency and refresh, insert-only loads,
date pruning, approximate figures within their bounds, and plan shape."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from hazardlake.operators import reports
from hazardlake.operators.star import fact_rows
from hazardlake.plans import capture, silver_reports
from hazardlake.runtime import tune_for_input
from hazardlake.sources.catalog import refresh


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def base(scratch):
    return str(scratch / f"gold-{uuid.uuid4().hex}")


def test_backfill_rerun_leaves_same_tables(spark, sf001, base):
    first = Counter(map(tuple, capture.medallion_backfill(spark, sf001, base).collect()))
    again = Counter(map(tuple, capture.medallion_backfill(spark, sf001, base, mode="overwrite").collect()))
    assert first == again
    silver = spark.read.parquet(f"{base}/silver")
    assert sum(first.values()) == silver.count()


SILVER_REPORTS = [
    reports.daily_region_trend, reports.hourly_profile, reports.station_daily_load, reports.hazard_rank_by_region,
    reports.rolling_critical_24h, reports.risk_station_matrix, reports.night_critical_share,
    reports.region_daily_peak, reports.dimension_first_seen, reports.unknown_dimension_keys,
    reports.alert_level_crosstab, reports.alert_level_mismatch, reports.sensor_id_reuse,
    reports.aftershock_backfill, reports.critical_dispatch_list, reports.distinct_sensors_approx,
]
FACT_REPORTS = [reports.kpi_cards, reports.fact_count, reports.station_performance, reports.region_severity,
                reports.region_type_drilldown]


@pytest.mark.parametrize("report", SILVER_REPORTS + FACT_REPORTS, ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, odd, report):
    silver = spark.read.parquet(f"{odd}/silver_readings.parquet")

    def run(df):
        return Counter(map(tuple, report(fact_rows(df) if report in FACT_REPORTS else df).collect()))

    assert run(silver) == run(silver.repartition(7, "event_ts")) == run(silver.repartition(3, "station_id"))


def test_distinct_estimate_within_five_percent(spark, sf1):
    approx = {r["station_id"]: r["approx_sensors"] for r in silver_reports.distinct_sensors_approx(spark, sf1).collect()}
    silver = spark.read.parquet(f"{sf1}/silver_readings.parquet")
    exact = {r[0]: r[1] for r in silver.groupBy("station_id").agg(F.count_distinct("sensor_id")).collect()}
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("job,column,group,qs", [
    (silver_reports.threat_quantiles_approx, "threat_index_int", "region", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    (silver_reports.lateness_quantiles_approx, None, "station_id", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
])
def test_quantiles_within_rank_bound(spark, sf1, job, column, group, qs):
    silver = spark.read.parquet(f"{sf1}/silver_readings.parquet")
    value = F.col(column) if column else (F.unix_micros("kafka_timestamp") - F.unix_micros("event_ts")) / 1e6
    groups: dict = {}
    for r in silver.select(F.col(group).alias("g"), value.alias("v")).collect():
        groups.setdefault(r["g"], []).append(r["v"])
    for row in job(spark, sf1).collect():
        values = sorted(groups[row[group]])
        n = len(values)
        assert row["readings"] == n
        slack = max(1, math.floor(0.01 * n))
        for name, q in qs.items():
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks, (name, row[name])
            assert min(abs(rank - target) for rank in ranks) <= slack, (row[group], name)


def test_reports_stay_on_the_jvm_and_prune_columns(spark, sf01):
    silver = spark.read.parquet(f"{sf01}/silver_readings.parquet")
    for df in (reports.kpi_cards(fact_rows(silver)), reports.region_daily_peak(silver), reports.rolling_critical_24h(silver)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(reports.kpi_cards(fact_rows(silver)))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "raw_json" not in read_schema and "threat_index_int" in read_schema
    critical = reports.critical_dispatch_list(silver)
    assert "PushedFilters: [IsNotNull(critical_flag), EqualTo(critical_flag,1)]" in _plan(critical)


def test_tuning_sizes_partitions_from_input(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
                                             "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    try:
        small = tune_for_input(spark, 10 * 1024**3)
        assert small["spark.sql.shuffle.partitions"] == "200"
        large = tune_for_input(spark, 100 * 1024**4)
        assert large["spark.sql.shuffle.partitions"] == "409600"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
