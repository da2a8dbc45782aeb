"""Jobs over the bronze table: annotation, quarantine, audits and the batch silver build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.operators import audits
from hazardlake.operators.layers import refine
from hazardlake.operators.quality import ANNOTATED_COLUMNS, annotate
from hazardlake.runtime import new_run_folder, table_path
from hazardlake.sources.tables import read_path, read_table, write_table

BRONZE = "bronze_readings"


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BRONZE)


def validation_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row with its five annotations; nothing filtered."""
    return annotate(_bronze(spark, data_dir)).select(*ANNOTATED_COLUMNS)


def dq_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per combination of quality flag and the two validity flags, repeats
    counted."""
    return audits.dq_outcome_summary(annotate(_bronze(spark, data_dir)))


def threat_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct threat texts that fail the 0..100 rule, with their lenient integer value and
    row count."""
    return audits.threat_text_audit(_bronze(spark, data_dir))


def unparsable_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL event time texts that are not ISO-8601 instants, with their row
    counts."""
    return audits.unparsable_event_times(_bronze(spark, data_dir))


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON keys beyond the seven expected ones, with the rows holding each and
    when it first appeared."""
    return audits.schema_drift_keys(_bronze(spark, data_dir))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readable event times, rows later than the 15-minute watermark delay,
    rows beyond the 10-minute future tolerance, and the largest lateness."""
    return audits.arrival_lateness_profile(_bronze(spark, data_dir))


def watermark_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bronze rows that a 15-minute event-time watermark would drop if rows were
    processed in broker-time order, with that watermark."""
    return audits.watermark_late_rows(_bronze(spark, data_dir))


def station_reject_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: bronze rows, rejected rows and the failed test behind them."""
    return audits.station_reject_profile(annotate(_bronze(spark, data_dir)))


def sensor_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC broker day: mean and largest sensor clock skew against broker
    time and rows beyond the future tolerance."""
    return audits.sensor_clock_drift(_bronze(spark, data_dir))


def quarantine_replay(spark: SparkSession, data_dir: str, proposed_tolerance_minutes: int = 15) -> DataFrame:
    """Rejected bronze rows that a 15-minute (or other proposed) future tolerance would
    accept, with how far ahead of broker time each is: a rule change judged before it
    touches silver."""
    return audits.quarantine_replay(_bronze(spark, data_dir), proposed_tolerance_minutes)


def missed_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergencies that validation hides: rejected readings whose threat or alert level still
    reports a severe or catastrophic event."""
    return audits.missed_critical_alerts(_bronze(spark, data_dir))


def reject_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the rejected, annotated bronze rows to a quarantine table and read it back."""
    out = out or table_path(new_run_folder(spark, "reject_quarantine"), "quarantine")
    write_table(audits.reject_quarantine(annotate(_bronze(spark, data_dir))).select(*ANNOTATED_COLUMNS), out)
    return read_path(spark, out)


def silver_refine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate, deduplicate and enrich bronze in batch; write silver and read it back."""
    out = out or table_path(new_run_folder(spark, "silver_refine"), "silver")
    write_table(refine(_bronze(spark, data_dir)), out)
    return read_path(spark, out)
