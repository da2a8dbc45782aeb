"""Serving layer: gold tables in a catalog database and the typed BI views over them.

Every statement can run again: the database and tables are created only when absent,
views are replaced, and a table already registered at another location is re-pointed
(dropping an external table keeps its files). Because the files behind a table can grow
underneath it, ``refresh`` reloads file listings and discovers new date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlake.sources.tables import DEFAULT_FORMAT, FILE_FORMATS

DATABASE = "disaster"

# Views for dashboards: plain names for times, and the threat as a DOUBLE that tools average.
BI_FACT_VIEW = """
CREATE OR REPLACE VIEW {db}.bi_fact_disaster AS
SELECT sensor_id, station_id, region, DOUBLE(threat_index_int) AS threat_index, alert_level, disaster_type,
       threat_band, critical_flag, night_flag, event_ts AS event_time, date AS event_date, hour AS event_hour
FROM {db}.fact_disaster
"""
BI_DIM_REGION_VIEW = "CREATE OR REPLACE VIEW {db}.bi_dim_region AS SELECT region, region_type, disaster_risk FROM {db}.dim_region"
BI_DIM_STATION_VIEW = """
CREATE OR REPLACE VIEW {db}.bi_dim_station AS
SELECT station_id, station_type, response_time_mins FROM {db}.dim_station
"""

# Gold table name -> partition columns.
GOLD_TABLES = {"fact_disaster": ["date"], "dim_region": [], "dim_station": []}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str = DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def _location(spark: SparkSession, qualified: str) -> str | None:
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    database: str = DATABASE,
    fmt: str = DEFAULT_FORMAT,
) -> str:
    """Register an external table over written data, or re-point it to ``path``.

    Columns and date partitions are discovered from the files.
    """
    qualified = f"{_quote(database)}.{_quote(name)}"
    current = _location(spark, qualified)
    if current is not None and current.rstrip("/").removeprefix("file:") != path.rstrip("/").removeprefix("file:"):
        spark.sql(f"DROP TABLE {qualified}")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING {fmt} LOCATION '{location}'")
    return qualified


def refresh(
    spark: SparkSession, database: str = DATABASE, tables: dict[str, list[str]] = GOLD_TABLES, fmt: str = DEFAULT_FORMAT
) -> None:
    """Make rows appended under registered tables visible, including new partitions."""
    for name, partition_by in tables.items():
        qualified = f"{_quote(database)}.{_quote(name)}"
        if partition_by and fmt in FILE_FORMATS:
            spark.catalog.recoverPartitions(qualified)
        spark.catalog.refreshTable(qualified)


def create_views(spark: SparkSession, database: str = DATABASE) -> None:
    for statement in (BI_FACT_VIEW, BI_DIM_REGION_VIEW, BI_DIM_STATION_VIEW):
        spark.sql(statement.format(db=_quote(database)))


def serve_gold(
    spark: SparkSession,
    paths: dict[str, str],
    database: str = DATABASE,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Register the three gold tables at ``paths`` and (re)create the BI views.

    Returns the fact view.
    """
    create_database(spark, database)
    for name in GOLD_TABLES:
        register_table(spark, name, paths[name], database, fmt)
    refresh(spark, database, fmt=fmt)
    create_views(spark, database)
    return spark.table(f"{_quote(database)}.bi_fact_disaster")


def scan_dim_region(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Every row of the region dimension, through its BI view."""
    return spark.table(f"{_quote(database)}.bi_dim_region")


def scan_dim_station(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Every row of the station dimension, through its BI view."""
    return spark.table(f"{_quote(database)}.bi_dim_station")


def fact_row_count(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """The smoke check after a load: rows of the registered fact table."""
    return spark.table(f"{_quote(database)}.fact_disaster").selectExpr("count(*) AS fact_rows")
