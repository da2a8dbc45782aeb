"""hazardlake: a Spark-native lake for hazard-sensor readings.

Dirty JSON messages land in an auditable bronze table, are validated and deduplicated
under an event-time watermark into silver, gain severity and time-of-day features, and
feed a star schema with BI views and dashboard aggregates. The same DataFrame operators
serve batch jobs and Structured Streaming queries.

Packages: ``functions`` (Column expressions), ``operators`` (DataFrame steps),
``sources`` (topic, tables, catalog), ``streaming`` (queries and live sinks) and
``plans`` (the named jobs, each taking a session and a data folder).
"""

__version__ = "0.1.0"
