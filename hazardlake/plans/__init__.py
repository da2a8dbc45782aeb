"""Named jobs. Each takes a SparkSession and a data folder holding the lake's tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame."""
