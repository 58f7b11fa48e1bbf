"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("places", "gazetteer", "forecast_payloads", "daily_readings", "archive_days", "landed_files")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; filters and projections push down into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
