"""Streaming upkeep of a table with the latest version of each (city, timestamp) reading.

The target table is kept in one folder per month of the timestamp.  Every micro-batch merges its
rows into the months that they touch (latest ``extracted_at`` wins, whole row), writes those
months anew and then publishes them together with the untouched ones.  Readers see the table
before or after a batch, never between, and a replayed batch that was published is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.merge import keep_last_per_key
from ..schemas import RAW_COLUMNS, RAW_SCHEMA
from ..sources.sinks import VersionedTables
from .common import run_available


def _month_of(folder: str) -> str:
    return folder.rsplit("_month=", 1)[1]


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RAW_SCHEMA)


def latest_batch(out: str):
    def process(batch: DataFrame, epoch_id: int) -> None:
        spark, version = batch.sparkSession, epoch_id + 1
        target = VersionedTables(spark, out)
        marker = target.latest()
        if marker and marker["version"] >= version:
            return
        month = F.date_format("timestamp", "yyyy-MM")
        rows = batch.select(*RAW_COLUMNS).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull()).persist()
        try:
            touched = {r[0] for r in rows.select(month).distinct().collect()}  # bounded by the calendar
            if not touched:
                return
            held = marker["tables"]["readings"] if marker else []
            merged = keep_last_per_key(rows.unionByName(_read(spark, [f for f in held if _month_of(f) in touched])),
                                       precedence=("extracted_at",))
            folder = target.new_folder(version, "readings")
            merged.withColumn("_month", month).write.partitionBy("_month").parquet(folder)
            target.publish(version, {"readings": [f for f in held if _month_of(f) not in touched]
                                     + [f"{folder}/_month={m}" for m in sorted(touched)]})
        finally:
            rows.unpersist()
    return process


def run_latest(stream: DataFrame, out: str, checkpoint: str) -> None:
    run_available(stream, latest_batch(out), checkpoint)


def current(spark: SparkSession, out: str) -> DataFrame:
    """The target table after the last published batch."""
    marker = VersionedTables(spark, out).latest()
    return _read(spark, marker["tables"]["readings"] if marker else []).select(*RAW_COLUMNS)
