"""Streaming monthly comfort statistics per city.

Complete rows go on, each distinct row once, and every micro-batch appends per-(city, month)
partial sums of its new rows.  The current statistics are the sums over all committed batches.
A row arriving late is counted when it arrives.  A replayed batch overwrites its own epoch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.calendar import month_name
from ..functions.scoring import LIVE, comfort_flags, comfort_tenths, ideal_day
from ..operators.base import has_scoring_inputs, mean_score, ratio
from ..schemas import RAW_COLUMNS
from .common import epoch_folder, read_epochs, row_digest, run_available


def run_monthly(stream: DataFrame, out: str, checkpoint: str) -> None:
    def write(rows: DataFrame, epoch_id: int) -> None:
        scored = rows.withColumns(comfort_flags(profile=LIVE)).select(
            "city", F.month("timestamp").cast("int").alias("month_no"),
            comfort_tenths(LIVE).alias("tenths"), ideal_day(LIVE).alias("ideal"))
        sums = scored.groupBy("city", "month_no").agg(
            F.sum("tenths").alias("tenths_sum"), F.count_if("ideal").alias("ideal_days"),
            F.count(F.lit(1)).alias("total_days"))
        sums.write.mode("overwrite").parquet(epoch_folder(f"{out}/sums", epoch_id))

    rows = stream.select(*RAW_COLUMNS).where(has_scoring_inputs())
    run_available(rows.withColumn("_k", row_digest(RAW_COLUMNS)).dropDuplicates(["_k"]), write, checkpoint)


def current(spark: SparkSession, out: str) -> DataFrame:
    sums = read_epochs(spark, f"{out}/sums")
    if sums is None:
        return spark.createDataFrame([], "city string, month string, avg_comfort_score double, "
                                         "ideal_day_pct double, total_days bigint")
    total = sums.groupBy("city", "month_no").agg(
        F.sum("tenths_sum").alias("tenths_sum"), F.sum("ideal_days").alias("ideal_days"),
        F.sum("total_days").alias("total_days"))
    return total.select("city", month_name("month_no").alias("month"),
                        mean_score("tenths_sum", "total_days").alias("avg_comfort_score"),
                        ratio("ideal_days", "total_days").alias("ideal_day_pct"), "total_days")
