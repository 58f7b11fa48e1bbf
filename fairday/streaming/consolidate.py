"""Streaming consolidation of landed scored CSV files.

Files are parsed by their own headers as they arrive.  Rows with keys go on, each distinct row
once (compared on a digest of the whole row, timestamp as text), and every micro-batch writes its
new rows into its epoch folder.  The union of all epochs is the same table as the batch
consolidation, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.timestamps import parse_iso_timestamp
from ..operators import merge as M
from ..schemas import SCORED_COLUMNS, SCORED_SCHEMA
from .common import epoch_folder, read_epochs, row_digest, run_available

LANDED_SCHEMA = "path string, content string, modified_at timestamp_ntz"


def new_rows(landed: DataFrame) -> DataFrame:
    """Rows with keys that no earlier file of the stream had."""
    columns = [c for c in SCORED_COLUMNS if c != "timestamp"] + ["timestamp_text"]
    rows = M.with_keys(M.landed_scored_rows(landed)).select(*columns)
    distinct = rows.withColumn("_k", row_digest(columns)).dropDuplicates(["_k"])
    return distinct.withColumn("timestamp", parse_iso_timestamp("timestamp_text")).select(*SCORED_COLUMNS)


def run_consolidation(stream: DataFrame, out: str, checkpoint: str) -> None:
    def write(rows: DataFrame, epoch_id: int) -> None:
        rows.write.mode("overwrite").parquet(epoch_folder(out, epoch_id))

    run_available(new_rows(stream), write, checkpoint)


def live_rows(spark: SparkSession, out: str) -> DataFrame:
    rows = read_epochs(spark, out)
    if rows is None:
        return spark.createDataFrame([], SCORED_SCHEMA)
    return rows.select(*SCORED_COLUMNS)
