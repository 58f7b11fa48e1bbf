"""Streaming ingest of landed forecast payloads into raw and scored daily rows.

Each fetch is reduced to its daily values as it arrives, and only the first delivery of a fetch
goes on.  Every micro-batch writes raw rows, scored rows and quarantined fetches into its own
epoch folders.  A replayed batch overwrites them, so a restart from the checkpoint neither loses
nor duplicates a fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from ..functions.scoring import with_scores
from ..operators import forecast as FC
from ..operators.base import has_scoring_inputs
from ..schemas import SCORED_COLUMNS, SCORED_SCHEMA
from .common import epoch_folder, read_epochs, run_available

PAYLOAD_STREAM_SCHEMA = ("fetch_id bigint, city string, run_ts timestamp_ntz, payload string, error string, "
                         "landed_at timestamp_ntz")


def run_ingest(stream: DataFrame, out: str, checkpoint: str) -> None:
    def write(fetches: DataFrame, epoch_id: int) -> None:
        fetches = fetches.persist()
        try:
            raw = FC.daily_rows(fetches)
            scored = with_scores(raw.where(has_scoring_inputs())).select("fetch_id", *SCORED_COLUMNS)
            for name, rows in (("raw", raw), ("scored", scored), ("quarantine", FC.rejected_fetches(fetches))):
                rows.write.mode("overwrite").parquet(epoch_folder(f"{out}/{name}", epoch_id))
        finally:
            fetches.unpersist()

    run_available(FC.classify_fetches(stream), write, checkpoint)


def scored_rows(spark: SparkSession, out: str) -> DataFrame:
    rows = read_epochs(spark, f"{out}/scored")
    if rows is None:
        return spark.createDataFrame([], T.StructType([T.StructField("fetch_id", T.LongType())] + SCORED_SCHEMA.fields))
    return rows.select("fetch_id", *SCORED_COLUMNS)
