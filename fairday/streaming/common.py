"""Shared pieces of the streaming jobs: readers, epoch folders and run helpers.

Jobs that count a repeated record once call ``dropDuplicates`` on the stream.  Spark keeps the keys
it has seen in its state store, so a batch looks up only its own keys, however many came before.
There is no watermark: a repeat is recognised whenever it arrives, and the state holds every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.sinks import read_if_written

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on the executors' disks, with changes saved to the checkpoint, instead of in their memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """Stream Parquet files as they land in ``path``, oldest first; None takes all that are there as one batch."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def row_digest(columns: list) -> Column:
    """A digest of whole rows in which timestamps keep their microseconds."""
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.sha2(F.to_json(F.struct(*columns), {"timestampNTZFormat": exact, "timestampFormat": exact}), 256)


def epoch_folder(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch_id:012d}"


def read_epochs(spark: SparkSession, root: str) -> DataFrame | None:
    """Everything committed under ``root``, or None."""
    df = read_if_written(lambda: spark.read.option("basePath", root).parquet(root))
    return df if df is not None and "epoch" in df.columns else None


def run_available(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Process every file available now in micro-batches, then stop."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)
    return q

