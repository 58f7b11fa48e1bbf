"""Writing tables: day partitions, snapshots and versioned, all-or-nothing publishing.

* Day partitions are written with dynamic partition overwrite on the run date.  A rerun
  replaces only the cities that it produced; a date's other cities are carried over.
* A snapshot is a whole table written to a new folder; inputs are never overwritten in
  place, because a job that reads what it replaces would lose data on a retry.
* A versioned table set (the star schema, the history) is published by writing every
  table under a new version folder first and appending a one-row marker last.  Readers
  take the newest marker, so they see either the old version or the complete new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.errors import AnalysisException

from ..session import shared_root


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if nothing was written there yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _carried_over(df: DataFrame, path: str, date_col: str, key: str) -> DataFrame:
    """``df`` with the stored rows of its dates whose ``key`` it does not produce."""
    spark = df.sparkSession
    stored = read_if_written(lambda: spark.read.schema(df.schema).option("basePath", path).parquet(path))
    if stored is None:
        return df
    made = df.select(date_col, key).distinct()
    others = (stored.join(made.select(date_col).distinct(), date_col, "left_semi")
              .join(made, (stored[date_col] == made[date_col]) & stored[key].eqNullSafe(made[key]), "left_anti"))
    shared_root(spark)
    return df.unionByName(others.select(*df.columns).checkpoint())  # read in full before it is replaced


def write_day_partitions(df: DataFrame, path: str, date_col: str = "run_date", key: str | None = "city") -> None:
    """Replace the rows of each date and ``key`` present in ``df`` and keep all others.

    Without a ``key`` the whole dates present in ``df`` are replaced.

    The rebalance hint clusters rows by date (few files per date) while adaptive execution
    splits a date that holds a large share of the rows over several tasks.
    """
    rows = _carried_over(df, path, date_col, key) if key else df
    (rows.hint("rebalance", date_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path))


def read_day_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back day partitions with a declared schema, so partition values are never re-typed."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_snapshot(df: DataFrame, path: str, skip_empty: bool = False, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as a whole new table at ``path``; returns False when skipped as empty."""
    if skip_empty and df.isEmpty():
        return False
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return True


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as new CSV files with a header line, in which every value survives but empty text.

    Quoted text may hold line breaks, so a file can't be split by its readers; ``rows_per_file``
    bounds what one of them has to read.
    """
    df.write.mode("errorifexists").options(
        header=True, quoteAll=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file).csv(path)


MARKER_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("upto", T.MapType(T.StringType(), T.LongType())),
    T.StructField("published_at", T.TimestampType()),
])


class VersionedTables:
    """A set of tables published together under increasing version numbers.

    ``tables`` maps a table name to the list of folders (segments) that make it up, so a
    new version can reuse unchanged tables and add only new fact segments.  ``upto`` maps id
    columns to the highest id that a version holds, so that versions can also share folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.markers = f"{self.root}/_published"

    def latest(self, at: int | None = None) -> dict | None:
        """The newest marker, or that of version ``at``."""
        m = read_if_written(lambda: self.spark.read.schema(MARKER_SCHEMA).json(self.markers))
        if m is None:
            return None
        if at is not None:
            m = m.where(F.col("version") == at)
        row = m.orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict(recursive=True) if row else None

    def new_folder(self, version: int, table: str) -> str:
        return f"{self.root}/v{version:08d}/{table}-{uuid.uuid4().hex[:8]}"

    def read(self, table: str, marker: dict | None = None, schema: T.StructType | str | None = None) -> DataFrame | None:
        marker = marker if marker is not None else self.latest()
        if not marker or table not in marker["tables"]:
            return None
        paths = marker["tables"][table]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def publish(self, version: int, tables: dict[str, list[str]], label: str = "") -> None:
        """Make ``version`` current; call only after every folder it names is written."""
        self.publish_all([(version, label, tables, None)])

    def publish_all(self, markers: list[tuple[int, str, dict[str, list[str]], dict[str, int] | None]]) -> None:
        """Publish several versions (version, label, tables, upto) in one write: all or none."""
        rows = self.spark.createDataFrame(markers, "version bigint, label string, tables map<string, array<string>>, "
                                                   "upto map<string, bigint>")
        rows.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").json(self.markers)
