"""Consolidating landed scored files and merging new rows into history.

Both end in "one row per key": duplicates and corrections are resolved with an
aggregate (the maximum of whole rows, precedence first), which combines map-side, so a key or
a group of copies holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..schemas import SCORED_COLUMNS, SCORED_FIELDS
from ..sources.landed import csv_rows, select_files
from ..functions.timestamps import parse_iso_timestamp
from .ordering import row_hash, running_position


def require_same_schema(history: DataFrame, new: DataFrame) -> None:
    """Column names and their order must match; types are not compared."""
    if history.columns != new.columns:
        raise ValueError(f"schemas differ: history has {history.columns}, new rows have {new.columns}")


def landed_scored_rows(landed: DataFrame) -> DataFrame:
    """Rows of every landed processed CSV file, typed, with the timestamp kept as text."""
    files = select_files(landed, "processed", (".csv",))
    return csv_rows(files, SCORED_FIELDS, keep_text=("timestamp",))


def has_keys() -> Column:
    """Whether a landed row carries a city and a timestamp; never NULL."""
    filled = [F.coalesce(F.col(c) != "", F.lit(False)) for c in ("city", "timestamp_text")]
    return F.col("_has_keys") & filled[0] & filled[1]


def with_keys(rows: DataFrame) -> DataFrame:
    return rows.where(has_keys())


def distinct_landed(keyed: DataFrame) -> DataFrame:
    """Rows equal in every column (timestamp compared as text) count once."""
    cols = [c for c in SCORED_COLUMNS if c != "timestamp"] + ["timestamp_text"]
    return keyed.select(*cols).dropDuplicates().withColumn(
        "timestamp", parse_iso_timestamp("timestamp_text")).select(*SCORED_COLUMNS)


def with_sequence(df: DataFrame) -> DataFrame:
    """``seq``: position by city then timestamp (NULL timestamps last), ties broken by row hash."""
    h = df.withColumn("_h", row_hash(df, SCORED_COLUMNS))
    out = running_position(h, order=[F.col("city").asc(), F.col("timestamp").asc_nulls_last(), F.col("_h")],
                           out="seq")
    return out.drop("_h")


def consolidate_live(landed: DataFrame) -> DataFrame:
    return with_sequence(distinct_landed(with_keys(landed_scored_rows(landed))))


def consolidation_counts(landed: DataFrame) -> list[tuple[str, int, int]]:
    """(stage, seq, rows) for files read, rows read, rows with keys and distinct rows."""
    files = select_files(landed, "processed", (".csv",))
    cols = [c for c in SCORED_COLUMNS if c != "timestamp"] + ["timestamp_text"]
    rows = landed_scored_rows(landed).where("_has_keys").withColumn("_keyed", has_keys())
    n = rows.groupBy("_keyed", *cols).count().agg(
        F.sum("count").alias("read"), F.sum(F.when(F.col("_keyed"), F.col("count"))).alias("with_keys"),
        F.count_if("_keyed").alias("distinct")).first()
    return [("files", 1, files.count()), ("read", 2, n["read"] or 0), ("with_keys", 3, n["with_keys"] or 0),
            ("distinct", 4, n["distinct"])]


def keep_last_per_key(rows: DataFrame, keys=("city", "timestamp"), precedence=("_src", "extracted_at")) -> DataFrame:
    """One whole row per key: the highest ``precedence`` wins.

    Rows still tied are compared on their remaining values in column order (NULL lowest); the
    choice is reproducible and needs no ordering of the input.
    Columns whose names start with '_' are helpers and are dropped.
    """
    helpers = [c for c in precedence if c.startswith("_")]
    cols = [c for c in rows.columns if c not in helpers]
    data = [c for c in cols if c not in keys]
    best = rows.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *[c for c in data if c not in precedence])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in data]).select(*cols)


def changed_rows(history: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that merging ``new`` would add to ``history`` or change in it.

    ``history`` has one row per key.  A day's rows are few beside it, so the search for rows that it
    already holds is an inner join, in which the small side can be broadcast.
    """
    keyed = new.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    best = keep_last_per_key(keyed, precedence=("extracted_at",))
    keys = ("city", "timestamp")
    same = [F.col(f"n.{c}") == F.col(f"h.{c}") for c in keys]
    same += [F.col(f"n.{c}").eqNullSafe(F.col(f"h.{c}")) for c in SCORED_COLUMNS if c not in keys]
    held = best.alias("n").join(history.alias("h"), same)
    return best.join(held.select("n.city", "n.timestamp"), list(keys), "left_anti")


def merge_history(history: DataFrame, new: DataFrame, with_seq: bool = True) -> DataFrame:
    """Upsert: one row per (city, timestamp); a new row beats history, then the latest extraction wins.

    ``seq`` (position by city and timestamp) is added unless ``with_seq`` is false.
    """
    require_same_schema(history, new)
    both = (history.withColumn("_src", F.lit(0)).unionByName(new.withColumn("_src", F.lit(1)))
            .where(F.col("city").isNotNull() & F.col("timestamp").isNotNull()))
    merged = keep_last_per_key(both).select(*SCORED_COLUMNS)
    if not with_seq:
        return merged
    return running_position(merged, order=["city", "timestamp"], out="seq")
