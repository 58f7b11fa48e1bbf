"""An account of every landed file: its kind, its records, and what is wrong with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..schemas import RAW_COLUMNS, SCORED_COLUMNS
from ..sources import landed as L

CSV_COLUMNS = {"raw": RAW_COLUMNS, "processed": SCORED_COLUMNS}


def _csv_account(files: DataFrame) -> DataFrame:
    """Records and issue of CSV files, each judged by its own header, within its own row."""
    f = files.withColumn("_lines", L.csv_records(F.col("content")))
    f = f.withColumn("_names", L.header_names(F.col("_lines")))
    places = [F.array_position("_names", n).cast("int") for n in ("city", "timestamp")]
    f = f.withColumns({"_city": places[0], "_time": places[1], "_data": F.expr("slice(_lines, 2, size(_lines))")})

    def filled(line: Column) -> Column:
        fields = L.csv_fields(line)
        return F.get(fields, F.col("_city") - 1).isNotNull() & F.get(fields, F.col("_time") - 1).isNotNull()

    usable = F.when((F.col("_city") > 0) & (F.col("_time") > 0), F.size(F.filter("_data", filled))).otherwise(0)
    f = f.withColumns({"records": F.size("_data").cast("long"), "usable": usable.cast("long")})
    wanted = F.when(F.col("kind") == "raw", F.array(*map(F.lit, CSV_COLUMNS["raw"]))).otherwise(
        F.array(*map(F.lit, CSV_COLUMNS["processed"])))
    issue = (F.when(F.size("_lines") == 0, "empty").when(F.size("_data") == 0, "header_only")
             .when(F.col("_city") == 0, "no_city").when(F.col("usable") == 0, "no_usable_record")
             .when(F.size(F.array_except(wanted, F.col("_names"))) > 0, "missing_columns"))
    return f.select("path", "records", "usable", issue.alias("issue"))


def _rows_per_file(files: DataFrame, rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("path").count()
    n = F.coalesce("count", F.lit(0)).cast("long")
    return files.select("path").join(counts, "path", "left").select(
        "path", n.alias("records"), n.alias("usable"), F.lit(None).cast("string").alias("issue"))


def equal_files(files: DataFrame) -> DataFrame:
    """``path, copies`` of files that others equal: found by digest, confirmed on the text itself."""
    digests = files.select("path", F.sha2("content", 256).alias("digest"))
    repeated = digests.groupBy("digest").count().where("count > 1").select("digest")
    suspects = digests.join(repeated, "digest").select("path").join(files.select("path", "content"), "path")
    same = suspects.groupBy("content").agg(F.collect_list("path").alias("paths"))
    return same.select(F.explode("paths").alias("path"), (F.size("paths") - 1).cast("long").alias("copies"))


def audit_landed_files(landed: DataFrame) -> DataFrame:
    """``path, kind, records, usable, issue, copies`` of every landed file.

    A record is usable if its city and timestamp are filled.  ``copies`` counts the other files with
    the same content.  Files of unknown kind are listed without counts.
    """
    second = F.get(F.split("path", "/"), F.lit(1))
    files = landed.select("path", "content", F.when(second.isin("raw", "processed", "archive", "config"), second)
                          .otherwise("other").alias("kind"))
    of = lambda *kinds: files.where(F.col("kind").isin(*kinds))
    archive, config = of("archive"), of("config")
    accounts = (_csv_account(of(*CSV_COLUMNS))
                .unionByName(_rows_per_file(archive, L.archive_rows(archive)))
                .unionByName(_rows_per_file(config, L.location_rows(L.select_files(config, "config", (".json", ".jsonl"))))))
    return (files.select("path", "kind").join(accounts, "path", "left").join(equal_files(files), "path", "left")
            .select("path", "kind", "records", "usable", "issue", F.coalesce("copies", F.lit(0)).cast("long").alias("copies")))
