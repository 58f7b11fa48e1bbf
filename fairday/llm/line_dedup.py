"""Line deduplication against levelled, sorted runs of line hashes.

Documents arrive in batches of ascending ids.  The index is a set of runs; each holds, sorted
by hash and bucketed by it, the lines first seen in some batches with the document that had them
first.  A new batch reduces its lines to distinct hashes, anti-joins them with each run and
writes what is left as a run of its own.  When a level holds ``fanout`` runs, they are merged
into one run of the next level, so a batch meets few runs however many came before.

A line stays if its document is recorded in the batch's own run; all other copies go.  The joins
are on the hash and the document together, so a line that millions of documents share is spread
like any other.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import fresh_dir, shuffle_partitions

WHITE = " \t\n\x0b\f\r"
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    cut = F.btrim(line, F.lit(WHITE))
    ascii_only = F.octet_length(cut) == F.char_length(cut)  # there, the faster lower() is the same
    return F.when(ascii_only, F.lower(cut)).otherwise(
        F.translate(cut, string.ascii_uppercase, string.ascii_lowercase))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line that is long enough: ``doc_id, pos`` and 128 bits of hash."""
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
             .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars))
    return lines.select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


class LineRuns:
    """The runs of all batches so far, by level.  ``close`` forgets their table names."""

    def __init__(self, spark: SparkSession, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[str]] = [[]]
        self.names: list[str] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.format("parquet").option("path", fresh_dir(self.spark, "line-run"))
         .bucketBy(shuffle_partitions(self.spark), *KEY).sortBy(*KEY).saveAsTable(name))
        self.names.append(name)
        return name

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = self.spark.table(runs[0])
                for name in runs[1:]:
                    merged = merged.unionByName(self.spark.table(name))
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(merged.repartition(shuffle_partitions(self.spark), *KEY)))
                self.levels[level] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds a batch's lines; returns the run of those that no earlier batch had."""
        self._compact()
        new = lines.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"))
        for name in (n for runs in self.levels for n in runs):
            new = new.join(self.spark.table(name).select(*KEY), KEY, "left_anti")
        self.levels[0].append(self._write(new))
        return self.spark.table(self.levels[0][-1])

    def close(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def repeated_lines(docs: DataFrame, batches: int = 4, min_chars: int = 10) -> DataFrame:
    """``doc_id, gone``: the places of each document's lines that an earlier document has."""
    spark = docs.sparkSession
    marks = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", marks, 10_000)).first()[0] or [] if marks else []
    cuts = sorted(set(cuts))
    runs, found = LineRuns(spark), fresh_dir(spark, "repeated-lines")
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = docs.select("doc_id", "text")
        part = part.where(F.col("doc_id") > low) if low is not None else part
        part = part.where(F.col("doc_id") <= high) if high is not None else part
        lines = hashed_lines(part, min_chars)
        first = runs.add(lines)
        lines.join(first, [*KEY, "doc_id"], "left_anti").select("doc_id", "pos").write.mode("append").parquet(found)
    runs.close()
    places = spark.read.schema("doc_id long, pos int").parquet(found)
    return places.groupBy("doc_id").agg(F.array_sort(F.collect_set("pos")).alias("gone"))


def without_lines(text: Column, gone: Column) -> Column:
    """The text less the lines at the ascending places ``gone``; takes the runs between them."""
    def rest(row: Column) -> Column:
        def between(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(row["gone"], i - 1) + 1)
            end = F.when(i == F.size(row["gone"]), F.size(row["lines"])).otherwise(F.get(row["gone"], i))
            return F.slice(row["lines"], start + 1, end - start)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(row["gone"])), between)), "\n")

    row = F.array(F.struct(split_lines(text).alias("lines"), gone.alias("gone")))  # so that it is split once
    return F.when(gone.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.get(F.transform(row, rest), F.lit(0)))


def drop_repeated_lines(docs: DataFrame, batches: int = 4, min_chars: int = 10) -> DataFrame:
    """The documents with each line of ``min_chars`` or more kept only where it first occurs.

    First is the smallest ``doc_id``; lines are compared without white space at their ends and
    with A-Z in lower case.  That document keeps all its copies.  All columns stay; ``text`` is
    shortened, and ``n_lines`` and ``n_dropped`` are added (in place of columns of these
    names).  A null text is an empty line.  Rows without an id stay as they are.  Rows that
    repeat an id count as one document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    gone = repeated_lines(docs, batches, min_chars)
    joined = docs.join(gone, docs["doc_id"] == gone["doc_id"], "left")
    columns = [without_lines(docs["text"], gone["gone"]).alias("text") if c == "text" else docs[c]
               for c in docs.columns]
    return joined.select(*columns, F.size(split_lines(docs["text"])).cast("long").alias("n_lines"),
                         F.coalesce(F.size(gone["gone"]), F.lit(0)).cast("long").alias("n_dropped"))


def line_report(docs: DataFrame, batches: int = 4) -> DataFrame:
    """``doc_id, n_lines, n_dropped`` and the SHA-256 of what is left of each text."""
    done = drop_repeated_lines(docs.select("doc_id", "text"), batches)
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
