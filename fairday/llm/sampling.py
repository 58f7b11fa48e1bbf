"""Bounded samples of labelled rows, for fitting the small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Documents with their labels, for the ``rows`` labels whose id hashes lowest.

    The choice depends on ids alone, so reruns agree.  The chosen labels are at most
    ``rows`` short rows, which is why that side may be broadcast.  Columns: ``text``, then
    every label column but ``doc_id``.  Labels without a document are left out.
    """
    names = [c for c in labels.columns if c != "doc_id"]
    chosen = (labels.where(F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *names))
