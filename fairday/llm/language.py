"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of hashed character trigrams, normalised to length one.  Each
language has several centroids, found by spherical k-means over sample texts, so a language
may have more than one style.  The nearest centroid by cosine names the language; a text far
from all centroids is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

DIMENSIONS = 4096
UNKNOWN = "und"
PIECE = 1 << 20


@dataclass(frozen=True)
class Centroids:
    languages: list[str]     # of each centroid
    vectors: np.ndarray      # centroid x dimension, unit length
    idf: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed trigrams of the whole text in lower case, taken piece by piece."""
    total = np.zeros(DIMENSIONS)
    text = f" {text.lower()} "
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE + 2].encode("utf-32-le", "replace"), np.uint32)
        if len(codes) > 2:
            mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
                     ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
            total += np.bincount(mixed >> np.uint32(20), minlength=DIMENSIONS)
    return total


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-12)


def cluster(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means; starts from points that are far apart, so the result is the same each time."""
    centres = [points.mean(0)]
    while len(centres) < min(k, len(points)):
        centres.append(points[(points @ np.stack(centres).T).max(1).argmin()])
    centres = np.stack(centres)
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        held = [points[nearest == i].mean(0) for i in range(len(centres)) if (nearest == i).any()]
        centres = np.stack(held)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def train(docs: DataFrame, sample_rows: int = 400, clusters: int = 4) -> Centroids | None:
    """Learns from ``text`` and ``lang``: about ``sample_rows`` documents of each language.

    Rows without text, letters or language are not used.  Returns None if none is left.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    point = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, sample_rows / n)).otherwise(share)

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_counts(t).astype(np.float32).tobytes())

    rows = known.where(point <= share).select("lang", counted("text").alias("c")).toPandas()
    if not len(rows):  # a few rows, all outside the sample
        rows = known.select("lang", counted("text").alias("c")).limit(sample_rows).toPandas()
    rows = rows.sort_values(["lang", "c"])
    counts = np.stack([np.frombuffer(c, np.float32) for c in rows["c"]])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    points, names, found = vectors(counts, idf), [], []
    for name in sorted(rows["lang"].unique()):
        own = cluster(points[(rows["lang"] == name).to_numpy()], clusters)
        names += [name] * len(own)
        found.append(own)
    return Centroids(names, np.concatenate(found), idf)


def identify(docs: DataFrame, model: Centroids | None, least_cosine: float = 0.15, **extra: Column) -> DataFrame:
    """Names the language of every whole text.

    Returns ``doc_id``, the ``extra`` columns, ``lang_pred`` (``und`` for a text that is null or
    has no letter, or without a model), ``score`` (the cosine, 0 to 1) and ``rejected`` (no
    centroid within reach).  Repeated rows each get a row.
    """
    shared = SparkContext.getOrCreate().broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            names, scores = [], []
            for text in texts:
                if m is None or not text or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                near = m.vectors @ vectors(trigram_counts(text), m.idf)
                best = int(near.argmax())
                names.append(m.languages[best])
                scores.append(float(np.clip(near[best], 0, 1)))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    rows = docs.select("doc_id", *[c.alias(n) for n, c in extra.items()],
                       nearest.asNondeterministic()("text").alias("found"))
    return rows.select("doc_id", *extra, "found.lang_pred", "found.score",
                       (F.col("found.score") < least_cosine).alias("rejected"))


def identify_held_out(docs: DataFrame, folds: int = 3, held_fold: int = 1, sample_rows: int = 400) -> DataFrame:
    """Learns from all folds but one and names the language of every document.

    A document's fold is the CRC-32 of its id as text, modulo ``folds``; ``held_out`` marks the
    fold that was not learned from, on which accuracy can be measured.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_fold, F.lit(False))
    return identify(docs, train(docs.where(~held), sample_rows), held_out=held)
