"""Document grades by ordinal regression on hashed text.

Ratings are ordered grades: 0 toxic, 1 junk, 2 good.  A cumulative-link model explains them
with one weight per hashed text feature, shared by all grades, and one threshold between
each two neighbouring grades:  P(grade <= j) = sigmoid(threshold[j] - weights . features).
From it follow the expected grade and the chance of reaching a wanted grade, on which
documents are selected.

The model is fitted on a bounded sample of labelled documents and then scores every whole
text.  A text counts each of its features once, so one insult weighs the same in a long
text as in a short one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from .sampling import labelled_sample

DIMENSIONS = 1 << 18
MEMO_ENTRIES = 1_000_000
_PARTS = re.compile(r"[^\W\d_]+|[^\w\s]+")


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray      # one for each hashed feature
    thresholds: np.ndarray   # ascending, one fewer than there are grades


def text_features(text: str | None) -> set[str]:
    """Words in lower case, runs of symbols, and marks for shouting and repetition."""
    if not text:
        return {"\0empty"}
    words = text.split()
    found = set(_PARTS.findall(text.lower()))
    n = len(words) or 1
    found.add(f"\0upper{10 * sum(map(str.isupper, words)) // n}")
    # Distinct words grow more slowly than words; the ratio of logarithms hardly depends on length.
    found.add(f"\0distinct{int(20 * log(1 + len(set(words))) / log(1 + n))}")
    return found


def fit_grades(features: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 250,
               penalty: float = 2e-4, least_documents: int = 4) -> GradeModel:
    """Fits by proximal gradient steps; the L1 penalty leaves most weights at zero."""
    sizes = np.array([len(f) for f in features])
    column = np.concatenate(features).astype(np.int32)
    row = np.repeat(np.arange(len(features), dtype=np.int32), sizes)
    common = np.bincount(column, minlength=DIMENSIONS) >= least_documents
    held, ids = common[column], np.flatnonzero(common)
    row, column = row[held], (np.cumsum(common, dtype=np.int32) - 1)[column[held]]
    w, seen = np.zeros(len(ids)), np.full(len(ids), 1e-8)
    share = np.cumsum(np.bincount(grades, minlength=levels)[:-1]) / len(grades)
    share = np.clip(share, 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log(share / (1 - share)) + 1e-3 * np.arange(levels - 1))
    cuts_seen = np.full(levels - 1, 1e-8)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for _ in range(steps):
        score = np.bincount(row, weights=w[column], minlength=len(features))
        padded = np.concatenate([[-40.0], cuts, [40.0]])
        above, below = sigmoid(padded[grades + 1] - score), sigmoid(padded[grades] - score)
        slope = (1 - above - below) / len(grades)          # of the loss, by score
        g = np.bincount(column, weights=slope[row], minlength=len(ids))
        seen += g * g
        rate = 0.3 / np.sqrt(seen)
        w = w - rate * g
        w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0)
        chance = np.maximum(above - below, 1e-9)
        g_cut = np.zeros(levels + 1)
        np.add.at(g_cut, grades + 1, -above * (1 - above) / chance / len(grades))
        np.add.at(g_cut, grades, below * (1 - below) / chance / len(grades))
        cuts_seen += g_cut[1:-1] ** 2
        cuts = np.maximum.accumulate(cuts - 0.1 * g_cut[1:-1] / np.sqrt(cuts_seen))
    weights = np.zeros(DIMENSIONS, np.float32)
    weights[ids] = w
    return GradeModel(weights, cuts)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> GradeModel:
    """Fits the model on at most ``sample_rows`` labelled documents (``quality``, ``toxic``).

    Rows whose two labels are both null are left out; a missing label counts as good.
    Without any usable label every document gets the top grade.
    """
    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({crc32(f.encode("utf-8", "replace")) % DIMENSIONS for f in text_features(t)}))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"grade": [], "ids": []}), *batches])
        if len(rows):
            model = fit_grades(rows["ids"].to_list(), rows["grade"].to_numpy(np.int64), 3)
            used = np.flatnonzero(model.weights)
            yield pd.DataFrame({"ids": [used], "weights": [model.weights[used]], "thresholds": [model.thresholds]})

    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = labels.where("quality is not null or toxic is not null").select("doc_id", grade.alias("grade"))
    rows = labelled_sample(docs, rated, sample_rows).select("grade", hashed("text").alias("ids"))
    # The bounded sample is fitted in one task, so that the session's driver holds the weights alone.
    found = (rows.repartition(1).sortWithinPartitions("grade", "ids")
             .mapInPandas(fit, "ids array<int>, weights array<float>, thresholds array<double>").collect())
    weights = np.zeros(DIMENSIONS, np.float32)
    if not found:
        return GradeModel(weights, np.array([-20.0, -19.0]))
    weights[found[0]["ids"]] = found[0]["weights"]
    return GradeModel(weights, np.array(found[0]["thresholds"]))


def grade_texts(model: GradeModel, text: Column, wanted: int = 2) -> Column:
    """Struct of ``expected_grade`` and ``p_wanted``, the chance of grade ``wanted`` or more."""
    spark_context = _context()
    shared = spark_context.broadcast(model)

    @F.pandas_udf("expected_grade double, p_wanted double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, cuts = shared.value.weights, shared.value.thresholds

        class Memo(dict):
            def __missing__(self, feature: str) -> float:
                value = float(weights[crc32(feature.encode("utf-8", "replace")) % DIMENSIONS])
                if len(self) < MEMO_ENTRIES:
                    self[feature] = value
                return value

        weight_of = Memo().__getitem__
        for texts in batches:
            scores = np.array([sum(map(weight_of, text_features(t))) for t in texts], float)
            tails = 1 / (1 + np.exp(np.clip(cuts[None, :] - scores[:, None], -500, 500)))
            yield pd.DataFrame({"expected_grade": tails.sum(1), "p_wanted": tails[:, wanted - 1]})

    return score.asNondeterministic()(text)  # so that a later filter does not run it twice


def _context():
    from pyspark import SparkContext
    return SparkContext.getOrCreate()


def grade_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5,
                    sample_rows: int = 12_000) -> DataFrame:
    """Grades every document; ``kept`` says whether it is likely enough to be good.

    Returns ``doc_id, expected_grade, p_wanted, kept``, a row for each input row.  A null or
    empty text is graded like an empty one.  Other columns are ignored.
    """
    graded = docs.select("doc_id", grade_texts(train(docs, labels, sample_rows), F.col("text")).alias("g"))
    return graded.select("doc_id", "g.expected_grade", "g.p_wanted", (F.col("g.p_wanted") >= least).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5, sample_rows: int = 12_000) -> DataFrame:
    """The documents, with all their columns, that ``grade_documents`` would keep."""
    passed = grade_texts(train(docs, labels, sample_rows), docs["text"])["p_wanted"] >= least
    return docs.where(passed)
