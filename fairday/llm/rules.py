"""Quality rules: boosted trees over document statistics.

Each text is described by counts of words, symbols, repeated lines and repeated word windows.
Fixed limits reject texts that are too short or mostly repetition.  For the others,
gradient-boosted trees fitted on labelled documents decide.  The trees are flattened into
arrays of nodes, so a whole batch walks down every tree together.  The chance of being good
can only fall as symbols or repetition grow: splits that would break this are not made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import DataFrame, functions as F

from .sampling import labelled_sample

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Name of each statistic and how the chance of being good may depend on it: -1 falling, 0 freely.
STATISTICS = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1,
              "repeated_words": -1, "marks_per_word": 0, "capitals": 0, "distinct_words": 0}
SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-2] * len(number) + ids[1:-1]
    if len(number) > 2_000_000:  # else the product below could overflow
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def describe(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and the statistics of one text; null is an empty text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()  # of bytes: at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    n = len(words)
    chars = len(text) - sum(map(text.count, WHITE))
    symbols = sum(map(text.count, SYMBOLS))
    counts = [n, chars, symbols, len(lines) - len(set(lines)), repeated_words(words)]
    m = max(n, 1)
    return counts, [np.log1p(n), chars / m, symbols / m, counts[3] / max(len(lines), 1), counts[4] / m,
                    sum(map(text.count, ".,;:!?")) / m, sum(map(bytes.isupper, words)) / m, len(set(words)) / m]


@dataclass(frozen=True)
class Trees:
    """All trees in one set of node arrays; a leaf points to itself."""
    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def chance(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 32, ridge: float = 5.0) -> Trees:
    """Boosts logistic-loss trees on binned columns, keeping each column's direction."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], 1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    total = np.full(len(y), np.log(mean / (1 - mean)))
    base, roots = float(total[0]), []
    feature, limit, left, right, value = [], [], [], [], []

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float, level: int) -> int:
        node = len(feature)
        G, H = g[rows].sum(), h[rows].sum()
        for column, v in ((feature, 0), (limit, np.inf), (left, node), (right, node),
                          (value, float(np.clip(-G / (H + ridge), low, high)) * rate)):
            column.append(v)
        best = (1e-6, None)
        if level < depth and len(rows) >= 20:
            for f, e in enumerate(edges):
                gl = np.cumsum(np.bincount(binned[rows, f], weights=g[rows], minlength=len(e) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[rows, f], weights=h[rows], minlength=len(e) + 1))[:-1]
                a = np.clip(-gl / (hl + ridge), low, high)
                b = np.clip(-(G - gl) / (H - hl + ridge), low, high)
                gain = (gl * gl / (hl + ridge) + (G - gl) ** 2 / (H - hl + ridge) - G * G / (H + ridge))
                gain = np.where((hl > 1) & (H - hl > 1) & (directions[f] * (b - a) >= 0), gain, 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (a[k] + b[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            under = binned[rows, f] <= k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[directions[f]]
            feature[node], limit[node] = f, edges[f][k]
            left[node] = grow(rows[under], g, h, *bounds[0], level + 1)
            right[node] = grow(rows[~under], g, h, *bounds[1], level + 1)
        return node

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), -4.0, 4.0, 0))
        arrays = [np.array(v) for v in (feature, limit, left, right, value)]
        one = Trees(np.array(roots[-1:]), *arrays, depth, 0.0)
        step = one.chance(x)
        total += np.log(step / (1 - step))
    return Trees(np.array(roots, int), *[np.array(v) for v in (feature, limit, left, right, value)], depth, base)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> Trees:
    """Fits the trees on at most ``sample_rows`` labelled documents.

    With no labelled document the trees are empty and keep everything.
    """
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: describe(t)[1])

    rated = labels.where("quality is not null").select("doc_id", "quality")
    rows = labelled_sample(docs, rated, sample_rows).select("quality", statistics("text").alias("x")).toPandas()
    if not len(rows):
        none = np.zeros(0)
        return Trees(np.zeros(0, int), none.astype(int), none, none.astype(int), none.astype(int), none, 0, 10.0)
    return fit_trees(np.stack(rows["x"].to_numpy()), rows["quality"].to_numpy(float), list(STATISTICS.values()))


def apply_rules(docs: DataFrame, labels: DataFrame, least_words: int = 50, most_repeated: int = 50,
                least: float = 0.5, sample_rows: int = 12_000) -> DataFrame:
    """Counts, fixed limits and the trees' verdict for every document.

    Returns ``doc_id``, the five counts, ``base_failed`` (fewer than ``least_words`` words, or
    more than ``most_repeated`` percent of them in repeated windows), ``kept`` and ``p_good``.
    A null text has no words.  Repeated rows each get a row; other columns are ignored.
    """
    shared = SparkContext.getOrCreate().broadcast(train(docs, labels, sample_rows))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            described = [describe(t) for t in batch["text"]]
            out = pd.DataFrame([c for c, _ in described], columns=list(COUNTS))
            out.insert(0, "doc_id", batch["doc_id"].array)
            out["p_good"] = shared.value.chance(np.array([s for _, s in described], float))
            yield out

    rows = docs.select("doc_id", "text").mapInPandas(judge, f"doc_id long, {SCHEMA}, p_good double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return rows.select("doc_id", *COUNTS, failed.alias("base_failed"),
                       (~failed & (F.col("p_good") >= least)).alias("kept"), "p_good")
