"""Spelling variants: rare words grouped with the frequent word that they are one letter away from.

Near words are found by pivotal grams.  Bigrams are ordered from rare to frequent, and a word's
prefix is its three rarest.  One edit touches two bigrams at most, and only one of two that share no
letter, so each word picks as pivots the two disjoint bigrams of its prefix that are rarest together.
Of any two near words, the one whose prefix ends earlier in the order has a pivot that stands in
the other's prefix too.  The position limits the search further: cut a word between its pivots, and the
edit lies on one side of the cut, so the other side, with its pivot, is the same in both words.  Both
sides are indexed, and only words that share one, and nearly the length and letters, are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..session import shared_root

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DISJOINT = 2  # pivots: one more than the edits allowed


def count_words(docs: DataFrame, least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """``word, n``: runs of letters in whole texts, ASCII capitals lowered, long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    return (words.where(F.char_length("run") >= least_letters)
            .groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_times))


def choose_pivots(places: list[int], costs: list[int]) -> list[int]:
    """Of bigrams at ascending ``places``, those of the cheapest disjoint choice of ``DISJOINT``.

    Dynamic programming: the best choice of k among the first i either leaves out the last or
    adds it to the best choice of k - 1 among those that end before it starts.
    """
    best = [[(0, [])] + [None] * DISJOINT]
    for i, (place, cost) in enumerate(zip(places, costs)):
        free = max((j for j in range(i) if places[j] <= place - 2), default=-1) + 1
        row = best[i][:]
        for k in range(1, DISJOINT + 1):
            if best[free][k - 1] is not None:
                total, chosen = best[free][k - 1]
                row[k] = min(filter(None, (row[k], (total + cost, [*chosen, place]))))
        best.append(row)
    return best[-1][DISJOINT][1]


def letter_marks(word: str) -> int:
    """64 bits for the letters that a word has, and has twice; one edit changes two at most."""
    once = twice = 0
    for c in word:
        bit = 1 << (ord(c) & 31)
        twice |= once & bit
        once |= bit
    return (twice << 32 | once) - (twice >> 31 << 64)


def _index_words(frequencies: dict[str, int], pivots: bool):
    """The sides of each word's own cut (``pivots``), or all sides that hold a bigram of its prefix."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                grams = [word[i:i + 2] for i in range(len(word) - 1)]
                order = sorted((frequencies[g], g, i) for i, g in enumerate(grams))
                last = order[2 * (DISJOINT - 1)][:2]
                prefix = sorted((i, n) for n, g, i in order if (n, g) <= last)  # all that tie with the last
                if pivots:
                    first, second = choose_pivots(*map(list, zip(*prefix)))
                    cuts = [min(range(first + 2, second + 1), key=lambda k: abs(2 * k - len(word)))] * 2
                    left, right = cuts[:1], cuts[1:]
                else:
                    left, right = range(prefix[0][0] + 2, len(word)), range(1, prefix[-1][0] + 1)
                marks = letter_marks(word)
                rows += [(word, marks, "<" + word[:k]) for k in left]
                rows += [(word, marks, ">" + word[k:]) for k in right]
            yield pd.DataFrame(rows, columns=["word", "marks", "side"])

    return index


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word, other`` of distinct words that one inserted, deleted or replaced letter parts.

    Words have at least five letters.  The table of bigram frequencies is bounded by the square of
    the alphabet, 90 letters here.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    frequencies = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    pivots, sides = (words.select("word").mapInPandas(_index_words(frequencies, own), "word string, marks long, side string")
                     for own in (True, False))
    lengths = F.explode(F.array(*[F.char_length("word") + F.lit(d) for d in (-1, 0, 1)]))
    pivots = pivots.select("side", lengths.alias("length"), F.col("word").alias("other"), F.col("marks").alias("other_marks"))
    met = (sides.withColumn("length", F.char_length("word")).join(pivots, ["side", "length"])
           .where((F.bit_count(F.col("marks").bitwiseXOR(F.col("other_marks"))) <= 2) & (F.col("word") != F.col("other"))
                  & (F.levenshtein("word", "other", 1) == 1)).select("word", "other"))
    return met.union(met.select("other", "word")).distinct()


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The likely spelling of every word of ``words`` (``word``, ``n``; each word once).

    A word's form is the most frequent near word (ties: the first in code-point order), if that is
    at least ``times`` (2 or more) as frequent.  Returns ``word, form, root, n, n_near, form_n``;
    ``root`` follows forms to the last and is the word itself if it has none.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, so that following forms ends soon")
    shared_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = near_words(words).join(others, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    likely = -F.col("best.less") >= times * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, F.col("best.other")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n")).checkpoint()
    # Each form is twice as frequent as the word before it, so a chain has log2(greatest n) steps at most;
    # every pass doubles the steps that a root has followed.
    steps = log2(max(2, words.agg(F.max("n")).first()[0] or 2))
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root").select("word", F.col("next").alias("root")).checkpoint()
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
