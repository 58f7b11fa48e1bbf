"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes, so byte offsets where a token of each ends are shared cuts.
They are found by divide and conquer: near the middle of a stretch an end of the first tokenizer
is looked up by bisection among those of the second; a shared one splits the stretch, and both
halves go on in the same way.  A stretch without a shared end inside is a group, and its
tokens are linked, each of the one with each of the other.

How far a link can be trusted shows in the number of documents that hold the same pair of ids
linked.  Documents are counted in blocks: a block first adds up its own pairs, then gets back the
totals of just these pairs, so no table of all pairs ever lies on one machine.  A task holds one
block with its totals at a time, however many it is dealt.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..session import fresh_dir
from .pieces import load_model, model_path

#: The pre-token pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that are worked on at once; a longer text is a block by itself.
BLOCK_TOKENS = 250_000
#: Stored blocks that are read at once; each takes some megabytes.
BLOCKS_READ = 8
#: Groups with more links than this are reduced to their distinct ids first.
WIDE_GROUP = 64


class ByteTokenizer:
    """The byte-level vocabulary, as ranks; special tokens in a text are ordinary text."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]
        self.encode = encoding.encode_ordinary


@lru_cache(maxsize=2)
def load_byte_tokenizer(ranks_file: str) -> ByteTokenizer:
    return ByteTokenizer(ranks_file)


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the values that ``b`` holds too; both ascend and end alike.

    All stretches of one depth are split together.  Where the middle value is not shared, its
    neighbours are tried next, one on each side in turn.
    """
    first, last = np.array([0]), np.array([len(a) - 1])  # a[last] is shared, those before it are open
    tried = np.array([0])
    cuts = [last]
    while True:
        open_ = tried < last - first
        first, last, tried = first[open_], last[open_], tried[open_]
        if not len(first):
            return np.sort(np.concatenate(cuts))
        step = np.where(tried & 1, -(tried + 1) // 2, tried // 2)
        at = first + (last - first) // 2 + step
        hit = b[np.searchsorted(b, a[at])] == a[at]
        cut, miss = at[hit], ~hit
        cuts.append(cut)
        first, last, tried = (np.concatenate([first[hit], cut + 1, first[miss]]),
                              np.concatenate([cut, last[hit], last[miss]]),
                              np.concatenate([np.zeros(2 * len(cut), np.int64), tried[miss] + 1]))


def _aligner(ranks_file: str | None, model_file: str | None):
    ranks = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = model_path(model_file)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, other = load_byte_tokenizer(ranks), load_model(pieces)
        widths = np.array(list(map(len, other.bytes)))
        for batch in batches:
            rows, held, start = [], 0, 0
            for n, text in enumerate(batch["text"], 1):
                a, b = [], []
                if text:
                    b = other.encode(text)
                    if b"".join(map(other.bytes.__getitem__, b)) == b" " + text.encode("utf-8", "replace"):
                        a = one.encode(" " + text)
                    else:
                        b = []
                rows.append((np.array(a, np.int32), np.array(b, np.int32)))
                held += len(a)
                if held > BLOCK_TOKENS or n == len(batch):
                    out = _grouped(rows, one.widths, widths)
                    out.insert(0, "doc_id", batch["doc_id"].iloc[start:n].array)
                    yield out
                    rows, held, start = [], 0, n

    return align


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("string"), "text")  # pandas would round large ids beside a null


def align_texts(docs: DataFrame, ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Encodes every whole text with both tokenizers and groups tokens that cover the same bytes.

    Both see the text after one space.  The files lie on every machine (default: in the folder of
    the environment variable TOKENIZER_DIR).  Returns ``doc_id``, the ids ``a`` and ``b``, and
    ``a_sizes`` and ``b_sizes``, the tokens of each group.  A text that is null, empty or not given
    back byte for byte by both tokenizers has no tokens.  Repeated rows each get a row; other columns
    are ignored.
    """
    aligned = _texts(docs).mapInPandas(
        _aligner(ranks_file, model_file), "doc_id string, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>")
    return aligned.withColumn("doc_id", F.col("doc_id").cast("long"))


def _grouped(rows: list[tuple[np.ndarray, np.ndarray]], a_widths: np.ndarray, b_widths: np.ndarray) -> pd.DataFrame:
    """Aligns the texts as if they were one: where a text ends, both tokenizers end."""
    a, b = (np.concatenate(ids) for ids in zip(*rows))
    a_sizes = b_sizes = np.array([], np.int64)
    if len(a):
        a_ends, b_ends = np.cumsum(a_widths[a]), np.cumsum(b_widths[b])
        cuts = shared_ends(a_ends, b_ends)
        a_sizes = np.diff(cuts + 1, prepend=0)
        b_sizes = np.diff(np.searchsorted(b_ends, a_ends[cuts]) + 1, prepend=0)
    text_ends = np.cumsum([len(x) for x, _ in rows])
    groups = np.searchsorted(np.cumsum(a_sizes), text_ends[:-1], side="left")
    groups = np.where(text_ends[:-1] > 0, groups + 1, 0)
    split = lambda sizes: np.split(sizes.astype(np.int32), groups)
    return pd.DataFrame({"a": [x for x, _ in rows], "b": [y for _, y in rows],
                         "a_sizes": split(a_sizes), "b_sizes": split(b_sizes)})


def _distinct_in_groups(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, how often each occurs, and how many there are."""
    key = np.repeat(np.arange(len(sizes)) << 32, sizes) | ids
    key, times = np.unique(key, return_counts=True)
    return key & 0xFFFFFFFF, times, np.bincount(key >> 32, minlength=len(sizes))


def group_links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked ids of every group: the pair (first id in the upper 32 bits), its times, and its group."""
    wide = a_sizes.astype(np.int64) * b_sizes > WIDE_GROUP
    found = []
    for some, distinct in ((~wide, False), (wide, True)):
        groups = np.flatnonzero(some)
        if not len(groups):
            continue
        sides = []
        for ids, sizes in ((a, a_sizes), (b, b_sizes)):
            own = ids[np.repeat(some, sizes)].astype(np.int64)
            sides.append(_distinct_in_groups(own, sizes[some]) if distinct
                         else (own, np.ones(len(own), np.int64), sizes[some].astype(np.int64)))
        (x, x_times, nx), (y, y_times, ny) = sides
        n = nx * ny
        group = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(group)) - (np.cumsum(n) - n)[group]
        i = (np.cumsum(nx) - nx)[group] + within // ny[group]
        j = (np.cumsum(ny) - ny)[group] + within % ny[group]
        found.append((x[i] << 32 | y[j], x_times[i] * y_times[j], groups[group]))
    if not found:
        return (np.array([], np.int64),) * 3
    return tuple(map(np.concatenate, zip(*found)))


def _link_counter(align, describe: Callable[[pd.DataFrame], list[str]]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each block: its texts, its distinct pairs, and which text links which how often."""
        for part in align(batches):
            a, b, a_sizes, b_sizes = (np.concatenate(part[c].to_list()) for c in ("a", "b", "a_sizes", "b_sizes"))
            n_a, n_b, n_groups = (part[c].map(len).to_numpy() for c in ("a", "b", "a_sizes"))
            pair, times, group = group_links(a, b, a_sizes, b_sizes)
            text = np.repeat(np.arange(len(part)), n_groups)[group]
            pairs, at = np.unique(pair, return_inverse=True)
            key, place = np.unique(text * max(1, len(pairs)) + at, return_inverse=True)
            text, at = np.divmod(key, max(1, len(pairs)))
            yield pd.DataFrame({
                "doc_id": [part["doc_id"].to_list()], "n_a": [n_a], "n_b": [n_b], "n_groups": [n_groups],
                "described": [describe(part)], "pairs": [pairs], "texts": [np.bincount(at, minlength=len(pairs))],
                "linked": [np.bincount(text, minlength=len(part))], "at": [at],
                "times": [np.bincount(place, times, len(key)).astype(np.int64)]})

    return count


def _sum_links(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """Takes a block apart into its texts, with the sums over their links; ``found`` tells of its pairs."""
    block = block.iloc[0]
    text = np.repeat(np.arange(len(block["linked"])), block["linked"])
    place = np.argsort(found["pos"].to_numpy())[block["at"]]

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(block["linked"]), np.int64)
        np.add.at(sums, text, values)
        return sums

    return pd.DataFrame({
        **{c: block[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "described")}, "n_links": total(block["times"]),
        **{c: total(block["times"] * found[by].to_numpy()[place]) for c, by in (("n_best", "best"), ("count_sum", "count"))}})


def link_support(docs: DataFrame, describe: Callable[[pd.DataFrame], list[str]] | None = None,
                 ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """How well the token links of each text are supported by all texts, one row for each input row.

    Aligns the texts like :func:`align_texts`.  A pair's count is the number of rows that link it.
    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups``, ``n_links`` (linked occurrences), ``n_best``
    (those whose count is the highest of their first id, ties included), ``count_sum`` over the links,
    and ``described``, what ``describe`` makes of the texts' rows of :func:`align_texts`.
    """
    spark = docs.sparkSession
    place = fresh_dir(spark, "token-links")
    count = _link_counter(_aligner(ranks_file, model_file), describe or (lambda part: [None] * len(part)))
    (_texts(docs).mapInPandas(count, "doc_id array<string>, n_a array<long>, n_b array<long>, n_groups array<long>, "
                                     "described array<string>, pairs array<long>, texts array<long>, "
                                     "linked array<long>, at array<int>, times array<long>")
     .withColumn("block", F.monotonically_increasing_id())
     .write.option("parquet.block.row.count.limit", BLOCKS_READ).parquet(place))
    blocks = spark.read.parquet(place)
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "texts"))).select(
        "block", "pos", F.col("col.pairs").alias("pair"), F.col("col.texts").alias("texts"))
    counts = held.groupBy("pair").agg(F.sum("texts").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    found = held.join(counts, "pair").select(F.col("block").alias("holder"), "pos", "count", "best")
    sums = blocks.drop("pairs", "texts").groupBy("block").cogroup(found.groupBy("holder")).applyInPandas(
        _sum_links, "doc_id string, n_a long, n_b long, n_groups long, described string, "
                    "n_links long, n_best long, count_sum long")
    return sums.withColumn("doc_id", F.col("doc_id").cast("long"))


class _Shown(dict):
    """Ids as text with the sign that comes after them, by id * 3 and the sign's place in ``,|;``."""

    def __missing__(self, code: int) -> str:
        shown = self[code] = f"{code // 3}{',|;'[code % 3]}"
        return shown


_shown = _Shown().__getitem__


def group_digests(aligned: pd.DataFrame) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    out = []
    for ids, others, sizes, other_sizes in zip(*(aligned[c] for c in ("a", "b", "a_sizes", "b_sizes"))):
        ends, other_ends = np.cumsum(sizes, dtype=np.int64), np.cumsum(other_sizes, dtype=np.int64)
        codes = np.empty(len(ids) + len(others), np.int64)
        codes[np.arange(len(ids)) + np.repeat(other_ends - other_sizes, sizes)] = ids
        codes[np.arange(len(others)) + np.repeat(ends, other_sizes)] = others
        codes *= 3
        codes[ends + other_ends - other_sizes - 1] += 1
        codes[ends + other_ends - 1] += 2
        text = "".join(map(_shown, codes.tolist()))
        out.append(sha256(text[:-1].encode()).hexdigest() if text else "")
    return out
