"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes that also starts elsewhere is removed wherever it stands.  A
suffix array of the whole corpus would show them, as neighbours that share ``length`` bytes,
but has an entry for each byte.  Here only some suffixes are sorted.  In every string of that
length, the place with the smallest hash among its first ``WINDOW`` places is its anchor.  Equal
strings have their anchors at the same place, so two suffixes from anchors show each repeat, once
the bytes before the anchors are compared too.

1. Anchors are found text by text, with hashes of what follows and of all that any string with
   this anchor can hold (its surroundings).
2. Anchors whose following bytes are unique are dropped.  Those with equal surroundings are copies:
   all strings around them repeat.
3. For the rest, one anchor for each distinct surrounding is compared: suffixes are put in order
   by deep-shallow sorting, and a blind trie of the bytes before them, read backwards, shows which
   of them share enough on both sides together.

A crowd of surroundings under one hash is cut into tiles, and each pair of tiles is compared in a
task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from ..session import fresh_dir
from .suffix_order import blind_trie, common_prefix, sort_strings

WINDOW = 256
PIECE = 1 << 20
TILE = 32_768
KEY = ["k", "f"]
#: Keys that hold more than one row in so many are joined apart; there are fewer of them than this.
HOT = 1000


def anchors(data: bytes, length: int) -> np.ndarray:
    """Places of the anchors of all strings of ``length`` bytes in ``data``."""
    found = []
    for at in range(0, len(data) - length + 1, PIECE):
        starts = min(PIECE, len(data) - length + 1 - at)
        part = data[at:at + starts + WINDOW + 7]
        grams = np.zeros(len(part) - 7, np.uint64)
        for shift in range(8):
            own = np.frombuffer(part, "<u8", (len(part) - shift) // 8, shift)
            grams[shift::8] = own[:len(grams[shift::8])]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        # The place in the low half makes the first of equal hashes the smallest.
        low = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size < WINDOW:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        found.append(np.unique((low[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)) + at)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _find_anchors(length: int):
    base = length - WINDOW + 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, places, ends, keys, around = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = text.encode("utf-8", "replace")
                if len(data) < length:
                    continue
                at = anchors(data, length)
                ids.append(np.full(len(at), doc_id))
                places.append(at)
                ends.append(np.minimum(at + length, len(data)))
                for p in at.tolist():
                    left = min(p, WINDOW - 1)
                    keys.append(xxhash.xxh64_intdigest(data[p:p + base]))
                    around.append(xxhash.xxh3_64_intdigest(data[p - left:p + length], left))
            if ids:
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "pos": np.concatenate(places),
                                    "end": np.concatenate(ends), "k": np.array(keys, np.uint64).view(np.int64),
                                    "f": np.array(around, np.uint64).view(np.int64)})

    return find


def _surroundings(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, places, keys, alone in zip(*(batch[c] for c in ("doc_id", "text", "ps", "ks", "alone"))):
                data = text.encode("utf-8", "replace")
                rows += [(k, doc_id, p, a, data[max(0, p - WINDOW + 1):p], data[p:p + length])
                         for p, k, a in zip(places, keys, alone)]
            yield pd.DataFrame(rows, columns=["k", "doc_id", "pos", "alone", "before", "after"])

    return cut


def shared_extents(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int]]:
    """For each place, how far repeated strings of ``length`` bytes across it reach back and on.

    ``before`` and ``after`` are the bytes on either side of each place; (0, 0) if none repeats.
    """
    rank = {i: r for r, i in enumerate(sort_strings(after))}
    out = [(0, 0)] * len(after)
    stack = [blind_trie([b[::-1] for b in before], list(range(len(before))))]
    nodes = []
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack += node.below.values()
    members: dict[int, list[int]] = {}
    for node in reversed(nodes):  # children come before their parents
        own = node.items + [i for child in node.below.values() for i in members.pop(id(child))]
        own.sort(key=rank.__getitem__)
        members[id(node)] = own
        for a, b in zip(own, own[1:]):
            on = common_prefix(after[a], after[b])
            if node.depth + on >= length:
                for i in (a, b):
                    out[i] = (max(out[i][0], node.depth), max(out[i][1], on))
    return out


def _compare(length: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by (k, tile); a group may go on in the next batch."""
        group: list[tuple] = []
        key = None
        spans: list[tuple[int, int, int]] = []

        def close() -> None:
            if len(group) > 1 and any(r[2] for r in group):
                extents = shared_extents([r[3] for r in group], [r[4] for r in group], length)
                spans.extend((r[0], r[1] - back, r[1] + on) for r, (back, on) in zip(group, extents) if on and r[2])

        for batch in batches:
            for k, tile, *row in batch.itertuples(index=False, name=None):
                if (k, tile) != key:
                    close()
                    group, key = [], (k, tile)
                group.append(row)
            yield pd.DataFrame(spans, columns=["doc_id", "start", "end"])
            spans.clear()
        close()
        yield pd.DataFrame(spans, columns=["doc_id", "start", "end"])

    return compare


def _rows_of(rows: DataFrame, counts: DataFrame, keys: list[str], total: int) -> DataFrame:
    """The ``rows`` whose key is in ``counts`` (keys and ``n``, their rows among ``total``).

    The rows of very frequent keys stay in their tasks: those keys are few enough to broadcast.
    """
    often = F.col("n") * HOT > total
    hot = F.broadcast(counts.where(often).select(*keys))
    rest = rows.join(hot, keys, "left_anti").join(counts.where(~often).select(*keys), keys, "left_semi")
    return rows.join(hot, keys, "left_semi").unionByName(rest)


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Spans ``doc_id, start, end`` (bytes) that together cover all repeated strings; they may overlap."""
    if length < WINDOW + 32:
        raise ValueError(f"strings must have {WINDOW + 32} bytes or more")
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    place = fresh_dir(spark, "anchors")
    texts.mapInPandas(_find_anchors(length), "doc_id long, pos int, end int, k long, f long").write.parquet(place)
    every = spark.read.parquet(place)
    total = every.count()
    again = every.groupBy("k").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    shared = _rows_of(every, again, ["k"], total).checkpoint()

    kinds = shared.groupBy(*KEY).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "pos")).alias("one")).checkpoint()
    copies = _rows_of(shared, kinds.where("n > 1"), KEY, total).select(
        "doc_id", F.greatest(F.col("pos") - WINDOW + 1, F.lit(0)).alias("start"), "end")

    mixed = kinds.groupBy("k").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    chosen = kinds.join(mixed.select("k"), "k", "left_semi").select(
        F.col("one.doc_id").alias("doc_id"), F.col("one.pos").alias("pos"), "k", (F.col("n") == 1).alias("alone"))
    by_doc = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("pos", "k", "alone")).alias("a")).select(
        "doc_id", F.col("a.pos").alias("ps"), F.col("a.k").alias("ks"), F.col("a.alone").alias("alone"))
    around = texts.join(by_doc, "doc_id").mapInPandas(
        _surroundings(length), "k long, doc_id long, pos int, alone boolean, before binary, after binary")
    crowds = mixed.where(F.col("kinds") > TILE).select("k", F.ceil(F.col("kinds") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("doc_id", "pos"), F.col("tiles"))
    met = F.when(F.col("tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda t: F.least(own, t) * F.col("tiles") + F.greatest(own, t)))
    dealt = around.join(crowds, "k", "left").select("k", F.explode(met).alias("tile"), "doc_id", "pos", "alone", "before", "after")
    compared = dealt.repartition("k", "tile").sortWithinPartitions("k", "tile").mapInPandas(
        _compare(length), "doc_id long, start int, end int")
    return copies.unionByName(compared)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are UTF-8 bytes; strings never cross documents, may overlap and are judged on the input.
    Returns ``doc_id, n_bytes, n_removed, n_spans`` (unbroken stretches removed), ``kept_sha256``
    and ``kept``, the remaining bytes.  A null text is empty.  Rows without an id are returned
    whole.  Equal rows are copies of each other; rows with one id must have one text.  Other
    columns are ignored.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(
        F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, merged = (text or "").encode("utf-8", "replace"), []
                for span in sorted(spans.tolist()) if spans is not None else ():
                    start, end = span >> 32, span & 0xFFFFFFFF
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                starts, ends = [0, *(e for _, e in merged)], [*(s for s, _ in merged), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(starts, ends))
                rows.append((len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
