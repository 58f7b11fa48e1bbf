"""Near-duplicate documents by SimHash, compared under the anchors of a covering code.

A document's fingerprint has 64 bits; bit i is set if more than half of its word shingles'
hashes have bit i set.  Documents are linked if their fingerprints differ in at most three bits.

The search uses the Hamming code of 31 bits, which covers its space with radius one: every
word of 31 bits is a codeword or one bit away from one.  A fingerprint holds two such words (and
two bits more).  If two fingerprints differ in three bits at most, they differ in one at most in
one of the two.  There, the codeword next to the first is within two bits of the second.  So each
fingerprint goes to every codeword within two bits (16 at most) of both of its words, and any
two that are close meet at an anchor.  The comparison there is over all 64 bits.

Equal fingerprints are merged before the search.  An anchor with many fingerprints is cut into
tiles, and each pair of tiles is compared in a task of its own.  A comparison returns a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ..session import shared_root
from .components import connected_components

WORD_BITS = 31
TILE = 1024
_PARITY = np.array([sum(1 << (p - 1) for p in range(1, 32) if p >> j & 1) for j in range(5)], np.int64)


def _flips() -> np.ndarray:
    """By syndrome, the 16 changes of at most two bits that give a codeword; -1 where there are fewer."""
    table = np.full((32, 16), -1, np.int64)
    table[0, 0] = 0
    for s in range(1, 32):
        pairs = [(1 << (a - 1)) | (1 << ((a ^ s) - 1)) for a in range(1, 32) if a < a ^ s]
        table[s] = [1 << (s - 1), *pairs]
    return table


_FLIPS = _flips()


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a whole text; zero if it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)
    else:
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle].tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], np.uint64)
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # keeps the unpacked bits of a very long text small
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        total += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy(np.int64)
        for block in range(2):
            word = prints >> (block * WORD_BITS) & ((1 << WORD_BITS) - 1)
            syndrome = sum(((np.bitwise_count(word & mask) & 1).astype(np.int64) << j for j, mask in enumerate(_PARITY)))
            flips = _FLIPS[syndrome]
            anchors = (word[:, None] ^ flips) | (block << WORD_BITS)
            held = flips >= 0
            yield pd.DataFrame({"anchor": anchors[held], "print": np.repeat(prints, held.sum(1))})


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as a-b do, one for each value but the smallest of its group."""
    nodes, ids = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ids[:len(a)], ids[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def _comparer(distance: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compares the rows of each (anchor, tile); they come sorted, and the last group may go on."""
        rest = None
        links: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0

        def flush() -> pd.DataFrame:
            a, b = spanning_links(*map(np.concatenate, zip(*links)))
            return pd.DataFrame({"a": a, "b": b})

        def within(rows: np.ndarray) -> None:
            nonlocal held
            key, prints = rows[:, :2], rows[:, 2]
            at, step = np.arange(len(rows)), 0
            while True:
                step += 1
                at = at[at + step < len(rows)]
                at = at[(key[at] == key[at + step]).all(1)]
                if not len(at):
                    return
                near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
                if len(near):
                    links.append((prints[near], prints[near + step]))
                    held += len(near)
                if held > 2_000_000:
                    links[:] = [spanning_links(*map(np.concatenate, zip(*links)))]
                    held = len(links[0][0])

        for batch in batches:
            rows = batch[["anchor", "tile", "print"]].to_numpy(np.int64)
            rows = rows if rest is None else np.concatenate([rest, rows])
            if not len(rows):
                continue
            last = int((rows[:, :2] == rows[-1, :2]).all(1).argmax())
            within(rows[:last])
            rest = rows[last:]
        if rest is not None:
            within(rest)
        if links:
            yield flush()

    return compare


def close_prints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``print`` within ``distance`` bits."""
    if distance > 3:
        raise ValueError("the anchors find fingerprints that differ in 3 bits at most")
    anchors = prints.mapInPandas(_to_anchors, "anchor long, print long")
    crowds = (anchors.groupBy("anchor").count().where(F.col("count") > TILE)
              .select("anchor", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    # A tile meets every tile, itself included, under the number of the pair.
    met = F.transform(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1), lambda t: F.when(
        F.col("tiles").isNull(), F.lit(0).cast("long")).otherwise(F.least(own, t).cast("long") * F.col("tiles") + F.greatest(own, t)))
    dealt = anchors.join(crowds, "anchor", "left").select("anchor", F.explode(met).alias("tile"), "print")
    sorted_rows = dealt.repartition("anchor", "tile").sortWithinPartitions("anchor", "tile")
    return sorted_rows.mapInPandas(_comparer(distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Groups the documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the group.  A text without words, or null, has fingerprint zero and is linked
    like any other.  A row without an id gets its group's id too but never names a group, unless
    all are without.  Repeated rows each get a row; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    printed = docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")).checkpoint()
    first = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_prints(first.select("print"), distance))
    grouped = (first.join(roots, first["print"] == roots["node"], "left")
               .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("print", "component_id")
    return printed.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents, with all their columns, less all but the first of each near-duplicate group.

    First is the smallest ``doc_id``.  Rows that repeat an id count as one document and stay or go
    together; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle, distance)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
